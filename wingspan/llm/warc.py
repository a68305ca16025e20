"""WARC archives of pages: written, normalised to one gzip member per record, indexed and read back.

Crawlers often deliver an archive as a single gzip stream, in which no record
can be reached without inflating all before it. The normaliser inflates such a
file once, front to back, and writes each record as a gzip member of its own,
with a sidecar file of their offsets. Tasks write files under new names and
return these; only names in the returned table count, so a task that runs
twice does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.llm.tables import written
from wingspan.session import work_path

SHORTEST_SHARED = 1000
BYTES_PER_FILE = 256 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
INDEX = "file string, offset long, length long, record_type string, page string"


def _open(uri: str, mode: str) -> BinaryIO:
    system, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return system.open_output_stream(path, compression=None) if mode == "w" else system.open_input_file(path)


def record(page_id: int, url: str | None, date: str, digest: str, payload: bytes, size: int, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date)]
    if url is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        head += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head += [("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
             ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the raw bytes of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        raw, head = [line], {}
        while (line := stream.readline()).strip():
            raw.append(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if len(block) < int(head["content-length"]):
            raise EOFError("the archive ends inside a record")
        yield head, b"".join(raw) + b"\r\n" + block + b"\r\n\r\n"


def with_references(pages: DataFrame) -> DataFrame:
    """Adds payload, size, digest and, for repeats of at least ``SHORTEST_SHARED`` bytes, the page that holds the payload.

    Of pages with equal payloads the one with the largest id holds it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "size": F.octet_length("payload"), "digest": F.sha1("payload")})
    ids = full.filter(F.col("size") >= SHORTEST_SHARED).select("page_id", "digest")
    holders = ids.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Payloads travel by page, not by digest: the copies of a frequent one spread over all tasks.
    repeats = ids.distinct().join(holders, "digest").filter("page_id != holder").select(
        F.col("page_id").alias("repeat"), F.col("digest").alias("of"), F.col("holder").alias("refers_to"))
    return full.join(repeats, (F.col("page_id") == F.col("repeat")) & (F.col("digest") == F.col("of")), "left").drop("repeat", "of")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the rows of ``with_references`` as WARC files, each one gzip stream. Returns a table of their names, ``file``."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, size = None, None, 0
        for b in batches:
            for r in b.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples(index=False):
                if out is None:
                    name, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    raw = _open(name, "w")
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0)
                refers_to = None if pd.isna(r.refers_to) else r.refers_to
                size += out.write(record(r.page_id, r.url, date, r.digest, r.payload, r.size, refers_to))
                if size >= BYTES_PER_FILE:
                    out.close()
                    raw.close()
                    out = None
                    yield pd.DataFrame({"file": [name]})
        if out is not None:
            out.close()
            raw.close()
            yield pd.DataFrame({"file": [name]})

    columns = ["page_id", "url", "payload", "size", "digest", F.coalesce("refers_to", F.lit(None).cast("long")).alias("refers_to")]
    return written(pages.select(*columns).mapInPandas(write, "file string"), "archive-files")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives with one member per record. Returns the index: ``file, offset, length, record_type, page``.

    Each new file has a sidecar ``.idx`` with the same lines, separated by tabs.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for source in (f for b in batches for f in b["file"]):
            name, offset, rows = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
            with _open(source, "r") as raw, gzip.GzipFile(fileobj=raw) as inflated, _open(name, "w") as out:
                for head, data in records(inflated):
                    member = gzip.compress(data, 6, mtime=0)
                    out.write(member)
                    rows.append((name, offset, len(member), head["warc-type"], head["warc-record-id"]))
                    offset += len(member)
            with _open(name.removesuffix(".warc.gz") + ".idx", "w") as index:
                index.write("".join("\t".join(map(str, r[1:])) + "\n" for r in rows).encode())
            yield pd.DataFrame(rows, columns=["file", "offset", "length", "record_type", "page"])

    return written(files.repartition(max(1, files.count())).mapInPandas(rewrite, INDEX), "archive-index")


def _page(urn: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(number[1]) if number else None


def read_records(index: DataFrame) -> DataFrame:
    """Read records by their offsets: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest of a response are taken from its payload, those of a revisit from its headers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for name, members in b.sort_values(["file", "offset"]).groupby("file"):
                with _open(name, "r") as f:
                    for offset, length in zip(members["offset"], members["length"]):
                        f.seek(offset)
                        data = gzip.decompress(f.read(length))
                        head, _, block = data.partition(b"\r\n\r\n")
                        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
                        http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                        if fields["WARC-Type"] == "response":
                            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        else:
                            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest,
                                     fields["WARC-Type"], _page(fields.get("WARC-Refers-To"))))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``(page_id, url, html)`` below the shared work folder and read every record back.

    A null html is an empty payload and a null url has no target line. Payloads
    of under ``SHORTEST_SHARED`` bytes are stored each time. Repeated rows of the
    page that holds a payload are responses each. An empty table gives an empty
    result.
    """
    spark = pages.sparkSession
    files = write_archives(with_references(pages), work_path(spark, "archives-as-streams"))
    return read_records(normalise_archives(files, work_path(spark, "archives")))
