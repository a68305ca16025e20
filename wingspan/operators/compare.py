"""Two states of one table: what changed between them, and bringing one up to date with the other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows that differ between two states: ``<key>, change, changed, old, new``.

    Both states hold one row per ``key``. ``change`` is added, removed or
    corrected, ``changed`` names the differing ``columns`` of a corrected row in
    their order, and ``old`` and ``new`` are structs of all ``columns``, null where
    the row is absent. Null equals null and NaN equals NaN. A row whose key holds a
    null matches none, so it counts as removed and added.
    """
    was = old.select(*key, F.struct(*columns).alias("old"))
    now = new.select(*key, F.struct(*columns).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    changed = F.when(added | removed, F.array().cast("array<string>")).otherwise(differing)
    change = F.when(added, "added").when(removed, "removed").when(F.size(changed) > 0, "corrected")
    return was.join(now, list(key), "full").select(*key, change.alias("change"), changed.alias("changed"), "old", "new").filter("change is not null")


def apply_changes(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """``table`` after the ``changes`` that :func:`compare_tables` found: its key and compared columns in the new state."""
    columns = changes.schema["new"].dataType.fieldNames()
    kept = table.select(*key, *columns).join(changes.select(*key), list(key), "left_anti")
    return kept.unionByName(changes.filter("change != 'removed'").select(*key, "new.*"))


def patch_values(table: DataFrame, patch: DataFrame, key: Sequence[str], columns: Sequence[str], overwrite: bool = True) -> DataFrame:
    """``table`` with the non-null ``columns`` of ``patch`` (one row per key) in the rows of equal key.

    Without ``overwrite`` only missing values are filled. No rows are added, and
    the columns keep their order and types.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    newer = patch.select(*key, *[F.col(c).cast(types[c]).alias(f"patch_{c}") for c in columns])
    both = table.join(newer, list(key), "left")

    def value(c: str):
        if c not in columns:
            return F.col(c)
        return (F.coalesce(f"patch_{c}", c) if overwrite else F.coalesce(c, f"patch_{c}")).alias(c)

    return both.select(*[value(c) for c in table.columns])
