"""Unicode normalisation (Spark has no built-in for NFC)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Composed (NFC) form of each string; Arrow-batched."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
