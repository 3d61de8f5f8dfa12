"""Normalised keys for product names.

Unicode normalisation and full case folding have no JVM built-in, so this is a
vectorised (Arrow-batched) pandas UDF: a small per-value helper, while grouping
and counting stay in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _key(name: str | None) -> str | None:
    if name is None:
        return None
    nfc = unicodedata.normalize("NFC", name)
    return " ".join(nfc.split()).casefold()


@F.pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_key, na_action="ignore")


def name_key(name: Column) -> Column:
    """NFC form, trimmed, inner white space collapsed to one space, case-folded."""
    return _name_key_udf(name)
