"""Customer keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_customer_key(raw: Column) -> Column:
    """Text key on which every extract meets: all-digit keys lose leading zeros (keeping the
    last digit); any other text, the word ``null`` included, is kept exactly as given."""
    stripped = F.ltrim(raw, F.lit("0"))
    return F.when(raw.rlike(r"^[0-9]+\z"), F.when(stripped == "", F.lit("0")).otherwise(stripped)).otherwise(raw)


def is_missing_key(raw: Column) -> Column:
    """True when the key is missing, the word ``null``, or normalises to ``0``: zeros alone."""
    zeros = (raw != "") & (F.ltrim(raw, F.lit("0")) == "")
    return raw.isNull() | (raw == "null") | zeros
