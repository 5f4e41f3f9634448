"""Decoding of limit identifiers ``CUSTOMER.PPPCCCC.SS``.

Positions are relative to the end of the text, so only 21-character identifiers give a
3-character parent and a 4-character child code; other lengths yield codes that match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _chars(text: Column, start: int, end_from_right: int) -> Column:
    """Characters ``start`` to ``n - end_from_right`` (1-based, inclusive); '' when empty."""
    length = F.length(text) - F.lit(end_from_right) - F.lit(start) + F.lit(1)
    return F.when(length > 0, text.substr(F.lit(start), length)).otherwise(
        F.when(text.isNotNull(), F.lit(""))
    )


def parent_code(limit_id: Column) -> Column:
    return _chars(limit_id, 12, 7)


def child_code(limit_id: Column) -> Column:
    return _chars(limit_id, 15, 3)


def serial(limit_id: Column) -> Column:
    return _chars(limit_id, 20, 0)
