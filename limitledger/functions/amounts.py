"""Money columns: exact decimal parsing and the null rules of the report's sums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(24, 4)

# Optional sign, digits, optionally a point and digits, with surrounding spaces.
_PLAIN_NUMBER = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def coerce_amount(raw: Column) -> Column:
    """Money text as ``decimal(24,4)``, rounded half up; null unless it is a plain number.

    ``null``, blanks, thousands separators, letters, exponents and values too large for the
    type all give null rather than an error.
    """
    return F.when(raw.rlike(_PLAIN_NUMBER), F.trim(raw).try_cast(MONEY))


def to_money(value: Column) -> Column:
    """Cast an exact decimal expression back to the money type."""
    return value.cast(MONEY)


def strict_sum(value: Column, present: Column | None = None, null_amounts: str = "void") -> Column:
    """Aggregate: sum of ``value`` over the rows where ``present`` holds (all rows by default),
    null as soon as one of those rows has a null value, and null when there are no rows.

    ``null_amounts="skip"`` leaves null values out instead; the sum is null when none is left."""
    if null_amounts == "skip":
        return F.sum(value if present is None else F.when(present, value))
    missing = value.isNull() if present is None else present & value.isNull()
    total = F.sum(value if present is None else F.when(present, value))
    # One flag instead of two counts: wide groupings hold many of these sums per customer.
    return F.when(F.max(F.when(missing, F.lit(True))).isNull(), total)


def sum_or_zero(value: Column) -> Column:
    """Aggregate: sum skipping nulls, 0 when nothing is left."""
    return F.coalesce(F.sum(value), F.lit(0))


def floor_at_zero(value: Column) -> Column:
    """Replace negative values by 0 and leave nulls alone."""
    return F.when(value < 0, F.lit(0)).otherwise(value)


def add_skip_nulls(*values: Column) -> Column:
    """Row-wise sum that skips nulls and is null only when every input is null."""
    total = reduce(lambda a, b: a + b, [F.coalesce(v, F.lit(0)) for v in values])
    return F.when(F.coalesce(*values).isNotNull(), total)
