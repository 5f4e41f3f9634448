"""Date parsing for statement text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year, but not year 0000, at the start of the text after leading spaces; anything
# after it is ignored.
_MDY = r"^ *([0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4})"


def parse_statement_date(raw: Column) -> Column:
    """Statement date text (``MM/DD/YYYY``, ``M/D/YYYY 12:00:00 AM``) as a date, else null.

    Day-first text, ``n/a``, blanks, year 0000 and impossible calendar dates give null.
    """
    return F.try_to_date(F.regexp_extract(raw, _MDY, 1), "M/d/yyyy")


def statement_ymd(raw: Column) -> Column:
    """The parsed statement date written as eight digits ``YYYYMMDD``."""
    return F.date_format(parse_statement_date(raw), "yyyyMMdd")


def parse_ymd_date(raw: Column) -> Column:
    """``YYYYMMDD`` text as a date when it is exactly eight digits forming a real date."""
    return F.when(raw.rlike(r"^[0-9]{8}\z"), F.try_to_date(raw, "yyyyMMdd"))
