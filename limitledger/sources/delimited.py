"""Delimited statement files: header checks, the text scan and header normalisation.

Statements arrive as delimited UTF-8 text with a header row.  A field holding the
delimiter, a double quote or a line break is quoted, inner quotes doubled; ``NA`` marks a
missing value and an empty field a blank one.  ``scan_statement`` keeps every value as text
exactly as written, so typing rules live in one place (``sources.ingest``).
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MISSING_MARK = "NA"


class MissingColumnError(ValueError):
    """A statement file lacks a required column."""


def _reader(spark: SparkSession, delimiter: str, multi_line: bool, header: bool = True):
    return spark.read.options(
        header=header,
        sep=delimiter,
        quote='"',
        escape='"',
        multiLine=multi_line,
        enforceSchema=False,
        encoding="UTF-8",
    )


def read_header(spark: SparkSession, path: str, delimiter: str = "$") -> list[str]:
    """Column names of a statement file or folder as written, repeated ones included.

    The header line is read as data, since a CSV header read by Spark renames repeated names."""
    line = _reader(spark, delimiter, multi_line=True, header=False).csv(path).first()
    return [] if line is None else [name or f"_c{i}" for i, name in enumerate(line)]


def scan_statement(spark: SparkSession, path: str, delimiter: str = "$", multi_line: bool = True) -> DataFrame:
    """Read a delimited statement with a header into text columns named by the header.

    Values are kept as written (no trimming or case change); ``NA`` becomes null, an empty
    field the blank text '', and the word ``null`` stays text.  Blank lines are skipped.
    ``multi_line`` allows quoted line breaks; a file is then read by one task.  Turn it off
    for a delivery that is declared free of them, and large files are read by many tasks.
    """
    header = read_header(spark, path, delimiter)
    repeated = len({name.lower() for name in header}) < len(header)
    # Spark checks the header of every file, but takes the repeated names it made itself for errors.
    raw = _reader(spark, delimiter, multi_line).option("enforceSchema", repeated).csv(path)
    return raw.select(
        [
            F.when(F.col(f"`{c}`").isNull(), F.lit("")).when(F.col(f"`{c}`") == MISSING_MARK, F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
            for c in raw.columns
        ]
    ).toDF(*header)


def _snake(name: str) -> str:
    text = unicodedata.normalize("NFKD", name.replace("đ", "d").replace("Đ", "D"))
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    text = text.encode("ascii", "ignore").decode("ascii").lower()
    text = re.sub(r"[^a-z0-9]+", "_", text).strip("_")
    return text or "x"


def normalize_column_names(names: list[str]) -> list[str]:
    """Unique lower-case ASCII snake_case names; a repeated name gets ``_2``, ``_3`` in order."""
    out: list[str] = []
    seen: set[str] = set()
    for name in names:
        base = _snake(name)
        candidate, n = base, 1
        while candidate in seen:
            n += 1
            candidate = f"{base}_{n}"
        seen.add(candidate)
        out.append(candidate)
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """The same rows with normalised column names; applying it twice changes nothing."""
    return df.toDF(*normalize_column_names(df.columns))


def require_columns(columns: list[str], required: tuple[str, ...], source: str = "statement") -> None:
    """Fail naming the first required column missing from ``columns`` (compared normalised)."""
    present = set(normalize_column_names(columns))
    for name in required:
        if _snake(name) not in present:
            raise MissingColumnError(f"{source}: required column {name!r} is missing")
