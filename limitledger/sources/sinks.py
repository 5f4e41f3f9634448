"""Writing results: the report as delimited text, and dated snapshots of tables.

Snapshots are published with Spark's dynamic partition overwrite: the job writes into a
staging folder and, when it commits, swaps in only the partitions it produced.  A rerun for
the same date replaces that date and leaves every other date untouched, and a job that
stops before committing leaves the published table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def plain_text(df: DataFrame) -> DataFrame:
    """Every column as text; decimals are written in plain notation (no exponent or
    thousands separators)."""
    cols = []
    for field in df.schema.fields:
        column = F.col(field.name)
        if isinstance(field.dataType, DecimalType):
            column = column.cast("string")
        cols.append(column.cast("string").alias(field.name))
    return df.select(*cols)


def sink_report(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write ``df`` to the folder ``path`` as delimited text with one header row, replacing
    whatever the folder held.  Nulls become empty fields."""
    plain_text(df).write.mode("overwrite").options(
        header=True, sep=delimiter, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_report(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """A folder written by ``sink_report``, all columns as text: an empty field is null and a
    quoted empty field a blank text."""
    # No text holds the null character, so only fields left empty count as null.
    return spark.read.options(header=True, sep=delimiter, quote='"', escape='"', multiLine=True, nullValue="\0").csv(path)


def publish_snapshot(rows: DataFrame, table_path: str, snapshot_date: dt.date, column: str = "snapshot_date") -> None:
    """Write ``rows`` as the partition ``column = snapshot_date`` of a Parquet table,
    replacing that partition only, at job commit.  Without rows the partition becomes empty."""
    written = Observation()
    stamped = rows.observe(written, F.count(F.lit(1)).alias("rows")).withColumn(column, F.lit(snapshot_date).cast("date"))
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(table_path)
    )
    if not written.get.get("rows"):  # a dynamic overwrite leaves partitions alone that get no rows
        rows.limit(0).write.mode("overwrite").parquet(f"{table_path}/{column}={snapshot_date.isoformat()}")


def read_snapshots(spark: SparkSession, table_path: str, columns: list[str], column: str = "snapshot_date") -> DataFrame:
    """A snapshot table with its columns in order and the snapshot column typed as a date."""
    table = spark.read.parquet(table_path)
    return table.select(*[c for c in columns if c != column], F.col(column).cast("date").alias(column))
