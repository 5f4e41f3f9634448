"""Tables kept in slices, one per close, each of which is replaced as a whole.

A run writes its slices into a folder of its own, beside those of earlier runs, and then
commits them by adding one file of marker rows, one per close.  Readers take every close from
the run that committed it last.  A run that stops before its commit is never seen, a rerun
replaces just the closes it names, and tables written together become visible together.
Superseded runs stay on disk until they are cleared away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CLOSE = "close_date"
RUN = "slice_run"
COMMITS = "_commits"
_COMMIT_SCHEMA = f"{CLOSE} string, {RUN} string, committed_at timestamp"


def write_slices(spark: SparkSession, root: str, tables: dict[str, DataFrame], closes: list[str]) -> None:
    """Replace the slices ``closes`` of the tables below ``root``; a close without rows becomes empty.

    Every frame has a ``close_date`` column holding no other values than ``closes``."""
    root, run = root.rstrip("/"), f"run-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        # Rows of one close are brought together in files of a sound size, a large close in several.
        rows.hint("rebalance", F.col(CLOSE)).write.partitionBy(CLOSE).parquet(f"{root}/{name}/{RUN}={run}")
    marks = spark.createDataFrame([(close, run) for close in closes], f"{CLOSE} string, {RUN} string").coalesce(1)
    marks.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/{COMMITS}")


def committed(spark: SparkSession, root: str) -> DataFrame:
    """``close_date, slice_run`` of the run that each close is read from, empty before the first commit."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{COMMITS}")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], f"{CLOSE} string, {RUN} string")
    marks = spark.read.schema(_COMMIT_SCHEMA).parquet(folder.toString())
    return marks.groupBy(CLOSE).agg(F.max_by(RUN, F.struct("committed_at", RUN)).alias(RUN))


def read_slices(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """The committed slices of one table with the columns of ``schema``, ``close_date`` among them.

    The commits give one row per close, so they are broadcast and prune the folders read."""
    stored = StructType([f for f in schema.fields if f.name != CLOSE]).add(RUN, StringType()).add(CLOSE, StringType())
    rows = spark.read.schema(stored).parquet(f"{root.rstrip('/')}/{table}")
    return rows.join(F.broadcast(committed(spark, root)), [CLOSE, RUN], "left_semi").select(*schema.names)
