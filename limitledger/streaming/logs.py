"""Idempotent per-batch logs and snapshots for ``foreachBatch`` sinks.

Each micro-batch writes its rows as the partition ``batch_id = N`` of a Parquet table.  A batch replayed after a failure rewrites its own partition
instead of adding a second copy, so the table holds every batch exactly once.

A log keeps what each batch produced (alerts, for instance).  A snapshot keeps the whole
keyed state after each batch: batch N reads only the state after batch N - 1 and replaces
the keys it changed, so the work per batch follows the number of keys, not the number of
batches so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(rows: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of the log at ``log_path``.

    A batch without rows leaves an empty partition, so a lost one can be told from it.
    """
    rows.write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, log_path: str, up_to: int | None = None) -> DataFrame:
    """All logged rows, optionally only those of batches up to ``up_to``."""
    log = spark.read.parquet(log_path)
    return log if up_to is None else log.filter(F.col(BATCH) <= up_to)


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The rows of one batch without the batch column; a missing batch is an error."""
    return spark.read.parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def advance_snapshot(changes: DataFrame, path: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Write and return the keyed state after batch ``batch_id``.

    ``changes`` holds the new rows of the keys the batch touched (an update-mode aggregation
    emits exactly these).  The state after the previous batch, minus those keys (matched
    null-safely), plus ``changes`` becomes partition ``batch_id`` of the snapshot at ``path``.
    A replayed batch reads the same previous state and rewrites the same partition.
    """
    spark = changes.sparkSession
    changes = changes.persist()  # read twice below, computed by the stateful stages once
    try:
        state = changes
        if batch_id > 0:
            previous = read_batch(spark, path, batch_id - 1)
            touched = changes.select(*[F.col(k).alias(f"_touched_{k}") for k in keys])
            match = reduce(lambda a, b: a & b, [previous[k].eqNullSafe(touched[f"_touched_{k}"]) for k in keys])
            state = previous.join(touched, match, "left_anti").unionByName(changes)
        write_batch(state, path, batch_id)
    finally:
        changes.unpersist()
    return read_batch(spark, path, batch_id)
