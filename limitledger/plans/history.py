"""History tables of dated snapshots, keyed by snapshot date and customer.

An upsert of one date replaces every row of that date with the new rows and leaves the
other dates as they are; merging the same rows again changes nothing.  The table is
partitioned by snapshot date, so the merge rewrites one partition in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from limitledger.sources.sinks import publish_snapshot, read_snapshots


def merge_snapshot(
    spark: SparkSession,
    history_path: str,
    rows: DataFrame,
    snapshot_date: dt.date,
    columns: list[str],
) -> DataFrame:
    """Upsert ``rows`` as the snapshot ``snapshot_date`` of the history at ``history_path``
    and return the whole history with ``columns`` plus ``snapshot_date``."""
    publish_snapshot(rows.select(*columns), history_path, snapshot_date)
    return read_snapshots(spark, history_path, list(columns) + ["snapshot_date"])
