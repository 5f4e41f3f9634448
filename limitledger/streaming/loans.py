"""Streaming jobs over loan rows: de-duplicated loan rows and per-date running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limitledger.functions import to_money
from limitledger.streaming.logs import advance_snapshot
from limitledger.streaming.sources import DEDUP_KEYS, distinct_loan_stream, every_distinct_loan, keyed_loans
from limitledger.streaming.state import state_on_disk


def start_loan_dedup(loans: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Write each distinct loan row of the stream ``loans`` once to the Parquet table
    ``target``.  The file sink commits every micro-batch through its own log, so a restart
    from ``checkpoint`` neither loses nor repeats rows.  Runs until the available input is
    processed."""
    rows = distinct_loan_stream(loans).select(*DEDUP_KEYS)
    with state_on_disk(rows.sparkSession):
        return (
            rows.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(target)
        )


def read_loan_dedup(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*DEDUP_KEYS)


def loan_date_updates(loans: DataFrame) -> DataFrame:
    """Running per statement date totals of distinct loan rows: rows, contracts, amount.

    Two de-duplications feed one aggregation: distinct rows count towards ``rows`` and
    ``amount``, the first row of each (date, contract) towards ``contracts``.  Neither has a
    watermark: a row counts however late it comes and whatever dates came before it.
    """
    distinct_rows = every_distinct_loan(loans).filter(F.col("statement_time").isNotNull())
    contracts = (
        keyed_loans(loans)
        .filter(F.col("statement_time").isNotNull())
        .dropDuplicates(["ld_id", "statement_time"])
    )
    marks = distinct_rows.select(
        "statement_time", F.lit(1).alias("row"), F.lit(0).alias("contract"), "amount"
    ).unionByName(
        contracts.select("statement_time", F.lit(0).alias("row"), F.lit(1).alias("contract"), F.lit(None).cast("decimal(24,4)").alias("amount"))
    )
    return marks.groupBy("statement_time").agg(
        F.sum("row").cast("long").alias("rows"),
        F.sum("contract").cast("long").alias("contracts"),
        F.sum("amount").alias("amount"),
    ).select(
        F.to_date("statement_time").alias("statement_date"), "rows", "contracts", "amount"
    )


def start_loans_by_statement_date(loans: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep per-date loan totals current in ``table``.

    Every micro-batch folds the dates it changed into a per-batch snapshot of all dates under
    ``table/updates`` (idempotent per batch) and republishes ``table/current`` with the latest totals per date and a
    ``closed`` flag, set once rows ten days later have been seen.  Rows that come for a closed
    date are still added to its totals.
    """
    updates_path = f"{table.rstrip('/')}/updates"
    current_path = f"{table.rstrip('/')}/current"

    def publish(batch: DataFrame, batch_id: int) -> None:
        latest = advance_snapshot(batch, updates_path, batch_id, ["statement_date"])
        newest = latest.agg(F.max("statement_date")).scalar()
        current = latest.select(
            "statement_date",
            "rows",
            "contracts",
            to_money(F.coalesce(F.col("amount"), F.lit(0))).alias("amount"),
            (F.date_add(F.col("statement_date"), 10) <= newest).alias("closed"),
        )
        current.write.mode("overwrite").parquet(current_path)

    with state_on_disk(loans.sparkSession):
        return (
            loan_date_updates(loans)
            .writeStream.outputMode("update")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def read_loans_by_statement_date(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table.rstrip('/')}/current").select("statement_date", "rows", "contracts", "amount")
