"""Streaming reads of statement rows landing in folders, and the loan de-duplication.

Statement rows land as Parquet files (or delimited text for ingestion) in one folder per
extract.  The file source records which files each micro-batch took in its checkpoint, so
a restarted query resumes with the files not yet processed and never re-reads the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from limitledger.functions import coerce_amount, normalize_customer_key, parse_statement_date
from limitledger.sources.extracts import extract_schema

# Statement dates of one delivery lie within this span; it bounds de-duplication state.
STATEMENT_SPAN = "10 days"


def stream_extract(spark: SparkSession, folder: str, extract_name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of one extract as they land as Parquet files in ``folder``."""
    reader = spark.readStream.schema(extract_schema(extract_name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def keyed_loans(loans: DataFrame) -> DataFrame:
    """Loan rows projected to the six identifying columns plus their statement time."""
    return loans.select(
        "txn_date",
        normalize_customer_key(F.col("customer")).alias("customer_id"),
        "co_code",
        "limit_refference",
        "ld_id",
        coerce_amount(F.col("amount_lcy")).alias("amount"),
        F.to_timestamp(parse_statement_date(F.col("txn_date"))).alias("statement_time"),
    )


DEDUP_KEYS = ["txn_date", "customer_id", "co_code", "limit_refference", "ld_id", "amount"]


def every_distinct_loan(loans: DataFrame) -> DataFrame:
    """Each distinct loan row once, however late it arrives.

    Without a watermark no row is dropped for its date, so one mistyped future date cannot
    hide later deliveries.  The state keeps one entry per distinct row, so start the
    stream under ``state_on_disk``.
    """
    return keyed_loans(loans).dropDuplicates(DEDUP_KEYS)


def distinct_loan_stream(loans: DataFrame) -> DataFrame:
    """Each distinct loan row once.

    Rows with a readable statement date are de-duplicated under a watermark of the
    statement span, so state for a date is dropped once rows that much later have been
    seen; rows whose date does not parse carry no event time and keep their own state.
    """
    keyed = keyed_loans(loans)
    dated = (
        keyed.filter(F.col("statement_time").isNotNull())
        .withWatermark("statement_time", STATEMENT_SPAN)
        .dropDuplicatesWithinWatermark(DEDUP_KEYS)
    )
    undated = keyed.filter(F.col("statement_time").isNull()).dropDuplicates(DEDUP_KEYS)
    return dated.unionByName(undated)
