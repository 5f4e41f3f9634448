"""Funded exposure kept current while loan, overdraft, overdue and card rows stream in.

The four streams are unioned into balance rows (loans de-duplicated first) and aggregated
per customer, class and source into row count, filled count and sum; the state store in
the checkpoint holds these running totals durably.  In update mode each micro-batch logs
the groups it changed (idempotent per batch) and republishes the current funded balances
with the report's rules: a source's total is null when one of its amounts is null, sources
add up skipping nulls, placeholder customers are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limitledger.functions import add_skip_nulls, classify_product, to_money
from limitledger.operators.analytics import over_limit_customers
from limitledger.operators.balances import (
    FUNDED_SOURCES,
    LOAN,
    card_rows,
    keep_reportable,
    overdraft_rows,
    overdue_rows,
)
from limitledger.rules import DEFAULT_RULES, NON_REVOLVING, REVOLVING, Rules
from limitledger.streaming.logs import advance_snapshot, read_batch, read_log, write_batch
from limitledger.streaming.sources import every_distinct_loan
from limitledger.streaming.state import state_on_disk

GROUP_KEYS = ["customer_id", "class", "source"]


def funded_row_stream(loans, overdrafts, overdue, cards, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Balance rows of the four funded streams in one shape; loans once per distinct row."""
    loan_part = every_distinct_loan(loans).select(
        F.lit(LOAN).alias("source"),
        "customer_id",
        classify_product(F.col("limit_refference"), LOAN, rules).alias("class"),
        "amount",
    )
    cols = ["source", "customer_id", "class", "amount"]
    return (
        loan_part.unionByName(overdraft_rows(overdrafts).select(*cols))
        .unionByName(overdue_rows(overdue).select(*cols))
        .unionByName(card_rows(cards).select(*cols))
    )


def funded_group_totals(rows: DataFrame) -> DataFrame:
    """Running totals per customer, class and source."""
    return rows.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count("amount").alias("filled"), F.sum("amount").alias("total")
    )


def funded_from_groups(groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Funded balance per customer and class from the per-source group totals."""
    source = F.col("source")
    usable = (F.col("rows") == F.col("filled")) | F.lit(rules.null_amounts == "skip")
    parts = [F.max(F.when((source == s) & usable, F.col("total"))) for s in FUNDED_SOURCES]
    grouped = keep_reportable(groups, rules).groupBy("customer_id", "class").agg(
        *[p.alias(f"_part_{i}") for i, p in enumerate(parts)]
    )
    return grouped.select(
        "customer_id",
        "class",
        to_money(add_skip_nulls(*[F.col(f"_part_{i}") for i in range(len(parts))])).alias("balance"),
    )


def start_funded_exposure(rows: DataFrame, table: str, checkpoint: str, rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Keep ``table/current`` equal to the funded balances of all rows seen so far."""
    groups_path = f"{table.rstrip('/')}/groups"
    current_path = f"{table.rstrip('/')}/current"

    def publish(batch: DataFrame, batch_id: int) -> None:
        groups = advance_snapshot(batch, groups_path, batch_id, GROUP_KEYS)
        funded_from_groups(groups, rules).write.mode("overwrite").parquet(current_path)

    with state_on_disk(rows.sparkSession):
        return (
            funded_group_totals(rows)
            .writeStream.outputMode("update")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def read_funded_exposure(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table.rstrip('/')}/current").select("customer_id", "class", "balance")


def breaches(summary: DataFrame, funded: DataFrame) -> DataFrame:
    """Over-limit customers from the summary and current funded balances per class."""
    stacked = summary.select(
        "customer_id", "revolving_limit", "non_revolving_limit", F.lit(True).alias("_limit")
    ).unionByName(funded.select("customer_id", "class", "balance"), allowMissingColumns=True)
    wide = stacked.groupBy("customer_id").agg(
        F.max("_limit").alias("_limit"),
        F.max("revolving_limit").alias("revolving_limit"),
        F.max("non_revolving_limit").alias("non_revolving_limit"),
        to_money(F.max(F.when(F.col("class") == REVOLVING, F.col("balance")))).alias("funded_revolving"),
        to_money(F.max(F.when(F.col("class") == NON_REVOLVING, F.col("balance")))).alias("funded_non_revolving"),
    )
    return over_limit_customers(wide.filter(F.col("_limit")))


def start_limit_breaches(rows: DataFrame, summary_table: str, table: str, checkpoint: str,
                         rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Alert on customers whose funded balance of a class exceeds its limit.

    ``summary_table`` is the limit summary written once before the stream starts.  Each
    micro-batch republishes ``table/current`` (the breaches as of now), logs under
    ``table/alerts`` the breaches seen for the first time in that batch and keeps the set of
    customers and classes alerted so far as a per-batch snapshot under ``table/alerted``, so
    a batch reads only the previous batch's set.  A replayed batch rewrites its own alerts
    and snapshot, so no alert is lost or repeated.
    """
    groups_path = f"{table.rstrip('/')}/groups"
    current_path = f"{table.rstrip('/')}/current"
    alerts_path = f"{table.rstrip('/')}/alerts"
    alerted_path = f"{table.rstrip('/')}/alerted"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        funded = funded_from_groups(advance_snapshot(batch, groups_path, batch_id, GROUP_KEYS), rules)
        summary = spark.read.parquet(summary_table)
        breaches(summary, funded).write.mode("overwrite").parquet(current_path)
        current = spark.read.parquet(current_path)
        earlier = read_batch(spark, alerted_path, batch_id - 1) if batch_id > 0 else None
        if earlier is not None:
            seen = earlier.select(F.col("customer_id").alias("_customer"), F.col("class").alias("_class"))
            match = current["customer_id"].eqNullSafe(seen["_customer"]) & (current["class"] == seen["_class"])
            current = current.join(seen, match, "left_anti")
        write_batch(current, alerts_path, batch_id)
        keys = ["customer_id", "class"]
        new_alerts = read_batch(spark, alerts_path, batch_id)
        advance_snapshot(new_alerts.select(*keys), alerted_path, batch_id, keys)

    with state_on_disk(rows.sparkSession):
        return (
            funded_group_totals(rows)
            .writeStream.outputMode("update")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def read_limit_breaches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table.rstrip('/')}/current").select(
        "customer_id", "class", "limit_amount", "funded", "excess"
    )


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    return read_log(spark, f"{table.rstrip('/')}/alerts")
