"""Approximate and sampled answers: sketches (HyperLogLog++, quantile summaries) and a
Horvitz-Thompson estimate from a Bernoulli sample of balance rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitledger.functions import coerce_amount, normalize_customer_key
from limitledger.operators.balances import (
    LOAN,
    card_rows,
    keep_reportable,
    overdraft_rows,
    overdue_rows,
)
from limitledger.functions import classify_product
from limitledger.rules import DEFAULT_RULES, Rules

QUANTILES = (0.5, 0.9, 0.99)


def approx_borrowers_per_branch(loans: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers per branch (HyperLogLog++; '0' counts, null does not)."""
    customer = normalize_customer_key(F.col("customer"))
    return loans.groupBy("co_code").agg(
        F.approx_count_distinct(customer, rsd=relative_error).cast("double").alias("borrowers")
    )


def approx_exposure_quantiles(utilisation: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive customer exposure."""
    positive = utilisation.filter(F.col("exposure") > 0)
    sketch = positive.agg(
        F.percentile_approx(F.col("exposure").cast("double"), list(QUANTILES), accuracy).alias("values")
    )
    return sketch.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"),
                F.coalesce(F.col("values"), F.array(*[F.lit(None).cast("double")] * len(QUANTILES))).alias("value"),
            )
        )
    )


def approx_heavy_borrowers(loans: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all loan rows, with their share.

    Counts are exact per customer (partial aggregation keeps the shuffle to one row per
    customer and map task); the total is a scalar subquery, so no row passes the driver."""
    customer = normalize_customer_key(F.col("customer")).alias("customer_id")
    total = loans.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = loans.select(customer).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
    shares = counts.select("customer_id", (F.col("count") / total).alias("share"))
    return shares.filter(F.col("share") >= min_share)


def sampled_exposure_estimate(loans, overdrafts, overdue, cards, fraction: float = 0.1, seed: int = 7,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimated funded exposure per class from a Bernoulli sample of balance rows.

    Loan rows are sampled by a hash of their six identifying columns, so every copy of a
    repeated row is kept or dropped together and de-duplicating the sample is the same as
    sampling the de-duplicated loans.  Other rows are sampled independently.  Each sampled
    amount is weighted by 1 / fraction (Horvitz-Thompson); ``std_error`` is the estimator's
    standard error under Bernoulli sampling.  Unreadable amounts are skipped.
    """
    buckets = 1_000_000
    threshold = int(fraction * buckets)
    customer = normalize_customer_key(F.col("customer"))
    amount = coerce_amount(F.col("amount_lcy"))
    identity = F.xxhash64("txn_date", customer, "co_code", "limit_refference", "ld_id", amount)
    sampled_loans = (
        loans.filter(F.pmod(identity, F.lit(buckets)) < threshold)
        .select(
            "txn_date",
            customer.alias("customer_id"),
            "co_code",
            "limit_refference",
            "ld_id",
            amount.alias("amount"),
        )
        .distinct()
        .select(
            F.lit(LOAN).alias("source"),
            "customer_id",
            classify_product(F.col("limit_refference"), LOAN, rules).alias("class"),
            "amount",
        )
    )
    others = [
        rows.sample(withReplacement=False, fraction=fraction, seed=seed + i).select("source", "customer_id", "class", "amount")
        for i, rows in enumerate((overdraft_rows(overdrafts), overdue_rows(overdue), card_rows(cards)))
    ]
    sample = sampled_loans
    for frame in others:
        sample = sample.unionByName(frame)
    sample = keep_reportable(sample, rules).filter(F.col("amount").isNotNull())
    x = F.col("amount").cast("double")
    weight = 1.0 / fraction
    return sample.groupBy("class").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.sum(x) * weight).alias("estimate"),
        F.sqrt(F.sum(x * x) * (1.0 - fraction) / (fraction * fraction)).alias("std_error"),
        F.lit(fraction).alias("fraction"),
    )
