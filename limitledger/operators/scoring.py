"""Learned scores of how likely a customer is to hold overdue overdrafts, now or at the next close.

Both are logistic regressions that Spark ML fits over distributed rows.  A fitted model is a few
coefficients, so customers are scored with plain column arithmetic.

``overdue_risk_score`` takes its features from the limit summary and every balance source except the overdue
overdrafts themselves (which are the label), built with one aggregation per customer.
Customers are split into training and held-out sets by a hash of their key, which keeps the
split stable across runs and executor retries.  The feature table is checkpointed to the
session's checkpoint folder, so fitting (several passes) and scoring read it instead of
recomputing the aggregation, and a lost executor does not replay the whole lineage.

``overdue_early_warning`` learns from the archive what became of the customers of earlier closes.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitledger.operators.balances import (
    CARD,
    GUARANTEE,
    LC,
    LOAN,
    OVERDRAFT,
    OVERDUE,
    balance_rows,
    source_part,
)
from limitledger.functions import coerce_amount, normalize_customer_key, sum_or_zero
from limitledger.operators.limits import SUMMARY_COLUMNS
from limitledger.operators.movements import CLOSE, with_neighbours
from limitledger.rules import DEFAULT_RULES, NON_REVOLVING, OTHER, REVOLVING, Rules
from limitledger.session import checkpoint_root

_BALANCE_FEATURES = {
    "loan_revolving": (LOAN, REVOLVING),
    "loan_non_revolving": (LOAN, NON_REVOLVING),
    "loan_other": (LOAN, OTHER),
    "overdraft": (OVERDRAFT, REVOLVING),
    "card": (CARD, REVOLVING),
    "guarantee_revolving": (GUARANTEE, REVOLVING),
    "guarantee_non_revolving": (GUARANTEE, NON_REVOLVING),
    "lc_revolving": (LC, REVOLVING),
    "lc_non_revolving": (LC, NON_REVOLVING),
}

_LIMIT_FEATURES = [c for c in SUMMARY_COLUMNS if c != "customer_id"]


def _signed_log(column):
    return F.signum(column) * F.log1p(F.abs(column))


def risk_features(summary: DataFrame, loans, overdrafts, overdue, cards, guarantees, lcs,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per summary customer: label ``overdue`` (holds any overdue overdraft row) and
    numeric features from limits and non-overdue balances."""
    balances = balance_rows(loans, overdrafts, overdue, cards, guarantees, lcs, rules)
    stacked = summary.select("customer_id", *_LIMIT_FEATURES, F.lit(True).alias("_limit")).unionByName(
        balances.select("customer_id", "source", "class", "amount"), allowMissingColumns=True
    )
    aggregates = [F.max(c).alias(c) for c in _LIMIT_FEATURES]
    aggregates += [F.coalesce(source_part(s, k), F.lit(0)).alias(n) for n, (s, k) in _BALANCE_FEATURES.items()]
    aggregates += [
        F.count(F.when(F.col("source").isin(LOAN, OVERDRAFT, CARD), 1)).alias("funded_rows"),
        F.max((F.col("source") == OVERDUE).cast("int")).alias("overdue"),
    ]
    grouped = stacked.groupBy("customer_id").agg(F.max("_limit").alias("_limit"), *aggregates).filter("_limit")
    exposure = sum(F.col(n) for n in _BALANCE_FEATURES)
    numeric = {c: _signed_log(F.col(c).cast("double")) for c in _LIMIT_FEATURES + list(_BALANCE_FEATURES)}
    numeric["funded_rows"] = F.log1p(F.col("funded_rows").cast("double"))
    ratio = exposure.cast("double") / F.col("total_limit").cast("double")
    numeric["utilisation"] = F.when(F.col("total_limit") > 0, _signed_log(ratio)).otherwise(F.lit(0.0))
    return grouped.select(
        "customer_id",
        F.coalesce(F.col("overdue"), F.lit(0)).cast("int").alias("overdue"),
        *[F.coalesce(v, F.lit(0.0)).alias(k) for k, v in numeric.items()],
    )


def feature_names() -> list[str]:
    return _LIMIT_FEATURES + list(_BALANCE_FEATURES) + ["funded_rows", "utilisation"]


def logistic_score(examples: DataFrame, features: list[str], label: str, penalty: float = 0.01) -> Column:
    """Fit a logistic regression and return the chance it gives a row as arithmetic over ``features``."""
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(examples)
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=penalty).fit(vectors)
    weighed = [F.col(name) * F.lit(float(weight)) for name, weight in zip(features, model.coefficients)]
    return 1 / (1 + F.exp(-sum(weighed, F.lit(float(model.intercept)))))


def held_out(column="customer_id", folds: int = 5):
    """True for the customers kept out of training (one hash fold of ``folds``)."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(column), F.lit(""))), F.lit(folds)) == 0


def overdue_risk_score(summary: DataFrame, loans, overdrafts, overdue, cards, guarantees, lcs,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer with a limit: the label, the predicted probability of holding overdue
    overdrafts and whether the customer was held out of training."""
    checkpoint_root(summary.sparkSession)
    features = (
        risk_features(summary, loans, overdrafts, overdue, cards, guarantees, lcs, rules)
        .withColumn("held_out", held_out())
        .checkpoint()
    )
    score = logistic_score(features.filter(~F.col("held_out")), feature_names(), "overdue")
    return features.select("customer_id", "overdue", score.alias("score"), "held_out")


WARNING_FEATURES = ["loans", "branches", "loan_amount", "limits", "limit_amount", "available_share", "was_overdue"]


def warning_features(limits: DataFrame, loans: DataFrame, overdue: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per close and customer with loans but nothing overdue: what is known of it then, and whether it
    has overdue rows at the next close (``turned_overdue``, null at the last one).

    The inputs carry the ``close_date`` of their snapshot.  An overdue row counts at its own close, as
    the outcome of the close before, and as history of the close after; all of it is added up
    in one grouping by close and customer."""
    customer = normalize_customer_key(F.col("customer")).alias("customer_id")
    loan_part = loans.select(CLOSE, customer, F.col("co_code").alias("branch"), coerce_amount(F.col("amount_lcy")).alias("loan"), F.lit("loan").alias("kind"))
    limit_part = limits.select(
        CLOSE, normalize_customer_key(F.col("liability_number")).alias("customer_id"), coerce_amount(F.col("internal_amount")).alias("granted"),
        coerce_amount(F.col("avail_amt")).alias("available"), F.lit("limit").alias("kind"),
    )
    seen = with_neighbours(overdue.select(CLOSE, customer).distinct(), loans)
    at = lambda column, kind: F.struct(F.col(column).alias(CLOSE), F.lit(kind).alias("kind"))
    overdue_part = seen.select(
        "customer_id", F.inline(F.array(at(CLOSE, "overdue"), at("previous_close", "outcome"), at("next_close", "history")))
    ).filter(F.col(CLOSE).isNotNull())
    stacked = loan_part.unionByName(limit_part, allowMissingColumns=True).unionByName(overdue_part, allowMissingColumns=True)
    known = stacked.filter(F.col("customer_id") != rules.funded_placeholder)
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    granted = sum_or_zero(F.col("granted")).cast("double")
    rows = known.groupBy(CLOSE, "customer_id").agg(
        F.log1p(count("loan").cast("double")).alias("loans"),
        F.log1p(F.approx_count_distinct("branch").cast("double")).alias("branches"),
        _signed_log(sum_or_zero(F.col("loan")).cast("double")).alias("loan_amount"),
        F.log1p(count("limit").cast("double")).alias("limits"),
        _signed_log(granted).alias("limit_amount"),
        F.when(granted > 0, sum_or_zero(F.col("available")).cast("double") / granted).otherwise(0.0).alias("available_share"),
        (count("history") > 0).cast("double").alias("was_overdue"),
        (count("outcome") > 0).alias("turned_overdue"),
        count("loan").alias("_loans"),
        count("overdue").alias("_overdue"),
    )
    last = F.col("next_close").isNull()
    dated = with_neighbours(rows.filter("_loans > 0 AND _overdue = 0"), loans)
    return dated.select(CLOSE, "next_close", "customer_id", *WARNING_FEATURES, F.when(~last, F.col("turned_overdue")).alias("turned_overdue"))


def overdue_early_warning(limits: DataFrame, loans: DataFrame, overdue: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Chance that borrowers without overdue amounts have some by the next close, for the last two
    closes of the inputs, whose rows carry their ``close_date``.

    Each close is scored by a model of its own, learned from the earlier closes and what had
    followed them by then, so no score uses anything that came later; it is null where there is
    nothing to learn from.  For the close before the last, ``turned_overdue`` tells what became
    of the customer.
    """
    checkpoint_root(loans.sparkSession)
    features = warning_features(limits, loans, overdue, rules).checkpoint()
    # One value per close; the last two are scored.
    closes = sorted(row[0] for row in loans.select(CLOSE).distinct().collect())
    scored = None
    for close in closes[-2:] or [None]:  # without closes the result is empty
        learned = features.filter((F.col("next_close") <= close) & F.col("turned_overdue").isNotNull())
        examples = learned.withColumn("label", F.col("turned_overdue").cast("double"))
        score = F.lit(None).cast("double") if examples.isEmpty() else logistic_score(examples, WARNING_FEATURES, "label", 0.1)
        rows = features.filter(F.col(CLOSE) == close).select(
            F.col(CLOSE).alias("as_of"), "customer_id", score.alias("score"), "turned_overdue"
        )
        scored = rows if scored is None else scored.unionByName(rows)
    return scored


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the score on the held-out customers."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="overdue")
    return evaluator.evaluate(scored.filter("held_out").withColumn("overdue", F.col("overdue").cast("double")))
