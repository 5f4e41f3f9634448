"""The credit book seen by contract and by the customers that are behind with their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limitledger.functions import extract_product_code, parse_statement_date, sum_or_zero, to_money
from limitledger.operators.analytics import OVERDUE_BUCKETS, overdue_ageing
from limitledger.operators.balances import (
    CARD,
    GUARANTEE,
    LC,
    LOAN,
    OVERDRAFT,
    guarantee_balances,
    lc_balances,
    statement_lines,
    union_funded_balances,
)
from limitledger.rules import DEFAULT_RULES, Rules


def contract_register(loans, overdrafts, overdue, cards, guarantees, lcs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every credit contract once, in its latest state, beside what the report counts for it.

    The latest state is the row of the latest statement date, then of the greatest amount,
    customer, branch and reference.  ``deliveries`` counts the contract's rows; ``reported`` adds
    up the amounts that the balance queries take, which count a contract once per delivery.
    Placeholder customers are kept.  State, count and sum come from one partially aggregated
    grouping, so contracts delivered many times are reduced before the shuffle.
    """
    lines = statement_lines(loans, overdrafts, overdue, cards, guarantees, lcs, rules)
    in_ledger = F.col("source").isin(OVERDRAFT, CARD)
    state = F.struct(
        parse_statement_date(F.col("txn_date")).alias("statement_date"), "amount", "customer_id", "branch", "reference", "class"
    )
    counted = F.when(~in_ledger | (F.col("amount") > 0), F.col("amount"))
    contracts = lines.groupBy("source", "contract_id").agg(
        F.max(state).alias("state"), F.sum("copies").alias("deliveries"), to_money(sum_or_zero(counted)).alias("reported")
    )
    amount = F.col("state.amount")
    code = extract_product_code(F.col("state.reference"), rules.reference_format)
    return contracts.select(
        "source",
        "contract_id",
        "state.statement_date",
        "state.customer_id",
        "state.branch",
        F.when(F.col("source").isin(LOAN, GUARANTEE, LC), code).alias("product_code"),
        "state.class",
        to_money(F.when(in_ledger & (amount < 0), F.lit(0)).otherwise(amount)).alias("balance"),
        "deliveries",
        "reported",
    )


def portfolio_at_risk(loans, overdrafts, overdue, cards, guarantees, lcs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whole exposure of the customers by their worst overdue bucket, 'none' without one.

    An overdue customer puts all of its credit at risk, so its funded balances, guarantees and
    letters of credit count in full in one bucket, those of class 'other' included.  The
    shares of the buckets add up to 1; ``overdue`` is shown beside the exposure, not added to it.
    """
    parts = [
        (union_funded_balances(loans, overdrafts, overdue, cards, rules), "balance", "funded"),
        (guarantee_balances(guarantees, rules), "balance", "guarantee"),
        (lc_balances(lcs, rules), "balance", "lc"),
        (overdue_ageing(overdue, rules), "amount", "overdue"),
    ]
    stacked = None
    severity = {bucket: rank for rank, (bucket, _) in enumerate(reversed(OVERDUE_BUCKETS), 2)} | {"unknown": 1}
    ranks = F.create_map(*[F.lit(x) for pair in severity.items() for x in pair])
    for rows, amount, name in parts:
        rank = F.try_element_at(ranks, F.col("bucket")) if name == "overdue" else F.lit(0)
        shaped = rows.select("customer_id", F.col(amount).alias(name), rank.alias("rank"))
        stacked = shaped if stacked is None else stacked.unionByName(shaped, allowMissingColumns=True)
    known = stacked.filter(~F.col("customer_id").isin(rules.funded_placeholder, rules.lc_placeholder))
    names = ("overdue", "funded", "guarantee", "lc")
    customers = known.groupBy("customer_id").agg(F.max("rank").alias("rank"), *[F.sum(c).alias(c) for c in names])
    buckets = customers.groupBy("rank").agg(
        F.count(F.lit(1)).alias("customers"), *[to_money(sum_or_zero(F.col(c))).alias(c) for c in names]
    )
    at_risk = (F.col("funded") + F.col("guarantee") + F.col("lc")).cast("double")
    total = F.sum(at_risk).over(Window.partitionBy())  # over at most seven rows
    titles = F.create_map(*[F.lit(x) for bucket, rank in severity.items() for x in (rank, bucket)])
    return buckets.select(
        F.coalesce(F.try_element_at(titles, F.col("rank")), F.lit("none")).alias("bucket"),
        "customers",
        *names,
        F.when(total != 0, at_risk / total).alias("share"),
    )
