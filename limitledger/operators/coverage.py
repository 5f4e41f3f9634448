"""Drawings beside the limits that should cover them, per product and per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limitledger.functions import extract_product_code, parse_ymd_date, sum_or_zero, to_money
from limitledger.operators.balances import distinct_loans, guarantee_rows, lc_rows
from limitledger.operators.limits import PARENT, decode_limit_lines, latest_limit_version
from limitledger.rules import DEFAULT_RULES, Rules


def _known_customers(rows: DataFrame, rules: Rules) -> DataFrame:
    """Rows with a customer that is neither missing nor a placeholder."""
    return rows.filter(~F.col("customer_id").isin(rules.funded_placeholder, rules.lc_placeholder))


def product_drawings(loans: DataFrame, guarantees: DataFrame, lcs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``customer_id, product_code, amount`` of every distinct loan row, guarantee and letter of
    credit whose limit reference holds a product code."""

    def coded(rows: DataFrame, reference: str) -> DataFrame:
        code = extract_product_code(F.col(reference), rules.reference_format)
        return rows.select("customer_id", code.alias("product_code"), "amount")

    drawn = (
        coded(distinct_loans(loans), "limit_refference")
        .unionByName(coded(guarantee_rows(guarantees, rules, by=("limit_reference",)), "limit_reference"))
        .unionByName(coded(lc_rows(lcs, rules, by=("credit_line",)), "credit_line"))
    )
    return drawn.filter(F.col("product_code").isNotNull())


def product_limit_coverage(
    limits: DataFrame, loans: DataFrame, guarantees: DataFrame, lcs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per customer and product, what is drawn against the limit granted for that product.

    Drawings without a limit and limits without drawings both appear.  ``cover`` says what
    stands behind a drawing: the product's own limit, a parent limit of the customer, or
    none.  Unreadable amounts are left out of ``drawn``; placeholder and missing customers are
    left out altogether.

    Limits and drawings are stacked and grouped by customer and product, so a borrower with
    many drawings is added up before the shuffle.  Whether a customer holds a parent limit is
    then asked of its grouped rows, one per product code.
    """
    versions = latest_limit_version(limits, rules)
    is_parent = F.col("branch") == PARENT
    granted = versions.select(
        "customer_id",
        F.when(~is_parent, F.col("family")).alias("product_code"),
        F.when(~is_parent, F.col("amount")).alias("granted"),
        is_parent.alias("parent"),
    )
    drawn = product_drawings(loans, guarantees, lcs, rules).select(
        "customer_id", "product_code", F.col("amount").alias("drawn"), F.lit(True).alias("drawing")
    )
    stacked = _known_customers(granted.unionByName(drawn, allowMissingColumns=True), rules)
    products = stacked.groupBy("customer_id", "product_code").agg(
        F.max("granted").alias("granted"),
        to_money(sum_or_zero(F.col("drawn"))).alias("drawn"),
        F.max("parent").alias("parent"),
    )
    holds_parent = F.max("parent").over(Window.partitionBy("customer_id"))
    cover = F.when(F.col("granted").isNotNull(), F.lit("product")).when(F.col("_holds_parent"), F.lit("parent")).otherwise(F.lit("none"))
    return products.withColumn("_holds_parent", holds_parent).filter(F.col("product_code").isNotNull()).select(
        "customer_id",
        "product_code",
        "granted",
        "drawn",
        to_money(F.col("granted") - F.col("drawn")).alias("headroom"),
        cover.alias("cover"),
    )


def expired_limit_drawings(
    limits: DataFrame, loans: DataFrame, guarantees: DataFrame, lcs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Balances still drawn on a product whose stand-alone limit has expired.

    A product counts when the customer has an expired line for it (a positive amount and a
    real expiry date before the line's statement date) and no live one.  Shown are the latest
    expiry and the greatest amount that expired on that day.
    """
    lines = _known_customers(decode_limit_lines(limits, rules), rules).filter(
        (F.length("limit_id") == 21) & (F.col("parent_code") == "000")
    )
    expiry = parse_ymd_date(F.col("expiry_date"))
    expired = expiry.isNotNull() & (F.col("amount") > 0) & (F.col("expiry_date") < F.col("statement_ymd"))
    last = F.max(F.when(expired, F.struct(expiry.alias("expired_on"), F.col("amount").alias("expired_amount"))))
    lapsed = lines.groupBy(F.col("customer_id"), F.col("child_code").alias("product_code")).agg(
        F.max("live").alias("live"), last.alias("last")
    ).filter("NOT live AND last IS NOT NULL")
    drawn = product_limit_coverage(limits, loans, guarantees, lcs, rules).filter("drawn > 0")
    return drawn.join(lapsed, ["customer_id", "product_code"]).select("customer_id", "product_code", "drawn", "cover", "last.*")


def main_branches(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``customer_id, branch``: the branch holding the largest sum of a customer's distinct loan
    rows, the first in text order among equals; unreadable amounts count as 0."""
    rows = distinct_loans(loans).filter(F.col("co_code").isNotNull() & (F.col("customer_id") != rules.funded_placeholder))
    per_branch = rows.groupBy("customer_id", "co_code").agg(sum_or_zero(F.col("amount")).alias("amount"))
    largest = F.min(F.struct((-F.col("amount")).alias("order"), F.col("co_code").alias("branch")))
    return per_branch.groupBy("customer_id").agg(largest["branch"].alias("branch"))


def limit_utilisation_by_branch(utilisation: DataFrame, loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Utilisation of granted limits per branch, every customer counting whole at its main branch.

    ``utilisation`` holds one row per customer with a limit; those without a usable loan row
    count under a null branch, so the branches add up to the whole."""
    placed = utilisation.join(main_branches(loans, rules), "customer_id", "left")
    totals = placed.groupBy("branch").agg(
        F.count(F.lit(1)).alias("customers"),
        to_money(F.sum("total_limit")).alias("total_limit"),
        to_money(F.sum("exposure")).alias("exposure"),
    )
    limit, exposure = F.col("total_limit"), F.col("exposure")
    return totals.withColumns(
        {
            "utilisation": F.when(limit != 0, exposure.cast("double") / limit.cast("double")),
            "headroom": to_money(limit - exposure),
        }
    )
