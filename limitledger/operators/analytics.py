"""Analyses over the limit summary and balances: utilisation, breaches, concentration and
breakdowns by branch, product, currency and ageing bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitledger.functions import (
    add_skip_nulls,
    classify_product,
    coerce_amount,
    convert_currency,
    extract_product_code,
    classify_code,
    known_code,
    normalize_customer_key,
    parse_ymd_date,
    sum_or_zero,
    to_money,
)
from limitledger.functions.products import DEFAULT_CLASS
from limitledger.operators.balances import (
    GUARANTEE,
    LC,
    LOAN,
    class_totals,
    distinct_loans,
    funded_part,
    funded_rows,
    keep_reportable,
    source_part,
)
from limitledger.operators.limits import current_limits
from limitledger.operators.report import REPORT_BALANCE_COLUMNS
from limitledger.rules import DEFAULT_RULES, NON_REVOLVING, OTHER, REVOLVING, Rules


def limit_utilisation(report: DataFrame) -> DataFrame:
    """Per report row: total exposure, utilisation of the total limit and the headroom left."""
    exposure = to_money(sum(F.coalesce(F.col(c), F.lit(0)) for c in REPORT_BALANCE_COLUMNS))
    total = F.col("total_limit")
    return report.select(
        "customer_id",
        "total_limit",
        exposure.alias("exposure"),
        F.when(total != 0, exposure.cast("double") / total.cast("double")).alias("utilisation"),
        to_money(total - exposure).alias("headroom"),
    )


def over_limit_customers(report: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Customers whose funded balance of a class exceeds the limit granted for that class.

    ``keep`` names further report columns to carry, such as a snapshot date."""
    pairs = [(REVOLVING, "revolving_limit", "funded_revolving"), (NON_REVOLVING, "non_revolving_limit", "funded_non_revolving")]
    # One row per customer and class from a single pass over the report.
    classes = F.array(
        *[
            F.struct(
                F.lit(cls).alias("class"),
                F.col(limit_col).alias("limit_amount"),
                to_money(F.coalesce(F.col(funded_col), F.lit(0))).alias("funded"),
            )
            for cls, limit_col, funded_col in pairs
        ]
    )
    stacked = report.select(*keep, "customer_id", F.inline(classes))
    breaches = stacked.filter(F.col("funded") > F.col("limit_amount"))
    return breaches.withColumn("excess", to_money(F.col("funded") - F.col("limit_amount")))


def exposure_without_limit(summary: DataFrame, balances: DataFrame) -> DataFrame:
    """Customers with balances but no row in the limit summary, with their totals per source.

    ``balances`` are rows of ``balance_rows``; the match on customer is null-safe because it
    is a grouping rather than a join.
    """
    stacked = summary.select("customer_id", F.lit(True).alias("_limit")).unionByName(
        class_totals(balances), allowMissingColumns=True
    )
    grouped = stacked.groupBy("customer_id").agg(
        F.max("_limit").alias("_limit"),
        F.count("source").alias("_balances"),
        to_money(add_skip_nulls(funded_part(REVOLVING), funded_part(NON_REVOLVING), funded_part(OTHER))).alias("funded"),
        to_money(add_skip_nulls(source_part(GUARANTEE, REVOLVING), source_part(GUARANTEE, NON_REVOLVING))).alias("guarantee"),
        to_money(add_skip_nulls(source_part(LC, REVOLVING), source_part(LC, NON_REVOLVING))).alias("lc"),
    )
    return grouped.filter(F.col("_limit").isNull() & (F.col("_balances") > 0)).select(
        "customer_id", "funded", "guarantee", "lc"
    )


def unused_limits(exposure: DataFrame) -> DataFrame:
    """Customers with a granted limit and no balance of any kind (each balance null or 0).

    ``exposure`` is the report with the summary's available amounts attached."""
    idle = F.lit(True)
    for c in REPORT_BALANCE_COLUMNS:
        idle = idle & F.coalesce(F.col(c) == 0, F.lit(True))
    return exposure.filter((F.col("total_limit") > 0) & idle).select("customer_id", "total_limit", "total_available")


def exposure_by_branch(loans, overdrafts, overdue, cards, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Funded exposure per branch and class, placeholder customers left out."""
    rows = keep_reportable(funded_rows(loans, overdrafts, overdue, cards, rules), rules)
    return rows.groupBy("branch", "class").agg(
        F.count(F.lit(1)).alias("rows"), to_money(sum_or_zero(F.col("amount"))).alias("balance")
    )


def _product_rows(loans, guarantees, lcs, rules: Rules, deduplicate_loans: bool) -> DataFrame:
    if deduplicate_loans:
        loan_part = distinct_loans(loans).select(
            F.lit(LOAN).alias("source"), F.col("limit_refference").alias("reference"), "amount"
        )
    else:
        loan_part = loans.select(
            F.lit(LOAN).alias("source"),
            F.col("limit_refference").alias("reference"),
            coerce_amount(F.col("amount_lcy")).alias("amount"),
        )
    guarantee_part = guarantees.select(
        F.lit(GUARANTEE).alias("source"),
        F.col("limit_reference").alias("reference"),
        coerce_amount(F.col("giatri_con_lai_quydoi")).alias("amount"),
    )
    lc_part = lcs.select(
        F.lit(LC).alias("source"),
        F.col("credit_line").alias("reference"),
        convert_currency(coerce_amount(F.col("os_lc_amount")), F.col("contract_ccy"), rules).alias("amount"),
    )
    rows = loan_part.unionByName(guarantee_part).unionByName(lc_part)
    code = extract_product_code(F.col("reference"), rules.reference_format)
    default = F.when(F.col("source") == LOAN, F.lit(DEFAULT_CLASS[LOAN])).otherwise(F.lit(DEFAULT_CLASS[GUARANTEE]))
    klass = F.when(known_code(code, rules), classify_code(code, OTHER, rules)).otherwise(default)
    return rows.withColumns({"product_code": code, "class": klass})


def exposure_by_product(loans, guarantees, lcs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Balances per source and product code for loans, guarantees and letters of credit."""
    rows = _product_rows(loans, guarantees, lcs, rules, deduplicate_loans=True)
    return rows.groupBy("source", "product_code", "class").agg(
        F.count(F.lit(1)).alias("rows"), to_money(sum_or_zero(F.col("amount"))).alias("balance")
    )


def unknown_product_codes(loans, guarantees, lcs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """References whose product code is on neither list, with the default class they get."""
    rows = _product_rows(loans, guarantees, lcs, rules, deduplicate_loans=False)
    unknown = rows.filter(~known_code(F.col("product_code"), rules))
    return unknown.groupBy("source", "reference", "product_code", "class").agg(
        F.count(F.lit(1)).alias("rows"), to_money(sum_or_zero(F.col("amount"))).alias("amount")
    )


def _top_by_exposure(utilisation: DataFrame, k: int) -> DataFrame:
    order = [F.col("exposure").desc(), F.col("customer_id").asc_nulls_last()]
    top = utilisation.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_exposed_customers(utilisation: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest total exposure, rank 1 first.

    The top ``k`` is taken with a distributed take-ordered step; only those ``k`` rows are
    ranked together."""
    return _top_by_exposure(utilisation, k).select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "exposure", "total_limit"
    )


def exposure_concentration(utilisation: DataFrame) -> DataFrame:
    """Shares of the largest 1, 10 and 100 customers in total exposure and the Herfindahl
    index, over customers with positive exposure."""
    # Both branches start from the same two-column frame, so their shuffles are shared.
    positive = utilisation.filter(F.col("exposure") > 0).select("customer_id", "exposure")
    top = _top_by_exposure(positive, 100).select(F.col("exposure").alias("top_exposure"), "rank")
    stacked = positive.select("exposure").unionByName(top, allowMissingColumns=True)
    e = F.col("exposure").cast("double")
    totals = stacked.agg(
        F.sum(e).alias("total"),
        F.sum(e * e).alias("squares"),
        F.sum(F.when(F.col("rank") <= 1, F.col("top_exposure").cast("double"))).alias("top_1"),
        F.sum(F.when(F.col("rank") <= 10, F.col("top_exposure").cast("double"))).alias("top_10"),
        F.sum(F.when(F.col("rank") <= 100, F.col("top_exposure").cast("double"))).alias("top_100"),
    )

    def share(column: str):
        return F.when(F.col("total") > 0, F.coalesce(F.col(column), F.lit(0.0)) / F.col("total"))

    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("top_1_share").alias("measure"), share("top_1").alias("value")),
                F.struct(F.lit("top_10_share").alias("measure"), share("top_10").alias("value")),
                F.struct(F.lit("top_100_share").alias("measure"), share("top_100").alias("value")),
                F.struct(
                    F.lit("hhi").alias("measure"),
                    F.when(F.col("total") > 0, F.col("squares") / (F.col("total") * F.col("total"))).alias("value"),
                ),
            )
        )
    )


def lc_exposure_by_currency(lcs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Letters of credit per contract currency, in original currency and in dong."""
    amount = coerce_amount(F.col("os_lc_amount"))
    rows = lcs.select("contract_ccy", amount.alias("amount"), convert_currency(amount, F.col("contract_ccy"), rules).alias("amount_vnd"))
    return rows.groupBy("contract_ccy").agg(
        F.count(F.lit(1)).alias("rows"),
        to_money(sum_or_zero(F.col("amount"))).alias("amount"),
        to_money(sum_or_zero(F.col("amount_vnd"))).alias("amount_vnd"),
    )


def unconverted_guarantees(guarantees: DataFrame) -> DataFrame:
    """Guarantees in a currency other than exactly 'VND' with the implied conversion rate."""
    currency = F.col("currency")
    principal = coerce_amount(F.col("principal_amount"))
    remaining = coerce_amount(F.col("giatri_con_lai_quydoi"))
    rows = guarantees.filter(currency.isNull() | (currency != "VND"))
    return rows.select(
        "md_id",
        normalize_customer_key(F.col("customer")).alias("customer_id"),
        "currency",
        principal.alias("principal"),
        remaining.alias("remaining_vnd"),
        F.when(principal != 0, remaining.cast("double") / principal.cast("double")).alias("implied_rate"),
    )


def days_overdue(text: Column) -> Column:
    """Days overdue when the text is only digits, else null; more than nine digits count as a
    billion days."""
    significant = F.regexp_replace(text, r"^0+(?=[0-9])", "")
    return F.when(
        text.rlike(r"^[0-9]+\z"), F.when(F.length(significant) > 9, F.lit(10**9)).otherwise(significant.try_cast("int"))
    )


# Buckets of days overdue from the worst to the mildest, with the days each starts after.
OVERDUE_BUCKETS = (("over_360", 360), ("181-360", 180), ("91-180", 90), ("31-90", 30), ("1-30", -1))


def overdue_bucket(days: Column) -> Column:
    """The bucket of a number of days, 'unknown' without one."""
    return F.coalesce(*[F.when(days > after, F.lit(bucket)) for bucket, after in OVERDUE_BUCKETS], F.lit("unknown"))


def overdue_ageing(overdue: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Overdue overdraft amounts per customer and days-overdue bucket."""
    bucket = overdue_bucket(days_overdue(F.col("overdue_days")))
    customer = normalize_customer_key(F.col("customer"))
    rows = overdue.select(
        customer.alias("customer_id"), bucket.alias("bucket"), coerce_amount(F.col("amount_lcy")).alias("amount")
    ).filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != rules.funded_placeholder))
    return rows.groupBy("customer_id", "bucket").agg(
        F.count(F.lit(1)).alias("rows"), to_money(sum_or_zero(F.col("amount"))).alias("amount")
    )


def _month_of(date: Column) -> Column:
    """``YYYYMM`` of a date, 'none' when there is no date."""
    return F.coalesce(F.date_format(date, "yyyyMM"), F.lit("none"))


def _run_off(rows: DataFrame, month: str, count: str, amount: str) -> DataFrame:
    return rows.groupBy(month, "class").agg(
        F.count(F.lit(1)).alias(count),
        to_money(sum_or_zero(F.col("amount"))).alias(amount),
        (F.count(F.lit(1)) - F.count("amount")).alias("unreadable"),
    )


def guarantee_expiry_ladder(guarantees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Remaining guarantee value by expiry month and class: when contingent exposure runs off.

    Classes and values follow the report's guarantee rules (unknown product codes are
    revolving, values are taken as already in dong).  An expiry that is not a real
    ``YYYYMMDD`` date falls in month 'none'; unreadable values are counted, not summed."""
    rows = guarantees.select(
        _month_of(parse_ymd_date(F.col("expiry_date"))).alias("expiry_month"),
        classify_product(F.col("limit_reference"), GUARANTEE, rules).alias("class"),
        coerce_amount(F.col("giatri_con_lai_quydoi")).alias("amount"),
    )
    return _run_off(rows, "expiry_month", "guarantees", "remaining")


def loan_maturity_ladder(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Loan balances by maturity month and class ('other' included): when funded exposure
    runs off.

    Loans are de-duplicated on the report's six identifying columns; rows equal on those but
    for the maturity date count once, at the latest real date among them.  The
    de-duplication is a partially aggregated group-by, so repeated copies collapse before
    the shuffle."""
    identifying = loans.select(
        "txn_date",
        normalize_customer_key(F.col("customer")).alias("customer_id"),
        "co_code",
        "limit_refference",
        "ld_id",
        coerce_amount(F.col("amount_lcy")).alias("amount"),
        parse_ymd_date(F.col("maturity_date")).alias("maturity"),
    )
    distinct = identifying.groupBy("txn_date", "customer_id", "co_code", "limit_refference", "ld_id", "amount").agg(
        F.max("maturity").alias("maturity")
    )
    rows = distinct.select(
        _month_of(F.col("maturity")).alias("maturity_month"),
        classify_product(F.col("limit_refference"), LOAN, rules).alias("class"),
        "amount",
    )
    return _run_off(rows, "maturity_month", "loans", "balance")


def _exposure(frame_columns=REPORT_BALANCE_COLUMNS) -> Column:
    return to_money(sum(F.coalesce(F.col(c), F.lit(0)) for c in frame_columns))


def customer_exposure_history(history: DataFrame) -> DataFrame:
    """Per customer and snapshot date: total limit, funded, contingent (guarantees and
    letters of credit) and total exposure, with the change since the customer's previous
    snapshot (null on a customer's first snapshot).

    ``history`` holds report rows with a ``snapshot_date``, one per customer and date.  The
    window runs per customer over its snapshots, so a group is as large as the number of
    closes kept, whatever the size of the book."""
    funded = ("funded_non_revolving", "funded_revolving")
    contingent = ("guarantee_non_revolving", "guarantee_revolving", "lc_non_revolving", "lc_revolving")
    rows = history.select(
        "customer_id",
        "snapshot_date",
        "total_limit",
        _exposure(funded).alias("funded"),
        _exposure(contingent).alias("contingent"),
        _exposure().alias("exposure"),
    )
    previous = Window.partitionBy("customer_id").orderBy("snapshot_date")
    return rows.select(
        "*",
        F.lag("snapshot_date").over(previous).alias("previous_date"),
        to_money(F.col("exposure") - F.lag("exposure").over(previous)).alias("exposure_change"),
        to_money(F.col("total_limit") - F.lag("total_limit").over(previous)).alias("limit_change"),
    )


def limit_breach_history(history: DataFrame) -> DataFrame:
    """Per snapshot date, the customers over limit in a class, with the first date of the
    current run of closes over limit and the number of closes in that run.

    Runs count closes, not calendar days: the dates of the history are numbered once (a
    table with one row per close, broadcast), and a breach continues a run when the
    customer was over in the same class at the previous close."""
    breaches = over_limit_customers(history, keep=("snapshot_date",))
    closes = history.select("snapshot_date").distinct()
    numbered = closes.withColumn("close_number", F.row_number().over(Window.orderBy("snapshot_date")))
    dated = breaches.join(F.broadcast(numbered), "snapshot_date")
    by_class = Window.partitionBy("customer_id", "class").orderBy("close_number")
    runs = dated.withColumn("_run", F.col("close_number") - F.row_number().over(by_class))
    in_run = Window.partitionBy("customer_id", "class", "_run").orderBy("close_number")
    return runs.select(
        "snapshot_date",
        "customer_id",
        "class",
        "limit_amount",
        "funded",
        "excess",
        F.first("snapshot_date").over(in_run).alias("over_since"),
        F.row_number().over(in_run).alias("closes_over"),
    )


def limits_due_for_renewal(limits: DataFrame, utilisation: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers whose current limits expire within 90 days of their statement date: the
    amounts expiring within 30 and within 90 days, how many lines, the first expiry, and the
    customer's total limit and exposure, so renewals can be started before limits lapse.

    Current limits are the versions the summary counts; an expiry that is not a real date
    (``null`` text never expires) is never due.  Both sides of the final join hold one row
    per customer, matched null-safely."""
    chosen = current_limits(limits, rules)
    expiry = parse_ymd_date(F.col("expiry_date"))
    days_left = F.datediff(expiry, parse_ymd_date(F.col("statement_ymd")))
    due = chosen.select("customer_id", "amount", expiry.alias("expiry"), days_left.alias("days_left")).filter(
        F.col("days_left").between(0, 90)
    )
    per_customer = due.groupBy("customer_id").agg(
        to_money(sum_or_zero(F.when(F.col("days_left") <= 30, F.col("amount")))).alias("due_30"),
        to_money(F.sum("amount")).alias("due_90"),
        F.count(F.lit(1)).alias("lines_due"),
        F.min("expiry").alias("first_expiry"),
    )
    exposure = utilisation.select(F.col("customer_id").alias("_customer"), "total_limit", "exposure")
    joined = per_customer.join(exposure, per_customer["customer_id"].eqNullSafe(exposure["_customer"]), "left")
    return joined.drop("_customer")
