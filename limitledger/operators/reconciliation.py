"""Where the amounts of the balance statements go, and what the optional rules would change.

``exposure_reconciliation`` ties every extract to the report: each row falls under the first
reason that keeps it out, or counts as reported.  ``rule_choice_impact`` works out the figures
under the standing rules and under each optional rule in the same pass over the rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitledger.functions import classify_product, sum_or_zero, to_money
from limitledger.operators.balances import (
    CARD,
    FUNDED_SOURCES,
    GUARANTEE,
    LC,
    LOAN,
    OVERDRAFT,
    OVERDUE,
    balance_rows,
    statement_lines,
)
from limitledger.operators.limits import live_branch_lines, pick_latest, version_totals
from limitledger.operators.report import REPORT_BALANCE_COLUMNS, report_balances
from limitledger.rules import DEFAULT_RULES, OTHER, REVOLVING, Rules

# Sources whose unreadable amounts void a total; overdrafts and cards leave them out as no debt.
VOIDED_SOURCES = (LOAN, OVERDUE, GUARANTEE, LC)


def _left_out(rules: Rules) -> Column:
    """First reason that a line, taken by itself, does not reach the report."""
    source, customer, amount = F.col("source"), F.col("customer_id"), F.col("amount")
    placeholder = F.when(source == LC, F.lit(rules.lc_placeholder)).when(
        source.isin(*FUNDED_SOURCES), F.lit(rules.funded_placeholder)
    )
    return (
        F.when(amount.isNull(), F.lit("unreadable"))
        .when(source.isin(OVERDRAFT, CARD) & (amount <= 0), F.lit("not_debt"))
        .when((source != GUARANTEE) & (customer.isNull() | (customer == placeholder)), F.lit("no_customer"))
        .when((source == LOAN) & (F.col("class") == OTHER), F.lit("other_class"))
    )


def exposure_reconciliation(
    summary: DataFrame, loans, overdrafts, overdue, cards, guarantees, lcs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rows and amount of every extract by the reason that they are missing from the report.

    The reasons, the first that applies counting: ``unreadable`` amount; ``repeat`` of a loan
    row; ``not_debt`` (an account in credit); ``no_customer`` (placeholder or missing key);
    ``other_class`` (a loan of no reported class); ``voided`` (an unreadable amount empties
    the total); ``no_limit`` (the customer is not in ``summary``); else ``reported``.  The rows of a
    source add up to its extract, and its reported amounts to the report's columns.

    Lines are added up per customer, class and reason first; what depends on the customer is
    then decided on those few rows, so one customer's many lines never meet in one task.
    """
    lines = statement_lines(loans, overdrafts, overdue, cards, guarantees, lcs, rules).withColumn("reason", _left_out(rules))
    readable = F.col("amount").isNotNull()
    repeats = F.when(readable, F.col("copies") - 1).otherwise(0)
    parts = lines.groupBy("source", "customer_id", "class", "reason").agg(
        F.sum(F.col("copies") - repeats).alias("rows"),
        F.sum("amount").alias("amount"),
        F.sum(repeats).alias("repeated"),
        F.sum(F.when(repeats > 0, F.col("amount") * repeats)).alias("repeated_amount"),
    )
    part = F.struct("reason", "rows", "amount", "repeated", "repeated_amount")
    voids = F.col("source").isin(*VOIDED_SOURCES) & F.lit(rules.null_amounts == "void")
    groups = parts.groupBy("source", "customer_id", "class").agg(
        F.collect_list(part).alias("parts"),
        F.coalesce(F.max(voids & (F.col("reason") == "unreadable")), F.lit(False)).alias("voided"),
    )
    holders = summary.select(F.col("customer_id").alias("_holder"), F.lit(True).alias("_limit")).distinct()
    met = groups.join(holders, groups["customer_id"].eqNullSafe(holders["_holder"]), "left")
    standing = F.when(F.col("voided"), F.lit("voided")).when(F.col("_limit"), F.lit("reported")).otherwise(F.lit("no_limit"))
    single = met.select("source", standing.alias("standing"), F.inline("parts"))
    counted = single.select(
        "source",
        F.inline(
            F.array(
                F.struct(F.coalesce("reason", "standing").alias("reason"), F.col("rows"), F.col("amount")),
                F.struct(F.lit("repeat").alias("reason"), F.col("repeated").alias("rows"), F.col("repeated_amount").alias("amount")),
            )
        ),
    ).filter("rows > 0")
    return counted.groupBy("source", "reason").agg(
        F.sum("rows").alias("rows"), to_money(sum_or_zero(F.col("amount"))).alias("amount")
    )


# Names of the optional rules in the comparison.
ADDITIVE, SKIP, NUMERIC = "additive_availability", "skip_unreadable", "numeric_reference"


def rule_choice_impact(
    limits: DataFrame, loans, overdrafts, overdue, cards, guarantees, lcs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Figures of the summary and report that each optional rule, applied alone, would change.

    The rules add up revolving parents' availability (``additive_availability``), skip
    unreadable amounts (``skip_unreadable``) and read limit references as numbers
    (``numeric_reference``).  One row per customer with a limit, rule and measure that differs,
    a null differing from any number.

    Every statement is read once: rows carry the class that either reading of their reference
    gives, and the figures under all rules are aggregates of one grouping by customer.
    """
    additive, skip = replace(rules, parent_availability="additive"), replace(rules, null_amounts="skip")
    numeric = replace(rules, reference_format="numeric")
    available = "revolving_available"
    chosen = pick_latest(live_branch_lines(limits, rules))
    holders = chosen.groupBy("customer_id").agg(
        version_totals(rules)[available].alias("_standing"), version_totals(additive)[available].alias("_additive")
    )

    def numbered(rows: DataFrame, source: str, reference: str) -> DataFrame:
        return rows.withColumn("numeric_class", classify_product(F.col(reference), source, numeric))

    def fixed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("numeric_class", F.lit(REVOLVING))

    # The second class depends on the reference alone, so repeated loans stay repeated.
    balances = balance_rows(
        numbered(loans, LOAN, "limit_refference"), fixed(overdrafts), fixed(overdue), fixed(cards),
        numbered(guarantees, GUARANTEE, "limit_reference"), numbered(lcs, LC, "credit_line"), rules, by=("numeric_class",),
    )
    stacked = holders.withColumn("_limit", F.lit(True)).unionByName(
        balances.select("customer_id", "source", "class", "numeric_class", "amount"), allowMissingColumns=True
    )
    readings = {"": report_balances(rules), SKIP: report_balances(skip), NUMERIC: report_balances(numeric, "numeric_class")}
    totals = [total.alias(f"{rule}:{name}") for rule, columns in readings.items() for name, total in columns.items()]
    firsts = [F.max(c).alias(c) for c in ("_limit", "_standing", "_additive")]
    grouped = stacked.groupBy("customer_id").agg(*firsts, *totals).filter("_limit")

    def change(rule: str, measure: str, standing: str, alternative: str) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"), F.lit(measure).alias("measure"),
            F.col(standing).alias("standing_value"), F.col(alternative).alias("alternative_value"),
        )

    changes = [change(ADDITIVE, available, "_standing", "_additive")]
    changes += [change(rule, name, f":{name}", f"{rule}:{name}") for rule in (SKIP, NUMERIC) for name in REPORT_BALANCE_COLUMNS]
    listed = grouped.select("customer_id", F.inline(F.array(*changes)))
    return listed.filter(~F.col("standing_value").eqNullSafe(F.col("alternative_value")))
