"""The limit versus exposure report: summary rows beside funded, guarantee and LC balances.

The three left joins of the report are expressed as one aggregation: summary rows and
balance rows are stacked and grouped by customer.  Grouping treats a null customer as one
key, which gives the null-safe match the report needs, and partial aggregation on the map
side keeps a customer with a large share of balance rows from overloading one task; the
plan has a single exchange keyed by customer instead of one per join.

``join_balances_to_limits`` is for limit tables of other origin: it leaves their rows and
columns as they are and joins one row of balances per customer to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitledger.functions import normalize_customer_key, to_money
from limitledger.operators.balances import (
    GUARANTEE,
    LC,
    balance_rows,
    class_totals,
    funded_part,
    source_part,
)
from limitledger.operators.limits import SUMMARY_COLUMNS
from limitledger.rules import DEFAULT_RULES, NON_REVOLVING, REVOLVING, Rules

REPORT_LIMIT_COLUMNS = ("customer_id", "revolving_limit", "non_revolving_limit", "total_limit")

REPORT_BALANCE_COLUMNS = (
    "funded_non_revolving",
    "funded_revolving",
    "guarantee_non_revolving",
    "guarantee_revolving",
    "lc_non_revolving",
    "lc_revolving",
)

REPORT_COLUMNS = REPORT_LIMIT_COLUMNS + REPORT_BALANCE_COLUMNS

AVAILABLE_COLUMNS = ("revolving_available", "non_revolving_available", "total_available")


def report_balances(rules: Rules = DEFAULT_RULES, class_column: str = "class") -> dict[str, Column]:
    """Aggregates of the six balance columns over a customer's balance rows."""
    balances = {
        "funded_non_revolving": funded_part(NON_REVOLVING, rules, class_column),
        "funded_revolving": funded_part(REVOLVING, rules, class_column),
        "guarantee_non_revolving": source_part(GUARANTEE, NON_REVOLVING, rules, class_column),
        "guarantee_revolving": source_part(GUARANTEE, REVOLVING, rules, class_column),
        "lc_non_revolving": source_part(LC, NON_REVOLVING, rules, class_column),
        "lc_revolving": source_part(LC, REVOLVING, rules, class_column),
    }
    return {name: to_money(total) for name, total in balances.items()}


def exposure_table(
    summary: DataFrame, loans, overdrafts, overdue, cards, guarantees, lcs,
    rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = (),
) -> DataFrame:
    """Report rows with the available amounts still attached (used by later analyses).

    Customers with balances but no summary row are left out.  ``by`` names columns of all
    inputs, such as the close of an archive: there is then one report for each of their values."""
    balances = balance_rows(loans, overdrafts, overdue, cards, guarantees, lcs, rules, by)
    limit_columns = [c for c in SUMMARY_COLUMNS if c != "customer_id"]
    stacked = summary.select(*by, "customer_id", *limit_columns, F.lit(True).alias("_limit")).unionByName(
        balances.select(*by, "customer_id", "source", "class", "amount"), allowMissingColumns=True
    )
    aggregates = [F.max(F.col(c)).alias(c) for c in limit_columns]
    aggregates += [v.alias(k) for k, v in report_balances(rules).items()]
    grouped = stacked.groupBy(*by, "customer_id").agg(F.max("_limit").alias("_limit"), *aggregates)
    return grouped.filter(F.col("_limit")).drop("_limit")


def limit_exposure_report(
    summary: DataFrame, loans, overdrafts, overdue, cards, guarantees, lcs,
    rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = (),
) -> DataFrame:
    """Per customer with a limit: granted limits beside funded, guarantee and LC balances."""
    table = exposure_table(summary, loans, overdrafts, overdue, cards, guarantees, lcs, rules, by)
    return table.select(*by, *REPORT_COLUMNS)


def join_balances_to_limits(limits: DataFrame, balances: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every row of a limit table with the six balances of its customer beside it.

    ``limits`` has the columns of the limit summary and any further ones of any type, which
    are kept unchanged between the granted limits and the balances; the available amounts
    are dropped.  ``balances`` are rows of ``balance_rows``.  Rows are never merged: a
    customer held twice gives two rows, each with the full balances.  Customers match as
    text, a null customer meeting the null one; balances without a limit row are left out.
    A further column named like a balance column is refused.
    """
    further = [c for c in limits.columns if c not in REPORT_LIMIT_COLUMNS + AVAILABLE_COLUMNS]
    clashing = sorted(set(further) & set(REPORT_BALANCE_COLUMNS))
    if clashing:
        raise ValueError(f"rename the columns {clashing} of the limit table; the balances take these names")
    totals = class_totals(balances, rules).groupBy(F.col("customer_id").alias("_balance_customer")).agg(
        *[v.alias(k) for k, v in report_balances(rules).items()]
    )
    joined = limits.join(totals, limits["customer_id"].eqNullSafe(totals["_balance_customer"]), "left")
    kept = [limits[f"`{c}`"] for c in (*REPORT_LIMIT_COLUMNS, *further)]
    return joined.select(*kept, *REPORT_BALANCE_COLUMNS)


def with_limit_line_details(summary: DataFrame, limits: DataFrame) -> DataFrame:
    """The limit summary with two facts from the customer's limit lines, live or not: how many
    lines were delivered, repeats counted (``limit_lines``), and the greatest approval date
    text (``newest_approval``)."""
    details = limits.groupBy(normalize_customer_key(F.col("liability_number")).alias("_line_customer")).agg(
        F.count(F.lit(1)).alias("limit_lines"), F.max("approval_date").alias("newest_approval")
    )
    joined = summary.join(details, summary["customer_id"].eqNullSafe(details["_line_customer"]), "left")
    return joined.drop("_line_customer")
