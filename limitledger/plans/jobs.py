"""Jobs over one folder of statement extracts stored as Parquet (``<name>.parquet``).

Each function takes the session and the folder and returns a lazy DataFrame; nothing is
collected.  They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitledger.operators import (
    analytics,
    approx,
    audits,
    balances,
    coverage,
    limits,
    movements,
    portfolio,
    reconciliation,
    report,
    scoring,
)
from limitledger.plans import archive
from limitledger.rules import DEFAULT_RULES
from limitledger.session import run_folder
from limitledger.sources import sinks
from limitledger.sources.extracts import EXTRACTS, Extracts, read_archive_tables


def _x(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts(spark, data_dir)


def _all(x: Extracts) -> dict[str, DataFrame]:
    return {name: x[name] for name in EXTRACTS}


def _balances(x: Extracts):
    return (x.loans, x.overdrafts, x.overdue, x.cards, x.guarantees, x.lcs)


def _dealt_balances(x: Extracts):
    """The balance extracts for an analysis of every customer, which holds many sums in memory."""
    return (balances.deal_out_loans(x.loans), *_balances(x)[1:])


def _funded(x: Extracts):
    return (x.loans, x.overdrafts, x.overdue, x.cards)


# Limit summary and its steps.

def customer_limit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.customer_limit_summary(_x(spark, data_dir).limits)


def split_limit_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.split_limit_id(_x(spark, data_dir).limits)


def filter_live_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.filter_live_limits(_x(spark, data_dir).limits)


def filter_parent_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.filter_parent_limits(_x(spark, data_dir).limits)


def filter_child_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.filter_child_limits(_x(spark, data_dir).limits)


def filter_card_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.filter_card_limits(_x(spark, data_dir).limits)


def exclude_cards_under_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _x(spark, data_dir).limits
    return limits.exclude_cards_under_parent(limits.filter_card_limits(lines), limits.filter_parent_limits(lines))


def latest_limit_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.latest_limit_version(_x(spark, data_dir).limits)


def parent_limit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.parent_limit_totals(_x(spark, data_dir).limits)


def child_limit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.child_limit_totals(_x(spark, data_dir).limits)


def card_limit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.card_limit_totals(_x(spark, data_dir).limits)


def union_limit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.customer_limit_totals(_x(spark, data_dir).limits)


def nested_child_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.nested_child_limits(_x(spark, data_dir).limits)


def limit_serial_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.limit_serial_ties(_x(spark, data_dir).limits)


def dropped_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.dropped_limit_audit(_x(spark, data_dir).limits)


def limit_expiry_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.limit_expiry_ladder(_x(spark, data_dir).limits)


# Exposure report and its steps.

def exposure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return report.exposure_table(limits.customer_limit_summary(x.limits), *_dealt_balances(x))


def exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure report as a lazy DataFrame (nothing written)."""
    x = _x(spark, data_dir)
    return report.limit_exposure_report(limits.customer_limit_summary(x.limits), *_balances(x))


def limit_exposure_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the exposure report as a Parquet table at ``out_dir`` (a new folder under the
    session's checkpoint root when not given), replacing any previous report there, and
    return the written table."""
    folder = out_dir or run_folder(spark, "exposure-report")
    exposure_report(spark, data_dir).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def project_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.project_statement(*_balances(_x(spark, data_dir)))


def distinct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.distinct_loans(_x(spark, data_dir).loans)


def debit_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return balances.debit_balances(x.overdrafts, x.cards)


def loan_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.loan_balances(_x(spark, data_dir).loans)


def overdraft_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.overdraft_balances(_x(spark, data_dir).overdrafts)


def overdue_overdraft_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.overdue_overdraft_balances(_x(spark, data_dir).overdue)


def card_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.card_balances(_x(spark, data_dir).cards)


def guarantee_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.guarantee_balances(_x(spark, data_dir).guarantees)


def lc_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.lc_balances(_x(spark, data_dir).lcs)


def union_funded_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.union_funded_balances(*_funded(_x(spark, data_dir)))


def exposure_by_statement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.exposure_by_statement_date(*_funded(_x(spark, data_dir)))


def pivot_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.pivot_by_class(*_dealt_balances(_x(spark, data_dir)))


def sink_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the exposure report as comma-separated text to ``out_dir`` (a new folder under
    the session's checkpoint root when not given) and return the folder read back."""
    folder = out_dir or run_folder(spark, "exposure-report-csv")
    sinks.sink_report(exposure_report(spark, data_dir), folder)
    return sinks.read_report(spark, folder)


# Analyses.

def limit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.limit_utilisation(exposure_table(spark, data_dir).select(*report.REPORT_COLUMNS))


def over_limit_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.over_limit_customers(exposure_report(spark, data_dir))


def exposure_without_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return analytics.exposure_without_limit(
        limits.customer_limit_summary(x.limits), balances.balance_rows(*_dealt_balances(x))
    )


def unused_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unused_limits(exposure_table(spark, data_dir))


def exposure_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.exposure_by_branch(*_funded(_x(spark, data_dir)))


def exposure_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return analytics.exposure_by_product(x.loans, x.guarantees, x.lcs)


def top_exposed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_exposed_customers(limit_utilisation(spark, data_dir))


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.exposure_concentration(limit_utilisation(spark, data_dir))


def lc_exposure_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lc_exposure_by_currency(_x(spark, data_dir).lcs)


def unconverted_guarantees(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unconverted_guarantees(_x(spark, data_dir).guarantees)


def unknown_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return analytics.unknown_product_codes(x.loans, x.guarantees, x.lcs)


def overdue_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.overdue_ageing(_x(spark, data_dir).overdue)


def guarantee_expiry_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.guarantee_expiry_ladder(_x(spark, data_dir).guarantees)


def loan_maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.loan_maturity_ladder(_x(spark, data_dir).loans)


def limits_due_for_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.limits_due_for_renewal(_x(spark, data_dir).limits, limit_utilisation(spark, data_dir))


def join_balances_to_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over the limit summary with two facts from the limit lines added to it."""
    x = _x(spark, data_dir)
    table = report.with_limit_line_details(limits.customer_limit_summary(x.limits), x.limits)
    return report.join_balances_to_limits(table, balances.balance_rows(*_dealt_balances(x)))


def product_limit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return coverage.product_limit_coverage(x.limits, x.loans, x.guarantees, x.lcs)


def expired_limit_drawings(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return coverage.expired_limit_drawings(x.limits, x.loans, x.guarantees, x.lcs)


def limit_utilisation_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.limit_utilisation_by_branch(limit_utilisation(spark, data_dir), _x(spark, data_dir).loans)


def contract_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.contract_register(*_balances(_x(spark, data_dir)))


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.portfolio_at_risk(*_balances(_x(spark, data_dir)))


def exposure_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return reconciliation.exposure_reconciliation(limits.customer_limit_summary(x.limits), *_balances(x))


def rule_choice_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return reconciliation.rule_choice_impact(x.limits, *_dealt_balances(x))


# The archive of earlier closes.

def exposure_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the exposure report of every archived close that the history at ``out_dir`` lacks
    (a new folder under the session's checkpoint root when not given) and return the history."""
    folder = out_dir or run_folder(spark, "exposure-backfill")
    return archive.exposure_backfill(spark, read_archive_tables(spark, data_dir), folder)


def archive_current_close(
    spark: SparkSession, data_dir: str, close_date: str = "20260429", out_dir: str | None = None
) -> DataFrame:
    """Add the current extracts to the archive as ``close_date`` and return its inventory.

    The archive at ``out_dir`` (a new folder under the session's checkpoint root when not given)
    is started from the plain archive tables of ``data_dir`` if it holds no close yet."""
    folder = out_dir or run_folder(spark, "archive")
    if archive.committed(spark, folder).isEmpty():
        archive.start_archive(spark, folder, read_archive_tables(spark, data_dir))
    archive.archive_close(spark, folder, _all(_x(spark, data_dir)), close_date)
    return archive.archive_inventory(archive.read_archive(spark, folder))


def loan_book_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.loan_book_movement(read_archive_tables(spark, data_dir)["loan_archive"])


def overdue_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.overdue_roll_rates(read_archive_tables(spark, data_dir)["overdue_archive"])


def limit_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.limit_change_log(read_archive_tables(spark, data_dir)["limit_archive"])


def overdue_early_warning(spark: SparkSession, data_dir: str, close_date: str = "20260429") -> DataFrame:
    """Early warning for the newest archived close and for the current extracts, dated ``close_date``."""
    x, archived = _x(spark, data_dir), read_archive_tables(spark, data_dir)

    def snapshots(name: str, current: DataFrame) -> DataFrame:
        kept = archived[name]
        return kept.unionByName(current.withColumn("close_date", F.lit(close_date)).select(*kept.columns))

    return scoring.overdue_early_warning(
        snapshots("limit_archive", x.limits), snapshots("loan_archive", x.loans), snapshots("overdue_archive", x.overdue)
    )


# Reading rules and delivery checks.

def parse_statement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.statement_dates(_all(_x(spark, data_dir)))


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.amount_readings(_all(_x(spark, data_dir)))


def normalize_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.customer_keys(_all(_x(spark, data_dir)))


def extract_product_code(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return audits.product_codes(x.loans, x.overdue, x.guarantees, x.lcs)


def classify_product(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return audits.product_classes(x.loans, x.guarantees, x.lcs)


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.lc_conversions(_x(spark, data_dir).lcs)


def statement_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.statement_quarantine(_all(_x(spark, data_dir)))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_row_report(_all(_x(spark, data_dir)))


def drop_placeholder_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return audits.drop_placeholder_customers(x.loans, x.overdrafts, x.overdue, x.cards, x.lcs)


def duplicate_loan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_loan_audit(_x(spark, data_dir).loans)


def customer_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return audits.customer_key_reconciliation(_all(x), limits.customer_limit_summary(x.limits))


def statement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.statement_profile(_all(_x(spark, data_dir)))


# Approximate answers and the learned score.

def approx_borrowers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_borrowers_per_branch(_x(spark, data_dir).loans)


def approx_exposure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_exposure_quantiles(limit_utilisation(spark, data_dir))


def approx_heavy_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_borrowers(_x(spark, data_dir).loans)


def sampled_exposure_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_exposure_estimate(*_funded(_x(spark, data_dir)))


def overdue_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return scoring.overdue_risk_score(limits.customer_limit_summary(x.limits), *_dealt_balances(x), rules=DEFAULT_RULES)
