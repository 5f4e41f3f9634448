from golden import REPORT, SUMMARY, as_decimal_rows, statements

from limitledger.operators.limits import customer_limit_summary, customer_limit_summary_composed
from limitledger.operators.report import limit_exposure_report


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_summary_matches_worked_example(spark):
    s = statements(spark)
    assert _rows(customer_limit_summary(s["limit_extract"])) == as_decimal_rows(SUMMARY)


def test_composed_summary_matches_single_pass(spark):
    s = statements(spark)
    assert _rows(customer_limit_summary_composed(s["limit_extract"])) == as_decimal_rows(SUMMARY)


def test_report_matches_worked_example(spark):
    s = statements(spark)
    summary = customer_limit_summary(s["limit_extract"])
    report = limit_exposure_report(
        summary,
        s["loan_extract"],
        s["overdraft_extract"],
        s["overdue_extract"],
        s["card_extract"],
        s["guarantee_extract"],
        s["lc_extract"],
    )
    assert _rows(report) == as_decimal_rows(REPORT)
