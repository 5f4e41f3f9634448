"""Laws of the summary and report: order, partitioning and repeated rows do not matter."""

from pyspark.sql import functions as F

from limitledger.operators.limits import customer_limit_summary, customer_limit_summary_composed
from limitledger.operators.report import limit_exposure_report
from limitledger.sources.extracts import Extracts


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _report(x, loans=None):
    summary = customer_limit_summary(x.limits)
    return limit_exposure_report(summary, loans if loans is not None else x.loans, x.overdrafts, x.overdue, x.cards, x.guarantees, x.lcs)


def test_summary_ignores_order_partitioning_and_repeats(spark, odd_dir):
    limits = Extracts(spark, odd_dir).limits
    base = _set(customer_limit_summary(limits))
    shuffled = limits.repartition(7, F.rand(3)).orderBy(F.rand(5))
    doubled = limits.unionByName(limits).repartition(3)
    assert _set(customer_limit_summary(shuffled)) == base
    assert _set(customer_limit_summary(doubled)) == base


def test_single_pass_summary_equals_composed_steps(spark, odd_dir):
    limits = Extracts(spark, odd_dir).limits
    assert _set(customer_limit_summary(limits)) == _set(customer_limit_summary_composed(limits))


def test_summary_totals_equal_their_parts(spark, odd_dir):
    summary = customer_limit_summary(Extracts(spark, odd_dir).limits)
    bad = summary.filter(
        (F.col("total_limit") != F.col("revolving_limit") + F.col("non_revolving_limit"))
        | (F.col("total_available") != F.col("revolving_available") + F.col("non_revolving_available"))
    )
    assert bad.count() == 0
    assert summary.filter(" OR ".join(f"{c} IS NULL" for c in summary.columns[1:])).count() == 0


def test_report_has_one_row_per_summary_row_and_ignores_repeated_loans(spark, odd_dir):
    x = Extracts(spark, odd_dir)
    report = _report(x)
    assert report.count() == customer_limit_summary(x.limits).count()
    assert report.select("customer_id").distinct().count() == report.count()
    repeated = x.loans.unionByName(x.loans.limit(500))
    assert _set(_report(x, repeated)) == _set(report)


def test_repeat_rows_emits_each_count_exactly_in_chunks(spark):
    from limitledger.operators.limits import repeat_rows

    rows = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 7), ("d", 8), ("e", 23), ("f", None)], "key string, n long"
    )
    out = repeat_rows(rows, "n", chunk_rows=7)
    assert out.columns == ["key"]
    counts = {r["key"]: r["count"] for r in out.groupBy("key").count().collect()}
    assert counts == {"b": 1, "c": 7, "d": 8, "e": 23}


def test_audit_lists_all_but_one_of_identical_chosen_lines(spark):
    from limitledger.operators.limits import dropped_limit_audit

    # Made-up limit lines: one parent limit delivered four times, and an older serial of it.
    line = ("1000001234.1230000.02", "1000001234", "10", "9", "N", "20991231", "04/29/2026", "20260429")
    older = ("1000001234.1230000.01", "1000001234", "10", "9", "N", "20991231", "04/29/2026", "20260429")
    columns = "limit_id string, liability_number string, internal_amount string, avail_amt string, reducing_limit string, expiry_date string, txn_date string, date_time string"
    limits = spark.createDataFrame([line] * 4 + [older], columns)
    audit = dropped_limit_audit(limits).collect()
    assert sorted((r["limit_id"], r["reason"]) for r in audit) == sorted(
        [(line[0], "older_version")] * 3 + [(older[0], "older_version")]
    )


def test_run_off_ladders_add_up_to_their_books(spark, odd_dir):
    from limitledger.operators.analytics import guarantee_expiry_ladder, loan_maturity_ladder
    from limitledger.operators.balances import distinct_loans, guarantee_rows

    x = Extracts(spark, odd_dir)
    loans = loan_maturity_ladder(x.loans).agg(F.sum("loans"), F.sum("balance")).first()
    book = distinct_loans(x.loans).agg(F.count(F.lit(1)), F.sum("amount")).first()
    assert tuple(loans) == tuple(book)
    guarantees = guarantee_expiry_ladder(x.guarantees).agg(F.sum("guarantees"), F.sum("remaining"), F.sum("unreadable")).first()
    rows = guarantee_rows(x.guarantees).agg(F.count(F.lit(1)), F.sum("amount"), F.count(F.lit(1)) - F.count("amount")).first()
    assert tuple(guarantees) == tuple(rows)
