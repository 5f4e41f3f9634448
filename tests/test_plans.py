"""Physical plans: no Python evaluation, no cartesian products, pruned scans, bounded shuffles."""

import inspect

import pytest

from limitledger.plans import jobs

TABLE_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in ("overdue_risk_score", "sink_report", "limit_exposure_report")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_report_scans_only_the_columns_it_uses(spark, small_dir):
    plan = _plan(jobs.exposure_report(spark, small_dir))
    assert "vn_full_name" not in plan and "maturity_date" not in plan and "note" not in plan


def test_report_shuffles_four_times(spark, small_dir):
    """Only the report's own exchanges, with scans of many splits as on a large input."""
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        plan = _plan(jobs.exposure_report(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert plan.count("ENSURE_REQUIREMENTS") == 4
    assert "REPARTITION_BY_NUM" not in plan
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["latest_limit_version", "union_limit_totals", "limit_serial_ties", "limit_expiry_ladder"])
def test_limit_versions_are_picked_in_one_read(spark, small_dir, name):
    assert _plan(getattr(jobs, name)(spark, small_dir)).count("FileScan") == 1


def test_superseded_versions_rank_only_the_top_of_each_group(spark, small_dir):
    """The audit picks each group's version with a partial top-1 before the shuffle and
    finds the other lines by a join, so no window holds a whole group."""
    import re

    plan = _plan(jobs.dropped_limit_audit(spark, small_dir))
    assert len(re.findall(r"\bWindow \[", plan)) == 1
    assert plan.count("WindowGroupLimit") == 2


@pytest.mark.parametrize("name", ["pivot_by_class", "join_balances_to_limits", "exposure_without_limit"])
def test_wide_balances_are_built_from_class_totals(spark, small_dir, name):
    """Tasks over single loans keep one sum per customer and class, not one per column."""
    import re

    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert re.search(r"keys=\[customer_id#\d+, source#\d+, class#\d+\]", plan)


@pytest.mark.parametrize("name", ["pivot_by_class", "join_balances_to_limits", "exposure_without_limit"])
def test_class_totals_of_a_customer_lie_together(spark, small_dir, name):
    """No task that adds up the totals of a class also holds wide rows of customers."""
    import re

    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert re.search(r"Exchange hashpartitioning\(customer_id#\d+, 8\), REPARTITION_BY_NUM[^\n]*\n[^\n]*keys=\[customer_id#\d+, source#\d+, class#\d+\]", plan)


@pytest.mark.parametrize(
    "name", ["approx_exposure_quantiles", "join_balances_to_limits", "exposure_without_limit", "unused_limits", "rule_choice_impact"]
)
def test_loans_are_dealt_out_before_repeats_are_removed(spark, small_dir, name):
    """The tasks that read the loans hold none of them in memory, and one shuffle by contract serves."""
    import re

    plan = _plan(getattr(jobs, name)(spark, small_dir))
    above, read = re.split(r"Exchange hashpartitioning\(ld_id#\d+, 8\), REPARTITION_BY_NUM", plan)
    assert "HashAggregate" not in read[: read.index("FileScan")]
    assert not re.search(r"Exchange hashpartitioning\([^\n]*ld_id#", above)


def test_dealt_out_loans_give_the_same_distinct_rows(spark):
    from limitledger.operators.balances import deal_out_loans, distinct_loans

    columns = ["txn_date", "customer", "co_code", "limit_refference", "ld_id", "amount_lcy"]
    rows = [("04/29/2026", str(i % 7), "B1", "6000.01", f"LD{i % 40}", "100" if i < 60 else "100.00") for i in range(120)]
    loans = spark.createDataFrame(rows + [(None,) * 4 + ("LD1", None)] * 2, columns)
    dealt = distinct_loans(deal_out_loans(loans))
    assert sorted(map(str, dealt.collect())) == sorted(map(str, distinct_loans(loans).collect()))
