"""Approximate answers against exact brute-force counts, and the risk score on held-out
customers."""

import math

import pytest
from pyspark.sql import functions as F

from limitledger.functions import normalize_customer_key
from limitledger.operators import approx
from limitledger.operators.balances import funded_rows, keep_reportable
from limitledger.operators.scoring import held_out_auc
from limitledger.plans import jobs
from limitledger.sources.extracts import Extracts


@pytest.fixture(scope="module", params=["sf01_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_borrowers_per_branch_within_five_percent(spark, folder):
    loans = Extracts(spark, folder).loans
    exact = {
        r["co_code"]: r["n"]
        for r in loans.groupBy("co_code").agg(F.count_distinct(normalize_customer_key(F.col("customer"))).alias("n")).collect()
    }
    estimated = {r["co_code"]: r["borrowers"] for r in jobs.approx_borrowers_per_branch(spark, folder).collect()}
    assert estimated.keys() == exact.keys()
    for branch, n in exact.items():
        if n == 0:
            assert estimated[branch] == 0
        else:
            assert abs(estimated[branch] - n) <= 0.05 * n, branch


def test_quantiles_fall_within_one_percent_of_rank(spark, folder):
    values = sorted(
        float(r["exposure"]) for r in jobs.limit_utilisation(spark, folder).filter("exposure > 0").select("exposure").collect()
    )
    n = len(values)
    got = {r["quantile"]: r["value"] for r in jobs.approx_exposure_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, value in got.items():
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == value]
        assert positions, f"{value} is not an exposure value"
        assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_heavy_borrowers_meet_the_share_bounds(spark, folder):
    loans = Extracts(spark, folder).loans
    total = loans.count()
    exact = {
        r["customer_id"]: r["count"] / total
        for r in loans.select(normalize_customer_key(F.col("customer")).alias("customer_id"))
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .count()
        .collect()
    }
    got = {r["customer_id"]: r["share"] for r in jobs.approx_heavy_borrowers(spark, folder).collect()}
    assert {c for c, s in exact.items() if s >= 0.01} <= got.keys()
    assert all(exact[c] >= 0.009 and abs(got[c] - exact[c]) <= 0.001 for c in got)


def _exact_funded(x):
    rows = keep_reportable(funded_rows(x.loans, x.overdrafts, x.overdue, x.cards)).filter("amount IS NOT NULL")
    return {r["class"]: float(r["total"]) for r in rows.groupBy("class").agg(F.sum("amount").alias("total")).collect()}


def test_full_sample_estimate_is_exact(spark, folder):
    x = Extracts(spark, folder)
    estimate = approx.sampled_exposure_estimate(x.loans, x.overdrafts, x.overdue, x.cards, fraction=1.0).collect()
    exact = _exact_funded(x)
    assert {r["class"] for r in estimate} == exact.keys()
    for r in estimate:
        assert r["estimate"] == pytest.approx(exact[r["class"]], rel=1e-9)
        assert r["std_error"] == 0


def test_tenth_sample_estimate_is_within_four_standard_errors(spark, folder):
    x = Extracts(spark, folder)
    exact = _exact_funded(x)
    for r in jobs.sampled_exposure_estimate(spark, folder).collect():
        assert abs(r["estimate"] - exact[r["class"]]) <= 4 * r["std_error"], r["class"]


def test_risk_score_ranks_held_out_customers_better_than_chance(spark, folder):
    scored = jobs.overdue_risk_score(spark, folder)
    summary = jobs.customer_limit_summary(spark, folder)
    assert scored.count() == summary.count()
    assert scored.filter("score < 0 OR score > 1 OR score IS NULL").count() == 0
    held_out = scored.filter("held_out").count() / scored.count()
    assert 0.1 <= held_out <= 0.3
    assert held_out_auc(scored) > 0.55
