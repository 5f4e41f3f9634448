"""Periodic runs against a plain search over all periods.  All texts are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from limitledger.llm import hashing
from limitledger.llm.periodic_runs import find_runs, run_report, with_periodic_runs


def plain_runs(words):
    """(start, end, smallest period) of every maximal run, found by trying each period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        equal = np.concatenate([[0], words[:-period] == words[period:], [0]]).astype(int)
        opens, closes = np.flatnonzero(np.diff(equal) == 1), np.flatnonzero(np.diff(equal) == -1)
        for start, end in zip(opens.tolist(), (closes + period).tolist()):
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def _word_sequence(rng):
    size, kind = int(rng.integers(0, 400)), rng.integers(0, 5)
    if kind == 0:
        return rng.integers(0, 2, size)
    if kind == 1:
        return rng.integers(0, 30, size)
    if kind == 2:
        return np.resize(rng.integers(0, 3, rng.integers(1, 60)), size)
    if kind == 3:
        return np.concatenate([np.resize(rng.integers(0, 9, rng.integers(1, 40)), rng.integers(1, 200)) for _ in range(4)])
    shorter, longer = np.array([0]), np.array([0, 1])  # Fibonacci words hold very many runs
    while len(longer) < size:
        shorter, longer = longer, np.concatenate([longer, shorter])
    return longer[:size]


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_those_of_a_search_over_all_periods(seed):
    rng = np.random.default_rng(seed)
    texts = [_word_sequence(rng) for _ in range(rng.integers(1, 6))]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    codes = hashing.mix(np.concatenate(texts).astype(np.uint64) + np.uint64(1))
    expected = [(s + at, e + at, p) for at, t in zip(bounds, texts) for s, e, p in plain_runs(t)]
    assert [tuple(r) for r in find_runs(codes, bounds).tolist()] == expected


@pytest.fixture(scope="module")
def docs(spark):
    menu = "tea coffee water juice".split()
    texts = [
        "start " + " ".join(menu * 8) + " end",
        " ".join(menu * 8) + "\n\t" + " ".join(["no"] * 30),
        " ".join(menu * 5),
        None,
        "",
        " \n ",
        "é " * 24,
        " ".join(str(i) for i in range(30_000)) + " x y" * 40_000,
    ]
    return spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")


def test_documents_keep_the_first_period_of_every_run(docs):
    found = {r["doc_id"]: r["repetition"] for r in with_periodic_runs(docs).collect()}
    runs = {i: [tuple(run) for run in r["runs"]] for i, r in found.items()}
    assert runs == {
        0: [(1, 32, 4)], 1: [(0, 32, 4), (32, 30, 1)], 2: [], 3: [], 4: [], 5: [], 6: [(0, 24, 1)], 7: [(30_000, 80_000, 2)], 8: [(1, 32, 4)],
    }
    assert found[0]["collapsed"] == "start tea coffee water juice end"
    assert found[1]["collapsed"] == "tea coffee water juice no"
    assert [found[i]["collapsed"] for i in (3, 4, 5, 6)] == ["", "", "", "é"]
    assert found[7]["collapsed"].endswith(" 29998 29999 x y")


def test_report_names_the_run_with_most_periods(docs):
    rows = run_report(with_periodic_runs(docs), F.col("repetition")).collect()
    named = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in rows}
    assert len(rows) == 9 and named[1] == (2, 32, 30, 1, 30_000) and named[0] == (1, 1, 32, 4, 8000) and named[3] == (0, None, None, None, None)


def test_empty_tables_and_clashing_columns(spark, docs):
    assert with_periodic_runs(docs.limit(0)).count() == 0
    renamed = docs.where("doc_id = 0").selectExpr("doc_id AS runs", "text AS `my text`", "1 AS repetition")
    row = with_periodic_runs(renamed, "my text").first()
    assert row["runs"] == 0 and len(row["repetition"]["runs"]) == 1
