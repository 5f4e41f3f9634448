"""Spelling variants against a plain search over all pairs.  All words are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from limitledger.llm.spelling import lower_latin, near_words, spelling_variants, words_of


def one_edit(a, b):
    """Whether one inserted, deleted or replaced code point turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_variants(counts, min_length, min_count, ratio):
    n = {w: c for w, c in counts.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v.encode())) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def _vocabulary(seed):
    """Words over few letters, so that many are near each other, some very frequent, some long."""
    draw = random.Random(seed)
    made = ["".join(draw.choices("abé🙂"[: 2 + seed % 3], k=draw.randint(1, 9))) for _ in range(150)]
    made += ["letter" * k + draw.choice(["", "s", "t"]) for k in range(1, 9)]
    return Counter({w: draw.choice([1, 2, 3, 30, 400, 5000]) for w in made})


@pytest.mark.parametrize(("seed", "block_words"), [(0, 4096), (1, 5), (2, 16), (5, 3)])
def test_variants_equal_those_of_a_search_over_all_pairs(spark, seed, block_words):
    counts = _vocabulary(seed)
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    words = rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("n"))
    found = [tuple(r) for r in spelling_variants(words, min_length=2, block_words=block_words).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_variants(counts, 2, 2, 10)


def test_chains_of_forms_end_at_the_last(spark):
    counts = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000, "abcdefghijk": 20_000, "abcdefghijkl": 200_000}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").select("word", F.explode(F.sequence(F.lit(1), "n")).alias("n"))
    found = {r["word"]: r["root"] for r in spelling_variants(rows).collect()}
    assert set(found) == set(counts) and set(found.values()) == {"abcdefghijkl"}


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, 1), ("", 2), ("", 3), ("x" * 50_000, 4), ("x" * 50_000, 5), ("x" * 49_999, 6)], "near string, n int")
    found = [tuple(r) for r in spelling_variants(rows, "near", min_length=0, min_count=1).collect()]
    assert sorted(found) == [
        ("", None, "", 2, 0, None), ("x" * 49_999, None, "x" * 49_999, 1, 1, None), ("x" * 50_000, None, "x" * 50_000, 2, 1, None),
    ]
    assert spelling_variants(rows.limit(0), "near").count() == 0


def test_words_are_runs_of_latin_letters(spark):
    rows = spark.createDataFrame([("L'École ÉCOLE co-op1 naïve",), (None,), ("",)], "text string")
    words = rows.select(F.transform(words_of(F.col("text"), 2), lower_latin).alias("w"), words_of(F.col("text"), 5).alias("long")).collect()
    assert [r["w"] for r in words] == [["École", "École".upper().replace("COLE", "cole"), "co", "op", "naïve"], None, []]
    assert words[0]["long"] == ["École", "ÉCOLE", "naïve"]


def test_near_words_count_each_pair_once(spark):
    counted = spark.createDataFrame([("aaaaaaa", 5), ("aaaaaaaa", 5), ("aaaaaab", 1), ("baaaaaa", 9)], "word string, n long")
    assert {r["word"]: (r["n_near"], tuple(r["near"])) for r in near_words(counted, 2).collect()} == {
        "aaaaaaa": (3, (9, "baaaaaa")), "aaaaaaaa": (1, (5, "aaaaaaa")), "aaaaaab": (1, (5, "aaaaaaa")), "baaaaaa": (1, (5, "aaaaaaa")),
    }
