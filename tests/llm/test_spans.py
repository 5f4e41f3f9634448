"""Places of pattern matches against Python's own search.  All texts are made up for the tests."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from limitledger.llm.spans import match_spans

PATTERNS = ["[0-9]+", r"[a-z]+@[a-z]+(\.[a-z]+)+", "ab", "[0-9]([ -]?[0-9])+"]


@pytest.mark.parametrize("pattern", PATTERNS)
def test_places_equal_those_of_a_plain_search(spark, pattern):
    draw = random.Random(3)
    texts = ["".join(draw.choices(["ab", "1", "23 ", "é", "🙂", "a@b.c", "-", " "], k=n)) for n in (0, 1, 5, 40, 3000)] + ["12 ", " 12", "ab"]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = [r["s"] for r in rows.select(match_spans(F.col("text"), pattern).alias("s")).collect()]
    assert found[-1] is None
    assert [[tuple(s) for s in spans] for spans in found[:-1]] == [[(*m.span(), m.group()) for m in re.finditer(pattern, t)] for t in texts]


def test_many_matches_in_one_text_take_seconds(spark):
    rows = spark.createDataFrame([(" ".join(str(n) for n in range(200_000)),)], "text string")
    began = time.monotonic()
    last = rows.select(match_spans(F.col("text"), "[0-9]+").alias("s")).select(F.size("s"), F.element_at("s", -1)["end"]).first()
    assert tuple(last) == (200_000, len(" ".join(str(n) for n in range(200_000)))) and time.monotonic() - began < 30
