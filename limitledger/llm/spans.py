"""Positions of pattern matches in text, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int,match:string>>"

# Matches whose places are added up together; long lists go through a second level.
BLOCK_MATCHES = 128


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _empty(kind: str) -> Column:
    return F.from_json(F.lit("[]"), kind)


def _places(found: Column) -> Column:
    """Spans from the lengths of the gaps before the matches and the matches themselves.

    Places are summed within blocks and blocks are then shifted, since a list that grows match by
    match would take time with the square of its length."""

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), end.alias("end"), item["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    def shifted(block: Column, by: Column) -> Column:
        return F.transform(
            block["out"],
            lambda span: F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["match"].alias("match")),
        )

    def begin(kind: str) -> Column:
        return F.struct(F.lit(0).alias("at"), _empty(kind).alias("out"))

    def next_block(state: Column, block: Column) -> Column:
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out"))

    def block(first: Column) -> Column:
        # Elements are fetched by number: cutting a slice would walk the whole list each time.
        numbers = F.sequence(first, F.least(first + BLOCK_MATCHES, F.size(found)) - 1)
        return F.aggregate(numbers, begin(_SPANS), lambda state, i: step(state, F.get(found, i)))

    def whole(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks, F.aggregate(blocks, begin("array<int>"), next_block)["out"], shifted))

    return _once(F.transform(F.sequence(F.lit(0), F.size(found) - 1, F.lit(BLOCK_MATCHES)), block), whole)


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: ``start`` from 0, ``end`` exclusive, in characters.

    A match is placed by the lengths of all matches and gaps before it, so the work grows with the
    text and not with the number of matches times its length.  A null text gives null.  The
    pattern never matches an empty text."""

    def spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        found = F.zip_with(gaps, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
        return F.when(F.size(matches) > 0, _once(found, _places)).when(matches.isNotNull(), _empty(_SPANS))

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def labelled(spans: Column, kind: str, turn: int) -> Column:
    """Spans with their kind and the place of that kind in the order of kinds."""
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(turn).alias("turn"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
