"""Find stretches of words that repeat with a period, through a grammar of the text.

The word ids of a slice of documents are compressed by pair replacement: in every round the pairs
that occur more often than the pairs they overlap become new symbols, until hardly any pair
occurs twice; what is left is paired by place until each document is one symbol.  A stretch with a
period lies whole within some symbol and across the boundary of its two parts.  So each symbol
is searched once, only for stretches across its own boundary, and what is found holds wherever
the symbol stands.  Overlapping finds with one period are then merged.

The search compares hashes of word sequences for many symbols and periods at once.  It takes
about n log n steps for n words, and memory in proportion to a slice or, if longer, a document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitledger.llm import hashing

MIN_WORDS = 24
MIN_PERIODS = 3

# Frequent pairs are replaced while a round shortens the texts by this share; the rest is paired by place.
WORTHWHILE = 0.01

# Boundary and period combinations looked at together.
CHUNK = 1 << 21


def _common(prefixes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
    """Length of the common extension from positions a and b, forward or backward, up to ``most``."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high + 1) // 2, low)
        spans = [(x, x + middle) if forward else (x - middle, x) for x in (a, b)]
        same = hashing.range_hashes(prefixes, *spans[0]) == hashing.range_hashes(prefixes, *spans[1])
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _across(codes: np.ndarray, prefixes: np.ndarray, first: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Stretches across the boundary ``middle`` of each symbol ``first:end``: rows of symbol, start, end, period.

    At least half of a stretch lies on one side of the boundary, so the words next to it there
    repeat one period away; few periods pass that test."""
    found = [np.zeros((0, 4), np.int64)]
    for right in (True, False):
        side = end - middle if right else middle - first
        periods = np.minimum(side * 2 // 3, (end - first) // MIN_PERIODS)
        periods[side < MIN_WORDS // 2] = 0
        sums = np.cumsum(periods)
        cuts = [0, *np.searchsorted(sums, np.arange(CHUNK, int(sums[-1]) if len(sums) else 0, CHUNK)), len(periods)]
        for low, high in zip(cuts, cuts[1:]):
            if low >= high:
                continue
            counts = periods[low:high]
            symbol = np.repeat(np.arange(low, high), counts)
            period = np.arange(len(symbol)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
            at = middle[symbol]
            a, b = (at, at + period) if right else (at - period, at)
            near = codes[a] == codes[b] if right else codes[a - 1 + (a == 0)] == codes[b - 1]
            near &= (a > first[symbol]) | right
            symbol, period, a, b = symbol[near], period[near], a[near], b[near]
            half = np.maximum(MIN_WORDS // 2, (MIN_PERIODS * period + 1) // 2) - period
            half = np.maximum(half, 0)
            room = (end[symbol] - b if right else a - first[symbol]) >= half
            symbol, period, a, b, half = (x[room] for x in (symbol, period, a, b, half))
            spans = [(x, x + half) if right else (x - half, x) for x in (a, b)]
            same = hashing.range_hashes(prefixes, *spans[0]) == hashing.range_hashes(prefixes, *spans[1])
            symbol, period, a, b = symbol[same], period[same], a[same], b[same]
            start = a - _common(prefixes, a, b, a - first[symbol], False)
            stop = b + _common(prefixes, a, b, end[symbol] - b, True)
            long = stop - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            found.append(np.stack([symbol[long], start[long], stop[long], period[long]], 1))
    return np.concatenate(found)


def _frequent_pairs(symbols: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose pair is replaced in this round, the number of each one's pair, and the places
    whose pair may still be replaced in a later one, all among the ``open_`` places.

    A pair gives way to an overlapping one that occurs more often; in a row of equal symbols every
    other pair counts."""
    place = np.flatnonzero(open_)
    number, distinct = pd.factorize((symbols[place] << 32) | symbols[place + 1])
    count = np.bincount(number, minlength=len(distinct))[number]
    # A pair seen once stays so: new pairs hold a new symbol.
    place, number, count = place[count > 1], number[count > 1], count[count > 1]
    rank = np.full(len(open_) + 2, -1)
    rank[place + 1] = count * (len(distinct) + 1) + number
    best = (rank[place + 1] >= rank[place]) & (rank[place + 1] >= rank[place + 2])
    chosen, number = place[best], number[best]
    turn = np.arange(len(chosen))
    opens = np.ones(len(chosen), bool)
    opens[1:] = chosen[1:] != chosen[:-1] + 1
    every_other = (turn - np.maximum.accumulate(np.where(opens, turn, 0))) % 2 == 0
    return chosen[every_other], number[every_other], place


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Maximal periodic stretches of texts given as word codes: rows of start, end, period, by start and period.

    Text i has the words ``bounds[i]:bounds[i + 1]``.  A stretch has at least 24 words and three times
    its smallest period, and no neighbouring word extends it."""
    prefixes = hashing.sequence_hashes(codes)
    starts = np.arange(len(codes))
    symbols = pd.factorize(codes.view(np.int64))[0].astype(np.int64)
    fresh = len(codes)
    last = np.zeros(len(codes) + 1, bool)
    last[bounds] = True
    found = [np.zeros((0, 3), np.int64)]
    open_ = ~last[starts[1:]]
    while True:
        chosen, number, place = _frequent_pairs(symbols, open_)
        if len(chosen) <= WORTHWHILE * len(starts):
            break
        kind = pd.factorize(number)[0]
        found.append(_in_symbols(codes, prefixes, starts, chosen, kind))
        symbols[chosen] = fresh + kind
        fresh += len(chosen)
        # Pairs with a new symbol are open again, unless they would join two texts.
        open_ = np.zeros(len(starts), bool)
        open_[place] = True
        open_[chosen] = True
        open_[chosen[chosen > 0] - 1] = True
        keep = np.ones(len(starts), bool)
        keep[chosen + 1] = False
        symbols, starts, open_ = symbols[keep], starts[keep], open_[keep][:-1]
        open_ &= ~last[starts[1:]]
    while (inner := ~last[starts[1:]]).any():
        place = np.arange(len(starts))
        opened = np.maximum.accumulate(np.where(last[starts], place, 0))
        chosen = np.flatnonzero(inner & ((place - opened)[:-1] % 2 == 0))
        found.append(_in_symbols(codes, prefixes, starts, chosen, np.arange(len(chosen))))
        keep = np.ones(len(starts), bool)
        keep[chosen + 1] = False
        starts = starts[keep]
    return _merged(np.concatenate(found))


def _in_symbols(codes: np.ndarray, prefixes: np.ndarray, starts: np.ndarray, chosen: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Stretches across the boundaries of the symbols made at the ``chosen`` places, wherever these stand.

    Equal symbols have one ``kind``, numbered by first appearance; the first one is searched."""
    first, middle = starts[chosen], starts[chosen + 1]
    end = np.append(starts, len(codes))[chosen + 2]
    example = np.flatnonzero(kind > np.maximum.accumulate(np.concatenate([[-1], kind[:-1]])))
    example = example[(end - first)[example] >= MIN_WORDS]
    runs = _across(codes, prefixes, first[example], middle[example], end[example])
    if not len(runs):
        return runs[:, 1:]
    return _everywhere(runs, first, example, kind)


def _everywhere(runs: np.ndarray, first: np.ndarray, example: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The stretches found in one example of each symbol, at all places where the symbol stands."""
    wanted = np.zeros(int(kind.max()) + 1, bool)
    wanted[kind[example[runs[:, 0]]]] = True
    same = np.flatnonzero(wanted[kind])
    same = same[np.argsort(kind[same], kind="stable")]
    low, high = (np.searchsorted(kind[same], kind[example[runs[:, 0]]], side) for side in ("left", "right"))
    counts = high - low
    row = np.repeat(np.arange(len(runs)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    moved = first[same[low[row] + nth]] - first[example[runs[row, 0]]]
    return np.stack([runs[row, 1] + moved, runs[row, 2] + moved, runs[row, 3]], 1)


def _merged(runs: np.ndarray) -> np.ndarray:
    """Union of stretches of one period that share at least a period, each under its smallest period."""
    if not len(runs):
        return runs
    start, end, period = runs[np.lexsort((runs[:, 1], runs[:, 0], runs[:, 2]))].T
    # Ends grow within a period; the offset keeps periods apart.
    offset = period * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + offset)
    new = np.ones(len(start), bool)
    new[1:] = start[1:] + period[1:] + offset[1:] > reach[:-1]
    new[1:] |= period[1:] != period[:-1]
    opens = np.flatnonzero(new)
    stop = np.maximum.reduceat(end, opens)
    start, period = start[opens], period[opens]
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    runs = np.stack([start, stop, period], 1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


_RESULT = pa.struct(
    [
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)


def _slice_result(texts: hashing.Texts) -> pa.Array:
    words = hashing.split_words(texts)
    codes = hashing.range_hashes(hashing.prefix_hashes(texts.data), words.starts, words.ends)
    runs = find_runs(codes, words.bounds)
    owner = np.searchsorted(words.bounds, runs[:, 0], "right") - 1
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    collapsed = []
    for i in range(len(texts)):
        own = texts.text(i).split()
        if edges[i] < edges[i + 1]:
            kept = np.ones(len(own), bool)
            for start, end, period in (runs[edges[i] : edges[i + 1]] - [words.bounds[i], words.bounds[i], 0]).tolist():
                kept[start + period : end] = False
            own = [own[k] for k in np.flatnonzero(kept)]
        collapsed.append(b" ".join(own).decode())
    columns = [runs[:, 0] - words.bounds[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    items = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), items)
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"])


def with_periodic_runs(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """Add a struct ``into`` of ``runs, collapsed`` to every document.

    ``runs`` lists the maximal stretches of at least 24 words and three periods: ``start`` (number
    of the first word), ``length`` and smallest ``period``, in words, by start and period.
    ``collapsed`` is the text with each stretch cut to its first period and words joined by one
    space.  Words are runs of characters other than white space, compared exactly.  Null and empty
    texts have no runs and an empty ``collapsed``; repeated rows are each treated alike.  Whole texts
    are searched; a text longer than a slice is held in memory by itself.  A column already called
    ``into`` is replaced."""

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        parts = [_slice_result(part) for _, _, part in hashing.text_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], _RESULT)

    return docs.withColumn(into, search(F.col(f"`{text}`")))


def run_report(docs: DataFrame, repetition: Column) -> DataFrame:
    """Per document: number of runs, the run with most periods, and digests of all runs and of the
    collapsed text.  Among runs with equally many periods the first in the text counts."""
    runs = repetition["runs"]
    ranked = F.transform(
        runs, lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))
    )
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_min(ranked)
    return docs.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(repetition["collapsed"], 256).alias("collapsed_sha256"),
    )
