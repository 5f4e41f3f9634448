"""Pack documents into training sequences of fixed length with little padding.

Documents become token ids and are cut into pieces.  Choosing which pieces share a sequence is
a cutting-stock problem: a linear program over patterns (how many pieces of each length fill
one sequence), whose columns a knapsack search generates.  It is solved on the histogram of
piece lengths, which has at most one entry per length however many documents there are; the
patterns are then dealt to the ranked pieces in one distributed join.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limitledger.llm import hashing
from limitledger.llm.ranking import rank_in_groups

# How byte-level BPE cuts a text before it merges bytes, and the id of its one special token.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL = {"<|endoftext|>": 50256}
# The linear program counts lengths in units of this many tokens; a piece is rounded up.
UNIT = 8


@lru_cache(maxsize=2)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_pieces(
    docs: DataFrame, length: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text",
    ranks_file: str | None = None,
) -> DataFrame:
    """Token ids of every whole text plus ``end_id``, cut into pieces of at most ``length``.

    Returns ``doc_id, start, length, doc_tokens, tokens``, the ids as little-endian unsigned
    32-bit values.  ``ranks_file`` holds the vocabulary as ranks and must be readable on every
    executor; by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    A null text counts as empty and becomes one piece that holds only ``end_id``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in batches:
            for first, end, texts in hashing.text_slices(batch.column(1)):
                rows = []
                for i, doc in enumerate(batch.column(0)[first:end].to_pylist()):
                    ids = encoding.encode(texts.text(i).decode(), allowed_special="all")
                    ids = np.array([*ids, end_id], "<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        rows.append((doc, start, len(piece), len(ids), piece.tobytes()))
                columns = [pa.array(values) for values in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "tokens"])

    schema = "doc_id long, start long, length long, doc_tokens long, tokens binary"
    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(cut, schema)


def _best_pattern(values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of widths that fits; ``values[w]`` is the value of width w."""
    best, choice = np.zeros(room + 1), np.zeros(room + 1, int)
    for size in range(1, room + 1):
        gains = values[1 : size + 1] + best[size - 1 :: -1]
        choice[size] = np.argmax(gains) + 1
        best[size] = gains[choice[size] - 1]
    counts, left = np.zeros(room + 1, int), room
    while left > 0:
        counts[choice[left]] += 1
        left -= choice[left]
    return best[room], counts


def cutting_patterns(demand: np.ndarray, tolerance: float = 1e-3, max_steps: int = 1500) -> list[tuple[dict[int, int], int]]:
    """Patterns and how often to use each, so that all pieces are placed.

    ``demand[w]`` is the number of pieces of width w; a sequence has room for
    ``len(demand) - 1``.  Columns are generated until the program is within ``tolerance`` of
    its lower bound, give or take one sequence, or for ``max_steps``; every step leaves a valid
    solution.  Whole uses come from rounding down, and the few pieces left over are
    placed largest first.
    """
    room = len(demand) - 1
    widths = np.flatnonzero(demand)
    if not len(widths):
        return []
    # Slightly uneven demands keep the simplex steps from stalling on ties.
    wanted = demand[widths] + np.random.Generator(np.random.PCG64(1)).uniform(0.01, 0.5, len(widths))
    basis = np.zeros((len(widths), len(widths)))
    np.fill_diagonal(basis, room // widths)
    inverse = np.diag(1.0 / (room // widths))
    uses, steps, bound = inverse @ wanted, 0, widths @ wanted / room
    while steps < max_steps:
        steps += 1
        prices = np.zeros(room + 1)
        prices[widths] = np.maximum(inverse.sum(0), 0)
        value, counts = _best_pattern(np.where(prices > 0, prices, -1e-9), room)
        bound = max(bound, prices[widths] @ wanted / value)
        if value <= 1 + 1e-9 or uses.sum() <= (1 + tolerance) * bound + 1:
            break
        column = np.where(prices[widths] > 0, counts[widths], 0).astype(float)  # worthless widths only fill gaps
        change = inverse @ column
        ratios = np.where(change > 1e-7, uses / np.where(change > 1e-7, change, 1), np.inf)
        close = ratios <= ratios.min() + 1e-7 * (1 + ratios.min())
        leaves = int(np.argmax(np.where(close, change, 0)))  # a large pivot keeps the inverse exact
        uses = np.maximum(uses - ratios[leaves] * change, 0)
        uses[leaves] = ratios[leaves]
        basis[:, leaves] = column
        pivot = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, pivot)
        inverse[leaves] = pivot
    left, found = demand.astype(int).copy(), []
    for k in np.argsort(-uses):
        pattern = basis[:, k].astype(int)
        filled = pattern > 0
        times = int(min(np.floor(uses[k] + 1e-9), (left[widths][filled] // pattern[filled]).min()))
        if times > 0:
            found.append(({int(w): int(n) for w, n in zip(widths[filled], pattern[filled])}, times))
            left[widths] -= times * pattern
    while left.any():
        free, pattern = room, {}
        while free > 0 and left[: free + 1].any():
            width = int(np.flatnonzero(left[: free + 1])[-1])
            number = min(int(left[width]), free // width)
            pattern[width] = number
            left[width] -= number
            free -= number * width
        found.append((pattern, 1))
    return found


def pack_pieces(pieces: DataFrame, order: list[str], room: int = 2048, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and the piece's ``offset`` in its sequence of at most ``room`` tokens.

    ``length`` is from 1 to ``room``; ``order`` names columns that tell the pieces apart.  All
    columns and rows are kept.  Sequences are numbered from 0 without gaps and are filled from
    offset 0 without gaps.  An empty table gives an empty result.  ``pieces`` is read twice, so
    store it first if it is costly.
    """
    unit = UNIT if room % UNIT == 0 else 1
    sized = pieces.withColumn("_width", F.ceil(F.col(length) / unit).cast("int"))
    demand = np.zeros(room // unit + 1, np.int64)
    for row in sized.groupBy("_width").count().collect():
        demand[row["_width"]] = row["count"]
    segments, sequences, placed = [], 0, np.zeros(len(demand), np.int64)
    for pattern, times in cutting_patterns(demand):
        for width, number in pattern.items():
            segments.append((width, int(placed[width]), int(placed[width]) + times * number, number, sequences))
            placed[width] += times * number
        sequences += times
    table = pieces.sparkSession.createDataFrame(segments, "_width int, _first long, _end long, _number long, _base long")
    ranked = rank_in_groups(sized.withColumn("_order", F.struct(*order)), ["_width"], "_order", "_rank").alias("p")
    # At most a few rows per length: the patterns of one histogram.
    dealt = ranked.join(
        F.broadcast(table.alias("s")),
        F.expr("p._width = s._width and p._rank >= s._first and p._rank < s._end"),
    )
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("p._width"), "_rank")
    start = F.sum(length).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(length)
    return (
        dealt.withColumn("sequence_id", F.col("_base") + F.floor((F.col("_rank") - F.col("_first")) / F.col("_number")))
        .withColumn("offset", start.cast("long"))
        .select(*[F.col(f"p.{name}") for name in pieces.columns], "sequence_id", "offset")
    )
