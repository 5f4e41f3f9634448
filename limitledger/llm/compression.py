"""Keep or reject documents by how well they compress.

Ordinary prose compresses within a narrow band that depends on its length.  Repeated text
compresses far better, random text hardly at all.  Each document is compressed whole with
zstandard, and again in fixed chunks so that one repetitive part of a long text shows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitledger.llm import hashing

# For texts of at least so many bytes: the lowest and highest ratio of plain to compressed size.
BANDS = (
    (0, 0.0, float("inf")),
    (64, 0.8, 1.50),
    (128, 1.02, 1.85),
    (256, 1.20, 1.95),
    (512, 1.32, 2.08),
    (1024, 1.45, 2.25),
    (2048, 1.50, 2.33),
    (4096, 1.55, 2.46),
    (8192, 1.60, 2.54),
    (16384, 1.60, 2.65),
    (32768, 1.60, 2.90),
    (65536, 1.60, 3.10),
    (131072, 1.60, 3.30),
)


@dataclass(frozen=True)
class CompressionRules:
    """Limits of the verdict; the three base limits reject a text before compression counts."""

    bands: tuple[tuple[int, float, float], ...] = BANDS
    chunk_bytes: int = 4096
    max_bad_chunks: float = 0.3
    min_words: int = 10
    max_repeat_percent: int = 20
    level: int = 3


MEASURES = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("ratio", pa.float64()),
        ("bad_chunks", pa.float64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
    ]
)
_SPARK_MEASURES = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "ratio:double,bad_chunks:double,base_failed:boolean,kept:boolean>"
)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW = 5


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _later_copies(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys seen earlier with the same owner, and of all keys seen twice or more there."""
    own = hashing.mix(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later, repeated = np.zeros(len(own), bool), np.zeros(len(own), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return later, repeated


def _base_counts(texts: hashing.Texts) -> dict[str, np.ndarray]:
    data, offsets = texts.data, texts.offsets
    prefixes = hashing.prefix_hashes(data)
    words = hashing.split_words(texts)
    in_words = ~hashing.WHITESPACE[data] & ((data & 0xC0) != 0x80)

    runs, index = hashing.window_hashes(hashing.range_hashes(prefixes, words.starts, words.ends), words.bounds, _WINDOW)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    _, repeated = _later_copies(runs, owner[index])
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, index[repeated], 1)
    np.add.at(edges, index[repeated] + _WINDOW, -1)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.searchsorted(breaks, line_starts)
    line_ends = np.where(line_ends < len(breaks), np.append(breaks, len(data))[line_ends], len(data))
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = np.minimum(line_ends, offsets[line_owner + 1])
    has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[has_word], line_ends[has_word], line_owner[has_word]
    copies, _ = _later_copies(hashing.range_hashes(prefixes, line_starts, line_ends), line_owner)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": _sums(in_words, offsets),
        "n_symbols": _sums(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_owner[copies], minlength=len(texts)),
        "n_repeat_words": _sums(np.cumsum(edges[:-1]) > 0, words.bounds),
    }


def _outside(length: int, compressed: int, rules: CompressionRules) -> bool:
    """Whether a ratio lies outside the band for its length."""
    low, high = next((low, high) for least, low, high in reversed(rules.bands) if length >= least)
    return not low <= length / compressed <= high


def _measure(column: pa.Array, rules: CompressionRules) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=rules.level)
    parts = []
    for _, _, texts in hashing.text_slices(column):
        counts = _base_counts(texts)
        failed = (counts["n_words"] < rules.min_words) | (
            100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
        )
        ratio, bad, kept = np.zeros(len(texts)), np.zeros(len(texts)), ~failed
        for i in range(len(texts)):
            text = texts.text(i)
            if not text:
                continue
            size = len(packer.compress(text))
            ratio[i] = len(text) / size
            chunks = [text[k : k + rules.chunk_bytes] for k in range(0, len(text), rules.chunk_bytes)]
            if len(chunks) > 1:
                bad[i] = np.mean([_outside(len(c), len(packer.compress(c)), rules) for c in chunks])
            kept[i] &= not _outside(len(text), size, rules) and bad[i] <= rules.max_bad_chunks
        values = [*counts.values(), ratio, bad, failed, kept]
        parts.append(pa.StructArray.from_arrays([pa.array(v).cast(f.type) for v, f in zip(values, MEASURES)], fields=list(MEASURES)))
    return pa.concat_arrays(parts) if parts else pa.array([], MEASURES)


def with_compression_verdict(
    docs: DataFrame, text: str = "text", into: str = "verdict", rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Add a struct column with the measures of each whole text and whether to keep it.

    ``kept`` is false for texts with too few words, with too large a share of words in
    repeated five-word windows, or with a compression ratio outside the band for their
    length, over the whole text or over more than ``max_bad_chunks`` of its chunks.  A null
    or empty text has zero counts and is not kept.  A column named ``into`` is replaced; all
    others pass through, repeated rows included.
    """

    @F.arrow_udf(_SPARK_MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        return _measure(texts, rules)

    return docs.withColumn(into, measure(F.col(text)))
