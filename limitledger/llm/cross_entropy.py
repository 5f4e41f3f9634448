"""Score documents by how much better a target model predicts them than a background model.

Both n-gram models count words and word pairs by their full hashes, so the counts grow with the
texts.  The background model counts those of all documents, the target model those of the
target documents.  The difference of the two losses per word is low for text that resembles the
target.

Texts are kept in slices.  Each slice sends every distinct word and pair once to the shard that
its hash belongs to, the shards add up the counts of all slices, and each slice gets back what
the others counted.  A word that all documents hold therefore costs one entry per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitledger.llm import hashing
from limitledger.llm.storage import stored

SLICE_BYTES = 3 << 20
# Text whose words and pairs one shard counts, on average.
SHARD_BYTES = 8 << 20
# Text whose bytes are hashed at once; a hash takes eight times the room of its byte.
HASHED_BYTES = 1 << 20


def _pack(values: np.ndarray) -> bytes:
    """64-bit values, compressed byte by byte of equal weight, so that small ones take little room."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice of texts, with the documents' ids."""
    packer = zstandard.ZstdCompressor(level=6)
    for batch in batches:
        for first, end, texts in hashing.text_slices(batch.column(1), SLICE_BYTES):
            ids = pa.ListArray.from_arrays(pa.array([0, end - first], pa.int32()), batch.column(0)[first:end])
            packed = [packer.compress(part.tobytes()) for part in (texts.offsets, texts.data)]
            columns = [ids, pa.array([len(texts.data)]), *[pa.array([part], pa.binary()) for part in packed]]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "size", "offsets", "data"])


def _opened(row: dict) -> tuple[np.ndarray, hashing.Texts]:
    """Whether each text of a slice is a target, and the texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    texts = hashing.Texts(np.frombuffer(unpack(row["data"]), np.uint8), np.frombuffer(unpack(row["offsets"]), np.int64))
    flags = np.zeros(len(texts), bool)
    flags[row["targets"] or []] = True
    return flags, texts


def _word_hashes(data: np.ndarray, words: hashing.Words) -> np.ndarray:
    """The hash of every word, worked out for a stretch of text at a time."""
    hashes, first = np.zeros(len(words.starts), np.uint64), 0
    while first < len(hashes):
        start = words.starts[first]
        end = max(int(np.searchsorted(words.ends, start + HASHED_BYTES, "right")), first + 1)
        prefixes = hashing.prefix_hashes(data[start : words.ends[end - 1]])
        hashes[first:end] = hashing.range_hashes(prefixes, words.starts[first:end] - start, words.ends[first:end] - start)
        first = end
    return hashes


def _grams(texts: hashing.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the places among them of all words, pairs and starts, those of the
    words before, and the bounds of each text's words.

    Words have even hashes and pairs odd ones; 0 stands for the start of a text.
    """
    words = hashing.split_words(texts)
    hashes = _word_hashes(texts.data, words)
    starts = words.bounds[:-1][np.diff(words.bounds) > 0]
    before = np.zeros_like(hashes)
    before[1:] = hashes[:-1]
    before[starts] = 0
    pairs = hashing.mix(hashes + before * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    distinct, places = np.unique(np.concatenate([hashes & ~np.uint64(1), pairs, np.zeros(len(starts), np.uint64)]), return_inverse=True)
    earlier = np.zeros(len(hashes), np.int64)
    earlier[1:] = places[: max(len(hashes) - 1, 0)]
    earlier[starts] = 0
    return distinct, places, earlier, words.bounds


def _own_counts(flags: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often a slice holds each of its distinct hashes, in all texts and in the targets."""
    chosen = np.repeat(flags, np.diff(bounds))
    chosen = np.concatenate([chosen, chosen, flags[np.diff(bounds) > 0]])
    return np.bincount(places), np.bincount(places[chosen], minlength=places.max(initial=-1) + 1)


def _add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts in all other slices of the hashes in one shard, for each slice in the order it sent them."""
    rows = [row for part in parts for row in part.to_pylist()]
    hashes = [np.cumsum(_unpack(row.pop("steps"), np.uint64), dtype=np.uint64) for row in rows]
    ends = np.cumsum([len(h) for h in hashes])
    hashes = np.concatenate(hashes)
    distinct, places = np.unique(hashes, return_inverse=True)
    del hashes
    is_pair = distinct % np.uint64(2) == 1
    sums = [np.bincount(places, np.concatenate([_unpack(row[name]) for row in rows]), len(distinct)).astype(np.int64) for name in ("n", "n_target")]
    shared = [int((~is_pair).sum()), *[int(s[is_pair].sum()) for s in sums]]
    for row, start, end in zip(rows, [0, *ends], ends):
        others = [_pack(s[places[start:end]] - _unpack(row[name])) for s, name in zip(sums, ("n", "n_target"))]
        columns = [[row["slice"]], [row["shard"]], *[[value] for value in others + shared]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slice", "shard", "n", "n_target", "vocabulary", "words", "target_words"])


def _losses(counts: np.ndarray, own: np.ndarray, places: tuple[np.ndarray, ...], total: int, vocabulary: int) -> np.ndarray:
    """Bits per word when the word itself (``own``) is taken out of the counts."""
    words, before, pairs = places
    alone = (np.maximum(counts[words] - own, 0) + 0.5) / (total - own + 0.5 * vocabulary)
    after = np.maximum(counts[pairs] - own, 0) / np.maximum(counts[before] - own, 1)
    return -np.log2(0.4 * np.minimum(after, 1) + 0.6 * alone)


def loss_differences(docs: DataFrame, targets: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Loss per word under both models and their difference: low means close to the target.

    Returns ``doc_id, n_words, target_loss, background_loss, difference``.  Both models learn
    from ``docs``; ``targets`` has a column ``doc_id`` that names the target documents.  Ids may
    repeat on either side, and a null one names nothing.  Each word is predicted by counts that leave it
    out, so a target document gains nothing from itself.  A text without words, null included,
    has null losses.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = plain.schema["doc_id"].dataType.simpleString()
    slices = stored(plain.mapInArrow(_slices, f"ids array<{kind}>, size long, offsets binary, data binary"))
    slices = slices.withColumn("slice", F.monotonically_increasing_id())
    # Targets grow with the documents: they meet the ids, and only places within a slice meet the texts.
    named = slices.select("slice", F.posexplode("ids").alias("place", "doc_id")).join(targets.select("doc_id").hint("merge"), "doc_id", "left_semi")
    marks = named.groupBy("slice").agg(F.collect_list("place").alias("targets"))
    marked = slices.join(marks.hint("merge"), "slice", "left")
    shards = 1 + (slices.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES
    limits = np.array([(shard << 64) // shards for shard in range(shards)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                flags, texts = _opened(row)
                distinct, places, _, bounds = _grams(texts)
                counts = _own_counts(flags, places, bounds)
                edges = [*np.searchsorted(distinct, limits), len(distinct)]
                parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
                steps = [_pack(np.diff(distinct[part], prepend=np.uint64(0))) for part in parts]
                columns = [[row["slice"]] * shards, list(range(shards)), steps, *[[_pack(c[part]) for part in parts] for c in counts]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slice", "shard", "steps", "n", "n_target"])

    def score(answers: pa.Table, asked: pa.Table) -> pa.Table:
        flags, texts = _opened(asked.select(["targets", "offsets", "data"]).to_pylist()[0])
        _, places, before, bounds = _grams(texts)
        rows, n = sorted(answers.to_pylist(), key=lambda row: row["shard"]), np.diff(bounds)
        vocabulary = sum(row["vocabulary"] for row in rows)
        at = (places[: len(before)], before, places[len(before) : 2 * len(before)])
        own, losses = np.repeat(flags, n).astype(np.int64), []
        here, here_target = _own_counts(flags, places, bounds)
        for name, total, left_out, known in (("n_target", "target_words", own, here_target), ("n", "words", np.ones_like(own), here)):
            counts = known + np.concatenate([_unpack(row[name]) for row in rows])
            each = _losses(counts, left_out, at, sum(row[total] for row in rows), vocabulary)
            losses.append(np.diff(np.concatenate([[0], np.cumsum(each)])[bounds]) / np.maximum(n, 1))
        ids = asked.column("ids").combine_chunks().flatten()
        return pa.table([ids, pa.array(n), *[pa.array(loss, mask=n == 0) for loss in losses]], ["doc_id", "n_words", "target_loss", "background_loss"])

    asked = marked.mapInArrow(ask, "slice long, shard long, steps binary, n binary, n_target binary")
    answers = asked.groupBy("shard").applyInArrow(
        _add_up, "slice long, shard long, n binary, n_target binary, vocabulary long, words long, target_words long"
    )
    scored = answers.groupBy("slice").cogroup(marked.groupBy("slice")).applyInArrow(
        score, f"doc_id {kind}, n_words long, target_loss double, background_loss double"
    )
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
