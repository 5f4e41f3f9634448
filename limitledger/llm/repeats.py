"""Remove passages that already occur in an earlier document.

Every position of a text starts a suffix.  Two documents share a passage of 50 bytes where two
suffixes begin with the same 50 bytes.  Suffixes are dealt to tasks by the smallest hash of a
10-byte string among those 50 bytes, so equal beginnings always meet and neighbours mostly
travel together.  Each task sorts its suffixes by hashes that prefix sums of the text give for
any range, and compares the bytes of those that it finds equal.  Texts that lie close together
settle what they share before they are dealt, so a line that most documents hold is sent once
for each stretch of text, not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitledger.llm import hashing

LENGTH = 50
ANCHOR = 10
# Bytes hashed at once, pairs compared at once, and bytes of text for each group of suffixes that meet.
BLOCK = 1 << 18
PAIRS = 1 << 16
SHARD_BYTES = 8 << 20


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of many ranges, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Indices of the keys that occur more than once, equal keys together and in order."""
    if len(keys) < 2:
        return np.zeros(0, np.int64)
    bits = np.uint64(len(keys).bit_length())
    packed = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()  # plain numbers sort several times as fast as an argsort
    same = (packed[1:] ^ packed[:-1]) >> bits == 0
    index = (packed[np.append(same, False) | np.append(False, same)] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return index[np.argsort(keys[index], kind="stable")]


def _same_bytes(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the 50 bytes at ``left`` equal those at ``right``, for many pairs.

    Pairs that step along one common passage share their comparisons.
    """
    new = np.ones(len(left), bool)
    new[1:] = (np.diff(left) != 1) | (np.diff(right) != 1)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(left)))
    sizes = counts + LENGTH - 1
    differing = np.append(0, np.cumsum(data[_ranges(left[first], sizes)] != data[_ranges(right[first], sizes)]))
    at = _ranges(np.cumsum(sizes) - sizes, counts)
    return differing[at + LENGTH] == differing[at]


def _copies(keys: np.ndarray, ids: np.ndarray, firsts: np.ndarray, counts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Suffixes whose first 50 bytes also start in a document with a smaller id, in order.

    Run i holds ``counts[i]`` suffixes of document ``ids[i]``, from ``data[firsts[i]]`` on; ids
    ascend.  ``keys`` holds the hash of every suffix's first 50 bytes, run after run.
    """
    order = _repeated(keys)
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.flatnonzero(new)
    source = np.repeat(order[first], np.diff(np.append(first, len(order))))
    by_place = np.argsort(order)
    order, source = order[by_place], source[by_place]
    ends = np.cumsum(counts)
    run, source_run = np.searchsorted(ends, order, "right"), np.searchsorted(ends, source, "right")
    later = ids[run] > ids[source_run]
    places = firsts - ends + counts
    left, right = (order + places[run])[later], (source + places[source_run])[later]
    same = [_same_bytes(data, left[at : at + PAIRS], right[at : at + PAIRS]) for at in range(0, len(left), PAIRS)]
    return order[later][np.concatenate([np.zeros(0, bool), *same])]


def _as_ranges(found: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges ``doc_id, start, end`` that the suffixes ``found`` cover; run i starts at byte ``starts[i]``."""
    ends = np.cumsum(counts)
    run = np.searchsorted(ends, found, "right")
    who, where = ids[run], found + (starts - ends + counts)[run]
    new = np.ones(len(found), bool)
    new[1:] = (who[1:] != who[:-1]) | (np.diff(where) != 1)
    first = np.flatnonzero(new)
    return who[first], where[first], where[np.append(first[1:], len(found))[: len(first)] - 1] + LENGTH


def _shared_ranges(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, body: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges ``doc_id, start, end`` that a smaller document shares, among runs of suffixes.

    Run i holds ``counts[i]`` suffixes of document ``ids[i]`` from byte ``starts[i]`` on; its
    bytes follow those of the run before it in ``body``.
    """
    sizes = counts + LENGTH - 1
    firsts = np.cumsum(sizes) - sizes
    order = np.argsort(ids, kind="stable")
    ids, starts, counts, sizes, firsts = ids[order], starts[order], counts[order], sizes[order], firsts[order]
    keys, ends = np.empty(counts.sum(), np.uint64), np.cumsum(counts)
    blocks = np.cumsum(sizes) // BLOCK
    edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1)) if len(blocks) else []
    for a, b in zip(edges[:-1], edges[1:]):
        prefixes = hashing.prefix_hashes(body[_ranges(firsts[a:b], sizes[a:b])])
        suffixes = _ranges(np.cumsum(sizes[a:b]) - sizes[a:b], counts[a:b])
        keys[ends[a] - counts[a] : ends[b - 1]] = hashing.range_hashes(prefixes, suffixes, suffixes + LENGTH)
    return _as_ranges(_copies(keys, ids, firsts, counts, body), ids, starts, counts)


def _suffix_runs(texts: hashing.Texts, ids: np.ndarray) -> Iterator[tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]]:
    """Settle what the texts share among themselves, and find what other texts may share.

    ``ids`` ascend.  Yields, for a stretch of the texts at a time, the ranges ``doc_id, start,
    end`` that a smaller document of the stretch shares, and the runs of all other suffixes with
    one anchor: anchor, text, first position and count.
    """
    for low in range(0, len(texts.data) - LENGTH + 1, BLOCK):
        high = min(low + BLOCK, len(texts.data) - LENGTH + 1)
        data = texts.data[low : high + LENGTH - 1]
        owner = np.arange(np.searchsorted(texts.offsets, low, "right") - 1, np.searchsorted(texts.offsets, high))
        firsts = np.maximum(texts.offsets[owner], low) - low
        counts = np.minimum(texts.offsets[owner + 1] - LENGTH + 1, high) - low - firsts
        owner, firsts, counts = owner[counts > 0], firsts[counts > 0], counts[counts > 0]
        if not len(owner):
            continue
        suffixes = _ranges(firsts, counts)
        prefixes = hashing.prefix_hashes(data)
        copies = _copies(hashing.fixed_hashes(prefixes, LENGTH)[suffixes], ids[owner], firsts, counts, data)
        anchors = _window_minima(hashing.fixed_hashes(prefixes, ANCHOR), LENGTH - ANCHOR + 1)
        unsettled = np.zeros(len(anchors), bool)
        unsettled[suffixes] = True
        unsettled[suffixes[copies]] = False
        goes_on = unsettled[1:] & unsettled[:-1] & (anchors[1:] == anchors[:-1])
        begin = np.flatnonzero(unsettled & ~np.append(False, goes_on))
        last = np.flatnonzero(unsettled & ~np.append(goes_on, False))
        settled = _as_ranges(copies, ids[owner], firsts + low - texts.offsets[owner], counts)
        yield settled, (anchors[begin], owner[np.searchsorted(firsts, begin, "right") - 1], begin + low, last - begin + 1)


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, start, end``: byte ranges that start in a document with a smaller id as well.

    Ranges of one document may touch or overlap.  Documents are told apart by ``doc_id``, an
    integer; passages repeated within one document only are not reported.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)  # half the size that the shuffle's own codec reaches

        def row(shard: int, *columns: np.ndarray) -> pa.RecordBatch:
            packed = [pa.array([packer.compress(c.tobytes())], pa.binary()) for c in columns]
            packed += [pa.nulls(1, pa.binary())] * (4 - len(columns))
            return pa.RecordBatch.from_arrays([pa.array([shard]), *packed], ["shard", "ids", "starts", "counts", "body"])

        for batch in batches:
            ids, column = batch.column(0).to_numpy(), batch.column(1)
            if (np.diff(ids) < 0).any():
                order = np.argsort(ids, kind="stable")
                ids, column = ids[order], column.take(pa.array(order))
            for first, end, texts in hashing.text_slices(column, 8 << 20):
                parts = []
                for (who, start, stop), runs in _suffix_runs(texts, ids[first:end]):
                    parts.append(runs)
                    if len(who):
                        yield row(int(who[0] % shards), who, start, stop - start)
                if not parts:
                    continue
                anchor, owner, begin, count = (np.concatenate(c) for c in zip(*parts))
                shard = (hashing.mix(anchor) % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                shard, owner, begin, count = shard[order], owner[order], begin[order], count[order]
                edges = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else []
                for a, b in zip(edges[:-1], edges[1:]):
                    body = texts.data[_ranges(begin[a:b], count[a:b] + LENGTH - 1)]
                    yield row(int(shard[a]), ids[first + owner[a:b]], begin[a:b] - texts.offsets[owner[a:b]], count[a:b], body)

    def match(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        kinds = {"ids": np.int64, "starts": np.int64, "counts": np.int64, "body": np.uint8}
        runs = {name: [np.zeros(0, kind)] for name, kind in kinds.items()}
        for part in parts:
            for row in part.to_pylist():
                columns = {name: np.frombuffer(unpack(row[name]), kind) for name, kind in kinds.items() if row[name] is not None}
                if "body" in columns:
                    for name, values in columns.items():
                        runs[name].append(values)
                else:  # ranges that the texts of one stretch settled among themselves
                    ends = columns["starts"] + columns["counts"]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (columns["ids"], columns["starts"], ends)], ["doc_id", "start", "end"])
        shared = _shared_ranges(*(np.concatenate(runs.pop(name)) for name in kinds))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in shared], ["doc_id", "start", "end"])

    plain = docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit("")))
    dealt = plain.mapInArrow(deal, "shard long, ids binary, starts binary, counts binary, body binary")
    return dealt.groupBy("shard").applyInArrow(match, "doc_id long, start long, end long")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that a passage of 50 bytes from an earlier document covers.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: ``kept`` holds the remaining bytes,
    which may cut a character in two.  Passages are judged on the texts as given.  A null text
    counts as empty, and texts under 50 bytes stay whole.
    """
    spans = repeated_spans(docs, doc_id, text).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("binary")
    def compressed(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=3)
        return pa.array([packer.compress(text.as_py().encode()) for text in texts], pa.binary())

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows, unpack = [], zstandard.ZstdDecompressor().decompress
        for text, found in zip(texts, spans):
            data = np.frombuffer(unpack(text.as_py()), np.uint8)
            steps = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                values = found.values
                np.add.at(steps, values.field("start").to_numpy(), 1)
                np.add.at(steps, values.field("end").to_numpy(), -1)
            removed = np.cumsum(steps[:-1]) > 0
            runs = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
            rows.append({"n_bytes": len(data), "n_removed": int(removed.sum()), "n_spans": runs, "kept": data[~removed].tobytes()})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), compressed(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    return plain.join(spans, "doc_id", "left").select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
