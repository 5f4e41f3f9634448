"""Find near copies of documents with min-max hashing.

A document is the set of its five-word shingles.  Each permutation of the shingles gives two
signature values, the smallest and the largest, so half as many permutations suffice.  Bands of
four values put likely copies in a common bucket.  Every member of a bucket is compared with
two pivots of the bucket on the full shingle sets, and confirmed links join documents into
components.  That settles most buckets with work in proportion to the documents.

Where members of one bucket still belong to several components, those outside the largest one
are compared with all members, block by block, so that no link between two components is
missed.  The members of the largest component are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitledger.llm import hashing
from limitledger.llm.components import smallest_reachable
from limitledger.llm.storage import stored

SHINGLE_WORDS = 5
PERMUTATIONS = 50
BAND_VALUES = 4

# Documents on either side of one block of comparisons.
BLOCK_DOCS = 2048

# Most rows whose keys are sent to all tasks to pick out their sets; beyond, the sets are shuffled.
BROADCAST_ROWS = 1_000_000

# Shingles that a block compares at once.
BLOCK_SHINGLES = 8192

_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(1, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)


def shingle_sets(texts: hashing.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and bounds: text i has values[bounds[i]:bounds[i + 1]].

    A text with fewer than five words is one shingle; a text without words has none.
    """
    lower = hashing.Texts(hashing.LOWER[texts.data], texts.offsets)
    words = hashing.split_words(lower)
    hashes = hashing.range_hashes(hashing.prefix_hashes(lower.data), words.starts, words.ends)
    values, index = hashing.window_hashes(hashes, words.bounds, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[index]
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = [hashing.mix(np.array([_sequence(hashes[words.bounds[i] : words.bounds[i + 1]])], np.uint64))[0] for i in short]
    values = np.concatenate([values, np.array(whole, np.uint64)])
    owner = np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def _sequence(words: np.ndarray) -> int:
    """One number for a short sequence of word hashes."""
    total = len(words)
    for word in words.tolist():
        total = (total * 0x9E3779B97F4A7C15 + word) % (1 << 64)
    return total


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minima and then maxima under every permutation; rows of empty sets are 0."""
    out = np.zeros((len(bounds) - 1, 2 * PERMUTATIONS), np.uint32)
    filled = np.diff(bounds) > 0
    if filled.any():
        starts, short = bounds[:-1][filled], (values >> np.uint64(32)).astype(np.uint32)
        for k in range(PERMUTATIONS):
            permuted = short * _FACTORS[k] + _SHIFTS[k]
            out[filled, k] = np.minimum.reduceat(permuted, starts)
            out[filled, PERMUTATIONS + k] = np.maximum.reduceat(permuted, starts)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in hashing.text_slices(batch.column(1)):
            values, bounds = shingle_sets(texts)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(hashing.mix(values + np.uint64(salt)))]) for salt in (1, 2)]
            signature = signatures(values, bounds).reshape(len(texts), -1, BAND_VALUES).astype(np.uint64)
            bands = np.full(signature.shape[:2], 17, np.uint64) + np.arange(signature.shape[1], dtype=np.uint64)
            for k in range(BAND_VALUES):
                bands = hashing.mix(bands * np.uint64(31) + signature[:, :, k])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), bands.shape[1])
            columns = [batch.column(0)[first:end], pa.array(np.diff(bounds)), *[pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]]
            yield pa.RecordBatch.from_arrays([*columns, lists.cast(pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in hashing.text_slices(batch.column(1)):
            values, bounds = shingle_sets(texts)
            packed = [values[bounds[i] : bounds[i + 1]].tobytes() for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(packed, pa.binary())], ["doc_id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("set_a", "set_b")).select("a", "b")


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set on the left shares with each on the right."""
    found = np.intersect1d(*[np.unique(np.concatenate(side)) for side in (left, right)], assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(found), BLOCK_SHINGLES):
        shingles = found[start : start + BLOCK_SHINGLES]
        sides = []
        for sets in (left, right):
            rows, values = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)
            column = np.minimum(np.searchsorted(shingles, values), len(shingles) - 1)
            held = shingles[column] == values
            side = np.zeros((len(sets), len(shingles)), np.float32)
            side[rows[held], column[held]] = 1
            sides.append(side)
        counts += sides[0] @ sides[1].T
    return counts


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """The components that links within a block join, each with the smallest it reaches there."""
    outside, inside = block.column("outside").to_numpy(), block.column("inside").to_numpy()
    root, sets = block.column("root").to_numpy(), [np.frombuffer(x, np.uint64) for x in block.column("shingles").to_pylist()]
    sides = [np.flatnonzero(outside), np.flatnonzero(inside)]
    if not all(map(len, sides)):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    shared = _shared_counts(*[[sets[i] for i in side] for side in sides])
    sizes = np.array([len(x) for x in sets])
    linked = 100 * shared >= percent * (sizes[sides[0]][:, None] + sizes[sides[1]] - shared)
    names, place = np.unique(root, return_inverse=True)
    least, above, below = np.arange(len(names)), place[sides[0]], place[sides[1]]
    while True:
        before = least.copy()
        np.minimum.at(least, above, np.where(linked, least[below], len(names)).min(1))
        np.minimum.at(least, below, np.where(linked, least[above][:, None], len(names)).min(0))
        if (before == least).all():
            break
    joined = least < np.arange(len(names))
    return pa.table({"a": names[joined], "b": names[least[joined]]})


def _links_between(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the components found so far, from buckets that hold several of them.

    ``members`` are ``band, key, node, root``."""
    bucket = ["band", "key"]
    parts = members.groupBy(*bucket, "root").count().groupBy(*bucket).agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"), F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("others"),
    ).where("others > 0")
    sized = members.join(parts, bucket).withColumn("other", F.col("root") != F.col("largest"))
    blocks = [F.ceil(F.col(c) / BLOCK_DOCS).cast("int") for c in ("others", "size")]
    own = [F.pmod(F.xxhash64("node"), n).cast("int") for n in blocks]
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    yes, no, one = F.lit(True), F.lit(False), blocks[1] == 1

    def shape(rows: DataFrame, outside: Column, inside: Column, x: Column, y: Column) -> DataFrame:
        columns = {"outside": outside, "inside": inside, "x": x, "y": y}
        return rows.select(*bucket, "node", "root", *[c.alias(n) for n, c in columns.items()])

    tiles = stored(
        shape(sized.where(one), F.col("other"), yes, F.lit(0), F.lit(0))
        .union(shape(sized.where(~one & F.col("other")), yes, no, own[0], every(blocks[1])))
        .union(shape(sized.where(~one), no, yes, every(blocks[0]), own[1]))
    )
    sets = sets.withColumnRenamed("doc_id", "node")
    if tiles.count() <= BROADCAST_ROWS:
        sets = sets.join(F.broadcast(tiles.select("node").distinct()), "node", "left_semi")

    def compare(block: pa.Table) -> pa.Table:
        return _block_links(block, percent)

    return tiles.join(sets, "node").groupBy(*bucket, "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """The component of near copies that each document belongs to.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the shingle set, the
    smallest ``doc_id`` reachable over links of at least ``percent`` per cent of similarity,
    and whether that is the document itself.  Words are runs of characters other than white
    space, with A to Z in lower case.  Null and empty texts have no shingles and link with
    nothing.  ``doc_id`` is an integer key without nulls; other columns are left out.

    Documents with equal sets are one before the search.  A link between different sets is missed
    only if none of their 25 bands agrees (under 1 in 10,000 at the limit of similarity).
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketch = stored(plain.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    classes = sketch.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("node")
    )
    members = classes.select("node", F.posexplode("bands").alias("band", "key"))
    mixed = F.struct(F.xxhash64("node", "band").alias("turn"), "node")
    pivots = members.groupBy("band", "key").agg(
        F.count("*").alias("size"), F.min("node").alias("first"), F.min(mixed)["node"].alias("other")
    ).where("size > 1")
    met = stored(members.join(pivots, ["band", "key"]))
    pairs = stored(
        met.select(F.col("node").alias("b"), F.explode(F.array("first", "other")).alias("a")).where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(plain.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(_sets, "doc_id long, shingles binary"))
    roots = smallest_reachable(_confirmed(pairs, sets, percent))
    rooted = classes.drop("bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # A bucket of two is settled by its pivots.
    members = met.where("size > 2").select("band", "key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    joined = smallest_reachable(_links_between(members, sets, percent)).toDF("root", "joined")
    named = rooted.drop("node").join(joined, "root", "left").select("set_a", "set_b", F.coalesce("joined", "root").alias("root"))
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return (
        sketch.drop("bands").join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
