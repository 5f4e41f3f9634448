"""Nearest vectors by an adaptive scan of the dimensions.

Vectors are grouped around centroids.  A query looks only into the nearest groups, where the
randomly rotated vectors are read a block of columns at a time: the distance so far, scaled to
all columns, tells early and with high confidence that a candidate cannot be among the nearest.
The survivors' distances are computed on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16
CONFIDENCE = 2.1
PART_ROWS = 4000


@dataclass
class VectorIndex:
    """A random rotation and the centroids of the groups, fitted on a bounded sample."""

    rotation: np.ndarray
    centroids: np.ndarray


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of all rows whose vector is neither null nor zero and has finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    return rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def fit_index(vectors: DataFrame, sample_rows: int = 20000, group_rows: int = 500, most_groups: int = 4096) -> VectorIndex:
    """Place centroids by k-means on at most ``sample_rows`` vectors, chosen by a hash of their id.

    Only vectors of the sample's commonest length (the shortest among equals) are indexed."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    if not len(rows):
        return VectorIndex(np.eye(1), np.zeros((1, 1)))
    lengths = rows["vector"].map(len)
    sample = np.array(rows["vector"][lengths == lengths.mode()[0]].tolist())
    random = np.random.Generator(np.random.PCG64(3))
    groups = int(min(max(vectors.count() // group_rows, 1), most_groups, max(len(sample) // 8, 1)))
    centroids = sample[random.choice(len(sample), groups, replace=False)]
    for _ in range(8):
        nearest = _squares(sample, centroids).argmin(1)
        counts = np.bincount(nearest, minlength=groups)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    rotation, _ = np.linalg.qr(random.standard_normal((sample.shape[1], sample.shape[1])))
    return VectorIndex(rotation, centroids)


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def _scan(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple]:
    """The ``k`` nearest vectors of one group for each query, with early abandonment."""
    turned, size = vectors @ rotation, vectors.shape[1]
    for q, (query, turned_query) in enumerate(zip(queries, queries @ rotation)):
        left = np.flatnonzero(ids != own[q])
        first = left[: 8 * k]
        limit = np.partition(((turned[first] - turned_query) ** 2).sum(1), k - 1)[k - 1] if len(first) >= k else np.inf
        partial = np.zeros(len(left))
        for start in range(0, size, BLOCK):
            stop = min(start + BLOCK, size)
            partial = partial + ((turned[left, start:stop] - turned_query[start:stop]) ** 2).sum(1)
            slack = 1.0 if stop == size else stop / size * (1 + CONFIDENCE / np.sqrt(stop)) ** 2
            # The relative margin covers rounding; the k best so far stay whatever the test says.
            bound = limit * slack * (1 + 1e-9)
            near = partial <= bound
            if near.sum() < k:
                near = partial <= (np.partition(partial, k - 1)[k - 1] if len(partial) > k else np.inf)
            left, partial = left[near], partial[near]
        score = np.sqrt(((vectors[left] - query) ** 2).sum(1))
        for i in np.lexsort((ids[left], score))[:k]:
            yield own[q], ids[left[i]], score[i]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, probe_share: float = 0.75, least_probes: int = 8) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    Both tables come from ``usable_vectors``; ids are unique.  A query never finds the vector
    with its own id.  Ties go to the smaller id.  A query looks into ``probe_share`` of all
    groups, ``least_probes`` at least, and further ones until they hold more than ``k``
    vectors.  Vectors of another length than the index's take no part.  Large groups are
    split, so one frequent vector does not fill a task.
    """
    index = fit_index(vectors)
    size, shared = index.rotation.shape[0], vectors.sparkSession.sparkContext.broadcast(index)
    fits = F.size("vector") == size

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                group = _squares(points, shared.value.centroids).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group)], ["vec_id", "vector", "group"])

    grouped = vectors.where(fits).mapInArrow(assign, "vec_id long, vector array<double>, group long")
    sizes = np.zeros(len(index.centroids), np.int64)
    for row in grouped.groupBy("group").count().collect():
        sizes[row["group"]] = row["count"]
    parts = np.maximum(-(-sizes // PART_ROWS), 1)
    probes = max(least_probes, int(np.ceil(probe_share * len(sizes))))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                vector = batch.column(1)[i].as_py()
                order = _squares(np.array([vector]), shared.value.centroids)[0].argsort(kind="stable")
                enough = int(np.searchsorted(np.cumsum(sizes[order]), k + 1)) + 1
                cells = [(g, p) for g in order[: max(probes, enough)].tolist() if sizes[g] for p in range(parts[g])]
                columns = [pa.array([batch.column(0)[i].as_py()] * len(cells), pa.int64()), pa.array([vector] * len(cells), pa.list_(pa.float64()))]
                columns += [pa.array([c[j] for c in cells], pa.int64()) for j in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vector", "group", "part"])

    part_of = F.get(F.lit(parts.tolist()), F.col("group").cast("int"))
    cells = grouped.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_of))
    asked = queries.where(fits).mapInArrow(probe, "query_id long, vector array<double>, group long, part long")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            points, wanted = np.array(right["vector"].tolist()), np.array(left["vector"].tolist())
            rows = list(_scan(wanted, points, right["vec_id"].to_numpy(), shared.value.rotation, left["query_id"].to_numpy(), k))
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = asked.groupBy("group", "part").cogroup(cells.groupBy("group", "part")).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
