"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, which keeps what is near
in space mostly near in order. Several curves, each over its own projection and shift, miss different
neighbours. Spark range-partitions every order; a query is compared, in full precision, with the vectors
in a window around its own place in each order, and the nearest of all are kept.

How many curves and how wide a window it takes depends on the data. It is measured: for a bounded sample of
queries the true neighbours are found by comparing them with every vector, and of all numbers of curves that
reach the recall asked for the one with the least work is taken. Vectors in groups need a small part of
all comparisons. For vectors without structure no order helps; one curve searched from end to end is then the
cheapest, which compares every query with every vector once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.frames import saved

#: Curves at most, dimensions and bits per dimension of each, vectors and queries per task, and vectors that set the scale.
CURVES, DIMENSIONS, BITS, BLOCK, QUERIES, SCALE_SAMPLE = 16, 8, 7, 8192, 20_000, 10_000
#: Comparisons that take as long as placing a vector on one more curve.
PLACING = 2000


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with unsigned coordinates below ``2**bits``.

    Coordinates are turned bit by bit, from the highest, into the orientation that the curve has in the
    cell reached so far; their Gray code, interleaved, is the place.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def nearest(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and Euclidean distances of the k nearest vectors, ties to the smaller id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(1))
    some = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(distance) > k else np.arange(len(distance))
    best = some[np.lexsort((ids[some], distance[some]))][:k]
    return ids[best], distance[best]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id, vector`` of the rows that can be compared.

    Left out are null ids and vectors, vectors that are zero or hold null or non-finite components, and
    vectors whose number of components is not the most common one.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (size.n if size else 0))


def neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, *, vec_id: str = "vec_id", embedding: str = "embedding",
    recall: float = 0.95, measured: int = 64,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest other vectors found for every query, nearest first.

    ``is_query`` is a condition over ``vec_id``. ``score`` is the Euclidean distance of the original
    vectors in double precision, and ties go to the smaller id. ``recall`` is the part of the true
    neighbours to find, measured on ``measured`` queries. Of equal vectors only the k + 1 with the
    smallest ids can appear in a result, so only they are candidates, and equal queries are searched for once.
    Repeated ids are one vector.
    """
    rows = saved(usable(vectors, vec_id, embedding).dropDuplicates(["vec_id"]).withColumn("is_query", is_query), "vectors")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    asked = rows.where("is_query").select(F.col("vector").alias("_asked")).distinct()
    several = saved(rows.select("vec_id", "vector").withColumn("place", place).where(F.col("place") <= k + 1)
                    .join(asked, F.col("vector") == F.col("_asked"), "left")
                    .select("vec_id", "vector", (F.col("_asked").isNotNull() & (F.col("place") == 1)).alias("asked")), "candidates")
    count = several.count()
    curves = Curves.through(several)
    queries = several.where("asked").count()
    used, width = search_width(several, curves, k, recall, measured, queries)
    reach = int(np.ceil(width * count))
    placed = _along_curves(several, curves, used, count)
    # all queries that may reach one block, dealt out so that a task has a bounded number
    parts = int(queries * min(1.0, (2 * reach + BLOCK) / max(count, 1))) // QUERIES + 1
    first, last = (F.floor(x / BLOCK) for x in (F.greatest(F.col("at") - reach, F.lit(0)), F.least(F.col("at") + reach, F.lit(max(count, 1) - 1))))
    wanted = placed.where("asked").select(
        F.col("curve").alias("on_curve"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("in_part"), F.col("at").alias("query_at"),
        F.col("vec_id").alias("query"), F.col("vector").alias("wanted"), F.explode(F.sequence(first, last)).alias("in_block"))
    candidates = placed.select("curve", F.floor(F.col("at") / BLOCK).alias("block"), "at", "vec_id", "vector",
                               F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def one_block(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            block, queries = block.sort_values("at"), queries.sort_values("query_at")
            matrix, ids, at = _matrix(block["vector"]), block["vec_id"].to_numpy(), block["at"].to_numpy()
            for start in range(0, len(queries), 64):
                some = queries.iloc[start:start + 64]  # near each other on the curve, so their windows are one
                a, b = np.searchsorted(at, [some["query_at"].iloc[0] - reach, some["query_at"].iloc[-1] + reach + 1])
                if a < b:
                    found += _nearest_of_many(some["query"].to_numpy(), _matrix(some["wanted"]), matrix[a:b], ids[a:b], k + 1)
        return pd.DataFrame(found, columns=["query", "vec_id", "score"]).astype({"query": "int64", "vec_id": "int64", "score": "float64"})

    found = wanted.groupBy("on_curve", "in_block", "in_part").cogroup(candidates.groupBy("curve", "block", "part")).applyInPandas(
        one_block, "query long, vec_id long, score double")
    best = _best(found.groupBy("query", "vec_id").agg(F.min("score").alias("score")), "query", k + 1)
    same = several.where("asked").select(F.col("vec_id").alias("query"), F.col("vector").alias("wanted"))
    named = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").join(same, F.col("vector") == F.col("wanted")).select("query_id", "query")
    return _best(named.join(best.drop("rank"), "query").where("query_id != vec_id").select("query_id", "vec_id", "score"), "query_id", k)


def _nearest_of_many(names: np.ndarray, queries: np.ndarray, matrix: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The k nearest vectors of each query; a matrix product picks who is measured exactly."""
    square = (queries**2).sum(1)[:, None] - 2 * queries @ matrix.T + (matrix**2).sum(1)
    slack = 1e-9 * ((queries**2).sum(1) + (matrix**2).sum(1).max())
    least = np.partition(square, k - 1, axis=1)[:, k - 1] + slack if matrix.shape[0] > k else np.full(len(queries), np.inf)
    found = []
    for name, query, row, most in zip(names.tolist(), queries, square, least):
        some = np.flatnonzero(row <= most) if np.isfinite(row).all() else np.arange(len(ids))
        near, distance = nearest(query, matrix[some], ids[some], k)
        found += zip([name] * len(near), near.tolist(), distance.tolist())
    return found


def _best(found: DataFrame, query: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(query).orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(query, "rank", "vec_id", "score")


class Curves:
    """Shifted curves over projections of vectors, scaled to a sample of them."""

    def __init__(self, known: np.ndarray):
        rng = np.random.default_rng(11)
        width = known.shape[1]
        self.projection = rng.normal(size=(CURVES, width, DIMENSIONS))
        self.shift = rng.uniform(size=(CURVES, DIMENSIONS))
        self.centre = known.mean(0) if len(known) else np.zeros(width)
        self.scale = [max(float(((known - self.centre) @ p).std()), 1e-300) if len(known) else 1.0 for p in self.projection]
        self.sample = [np.sort(self.keys(known, c)) for c in range(CURVES)]

    @classmethod
    def through(cls, rows: DataFrame) -> Curves:
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SCALE_SAMPLE).select("vector").collect()
        return cls(np.array([r.vector for r in sample], np.float64, ndmin=2))

    def keys(self, matrix: np.ndarray, curve: int) -> np.ndarray:
        """Places along a curve."""
        # spread evenly over 0 to 1, then moved by the curve's own shift
        even = 0.5 + 0.5 * np.tanh(0.8 * ((matrix - self.centre) @ self.projection[curve]) / self.scale[curve])
        return hilbert_key(np.minimum((even + self.shift[curve]) * (1 << (BITS - 1)), (1 << BITS) - 1), BITS)

    def part_before(self, matrix: np.ndarray, curve: int) -> np.ndarray:
        """About which part of all vectors lies before these on a curve."""
        sample, keys = self.sample[curve], self.keys(matrix, curve)
        return (np.searchsorted(sample, keys) + np.searchsorted(sample, keys, "right")) / (2 * max(len(sample), 1))


def search_width(rows: DataFrame, curves: Curves, k: int, recall: float, measured: int, asked: int) -> tuple[int, float]:
    """How many curves to search for ``asked`` queries, and which part of all vectors on either side of a query."""
    sample = rows.where("asked").orderBy(F.xxhash64("vec_id"), "vec_id").limit(measured).select("vec_id", "vector").collect()
    if not sample:
        return 1, 0.0
    names, queries = np.array([r.vec_id for r in sample]), np.array([r.vector for r in sample], np.float64)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = _nearest_of_many(names, queries, _matrix(batch["vector"]), batch["vec_id"].to_numpy(), k + 1)
                yield pd.DataFrame([x for x in found if x[0] != x[1]], columns=["query", "vec_id", "score"])

    true = _best(rows.select("vec_id", "vector").mapInPandas(compare, "query long, vec_id long, score double"), "query", k)
    pairs = true.join(rows.select("vec_id", "vector"), "vec_id").select("query", "vector").collect()  # k per sampled query
    if not pairs:
        return 1, 0.0
    order = np.argsort(names)
    asker = order[np.searchsorted(names, [r.query for r in pairs], sorter=order)]
    near = np.array([r.vector for r in pairs], np.float64)
    best, apart = (np.inf, 1, 1.0), np.full(len(pairs), np.inf)
    for c in range(CURVES):
        apart = np.minimum(apart, np.abs(curves.part_before(queries, c)[asker] - curves.part_before(near, c)))
        width = min(1.0, float(np.quantile(apart, recall)) + 1 / SCALE_SAMPLE)
        best = min(best, ((c + 1) * (min(1.0, 2 * width) * asked + PLACING), c + 1, width))
    return best[1:] if best[0] < asked + PLACING else (1, 1.0)


def _along_curves(rows: DataFrame, curves: Curves, used: int, count: int) -> DataFrame:
    """Every row once per curve, with its ``curve`` and its place ``at`` in that curve's order, from 0."""
    shared = rows.sparkSession.sparkContext.broadcast(curves)

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch["vector"])
                for curve in range(used):
                    yield batch.assign(curve=curve, key=shared.value.keys(matrix, curve))

    keyed = rows.mapInPandas(order, "vec_id long, vector array<double>, asked boolean, curve int, key long")
    order_by = ["curve", "key", "vec_id"]
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = saved(keyed.repartitionByRange(used * (count // BLOCK + 1), *order_by).sortWithinPartitions(*order_by)
                     .withColumns({"block": F.spark_partition_id(), "within": within}), "curves")
    # One number per range partition: the rows before it, over all curves, each of which has all rows.
    sizes = {r.block: r["count"] for r in numbered.groupBy("block").count().collect()}
    before = np.cumsum([0] + [sizes.get(b, 0) for b in range(max(sizes, default=0) + 1)]).tolist()
    start = F.element_at(F.lit(before).cast("array<long>"), F.col("block") + 1)
    return numbered.select("vec_id", "vector", "asked", "curve", (start + F.col("within") - F.col("curve") * F.lit(count)).alias("at"))
