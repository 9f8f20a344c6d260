"""Nearest vectors by collision counting over sorted projections.

Vectors are projected onto random lines and each line is kept as a sorted array.
Around a query's own projections a window opens on every line; a vector that
lies in enough windows is verified by its exact distance. The windows widen with
the search radius (virtual rehashing: the arrays stay as they are) until k
verified vectors lie within it. A vector within the radius is missed only if it
falls outside far more windows than expected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
#: Share of windows that a vector at exactly the search radius is expected in: within one standard deviation.
EXPECTED = 0.6827
#: Two standard deviations fewer collisions still count, which keeps 98 of 100 such vectors.
NEEDED = math.floor(LINES * EXPECTED - 2 * math.sqrt(LINES * EXPECTED * (1 - EXPECTED)))
WIDEN = 1.1
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 4096


class SortedLines:
    """Projections of a block of vectors, sorted line by line."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
        places = vectors @ self.lines
        self.order = np.argsort(places, axis=0).T.copy()
        self.sorted = np.sort(places, axis=0).T.copy()

    def search(self, query: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows found and their distances; all k nearest allowed rows are among them but for the chance above."""
        n = len(self.vectors)
        at = query @ self.lines
        step = max(1, n // 256)
        radius = 0.8 * max(np.sqrt(((self.vectors[::step] - query) ** 2).sum(1)).min(), 1e-9)
        counts = np.zeros(n, np.int64)
        low = high = np.array([np.searchsorted(s, a) for s, a in zip(self.sorted, at, strict=True)])
        distance = np.full(n, np.inf)
        seen = ~allowed
        while True:
            new_low = np.array([np.searchsorted(s, a - radius) for s, a in zip(self.sorted, at, strict=True)])
            new_high = np.array([np.searchsorted(s, a + radius, "right") for s, a in zip(self.sorted, at, strict=True)])
            new_low, new_high = np.minimum(new_low, low), np.maximum(new_high, high)
            parts = [o[a:b] for o, a, b in zip(self.order, new_low, low, strict=True)] + [o[a:b] for o, a, b in zip(self.order, high, new_high, strict=True)]
            counts += np.bincount(np.concatenate(parts), minlength=n)
            low, high = new_low, new_high
            check = np.flatnonzero((counts >= NEEDED) & ~seen)
            seen[check] = True
            distance[check] = np.sqrt(((self.vectors[check] - query) ** 2).sum(1))
            if np.count_nonzero(distance <= radius) >= k or seen.all():
                rows = np.flatnonzero(distance < np.inf)
                return rows, distance[rows]
            radius *= WIDEN


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks()
    return values.flatten().to_numpy().astype(float).reshape(len(values), -1)


def _search(k: int):
    columns = ("query_id", "vec_id", "score")

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(rows) and len(queries):
            ids, index = rows.column("id").to_numpy(), SortedLines(_matrix(rows))
            for query_id, query in zip(queries.column("id").to_numpy(), _matrix(queries), strict=True):
                found, distance = index.search(query, ids != query_id, k)
                best = np.lexsort((ids[found], distance))[:k]
                for part, values in zip(out, (np.full(len(best), query_id), ids[found[best]], distance[best]), strict=True):
                    part.append(values)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({c: pa.array(np.concatenate(v) if v else [], t) for c, v, t in zip(columns, out, kinds, strict=True)})

    return run


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of every query row by Euclidean distance.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers);
    ``is_query`` picks the queries among its rows. All rows but those with the
    query's own id are candidates. Returns ``query_id, rank`` (from 1), ``vec_id,
    score`` (the exact distance), ties to the smaller id; fewer than ``k`` rows where
    fewer candidates exist. Null, zero and non-finite vectors and rows with a null
    id take no part; vectors of different lengths are never compared.

    Every block of queries meets every block of rows in one task; a task holds at
    most about ROWS_PER_BLOCK rows and QUERIES_PER_BLOCK queries.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("length"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    size = rows.agg(F.count("*").alias("rows"), F.count(F.when(F.col("asks"), 1)).alias("queries")).first()
    row_blocks, query_blocks = -(-size.rows // ROWS_PER_BLOCK) or 1, -(-size.queries // QUERIES_PER_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    keys = ("length", "row_block", "query_block")
    left = rows.select("id", "vector", "length", block(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    right = rows.where("asks").select("id", "vector", "length", block(query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
