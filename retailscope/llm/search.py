"""Exact top-k search by exhaustive scoring, one term at a time.

Vectors are rows of integer weights per term (their components). Queries and
candidates are dealt into blocks, and every pair of a query block and a
candidate block is one group of work. In it, each term's postings (the
candidates with a weight for it) are scattered, times the queries' weights,
into dense score arrays; a term that most candidates have is added to all of
them in place. Every group keeps its k best candidates per query by partition
selection, and the kept ones are merged.

Nothing is skipped and nothing is estimated, so the work is the number of
queries times the number of candidates; the blocks bound the memory of a
task and spread the work over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.common import ship_package

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 4096
PART = 64  # candidates scored at a time, so that their scores stay in the cache


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones have no weight for the last terms."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), max(lengths, default=0)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of every candidate (row) with every query (column), exact."""
    terms = min(queries.shape[1], candidates.shape[1])
    highest = terms * float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0))
    kind = np.float32 if highest < 2 ** 24 else np.float64 if highest < 2 ** 53 else np.int64
    by_term, candidates = np.ascontiguousarray(queries.T.astype(kind)), np.asfortranarray(candidates.astype(kind))
    total = np.zeros((len(candidates), len(queries)), kind)
    room = np.empty((PART, len(queries)), kind)
    for first in range(0, len(candidates), PART):
        part = total[first:first + PART]
        added = room[:len(part)]
        for term in range(terms):
            weights = candidates[first:first + PART, term]
            postings = np.flatnonzero(weights)
            if 2 * len(postings) > len(weights):  # to add a few zeros is cheaper than to pick rows and put them back
                part += np.multiply(weights[:, None], by_term[term], out=added)
            else:
                part[postings] += weights[postings, None] * by_term[term]
    return total


def best(column: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal scores the earlier positions."""
    if len(column) <= k:
        return np.arange(len(column))
    least = np.partition(column, len(column) - k)[len(column) - k]
    above = np.flatnonzero(column > least)
    return np.concatenate([above, np.flatnonzero(column == least)[:k - len(above)]])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    ``queries`` and ``candidates`` hold ``vec_id`` (long) and ``weights``
    (array of long). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; of equal scores the smaller ``vec_id`` comes first, and a
    query never finds rows with its own id. With fewer than ``k`` candidates
    all are returned. Rows whose id or vector is NULL take no part. A
    repeated query is answered once, a repeated candidate can be found as
    often as it is there.
    """
    ship_package(queries.sparkSession)
    known = "vec_id is not null and weights is not null"
    queries = queries.filter(known).select("vec_id", "weights").distinct()
    candidates = candidates.filter(known).select("vec_id", "weights")
    of_queries = max(1, -(-queries.count() // QUERY_BLOCK))
    of_candidates = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        salt = F.xxhash64("vec_id", F.monotonically_increasing_id()) if own == "c" else F.xxhash64("vec_id")
        return rows.withColumn(own, F.pmod(salt, F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        there = there.sort_by("vec_id")
        found = []
        if asked.num_rows and there.num_rows:
            ids = there["vec_id"].to_numpy()
            total = scores(as_matrix(asked["weights"]), as_matrix(there["weights"]))
            for column, (query, version) in enumerate(zip(asked["vec_id"].to_pylist(), asked["version"].to_pylist())):
                others = np.flatnonzero(ids != query)
                kept = others[best(total[others, column], k)]
                found.append((np.full(len(kept), query), np.full(len(kept), version), ids[kept],
                              total[kept, column].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table(columns, names=["query_id", "version", "vec_id", "score"])

    asked = dealt(queries.withColumn("version", F.xxhash64("weights")), "q", of_queries, "c", of_candidates)
    there = dealt(candidates, "c", of_candidates, "q", of_queries)
    found = asked.groupBy("q", "c").cogroup(there.groupBy("q", "c")).applyInArrow(
        search, "query_id long, version long, vec_id long, score long")
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantised(vectors: DataFrame, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and the integer ``weights`` floor(scale * x) of the usable vectors.

    Vectors that are NULL or hold a NULL or non-finite component are left out.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(x.isNotNull() & finite).select(
        F.col(key).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("weights"))
