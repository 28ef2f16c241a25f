"""Exact top-k inner products with norm-sorted vectors and residual bounds."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VECTORS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 4_000
FITTED_VECTORS = 10_000
LONGEST_VECTORS = 2_000
STEP = 1_024


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id``, ``vector`` (floor of the scaled components) and squared ``length`` of each usable vector.

    A vector takes part if it has no null, NaN or infinite component and as many components as most vectors have.
    """
    x = F.col("vector")
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    whole = usable.where(F.size("vector") == (sizes[0]["size"] if sizes else 0)) \
        .select("id", F.transform("vector", lambda v: F.floor(v * F.lit(scale)).cast("double")).alias("vector"))
    return whole.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of each row, higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray,
                 floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best vectors here (ids -1 where there are fewer).

    Vectors come longest first. ``floor`` is a score that each query's k-th best is known to reach.
    After rotation the first components carry most of the length, so the partial product over a
    quarter of them, plus the product of the lengths of the rests (Cauchy-Schwarz), bounds a score tightly.
    """
    head = max(1, vectors.shape[1] // 4)
    turned_q, turned_v = queries @ rotation, vectors @ rotation
    rest_q, rest_v = (np.sqrt((m[:, head:] ** 2).sum(1)) for m in (turned_q, turned_v))
    length_q, length_v = (np.sqrt((m ** 2).sum(1)) for m in (queries, vectors))
    slack = 1e-6 * (1 + length_q * length_v.max(initial=0))  # rounding of the rotated values
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), -1, np.int64)
    for at in range(0, len(vectors), STEP):
        reach = np.maximum(floor, best[:, -1]) - slack
        rows = np.flatnonzero(length_q * length_v[at] >= reach)
        if not len(rows):
            break  # the remaining vectors are shorter still
        bound = turned_q[rows, :head] @ turned_v[at:at + STEP, :head].T + np.outer(rest_q[rows], rest_v[at:at + STEP])
        open_pairs = bound >= reach[rows, None]
        rows, columns = rows[open_pairs.any(1)], at + np.flatnonzero(open_pairs.any(0))
        if not len(rows):
            continue
        columns = columns[np.argsort(ids[columns], kind="stable")]
        scores = queries[rows] @ vectors[columns].T  # whole numbers, exact in doubles
        scores[query_ids[rows, None] == ids[columns]] = -np.inf
        kth = np.partition(scores, -k, axis=1)[:, -k] if len(columns) > k else np.full(len(rows), -np.inf)
        for row, own, least in zip(rows.tolist(), scores, kth):
            above = np.flatnonzero((own >= max(least, best[row, -1])) & (own > -np.inf))
            if len(above) > k:  # many ties at the end: columns are sorted by id
                above = np.concatenate([above[own[above] > least], above[own[above] == least][:k]])
            if len(above):
                merged = best_of(np.append(best[row], own[above])[None], np.append(best_ids[row], ids[columns[above]])[None], k)
                best[row], best_ids[row] = merged[0][0], merged[1][0]
    return best, best_ids


def search_top(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """For each query vector, the ``k`` other vectors with the highest integer inner product.

    Columns: query_id, rank (from 1), vec_id and score. Equal scores go to the smaller id. ``is_query``
    is a condition on the id, named ``id``.

    Queries and vectors meet in blocks of bounded size; each pair of blocks is searched in one task, longest
    vectors first, and the blocks' best are merged. The longest vectors of all (a fixed number) give
    every query a score to beat from the start. The rotation is fitted by SVD on a fixed number of
    vectors; it only decides how much is pruned, never the result. Scores must be below 2**53.

    Vectors that are null or have null, NaN or infinite components take no part. Rows that repeat an
    id are vectors of their own, but never match their own id. No vectors give no rows; other columns are ignored.
    """
    whole = integer_vectors(vectors, id_col, vector_col, scale)
    longest = whole.orderBy(F.desc("length"), "id").limit(LONGEST_VECTORS).toArrow()
    if not longest.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    fitted = as_matrix(whole.orderBy(F.xxhash64("id"), "id").limit(FITTED_VECTORS).select("vector").toArrow()["vector"])
    rotation = np.linalg.svd(fitted.T @ fitted)[0]
    known, known_ids = as_matrix(longest["vector"]), longest["id"].to_numpy()
    count = whole.count()
    vector_blocks, query_blocks = count // VECTORS_PER_BLOCK + 1, whole.where(is_query).count() // QUERIES_PER_BLOCK + 1

    def spread(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id", F.lit(own)), F.lit(own_blocks))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by([("length", "descending"), ("id", "ascending")])
            wanted, query_ids = as_matrix(queries["vector"]), queries["id"].to_numpy()
            scores = wanted @ known.T
            scores[query_ids[:, None] == known_ids] = -np.inf
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(known_ids) > k else np.full(len(wanted), -np.inf)
            best, ids = search_block(wanted, query_ids, as_matrix(candidates["vector"]), candidates["id"].to_numpy(), rotation, floor, k)
            found = best > -np.inf
            columns = np.repeat(query_ids, found.sum(1)), ids[found], best[found].astype(np.int64)
        else:
            columns = [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    queries = spread(whole.where(is_query), "query_block", query_blocks, "vector_block", vector_blocks)
    candidates = spread(whole, "vector_block", vector_blocks, "query_block", query_blocks)
    keys = ["query_block", "vector_block"]
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
