"""Exact top-k inner products by MaxScore over blocks of vectors.

A query's dimensions are its terms, and each block holds their postings as one
array per dimension. The largest value of a dimension in the block bounds what
it can add. Dimensions are traversed from the largest bound down; once the rest
cannot lift a vector over the k-th best score, only the vectors that are still
competitive are looked up in the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task compares; of equal size, since each side is copied once per block of the other.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 8_192
#: Dimensions that are traversed before competitors are counted again.
STRIDE = 8


def block_top(
    query: np.ndarray, own: int, postings: np.ndarray, ids: np.ndarray, extremes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of one block, ties to the smaller id; ``own`` is left out.

    ``postings`` has a row for each dimension, and ``extremes`` its least and largest value.
    """
    bounds, floors = (query * extremes).max(0), (query * extremes).min(0)
    order = np.argsort(floors - bounds, kind="stable")
    open_high = bounds.sum()
    open_low = floors.sum()
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive))
    for start in range(0, len(order), STRIDE):
        terms = order[start : start + STRIDE]
        scores += query[terms] @ postings[terms][:, alive]
        open_high -= bounds[terms].sum()
        open_low -= floors[terms].sum()
        if len(alive) > k:
            least = np.partition(scores, len(scores) - k)[-k] + open_low
            keep = scores + open_high >= least
            if not keep.all():
                alive, scores = alive[keep], scores[keep]
    best = np.lexsort((ids[alive], -scores))[:k]
    return scores[best], ids[alive][best]


def _distinct(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors; of rows that share an id, the one with the smallest vector counts."""
    ids = rows["vec_id"].to_numpy()
    vectors = np.array(rows["vector"].to_pylist(), float)
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) > 0]
    return ids[order], vectors[order]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find each query's k vectors with the largest inner product, exactly.

    Both tables have a long ``vec_id`` and ``vector``, an array of whole
    numbers; other columns are ignored. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller vec_id, and all candidates
    are returned where there are fewer than k. A vector is no candidate for the
    query with its own vec_id, nor for queries of another length.

    Rows without id, without vector or with a null component take no part. Of
    rows that share a vec_id the one with the smallest vector counts. Scores are
    exact up to 2**53. Every query block meets every vector block in a task of
    its own, which returns k rows per query; the results are then merged.
    """
    usable = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    vectors, queries = (t.select("vec_id", "vector").where(usable) for t in (vectors, queries))
    blocks = max(1, math.ceil(vectors.count() / BLOCK_VECTORS))
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> GroupedData:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)
        rows = table.select("vec_id", "vector", F.size("vector").alias("length"), block, every)
        return rows.groupBy("length", "block", "query_block")

    def search(own: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and candidates.num_rows:
            ids, held = _distinct(candidates)
            postings = np.ascontiguousarray(held.T)
            extremes = np.stack([held.min(0), held.max(0)])
            for query_id, query in zip(*_distinct(own)):
                scores, best = block_top(query, query_id, postings, ids, extremes, k)
                found.append((np.full(len(best), query_id), best, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    asked = dealt(queries, "query_block", query_blocks, "block", blocks)
    held = dealt(vectors, "block", blocks, "query_block", query_blocks)
    found = asked.cogroup(held).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
