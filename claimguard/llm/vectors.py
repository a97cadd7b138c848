"""Searches over vectors: which rows can be compared, and blocks of rows that meet the queries that ask for them."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# Rows in a block, and queries that meet it at a time.
BLOCK_ROWS, BLOCK_QUERIES = 1024, 4096


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = [np.asarray(p.flatten(), np.float64).reshape(len(p), -1) for p in parts if len(p)]
    return np.concatenate(parts) if parts else np.zeros((0, 0))


def best_pairs(score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (query, row) of the ``k`` highest scores of each query, ties to the
    smaller id. Scores of minus infinity are no candidates."""
    if not score.size:
        return np.zeros(0, int), np.zeros(0, int)
    last = np.partition(score, -min(k, score.shape[1]), axis=1)[:, -min(k, score.shape[1])]
    query, row = np.nonzero((score >= last[:, None]) & (score > -np.inf))
    order = np.lexsort((ids[row], -score[query, row], query))
    query, row = query[order], row[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], row[first]


def meet(rows: DataFrame, queries: DataFrame, n_queries: int, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``answer(queries, rows)`` for every block of rows and the queries that visit its leaf.

    ``rows`` have a ``leaf`` and a fixed ``row`` number, ``queries`` an array ``leaves``.
    A leaf of very many rows (copies of one vector, say) makes many blocks, so
    no task holds more than one block and ``BLOCK_QUERIES`` or so queries. Only the
    leaves' sizes are broadcast: one row for each leaf of a tree that fits on the driver.
    """
    turns = math.ceil(max(n_queries, 1) / BLOCK_QUERIES)
    sizes = F.broadcast(rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_blocks")))
    blocks = rows.join(sizes, "leaf").select("*", F.pmod("row", "_blocks").alias("_block"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("_turn"))
    asked = queries.select("*", F.explode("leaves").alias("leaf"), F.pmod(F.xxhash64("query_id"), F.lit(turns)).cast("int").alias("_turn")).drop("leaves")
    asked = asked.join(sizes, "leaf").select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("_block"))
    key = ["leaf", "_block", "_turn"]
    asked = asked.drop("_blocks")
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])  # both sides may stem from one table
    return asked.groupBy(*key).cogroup(blocks.drop("_blocks").groupBy(*key)).applyInArrow(answer, schema)
