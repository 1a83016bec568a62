"""Nearest neighbours by a block matrix join on 8-bit tiles."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a block.
BLOCK = 2048
#: Tasks that share the candidates of one block of queries.
SLICES = 8


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 20, block: int = BLOCK) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query vector.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``queries`` says which rows
    are queries. Every row but the query's own is a candidate. Null or zero
    vectors and those that hold a null or non-finite number take no part, and
    only vectors of equal length are compared.

    Vectors are gathered into blocks of about ``block``. Every block of queries meets
    every block of candidates in a join on the block's number. A tile's inner products
    are taken on 8-bit values first; the rounding error of each pair has a known
    bound, so only pairs that can still be among the nearest are recomputed in
    double precision. A task keeps one heap per query over all its tiles, and the
    heaps of SLICES tasks are merged. The result is exact.

    Returns query_id, rank (from 1), vec_id and score, nearest first, ties to the
    smaller vec_id. Fewer candidates than ``count`` give fewer rows.
    """
    good = vectors.where("embedding IS NOT NULL AND size(embedding) > 0").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                                                         F.size("embedding").alias("dims"), queries.alias("asks"))
    blocks = max(1, -(-good.count() // block))
    ask = F.coalesce(F.col("asks"), F.lit(False))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = -(-good.where(ask).count() // block)

    def gathered(rows: DataFrame, key: Column, prefix: str) -> DataFrame:
        packed = rows.groupBy("dims", key.alias(f"{prefix}_block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
        return packed.select("dims", f"{prefix}_block", F.col("rows.vec_id").alias(f"{prefix}_ids"),
                             F.flatten("rows.embedding").alias(f"{prefix}_values"))

    candidates = gathered(good, number, "c")
    wanted = gathered(good.where(ask), F.pmod(F.xxhash64("vec_id"), F.lit(max(1, asked))).cast("int"), "q")
    tiles = wanted.withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(candidates, ["dims", "c_block"])
    return (tiles.withColumn("slice", F.col("c_block") % SLICES).repartition("dims", "q_block", "slice")
            .sortWithinPartitions("dims", "q_block", "slice")
            .mapInPandas(lambda frames: _tile_neighbours(frames, count), "query_id long, vec_id long, score double")
            .repartition("query_id").sortWithinPartitions("query_id")
            .mapInPandas(lambda frames: _merged(frames, count), "query_id long, rank int, vec_id long, score double"))


def rounded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row as 8-bit numbers, their scale, and the length of the rounding error."""
    scale = np.abs(values).max(axis=1, keepdims=True) / 127
    small = np.rint(values / scale).astype(np.int8)
    return small, scale[:, 0], np.linalg.norm(values - small * scale, axis=1)


def nearest_in_tile(query_ids, queries, ids, values, count):
    """Rows (query_id, vec_id, score) of the nearest candidates in one tile."""
    a, a_scale, a_error = rounded(queries)
    b, b_scale, b_error = rounded(values)
    # Products of 8-bit numbers are whole, and exact in single precision up to a thousand dimensions.
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    near = (a.astype(kind) @ b.astype(kind).T) * a_scale[:, None] * b_scale
    # q.c - q'.c' = (q - q').c + q'.(c - c')
    bound = a_error[:, None] * np.linalg.norm(values, axis=1) + np.linalg.norm(a * a_scale[:, None], axis=1)[:, None] * b_error
    bound += 1e-5 * np.abs(near) + 1e-12
    near[query_ids[:, None] == ids] = -np.inf
    low = near - bound
    kept = min(count, len(ids))
    least = np.partition(low, len(ids) - kept, axis=1)[:, len(ids) - kept]
    for k, query in enumerate(query_ids):
        left = np.flatnonzero((near[k] + bound[k] >= least[k]) & (ids != query))
        scores = (values[left] * queries[k]).sum(axis=1)
        best = np.lexsort((ids[left], -scores))[:count]
        yield from zip([query] * len(best), ids[left][best], scores[best], strict=True)


def _push(heap: list, count: int, entry: tuple) -> None:
    if len(heap) < count:
        heapq.heappush(heap, entry)
    else:
        heapq.heappushpop(heap, entry)


def _tile_neighbours(frames: Iterator[pd.DataFrame], count: int) -> Iterator[pd.DataFrame]:
    """The nearest of all tiles that a task gets for a block of queries."""
    def rows(heaps):
        found = [(query, -neg, score) for query, heap in heaps.items() for score, neg in heap]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    at, heaps = None, {}
    for frame in frames:
        for tile in frame.itertuples():
            if (tile.dims, tile.q_block, tile.slice) != at:
                yield rows(heaps)
                at, heaps = (tile.dims, tile.q_block, tile.slice), {}
            for query, vec, score in nearest_in_tile(np.asarray(tile.q_ids), np.reshape(tile.q_values, (-1, tile.dims)),
                                                     np.asarray(tile.c_ids), np.reshape(tile.c_values, (-1, tile.dims)), count):
                _push(heaps.setdefault(query, []), count, (score, -vec))
    yield rows(heaps)


def _merged(frames: Iterator[pd.DataFrame], count: int) -> Iterator[pd.DataFrame]:
    """Keeps a heap of the nearest so far while a query's rows pass."""
    def ranked(query, heap):
        return [(query, rank, -neg, score) for rank, (score, neg) in enumerate(sorted(heap, reverse=True), 1)]

    query, heap = None, []
    for frame in frames:
        out = []
        for at, vec, score in zip(frame["query_id"], frame["vec_id"], frame["score"], strict=True):
            if at != query:
                out += ranked(query, heap)
                query, heap = at, []
            _push(heap, count, (score, -vec))
        yield pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])
    yield pd.DataFrame(ranked(query, heap), columns=["query_id", "rank", "vec_id", "score"])
