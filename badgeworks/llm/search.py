"""Exact nearest vectors by inner product, from tiled matrix products.

Queries and candidates are packed into tiles, each a matrix in one row. Every pair of tiles is one
matrix product, of which each query keeps its best few; a ranking by query then merges the lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE = 2048
CANDIDATE_TILE = 4096
TILE = "ids binary, width int, cells binary"


def _tiles(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack rows (vec_id, vector of longs) into matrices of up to `rows` rows of equal width."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def tile(width: int) -> pa.RecordBatch:
            ids, cells = (np.concatenate(x) for x in waiting.pop(width))
            order = np.argsort(ids, kind="stable")
            return pa.record_batch({
                "ids": pa.array([ids[order].tobytes()], pa.binary()), "width": pa.array([width], pa.int32()),
                "cells": pa.array([cells.reshape(len(ids), width)[order].tobytes()], pa.binary())})

        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids = part.column("vec_id").to_numpy(zero_copy_only=False)
                vector = part.column("vector")
                width = vector.value_lengths().to_numpy(zero_copy_only=False)
                cells = vector.flatten().to_numpy(zero_copy_only=False)
                for w in np.unique(width).tolist():
                    here = width == w
                    kept = waiting.setdefault(w, ([], []))
                    kept[0].append(ids[here])
                    kept[1].append(cells[np.repeat(here, width)])
                    if sum(map(len, kept[0])) >= rows:
                        yield tile(w)
        for w in list(waiting):
            yield tile(w)

    return vectors.mapInArrow(pack, TILE)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exact: in floating point only while every sum fits its 53 bits."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def top_matches(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The `k` rows with the highest inner product for every row where `is_query` holds.

    Components become floor(scale * x). A query is compared with every row but itself (by vec_id);
    ties go to the smaller vec_id, and queries with fewer than `k` others get them all. Vectors that
    are null, or hold a null, NaN or infinite component, take no part; vectors of different length
    have no product. Columns other than vec_id and embedding are ignored. Where rows share a vec_id, each
    is a candidate of its own and each different vector a query of its own; equal rows ask once.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long"), is_query.alias("asks"),
        F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")).alias("vector"))
    queries = vectors.where("asks").select("vec_id", "vector").distinct()
    count = queries.count()
    asked = _tiles(queries.repartition(max(1, -(-count // QUERY_TILE))), QUERY_TILE)
    stored = _tiles(vectors.select("vec_id", "vector"), CANDIDATE_TILE)
    pairs = asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns)) \
        .crossJoin(stored)  # tiles of the stated queries against tiles of all rows

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, width, q_cells, ids, other_width, cells = (batch.column(i)[row].as_py() for i in range(6))
                if width != other_width:
                    continue
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                a = np.frombuffer(q_cells, np.int64).reshape(len(q_ids), width)
                b = np.frombuffer(cells, np.int64).reshape(len(ids), width)
                mark = np.frombuffer(b"".join(blake2b(v.tobytes(), digest_size=8).digest() for v in a), np.int64)
                for at in range(0, len(q_ids), 256):
                    own = q_ids[at:at + 256]
                    score = _product(a[at:at + 256], b)
                    order = _first(score, own[:, None] == ids[None, :], k)
                    asker, place = np.nonzero(order >= 0)
                    found = order[asker, place]
                    yield pa.record_batch({"query_id": pa.array(own[asker]), "mark": pa.array(mark[at + asker]), "vec_id": pa.array(ids[found]),
                                           "score": pa.array(score[asker, found])})

    found = pairs.mapInArrow(best, "query_id long, mark long, vec_id long, score long")
    by_score = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _first(score: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's `k` highest scores, ties to the earlier place; -1 where there is none."""
    rows, columns = score.shape
    out = np.full((rows, k), -1, np.int64)
    if columns > 2 * k + 2:
        # At least k + 1 places reach this bound, so it holds back only what k others exceed.
        bound = np.partition(score, columns - k - 1, axis=1)[:, columns - k - 1]
    else:
        bound = np.full(rows, np.iinfo(np.int64).min)
    for i in range(rows):
        at = np.flatnonzero((score[i] >= bound[i]) & ~own[i])
        at = at[np.argsort(-score[i, at], kind="stable")[:k]]
        out[i, :len(at)] = at
    return out
