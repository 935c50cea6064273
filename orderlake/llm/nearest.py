"""Exact nearest neighbours of many query vectors by a block matrix join.

Queries are dealt into portions and candidates into shares; each portion meets each
share in one tile, where it is held while the share's vectors stream past in blocks. A
block first multiplies vectors rounded to eight bits. The rounding error of each
vector is known, so the products come with bounds, and only pairs that could still be
among a query's nearest are computed again from the original vectors. Heaps keep
each query's best of a tile; the tiles' heaps are then merged.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

#: Vectors of one block.
BLOCK = 2048

#: Queries of up to 64 components that a tile holds with their heaps; of longer ones, fewer.
HELD = 100_000

#: Candidates of a tile, unless it holds more queries: then as many, so that neither side is copied more often.
SHARE = 16_384

#: Ids, vectors, and the vectors quantised.
Block = tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, vector (float if it was, else double) and its dimension, without vectors that have no direction.

    Null vectors, zero vectors and those with null or non-finite components are left out.
    """
    short = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    vector = F.col("embedding").cast("array<float>" if short else "array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("dim", F.size("vector")))


def _dealt(name: str, parts: int) -> Column:
    """One of ``parts`` numbers for each vec_id."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name)


def _each(name: str, parts: int) -> Column:
    """A copy of the row for each of ``parts`` numbers."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias(name)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors rounded to eight bits, and the length of each one's rounding error."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale) * scale
    return small.astype(np.float32), np.linalg.norm(unit - small, axis=1)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosines of corresponding rows in double precision."""
    length = lambda x: np.sqrt((x * x).sum(axis=1))
    return (left * right).sum(axis=1) / (length(left) * length(right))


def survivors(queries: tuple[np.ndarray, np.ndarray], candidates: tuple[np.ndarray, np.ndarray],
              ids: np.ndarray, others: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of two quantised blocks that can be among their query's ``k`` nearest.

    Pairs of one id are left out; ``least`` is what each query has found already.
    """
    (a, a_error), (b, b_error) = queries, candidates
    # A further component adds the candidates' errors, so that one product gives upper bounds.
    most = np.column_stack([a, 1 + a_error]).astype(np.float32) @ np.column_stack([b, b_error]).astype(np.float32).T
    own = np.flatnonzero(np.isin(ids, others))
    most[own] = np.where(ids[own, None] == others, -np.inf, most[own])
    above = a_error + (a.shape[1] + 8) * 2.0**-23  # the queries' errors, and those of adding in single precision
    new = np.flatnonzero(np.isneginf(least))
    if len(new) and k < len(others):
        kth = np.partition(most[new], -k, axis=1)[:, -k]
        least = least.copy()
        least[new] = kth - 2 * (1 + a_error[new]) * b_error.max() - above[new]
    # No cosine is below -1: this keeps pairs of one id out where nothing was found yet.
    near = np.flatnonzero(most >= np.maximum(least - above, -2).astype(np.float32)[:, None])
    return np.divmod(near, len(others))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` nearest vectors.

    Both inputs have vec_id and embedding. Nearness is the cosine in double
    precision, ties go to the smaller vec_id, and a query is never its own answer.
    Only vectors of the query's dimension are compared, and those that
    :func:`usable` leaves out take no part. Of repeated vec_ids the nearest counts.
    """
    n = vectors.count()
    m, width = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    portions = max(1, -(-m * max(width or 0, 64) // (64 * HELD)))
    shares = max(1, -(-n // max(SHARE, m // portions)))
    rows = usable(queries).select("*", F.lit(0).alias("side"), _dealt("portion", portions), _each("share", shares)).unionByName(
        usable(vectors).select("*", F.lit(1).alias("side"), _dealt("share", shares), _each("portion", portions)))
    tile = ["dim", "portion", "share"]
    # One row a vector, and no join: its plan could take the copied queries for a small table to broadcast.
    tiles = rows.repartition(portions * shares, *tile).sortWithinPartitions(*tile, "side")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, best = None, [], {}
        for batch in batches:
            for key, side, ids, found in _blocks(batch):
                if key != here:
                    yield _found(best)
                    here, held, best = key, [], {}
                block = ids, found, quantised(found.astype(float))
                if side == 0:
                    held.append(block)
                    continue
                for asked in held:
                    _compare(asked, block, k, best)
        yield _found(best)

    found = tiles.select(*tile, "side", "vec_id", "vector").mapInArrow(merge, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _compare(queries: Block, candidates: Block, k: int, best: dict[int, list[tuple[float, int]]]) -> None:
    """Put a block of candidates on the heaps of a block of queries."""
    (ids, asked, rough), (others, found, rough_found) = queries, candidates
    heaps = [best.setdefault(q, []) for q in ids.tolist()]
    least = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    # So many rows hold k different ids, however they repeat.
    enough = k * int(np.unique(others, return_counts=True)[1].max())
    a, b = survivors(rough, rough_found, ids, others, enough, least)
    for at in range(0, len(a), 65_536):
        rows, columns = a[at:at + 65_536], b[at:at + 65_536]
        values = cosines(asked[rows].astype(float), found[columns].astype(float))
        order = np.lexsort((others[columns], -values, rows))
        rows, columns, values = rows[order], columns[order], values[order]
        first = np.arange(len(rows)) - np.searchsorted(rows, rows) < enough
        for q, other, value in zip(rows[first].tolist(), others[columns[first]].tolist(), values[first].tolist(), strict=True):
            _offer(heaps[q], k, (value, -other))


def _offer(heap: list[tuple[float, int]], k: int, new: tuple[float, int]) -> None:
    """Put (score, -vec_id) on a heap of the ``k`` best, which holds every id once."""
    if len(heap) == k and new <= heap[0]:
        return
    for i, held in enumerate(heap):
        if held[1] == new[1]:
            if new > held:
                heap[i] = new
                heapq.heapify(heap)
            return
    if len(heap) < k:
        heapq.heappush(heap, new)
    else:
        heapq.heapreplace(heap, new)


def _found(best: dict[int, list[tuple[float, int]]]) -> pa.RecordBatch:
    """The heaps' contents as rows."""
    rows = [(q, -other, value) for q, heap in best.items() for value, other in heap]
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, ...], int, np.ndarray, np.ndarray]]:
    """The tile, side, ids and vectors of each block of sorted rows."""
    keys = np.stack([batch.column(name).to_numpy() for name in ("dim", "portion", "share", "side")], axis=1)
    edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
    for low, high in itertools.pairwise(edges):
        for start in range(low, high, BLOCK):
            part = batch.slice(start, min(BLOCK, high - start))
            *tile, side = keys[start].tolist()
            yield (tuple(tile), side, part.column("vec_id").to_numpy(),
                   part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1))
