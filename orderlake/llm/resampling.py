"""Draw the documents that resemble a target set most, by importance weights.

Words are hashed to buckets. A bucket's gain tells how much more often the target uses
it than the documents do, and a document's weight is its mean gain. Weights are summed
in bit slices: a document's bucket counts and the gains are both held as planes of one
bit a bucket, so that ANDing two planes, counting the bits that remain and multiplying
by a power of two gives an exact part of the sum. Random noise from the document's id
then turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import by_batch, cut
from orderlake.operators.ranges import running_total

BUCKETS = 10_000

#: A-Z become a-z; other ASCII characters than letters and digits become spaces.
_WORDS = bytes(code | 32 if 65 <= code <= 90 else code if code > 127 or chr(code).isalnum() else 32 for code in range(256))


def buckets_of(text: str | None, longest: int = 1, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the bucket of every run of 1 to ``longest`` words."""
    words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    runs = words if longest == 1 else [
        b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often the texts (column text) use each bucket. Every task adds its own texts up first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(buckets_of(text.as_py(), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    rows = texts.select("text").mapInArrow(count, "bucket long, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # one row a bucket at most
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, floored."""
    size, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(signed power of two, plane) for every bit that positive or negative gains have."""
    planes = []
    for sign in (1, -1):
        size = np.maximum(sign * gains, 0)
        planes += [(sign << bit, _plane(np.flatnonzero(size >> bit & 1), len(gains))[0])
                   for bit in range(int(size.max(initial=0)).bit_length())]
    return planes


def _plane(bits: np.ndarray, buckets: int, rows: int = 1) -> np.ndarray:
    """``rows`` planes as 64-bit words, with the given distinct bits set (row times width plus bucket)."""
    width = -(-buckets // 64) * 64
    at = bits // buckets * width + bits % buckets
    octets = np.bincount(at >> 3, weights=1 << (at & 7), minlength=rows * width // 8)
    return octets.astype(np.uint8).view(np.uint64).reshape(rows, width // 64)


def gain_sums(features: list[np.ndarray], planes: list[tuple[int, np.ndarray]], buckets: int = BUCKETS) -> list[int]:
    """Each document's sum of gains over all its features, from bit planes."""
    totals = np.zeros(len(features), np.int64)
    row = np.repeat(np.arange(len(features)), [len(found) for found in features])
    cells, counts = np.unique(row * buckets + np.concatenate([*features, np.empty(0, np.int64)]).astype(np.int64),
                              return_counts=True)
    for bit in range(int(counts.max(initial=0)).bit_length()):
        some = cells[counts >> bit & 1 == 1]
        rows, place = np.unique(some // buckets, return_inverse=True)
        if len(rows):
            held = _plane(place * buckets + some % buckets, buckets, len(rows))
            for power, plane in planes:
                totals[rows] += (np.bitwise_count(held & plane).sum(1, dtype=np.int64) * power) << bit
    return totals.tolist()


def noise(doc_id: int | None, seed: str) -> int:
    """Thousandths of a Gumbel variate that depends on the id and the seed alone, floored."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             seed: str = "2024", buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, by likeness to ``target``.

    Reads doc_id and text of ``documents`` and text of ``target``. Returns doc_id, n_features,
    weight, score and rank for every row: 1, 2, 3, ... from the highest score on, ties to
    the smaller doc_id, null for rows not drawn. Null and empty texts have weight 0;
    repeated rows are drawn each for itself; an empty target makes rare buckets gain.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    gains = bucket_gains(bucket_counts(rows, longest, buckets), bucket_counts(target, longest, buckets))
    planes = gain_planes(gains)

    def weigh(batch: dict[str, list]) -> dict[str, list]:
        n_words, features = zip(*[buckets_of(text, longest, buckets) for text in batch["text"]], strict=True)
        weights = [total // len(found) if len(found) else 0
                   for total, found in zip(gain_sums(features, planes, buckets), features, strict=True)]
        return {"doc_id": batch["doc_id"], "n_words": n_words, "n_features": [len(found) for found in features],
                "weight": weights, "score": [weight + noise(doc_id, seed) for doc_id, weight in
                                             zip(batch["doc_id"], weights, strict=True)]}

    scored = cut(by_batch(rows, weigh, "doc_id long, n_words long, n_features long, weight long, score long"))
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = running_total(scored.where(able).withColumn("_down", -F.col("score")), F.lit(1), "rank", "_down",
                           ties=("doc_id", "n_features", "weight"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank")).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))
