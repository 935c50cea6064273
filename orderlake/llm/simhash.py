"""Near-duplicate documents by SimHash, with candidates from pigeonring filtering.

A fingerprint's 64 bits form a ring of segments. If two fingerprints differ in at
most ``distance`` bits, some segment starts a chain in which, at every length,
the differences stay within the chain's proportional share of ``distance``. While
that share is below one, the segments must be equal: this gives join keys far
longer than a single segment. The shares of the longer chains then discard most
of the pairs that meet, before their whole distance is counted.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import by_batch, cut
from orderlake.llm.components import components

#: Bit widths of the ring's segments.
RING = (13, 13, 13, 13, 12)

#: Fingerprints with one key beyond which pairs are no longer listed one by one.
DENSE = 64

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for one without words.

    A-Z count as a-z. Words are runs of characters other than ASCII white space. A
    bit is set when it is set in over half of the hashes of all word shingles,
    repeats included; a text with fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(joined, 42)], "<u8")
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts, (ends[shingle - 1:] - 1).tolist(), strict=True)], "<u8")
    counts = [np.bincount(column, minlength=256) @ _BITS for column in hashes.view(np.uint8).reshape(-1, 8).T]
    bits = np.concatenate(counts) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of every document, over its whole text."""
    return by_batch(documents.select(F.col("doc_id").cast("long"), "text"), lambda rows: {
        "doc_id": rows["doc_id"], "print": [fingerprint(text, shingle) for text in rows["text"]],
    }, "doc_id long, print long")


def near_links(prints: DataFrame, distance: int = 2, ring: tuple[int, ...] = RING) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``distance`` bits.

    ``prints`` has distinct values in column print. Pairs that share a key are
    compared one by one, unless more than ``DENSE`` fingerprints hold the key: those
    are linked through the values halfway between them, which takes a fixed number
    of rows for each and finds the same groups. ``distance`` is 2 or less.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    n = len(ring)
    lengths = [k for k in range(1, n + 1) if k * distance < n]
    at = [sum(ring[:i]) for i in range(n)]
    segment = [F.shiftrightunsigned("print", at[i]).bitwiseAND((1 << ring[i]) - 1) for i in range(n)]
    keys = F.array(*[F.struct(F.lit(i).alias("start"), _joined([segment[(i + k) % n] for k in range(
        max(lengths))], [ring[(i + k) % n] for k in range(max(lengths))]).alias("key")) for i in range(n)])
    keyed = cut(prints.select("print", F.inline(keys)))
    dense = keyed.groupBy("start", "key").count().where(F.col("count") > DENSE).select("start", "key")
    sparse = keyed.join(dense, ["start", "key"], "left_anti")
    other = sparse.withColumnRenamed("print", "other")
    apart = F.col("print").bitwiseXOR(F.col("other"))
    within = F.bit_count(apart) <= distance
    # Longer chains from the same start, each within its share of the distance.
    for start in range(n):
        for k in range(max(lengths) + 1, n):
            mask = sum(((1 << ring[(start + j) % n]) - 1) << at[(start + j) % n] for j in range(k))
            mask -= (1 << 64) if mask >> 63 else 0
            within = ((F.col("start") != start)
                      | (F.bit_count(apart.bitwiseAND(F.lit(mask))) <= k * distance // n)) & within
    pairs = (sparse.join(other, ["start", "key"]).where((F.col("print") < F.col("other")) & within)
             .select(F.col("print").alias("a"), F.col("other").alias("b")))
    return pairs.unionByName(_through_midpoints(
        keyed.join(dense, ["start", "key"], "left_semi").select("print").distinct(), distance)).distinct()


def _joined(segments: list[Column], widths: list[int]) -> Column:
    key = F.lit(0).cast("long")
    for segment, width in zip(segments, widths, strict=True):
        key = F.shiftleft(key, width).bitwiseOR(segment)
    return key


def _through_midpoints(prints: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints that share a value one bit (or none) away from each.

    Two values differ in at most two bits exactly when such a midpoint exists.
    """
    if distance == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).where("false")
    flips = [F.col("print").bitwiseXOR(F.lit((1 << i) - ((1 << 64) if i == 63 else 0))) for i in range(64)]
    # One bit apart: the midpoint is one of the two, so only whole values may meet flips.
    points = prints.select("print", F.posexplode(F.array(F.col("print"), *flips)).alias("flip", "point"))
    hub = F.min("print") if distance == 2 else F.min(F.when(F.col("flip") == 0, F.col("print")))
    hubs = points.groupBy("point").agg(hub.alias("b"), F.count("*").alias("_n")).where("_n > 1 and b is not null")
    return points.join(hubs, "point").select(F.col("print").alias("a"), "b").where("a <> b")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id that links reach, its own included. Null
    and empty texts share fingerprint 0. Rows that repeat a doc_id each give a row.
    Other columns are ignored, and an empty table gives an empty result.
    """
    prints = cut(fingerprints(documents, shingle))
    first = cut(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(first.select("print"), distance))
    joined = first.join(roots, first["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = joined.join(least, "root").select("print", "component_id")
    return prints.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
