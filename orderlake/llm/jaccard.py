"""Documents whose word shingles overlap, by the parts of their sets that agree.

Cut the range of all tokens (hashed shingles) into parts, more of them than two linked sets
can differ in tokens. Each token that only one of the two has spoils one part; some part
then holds the same tokens in both. Few other sets agree in a whole part, however common
single shingles are, so nearly all sets are done once their parts have been looked up.

Where sets may differ in so much that parts would hold hardly a token, the beginnings of the
sets under one order of all tokens are looked up instead: those of linked sets share many.

Equal sets count once. Pairs are listed only for parts of few sets. The sets that share parts
with many others are near copies of one text; these, and the pairs, form groups, and each
group is compared within a task, in blocks where it is large.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import by_batch, cut, likely_in, stored
from orderlake.llm.components import components

#: Odd factors; each gives one order of all tokens.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

#: Tokens by which prefixes are longer than they would have to be to share a single one.
EXTRA = 24

#: From this percentage on, sets are found by parts, below it by prefixes.
PARTED = 85

#: Parts that each set leaves out, those with the fewest tokens: so many, and so many for 100 tokens.
SPARE, SPARE_PERCENT = 2, 4

#: Keys in more sets than this are dense: their sets are grouped instead of paired.
DENSE = 8

#: Tokens and sets that one task compares with as many others at once.
BLOCK, ROWS = 1_000_000, 1500

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingle_set(text: str | None, shingle: int = 3) -> np.ndarray:
    """Hashes of a text's distinct runs of ``shingle`` words, sorted; A-Z count as a-z.

    A text with fewer words is one run; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    mixed = np.full(max(len(words) - size + 1, 0) if size else 0, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * np.uint64(0x9FB21C651E98DF25)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def needed(size: Column | int, percent: int) -> Column | int:
    """Tokens that a set must share with any set linked to it."""
    return _floor((size * percent + 99) / 100)


def least_shared(size: Column | int, percent: int) -> Column | int:
    """Tokens that the prefixes of two linked sets share at least, for the smaller of their sizes.

    Short texts share all that they need: a common line alone then makes no candidates.
    """
    most, some = needed(size, percent), EXTRA + _floor((size - needed(size, percent)) / 4)
    return F.least(most, some) if isinstance(size, Column) else np.minimum(most, some)


def _floor(value: Column | float) -> Column | int:
    return F.floor(value) if isinstance(value, Column) else np.floor(value).astype(np.int64)


def prefix(tokens: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first tokens of a set under one order, enough to tell linked sets by ``least_shared``."""
    size = len(tokens)
    length = int(size - needed(size, percent) + least_shared(size, percent))
    if length < size:
        turned = tokens * np.uint64(order)
        tokens = tokens[np.argpartition(turned ^ (turned >> np.uint64(32)), length)[:length]]
    return tokens


@lru_cache(maxsize=None)
def _splits(count: int) -> np.ndarray:
    return np.array([int(math.log2(odd) % 1 * 2**53) << 11 for odd in range(1, 2 * count, 2)], np.uint64)


def part_starts(count: int) -> np.ndarray:
    """Where each of ``count`` parts of the range of tokens starts; one more part only splits the largest."""
    return np.sort(_splits(1 << count.bit_length())[:count])


def parts(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Sums of a set's tokens by part; any two different sets that are linked have one in common.

    Let linked sets have a <= b tokens and share the fraction t = percent / 100 of all. Then
    b <= a / t, and they differ in (a + b) (1 - t) / (1 + t) tokens at most. With r parts a token,
    the smaller set has r (b - a) fewer; each of these splits one part, so r (2a - b) parts are
    the same. Of these, more agree than a set leaves out, which is the fraction s of its size,
    if r = (1 - t + s) / (2t - 1). Both sets leave out the first in one order, by tokens and sum,
    so the last part that agrees stays in both. Two more parts make up for rounding.
    """
    size = len(tokens)
    if size * (100 - percent) < percent:  # too small to be linked with a different set
        return tokens[:0]
    spare = SPARE + size * SPARE_PERCENT // 100
    count = SPARE + 2 + size * (100 - percent + SPARE_PERCENT) // (2 * percent - 100)
    ends = np.append(np.searchsorted(tokens, part_starts(count)), size)
    sums = np.diff(np.append(np.uint64(0), np.cumsum(tokens))[ends])
    return sums[np.lexsort((sums, np.diff(ends)))[spare:]]


def token_sets(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc_id, n (distinct shingles), print (equal for equal sets) and the keys to look up, for every document."""
    def work(rows: dict[str, list]) -> dict[str, list]:
        sets = [shingle_set(text, shingle) for text in rows["text"]]
        keys = [parts(tokens, percent) if percent >= PARTED else prefix(tokens, ORDERS[0], percent) for tokens in sets]
        return {"doc_id": rows["doc_id"], "n": list(map(len, sets)), "print": list(map(_print, sets)),
                "keys": [some.view(np.int64) for some in keys]}

    return by_batch(documents.select(F.col("doc_id").cast("long"), "text"), work,
                    "doc_id long, n long, print long, keys array<long>")


def _print(tokens: np.ndarray) -> int:
    number = xxhash.xxh64_intdigest(tokens.tobytes())
    return number - (1 << 64) if number >> 63 else number


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the prints of different sets that connect all pairs which may be similar enough."""
    least = lambda n: F.lit(1) if percent >= PARTED else least_shared(n, percent)
    same = Window.partitionBy("key")
    shared = (sets.select("print", F.explode("keys").alias("key"))
              .withColumns({"low": F.min("print").over(same), "high": F.max("print").over(same)}).where("low <> high"))
    keys = cut(shared.select("print", "key").distinct())
    dense = keys.groupBy("key").count().where(F.col("count") > DENSE)
    crowded = cut(keys.join(dense, "key"))
    sizes = likely_in(sets, keys, "print").groupBy("print").agg(F.max("n").alias("n"))
    known = cut(keys.groupBy("print").agg(F.count("*").alias("all")).join(sizes, "print")
                .where(F.col("all") >= least(needed(F.col("n"), percent))).drop("all")
                .join(crowded.groupBy("print").agg(F.count("*").alias("dense")), "print", "left").fillna(0, ["dense"]))

    # Few sets have the key: list their pairs, with the keys they share.
    sparse = keys.join(dense, "key", "left_anti").join(known, "print")
    side = lambda name: sparse.select("key", F.col("print").alias(name), F.col("n").alias(f"n_{name}"),
                                      F.col("dense").alias(f"dense_{name}"))
    pairs = (side("a").join(side("b"), "key").where("a < b")
             .where(F.least("n_a", "n_b") >= needed(F.greatest("n_a", "n_b"), percent))
             .groupBy("a", "b", "n_a", "n_b", "dense_a", "dense_b").count()
             .where(F.col("count") + F.least("dense_a", "dense_b") >= least(F.least("n_a", "n_b"))))

    # Many have it: pairs that share dense keys alone lie among the sets with enough of them. Such
    # a pair also shares one when each set leaves out its most frequent ones, all but one of those needed.
    some = least(needed(F.col("n"), percent))
    rarest = Window.partitionBy("print").orderBy("count", "key")
    near = (crowded.join(known.where(F.col("dense") >= some), "print")
            .withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= F.col("dense") - some + 1))
    hubs = near.groupBy("key").agg(F.min("print").alias("b"))
    stars = near.join(hubs, "key").select(F.col("print").alias("a"), "b").where("a <> b").distinct()
    return pairs.select("a", "b").unionByName(stars)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two sets share."""
    row = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    found = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), min(4096, int(column[high - 1]) + 1 - start)), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        found += part @ part.T
    return found


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two sets are linked, comparing whole sets only where prefixes under every order allow it."""
    sizes = np.array([len(tokens) for tokens in sets])
    smaller, larger = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    able = smaller >= needed(larger, percent)
    np.fill_diagonal(able, False)
    for order in ORDERS if len(sets) > 2 else ():  # two sets are a pair that has passed them
        able &= overlaps([prefix(tokens, order, percent) for tokens in sets]) >= least_shared(smaller, percent)
    some = np.flatnonzero(able.any(1))
    if len(some):
        shared = overlaps([sets[i] for i in some]).astype(np.int64)
        union = np.add.outer(sizes[some], sizes[some]) - shared
        able[np.ix_(some, some)] &= 100 * shared >= percent * union
    return able


def compare_groups(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For each set of each group: how many documents it is linked with here, and a set that it is connected to."""
    out = []
    for _, group in rows.groupby("root", sort=False):
        group = group.drop_duplicates("print")
        linked = similar([np.frombuffer(tokens, np.uint64) for tokens in group["tokens"]], percent)
        part = group["part"].to_numpy()
        if group["low"].iloc[0] != group["high"].iloc[0]:  # each block's own pairs are compared elsewhere
            linked &= part[:, None] != part
        hub, new = np.arange(len(group)), np.ones(len(group), bool)
        for i in range(len(group)):
            waiting = [i] if new[i] else []
            new[i] = False
            while waiting:
                reached = np.flatnonzero(linked[waiting.pop()] & new)
                new[reached], hub[reached] = False, i
                waiting += reached.tolist()
        prints = group["print"].to_numpy()
        out.append(pd.DataFrame({"print": prints, "hub": prints[hub], "links": linked @ group["copies"].to_numpy()}))
    return pd.concat(out)


def link_sets(documents: DataFrame, sets: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """print, hub and links of all sets in ``groups`` (node, root), compared within their groups.

    A group beyond ``BLOCK`` tokens or ``ROWS`` sets is cut into blocks, and each two of them meet in a task.
    """
    one = (sets.join(groups.withColumnRenamed("node", "print"), "print").groupBy("print", "root", "n")
           .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")))
    sizes = one.groupBy("root").agg(F.sum("n").alias("tokens"), F.count("*").alias("sets")).withColumn(
        "blocks", F.greatest(F.ceil(F.col("tokens") / BLOCK), F.ceil(F.col("sets") / ROWS)))
    one = cut(one.join(sizes.select("root", "blocks"), "root"))
    total = one.agg(F.sum("n"), F.count("*")).first()
    bundles = max(1, (total[0] or 0) // BLOCK, total[1] // ROWS)

    def work(rows: dict[str, list]) -> dict[str, list]:
        tokens = [shingle_set(text, shingle) for text in rows.pop("text")]
        # A repeated doc_id may stand with another text.
        right = [i for i, found in enumerate(tokens) if _print(found) == rows["print"][i]]
        return {name: [column[i] for i in right] for name, column in rows.items()} | {
            "tokens": [tokens[i].tobytes() for i in right]}

    texts = likely_in(documents.select(F.col("doc_id").cast("long"), "text"), one, "doc_id").join(one, "doc_id")
    found = by_batch(texts.select("print", "root", "copies", "blocks", "text"), work,
                     "print long, root long, copies long, blocks long, tokens binary")
    part = F.pmod(F.xxhash64("print"), F.col("blocks"))
    dealt = (found.withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other"),
                           "bundle": F.when(F.col("blocks") > 1, F.col("root")).otherwise(
                               F.pmod(F.xxhash64("root"), F.lit(bundles)))}))
    return cut(dealt.groupBy("blocks", "bundle", "low", "high").applyInPandas(
        lambda rows: compare_groups(rows, percent), "print long, hub long, links long"))


def jaccard_classes(documents: DataFrame, shingle: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every document.

    Two documents are linked when the shingles they share are ``percent`` % or more of all
    that they have. component_id is the smallest doc_id that links reach, the document's own
    included; n_links counts the documents linked with it. Null and blank texts have no
    shingles and no links. Repeated rows count as documents of their own; other columns
    are ignored.
    """
    sets = stored(token_sets(documents, shingle, percent), "sets")
    compared = link_sets(documents, sets, components(candidate_links(sets, percent)), shingle, percent)
    roots = components(compared.select(F.col("print").alias("a"), F.col("hub").alias("b")))
    links = compared.groupBy("print").agg(F.sum("links").alias("others"))
    classes = (sets.where("n > 0").groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
               .join(roots.withColumnRenamed("node", "print"), "print", "left").join(links, "print", "left")
               .withColumn("root", F.coalesce("root", "print")))
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    known = classes.join(least, "root").select(
        "print", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    blank = sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"),
                                       F.lit(0).cast("long").alias("n_links"))
    return sets.where("n > 0").select("doc_id", F.col("n").alias("n_shingles"), "print").join(known, "print").select(
        "doc_id", "n_shingles", "component_id", "n_links").unionByName(blank)
