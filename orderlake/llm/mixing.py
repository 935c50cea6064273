"""Mix sources to target weights by pivotal dependent rounding.

A source's target and its size give each of its documents a copy rate. The whole
part of the rate is copied outright; the fractional parts are rounded together:
two documents with fractional rates exchange words, in a random direction that
keeps both expectations, until one of them has a whole number of copies. The
other meets the next document, so the words a source takes stay at its target
throughout. Groups of bounded size do this in parallel and leave one fractional
document each; those meet in the next round of groups, down to one per source,
of which the mix takes its share of words from the start.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import WORD, cut

#: Documents that one group rounds together.
GROUP = 1024

#: A source's target stays within this multiple of its size.
MOST = 3.0


def n_words(text: Column | str) -> Column:
    """Words of a text; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                   most: float = MOST) -> DataFrame:
    """Per source (columns source, source_size): its target in words.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size. Targets stop at ``most`` times the source's size, and what is
    left over is shared by weight again. That is a water level: with sources in
    order of size per weight, the first ones are full and the rest share what
    remains, which one running sum finds. A source without words gets 0.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    shares = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("_turn", (F.row_number().over(by_name) - 1) % len(weights))
              .withColumn("_weight", F.element_at(shares, F.col("_turn") + 1))
              .withColumn("_full", F.col("source_size") * most))
    order = [F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = ranked.withColumn("_level", (
        F.sum("source_size").over(every) - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(onward))
    # The first source that its share does not fill sets the level for all after it.
    level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_full"),
                         F.col("_level"))).over(every)
    return levels.select("source", "source_size", F.least(
        F.col("_full"), F.coalesce(level * F.col("_weight"), F.col("_full"))).alias("target"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = MOST,
        seed: int = 7) -> DataFrame:
    """How many words a mix takes of each document.

    Reads doc_id, text and source; returns doc_id, source, size, source_size,
    target and taken, all sizes in words. taken is a whole multiple of size but
    for one document per source, which gives its first words. Documents without
    words take 0, and no document more than ``most`` times its size. Repeated doc_ids
    are separate rows. The result depends only on ids, sizes and ``seed``, not on
    the partitioning. Empty input gives an empty result.
    """
    sized = cut(documents.select(F.col("doc_id").cast("long"), "source", n_words("text").alias("size")))
    sources = cut(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")),
        weights, most))
    # As many sources as data sets: Spark broadcasts this side when it is small.
    same = sized["source"].eqNullSafe(sources["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.join(sources, same, "left").drop(sources["source"])
            .withColumn("_whole", F.floor(rate)).withColumn("_part", rate - F.floor(rate)))
    parts = rows.where((F.col("_part") > 0) & (F.col("size") > 0)).select(
        "doc_id", "source", "size", F.col("_part").alias("part"))
    rounded = _round(parts, seed)
    key = Window.partitionBy("doc_id", "source", "size").orderBy(F.lit(0))
    # Repeated rows get numbers, so that each finds its own result.
    left = rows.withColumn("_copy", F.row_number().over(key))
    right = (rounded.withColumn("_copy", F.row_number().over(key))
             .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                     F.col("size").alias("_size"), "_copy", "words"))
    found = (left["doc_id"].eqNullSafe(right["_id"]) & left["source"].eqNullSafe(right["_source"])
             & (left["size"] == right["_size"]) & (left["_copy"] == right["_copy"]))
    return left.join(right, found, "left").select(
        left["doc_id"], left["source"], left["size"], "source_size", "target",
        (F.col("_whole") * left["size"] + F.coalesce("words", F.lit(0))).cast("long").alias("taken"))


def _round(parts: DataFrame, seed: int) -> DataFrame:
    """Words to take of each document for its fractional copy, in rounds of groups."""
    schema = "doc_id long, source string, size long, part double"
    done, level = [], 0
    parts = parts.select("doc_id", "source", "size", "part")
    largest = _largest(parts)
    while largest:
        groups = -(-largest // GROUP)
        last = groups == 1
        bucket = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + level)), F.lit(groups))
        settled = cut(parts.groupBy("source", bucket.alias("_group")).applyInPandas(
            _pivot_with(f"{seed}/{level}"), schema))
        done.append(settled.where((F.col("part") == 0) | (F.col("part") == 1)) if not last else settled)
        if last:
            break
        parts = settled.where((F.col("part") > 0) & (F.col("part") < 1))
        largest, level = _largest(parts), level + 1
    if not done:
        return parts.select("doc_id", "source", "size", F.lit(0).cast("long").alias("words"))
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    return whole.select("doc_id", "source", "size",
                        F.round(F.col("part") * F.col("size")).cast("long").alias("words"))


def _pivot_with(seed: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda rows: pivot(rows, seed)


def _largest(parts: DataFrame) -> int:
    """Rows of the largest source."""
    return parts.groupBy("source").count().agg(F.max("count")).first()[0] or 0


def pivot(rows: pd.DataFrame, seed: str) -> pd.DataFrame:
    """Round the fractional parts of one group; at most one stays fractional.

    Words move between two documents: ``up`` is what the first can gain and the
    second lose, ``down`` the reverse. Choosing each with probability proportional
    to the other keeps every document's expected part. The longest go first, so
    that short ones remain to settle the last difference.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
    sizes, parts = rows["size"].tolist(), rows["part"].tolist()
    draw = random.Random(f"{seed}/{rows['source'].iloc[0]}/{rows['doc_id'].min()}/{len(rows)}")
    open_ = 0
    for i in range(1, len(rows)):
        if parts[open_] in (0.0, 1.0):
            open_ = i
            continue
        gain, lose = (1 - parts[open_]) * sizes[open_], parts[open_] * sizes[open_]
        room, have = (1 - parts[i]) * sizes[i], parts[i] * sizes[i]
        up, down = min(gain, have), min(lose, room)
        if draw.random() * (up + down) < down:
            mine, other = (1.0 if gain <= have else parts[open_] + up / sizes[open_],
                           0.0 if have <= gain else parts[i] - up / sizes[i])
        else:
            mine, other = (0.0 if lose <= room else parts[open_] - down / sizes[open_],
                           1.0 if room <= lose else parts[i] + down / sizes[i])
        parts[open_], parts[i] = mine, other
        if mine in (0.0, 1.0):
            open_ = i
    return rows.assign(part=parts)[["doc_id", "source", "size", "part"]]


def mixed_documents(documents: DataFrame, taken: DataFrame) -> DataFrame:
    """The mix itself: rows of ``documents`` repeated as often as it takes them.

    ``taken`` comes from :func:`mix` over the same rows, whose doc_ids are unique.
    A last partial copy holds the document's first words; n_chars, where present,
    follows the text.
    """
    plan = taken.where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    row = F.col("_row")
    rows = (documents.select(F.struct(*documents.columns).alias("_row")).join(plan, row["doc_id"] == F.col("_id"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
            .withColumn("_words", F.least(F.col("_size"), F.col("_taken") - (F.col("_copy") - 1) * F.col("_size"))))
    words = F.split(row["text"], r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    part = F.array_join(F.slice(words, 1, F.col("_words").cast("int")), "")
    rows = rows.withColumn("_row", row.withField("text", F.when(F.col("_words") < F.col("_size"), part).otherwise(row["text"])))
    if "n_chars" in documents.columns:
        rows = rows.withColumn("_row", row.withField("n_chars", F.length(row["text"]).cast(documents.schema["n_chars"].dataType)))
    return rows.select("_row.*")
