"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents
again, the last one packed pieces. ``run`` applies them in order; every result is
written to the shared checkpoint folder and read back, so a lost executor costs at
most the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import line_quality, mixing, packing, simhash, toxicity
from orderlake.llm.common import stored, table
from orderlake.llm.queries import TOXIC, default_tokenizer


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their hosts repeat."""
    return line_quality.kept_documents(docs, line_quality.judge(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the limit for toxicity."""
    labels = table(spark, sf_dir, "labels").where(~toxicity.held_out("doc_id"))
    scores = toxicity.toxic_scores(docs, toxicity.learn_stems(docs, labels))
    toxic = scores.where(F.col("score") >= TOXIC).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest id."""
    classes = simhash.near_duplicates(docs, shingle=3, distance=2)
    copies = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mixed_documents(docs, mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
