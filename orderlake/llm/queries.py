"""The corpus operators over the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (jaccard, licenses, line_quality, mixing, nearest, packing, repetitions, resampling, sharding, simhash,
                           token_files, toxicity, url_filter)
from orderlake.llm.common import cut, stored, table
from orderlake.llm.tokens import load_spec
from orderlake.operators.ranges import running_total
from orderlake.session import scratch_dir

#: From this score on, a document counts as toxic.
TOXIC = 0.7


def default_tokenizer() -> str:
    """The tokenizer file's text, from the folder that TOKENIZER_DIR names."""
    return load_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; one label in three is held out of learning."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~toxicity.held_out("doc_id"))
    stems = toxicity.learn_stems(documents, labels)
    return toxicity.toxic_scores(documents, stems).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "matches")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mixing.mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Move the documents from 16 shards by id hash to 24 of near equal size."""
    old = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    files = sharding.reshard(table(spark, folder, "documents"), old, 24)
    rows = stored(files.select(
        "doc_id", sharding.stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard", "old_shard"), "slots")
    return running_total(rows, F.lit(1), "slot", "doc_id", within=("shard",), ties=("size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    documents = table(spark, folder, "documents")
    return licenses.scan(documents, licenses.word_rarity(documents))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether to keep it."""
    return line_quality.judge(table(spark, folder, "documents")).drop("common_lines")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files; what the files hold of each, and where it starts."""
    files = scratch_dir(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), default_tokenizer(), files)
    rows = cut(token_files.read_tokens(spark, files).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    return running_total(rows, "n_tokens", "start", "doc_id", ties=("n_tokens", "ids_crc32")).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def resembling_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, by how much their words resemble the benchmark's."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10)


def overlap_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return jaccard.jaccard_classes(table(spark, folder, "documents"), shingle=3, percent=90)


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """How many runs each document has, the longest of them, and digests of all runs and of the text without them."""
    found = repetitions.collapse_runs(documents)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("faster"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.faster")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.faster")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
