"""The bronze lake: order documents landed as JSON under ``year=YYYY/month=MM``.

Documents are written as JSON Lines (one document per line), which Spark can
split across tasks; the order source's original layout, one indented JSON array
per file, can still be read with ``layout="array"``. Null fields are written as
explicit nulls so a reader can tell a present-but-null key from an absent one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import utc_date
from orderlake.schemas import ORDER_DOCUMENT, ORDER_FIELDS

# Most documents one landed file may hold.
MAX_DOCUMENTS_PER_FILE = 10_000

CORRUPT_COLUMN = "corrupt_record"

# What a reader of the lake sees: the document, its raw text when it did not
# parse, and the ingest year and month from the folder names.
LANDED_DOCUMENT = T.StructType(
    [*ORDER_DOCUMENT.fields, T.StructField(CORRUPT_COLUMN, T.StringType())]
)


def with_ingest_month(docs: DataFrame, landed_at: str = "landed_at") -> DataFrame:
    """Adds zero-padded ``year`` and ``month`` text of the UTC landing instant."""
    day = utc_date(F.col(landed_at))
    return docs.withColumn("year", F.date_format(day, "yyyy")).withColumn(
        "month", F.date_format(day, "MM")
    )


def landable(docs: DataFrame) -> DataFrame:
    """Documents that parsed; unparsable ones go to quarantine, not to bronze."""
    return docs.where(F.col(CORRUPT_COLUMN).isNull())


def write_bronze(
    docs: DataFrame,
    lake_root: str,
    mode: str = "replace_month",
    max_documents_per_file: int | None = None,
) -> None:
    """Write documents (with ``year`` / ``month`` columns) as JSON under the lake.

    ``replace_month`` overwrites only the months being written (dynamic partition
    overwrite), so a rerun replaces those months and keeps the others;
    ``append`` adds files, for feeding an incremental reader.
    """
    writer = (
        docs.select(*ORDER_FIELDS, "year", "month")
        .write.partitionBy("year", "month")
        .option("ignoreNullFields", "false")
    )
    if max_documents_per_file:
        writer = writer.option("maxRecordsPerFile", max_documents_per_file)
    if mode == "replace_month":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown landing mode {mode!r}")
    writer.json(f"{lake_root.rstrip('/')}/transactions")


def land_bronze(docs: DataFrame, lake_root: str, mode: str = "replace_month",
                max_documents_per_file: int | None = None) -> DataFrame:
    """Land parsed documents under their UTC ingest month; return documents per month.

    The counts come from the input's landing instants (two columns, pruned at
    the scan), not from re-reading what was written.
    """
    parsed = with_ingest_month(landable(docs))
    write_bronze(parsed, lake_root, mode, max_documents_per_file)
    return parsed.groupBy(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("documents"))


def landed_file_stats(spark: SparkSession, lake_root: str, months: list[tuple[int, int]]) -> DataFrame:
    """Documents per landed file and per month folder, read back from the lake.

    Only the folders of ``months`` (year, month) are read. Files are read as text, one document per line, so no JSON is parsed; the
    result reports what was actually written.
    """
    lines = spark.read.text(f"{lake_root.rstrip('/')}/transactions").where(
        (F.col("year") * 100 + F.col("month")).isin([year * 100 + month for year, month in months]))
    per_file = lines.groupBy("year", "month", F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("documents")
    )
    return per_file.groupBy(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    ).agg(
        F.sum("documents").alias("documents"),
        F.count(F.lit(1)).alias("files"),
        F.max("documents").alias("max_file_documents"),
    )


def land_in_batches(docs: DataFrame, lake_root: str, batch_size: int = MAX_DOCUMENTS_PER_FILE) -> DataFrame:
    """Land parsed documents with at most ``batch_size`` per file; report the files of their months."""
    landed = land_bronze(docs, lake_root, "replace_month", batch_size)
    return landed_file_stats(docs.sparkSession, lake_root, [(row["year"], row["month"]) for row in landed.collect()])


def scan_bronze(spark: SparkSession, lake_root: str, layout: str = "lines", folder: str = "") -> DataFrame:
    """Read landed documents with the fixed schema, keeping unparsable text.

    ``layout="lines"`` reads JSON Lines (splittable); ``"array"`` reads files that
    each hold one JSON array of documents. Reading ``transactions/`` as the root
    keeps ``year`` and ``month`` as partition columns, so a filter on them prunes
    whole folders before any file is opened. ``folder`` names one of those folders to
    list and read alone.
    """
    reader = (
        spark.read.schema(LANDED_DOCUMENT)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("pathGlobFilter", "*.json")
    )
    if layout == "array":
        reader = reader.option("multiLine", "true")
    elif layout != "lines":
        raise ValueError(f"unknown bronze layout {layout!r}")
    root = f"{lake_root.rstrip('/')}/transactions"
    return reader.option("basePath", root).json(f"{root}/{folder}".rstrip("/"))


def with_file_info(landed: DataFrame) -> DataFrame:
    """Adds ``source_file`` and ``landed_at`` from each document's file.

    Uses the file source's hidden ``_metadata`` column: the file path, and the
    file's modification time as the landing instant. Works on batch and
    streaming reads of the lake.
    """
    return landed.withColumn("source_file", F.col("_metadata.file_path")).withColumn(
        "landed_at", F.col("_metadata.file_modification_time")
    )


def scan_bronze_month(spark: SparkSession, lake_root: str, year: int, month: int,
                      layout: str = "lines") -> DataFrame:
    """One ingest month of the lake; other months' folders are never listed or read.

    Fails when nothing was landed in that month.
    """
    return scan_bronze(spark, lake_root, layout, f"year={year:04d}/month={month:02d}")
