"""Readers for the lake's Parquet tables, each with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.schemas import ORDER_DOCS

API_RESPONSES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

ORDER_MANIFEST = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

LAKE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
    ]
)

_SCHEMAS = {
    "order_docs": ORDER_DOCS,
    "api_responses": API_RESPONSES,
    "order_manifest": ORDER_MANIFEST,
    "lake_files": LAKE_FILES,
    "product_catalog": PRODUCT_CATALOG,
}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the table's fixed schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def order_docs(spark: SparkSession, root: str) -> DataFrame:
    """Landed order documents, one row per document as it arrived."""
    return read_table(spark, root, "order_docs")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def order_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_manifest")


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_files")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")
