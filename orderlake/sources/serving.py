"""Serving tables in a SQL database, loaded from gold over JDBC.

Each gold table is copied to a staging table with Spark's batched JDBC writer
(many tasks in parallel), then swapped into the serving table with one
``DELETE`` + ``INSERT ... SELECT`` transaction on a single connection, so a
failed load leaves the previous rows in place and readers never see a
half-loaded table. Spark's own overwrite mode commits per partition and is not
atomic, which is why the swap runs on the database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import GOLD_TABLES
from orderlake.sources.listing import has_data_file

# Staged text is cast to this type: a cast to a column's own length would cut longer keys short.
LONG_TEXT = "VARCHAR(32672)"

# Column types of the serving tables: counts as integers, measures as floats,
# keys as DATE or VARCHAR.
SERVING_DDL = {
    "daily_revenue": [
        ("order_date", "DATE"),
        ("total_orders", "INT"),
        ("total_revenue", "FLOAT"),
        ("net_revenue", "FLOAT"),
        ("avg_order_value", "FLOAT"),
        ("total_refunds", "INT"),
    ],
    "category_summary": [
        ("product_category", "VARCHAR(100)"),
        ("total_orders", "INT"),
        ("total_revenue", "FLOAT"),
        ("avg_order_value", "FLOAT"),
        ("refund_rate_pct", "FLOAT"),
    ],
    "payment_summary": [
        ("payment_method", "VARCHAR(100)"),
        ("total_orders", "INT"),
        ("total_revenue", "FLOAT"),
        ("avg_order_value", "FLOAT"),
    ],
    "country_summary": [
        ("country_code", "VARCHAR(10)"),
        ("total_orders", "INT"),
        ("total_revenue", "FLOAT"),
        ("avg_order_value", "FLOAT"),
    ],
}


@dataclass
class ServingTarget:
    """A JDBC database to publish into. Credentials travel in ``properties``."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 10_000
    write_partitions: int = 8
    staging_suffix: str = "_staging"


def _jvm_connection(spark: SparkSession, target: ServingTarget):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, v)
    if "driver" in target.properties:
        jvm.java.lang.Class.forName(target.properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def _table_exists(conn, name: str) -> bool:
    meta = conn.getMetaData()
    for candidate in (name, name.upper(), name.lower()):
        rs = meta.getTables(None, None, candidate, None)
        found = rs.next()
        rs.close()
        if found:
            return True
    return False


def create_tables(spark: SparkSession, target: ServingTarget) -> None:
    """Create the four serving tables with their fixed column types when absent."""
    conn = _jvm_connection(spark, target)
    try:
        stmt = conn.createStatement()
        for table in SERVING_DDL:
            if not _table_exists(conn, table):
                stmt.executeUpdate(create_statement(table))
        stmt.close()
    finally:
        conn.close()


def create_statement(table: str) -> str:
    """``CREATE TABLE`` for one serving table with its fixed column types."""
    body = ", ".join(f'"{c}" {t}' for c, t in SERVING_DDL[table])
    return f'CREATE TABLE "{table}" ({body})'


def swap_statements(table: str, staging: str) -> list[str]:
    """The two statements of a full refresh, run in one transaction.

    Staged values are cast inside the database: numbers and dates to the serving
    types, keys to long text. An over-long key or an out-of-range count then fails
    the transaction, and the old rows stay.
    """
    cols = SERVING_DDL[table]
    names = ", ".join(f'"{c}"' for c, _ in cols)
    casts = ", ".join(f'CAST("{c}" AS {LONG_TEXT if t.startswith("VARCHAR") else t})' for c, t in cols)
    return [
        f'DELETE FROM "{table}"',
        f'INSERT INTO "{table}" ({names}) SELECT {casts} FROM "{staging}"',
    ]


def _swap(spark: SparkSession, target: ServingTarget, table: str) -> None:
    """Replace the serving table's rows with the staging rows in one transaction."""
    staging = f"{table}{target.staging_suffix}"
    conn = _jvm_connection(spark, target)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in swap_statements(table, staging):
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def refresh_table(spark: SparkSession, gold_df: DataFrame, target: ServingTarget, table: str) -> int:
    """Stage one gold table over JDBC, then swap it in atomically; returns rows loaded."""
    staging = f"{table}{target.staging_suffix}"
    rows = gold_df.select(*[c for c, _ in SERVING_DDL[table]]).coalesce(target.write_partitions)
    (
        rows.write.mode("overwrite")
        .option("batchsize", target.batch_size)
        .option("truncate", "true")
        .jdbc(target.url, f'"{staging}"', properties=target.properties)
    )
    _swap(spark, target, table)
    return gold_df.count()


def load_gold_to_serving(spark: SparkSession, gold_root: str, target: ServingTarget) -> DataFrame:
    """Create the serving tables if absent and fully refresh each from its gold table.

    A gold table without files leaves its serving table untouched and reports
    ``rows_loaded`` null. Running twice leaves the same contents.
    """
    create_tables(spark, target)
    loaded = []
    for table in GOLD_TABLES:
        path = f"{gold_root.rstrip('/')}/{table}"
        if not has_data_file(spark, path, ".parquet"):
            loaded.append((table, None))
            continue
        loaded.append((table, refresh_table(spark, spark.read.parquet(path), target, table)))
    return spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")


def read_serving(spark: SparkSession, target: ServingTarget) -> dict[str, DataFrame]:
    """The serving tables as DataFrames (also registered as temp views) for dashboards."""
    out = {}
    for table in SERVING_DDL:
        df = spark.read.jdbc(target.url, f'"{table}"', properties=target.properties)
        df.createOrReplaceTempView(table)
        out[table] = df
    return out


def serving_row_counts(spark: SparkSession, gold_root: str, target: ServingTarget) -> DataFrame:
    """Per serving table: its rows, its gold table's rows, and whether they agree."""
    serving = read_serving(spark, target)
    rows = []
    for table, df in serving.items():
        gold_rows = spark.read.parquet(f"{gold_root.rstrip('/')}/{table}").count()
        rows.append((table, df.count(), gold_rows))
    out = spark.createDataFrame(rows, "table_name string, serving_rows bigint, gold_rows bigint")
    return out.withColumn(
        "passed", (F.col("serving_rows") > 0) & (F.col("serving_rows") == F.col("gold_rows"))
    )
