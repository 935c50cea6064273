"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.session import checkpoint_root, scratch_dir

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"

WORD = r"[^\x20\x09-\x0D]+"

#: Bits of a bitmap, and the bitmaps of a filter: eight megabytes in all, whatever the tables' size.
BITS, BITMAPS = 1 << 15, 1 << 11


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(rows: DataFrame) -> DataFrame:
    """The same rows read from the shared checkpoint folder, computed once."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, label: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The same rows as a compressed table under the shared checkpoint folder.

    Unlike a checkpoint, later reads take only the columns they need. The table
    stays until the folder's owner clears it, since the result may be read lazily.
    """
    folder = scratch_dir(rows.sparkSession, label)
    rows.write.partitionBy(*partition_by).option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and a few others.

    Before a join that needs few of the rows, this spares the others the shuffle. The keys
    are hashed into bitmaps of a fixed size, which every task gets.
    """
    place = F.xxhash64(key)
    bucket, bit = F.pmod(place, F.lit(BITMAPS)), F.pmod(F.shiftright(place, 32), F.lit(BITS))
    bitmaps = (wanted.select(bucket.alias("_bucket"), bit.alias("_bit")).repartition("_bucket")
               .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bitmap")))
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmaps), (bucket == F.col("_bucket")) & (F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1),
                     "left_semi")


def by_batch(rows: DataFrame, work: Callable[[dict[str, list]], dict[str, list]], schema: str,
             size: int = 512) -> DataFrame:
    """Apply ``work`` to columns of at most ``size`` rows at a time, within tasks.

    ``work`` gets and returns a mapping of column names to Python lists; it may
    return more or fewer rows than it got.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                out = work(batch.slice(start, size).to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[field.name], field.type) for field in arrow], schema=arrow)

    return rows.mapInArrow(run, schema)
