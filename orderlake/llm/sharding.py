"""Move documents to new shards with the fewest bytes moved.

Old shard sizes and new capacities form a flow network in which a byte that stays
costs nothing and a byte that moves costs one. Its cheapest flow keeps in every
shard as much as the capacity allows and sends only the surplus on. Within a
shard, documents are ordered from long to short, so that whole runs of them make
up each transfer and its ends fall between short documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import cut
from orderlake.operators.ranges import running_total
from orderlake.session import scratch_dir

#: Rows of one shard and size class that are ordered together, on average.
RUN = 2000


def stored_size(text: str = "text") -> Column:
    """Bytes of a document in a shard: its UTF-8 text and an eight-byte header."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def transfers(sizes: dict[int, int], capacities: dict[int, int]) -> list[tuple[int, int, int]]:
    """The cheapest flow (old shard, new shard, bytes), shards in place first.

    Capacities sum to the sizes or more. Staying is free and every move costs the
    same, so any flow that first fills each shard from itself moves the fewest bytes.
    """
    if sum(capacities.values()) < sum(sizes.values()):
        raise ValueError("the new shards cannot hold all bytes")
    stay = {shard: min(size, capacities.get(shard, 0)) for shard, size in sizes.items()}
    flow = [(shard, shard, size) for shard, size in sorted(stay.items()) if size]
    room = [[shard, capacity - stay.get(shard, 0)] for shard, capacity in sorted(capacities.items())]
    for shard, size in sorted(sizes.items()):
        surplus = size - stay[shard]
        while surplus:
            if not room[0][1]:
                room.pop(0)
                continue
            moved = min(surplus, room[0][1])
            flow.append((shard, room[0][0], moved))
            surplus -= moved
            room[0][1] -= moved
    return flow


def plan_shards(documents: DataFrame, old_shard: Column, shards: int) -> DataFrame:
    """The documents with old_shard and shard: 0 to ``shards`` - 1, near equal in bytes.

    ``old_shard`` gives each row's present shard as a non-null integer. Only sizes per
    shard and the ends of transfers reach the driver; every row finds its shard
    from those, without a join of the texts.
    """
    size = stored_size()
    place = documents.select(F.col("doc_id").cast("long"), size.alias("size"), old_shard.cast("int").alias("old_shard"))
    sizes = {row[0]: (row[1], row[2]) for row in place.groupBy("old_shard").agg(F.sum("size"), F.count("*")).collect()}
    total = sum(size for size, _ in sizes.values())
    capacities = {shard: total // shards + (shard < total % shards) for shard in range(shards)}
    flow = transfers({shard: size for shard, (size, _) in sizes.items()}, capacities)
    groups = -(-max((n for _, n in sizes.values()), default=1) // RUN)
    # From long to short by powers of two, then in runs by hash.
    run = ((64 - F.length(F.bin("size"))) * groups + F.pmod(F.xxhash64("doc_id"), F.lit(groups))).cast("long")
    placed = running_total(cut(place.withColumn("run", run)), "size", "before", "run",
                           within=("old_shard",), ties=("doc_id", "size"))
    # Each old shard's transfers, by the byte that they begin at.
    begins: dict[int, list[tuple[int, int]]] = {shard: [] for shard in sizes}
    end = dict.fromkeys(sizes, 0)
    for old, new, moved in flow:
        begins[old].append((end[old], new))
        end[old] += moved
    moves = documents.sparkSession.createDataFrame(
        list(begins.items()), "old_shard int, moves array<struct<begin:long,new:int>>")
    middle = F.col("before") + F.col("size") / 2
    move = F.element_at(F.filter("moves", lambda move: move["begin"] <= middle), -1)
    # The first row of each transfer marks where it begins in the order of rows.
    key = F.struct("run", "doc_id", "size")
    firsts = (placed.join(F.broadcast(moves), "old_shard").withColumn("move", move)
              .groupBy("old_shard", "move").agg(F.min(key).alias("first"))
              .groupBy("old_shard").agg(F.sort_array(F.collect_list(F.struct("first", F.col("move.new").alias("new"))))
                                        .alias("firsts")))
    columns = documents.columns
    keyed = documents.select(F.struct(*columns).alias("_row"), F.col("doc_id").cast("long").alias("doc_id"),
                             size.alias("size"), old_shard.cast("int").alias("old_shard")).withColumn("run", run)
    shard = F.element_at(F.filter("firsts", lambda first: first["first"] <= key), -1)["new"]
    # One entry a transfer, of which there are fewer than old and new shards together.
    return keyed.join(F.broadcast(cut(firsts)), "old_shard").select("_row.*", "old_shard", shard.alias("shard"))


def reshard(documents: DataFrame, old_shard: Column, shards: int, folder: str | None = None) -> DataFrame:
    """Write the files of all shards that gain or lose documents, and return all documents.

    Returns doc_id, text, old_shard and shard: from the new files (in ``folder``, by
    default a new one in the shared checkpoint folder) where a shard changed. Shards
    that keep exactly their documents are not written; their rows come from
    ``documents``. Null texts stay null, repeated rows are kept, other columns are
    left out.
    """
    spark = documents.sparkSession
    folder = folder or scratch_dir(spark, "shards")
    planned = plan_shards(documents.select(F.col("doc_id").cast("long"), "text"), old_shard, shards)
    moved = planned.where("old_shard <> shard").select("old_shard", "shard").distinct().collect()
    affected = {row[0] for row in moved} | {row[1] for row in moved}
    changed = F.col("shard").isin(sorted(affected))
    (planned.where(changed).hint("rebalance", "shard")
     .write.partitionBy("shard").option("compression", "zstd").parquet(folder))
    written = spark.read.schema(planned.schema).parquet(folder)
    return written if affected.issuperset(range(shards)) else written.unionByName(planned.where(~changed))
