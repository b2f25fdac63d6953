"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Equal texts go to the same shard. The many small groups of equal texts are
first gathered into a fixed number of parcels by a hash of the text, large
groups are parcels of their own, and differencing deals out the parcels, whose
number has a bound. Only a group that outweighs a whole shard is spread.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.sources.sinks import stage
from tagflow.sources.tables import read_table

PARCELS = 2048
# Documents are numbered in so many parts of each shard at once.
PARTS = 512


def karmarkar_karp(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each item, by multi-way differencing: the two partial divisions
    with the largest spread are joined, the fullest part of one with the
    emptiest of the other, until one is left."""
    heap = []
    for order, (item, size) in enumerate(sorted(sizes.items())):
        parts = [(0, ())] * (shards - 1) + [(size, (item,))]
        heap.append((-size, order, parts))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        parts = sorted(((x + y, (p, q)) for (x, p), (y, q) in zip(a, reversed(b), strict=True)), key=lambda part: part[0])
        heapq.heappush(heap, (parts[0][0] - parts[-1][0], order, parts))
        order += 1
    found: dict[int, int] = {}
    for shard, (_, content) in enumerate(heap[0][2] if heap else []):
        todo = [content]
        while todo:
            for x in todo.pop():
                if isinstance(x, tuple):
                    todo.append(x)
                else:
                    found[x] = shard
    return found


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, size (UTF-8 bytes plus 1), text_crc32,
    shard and slot, its place in the shard without gaps from 0.

    Null texts are sized and grouped as empty ones. Repeated rows and null ids
    are documents like any other. An empty table has no shards.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    items = stage(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.xxhash64(body).alias("text_key"),
        ),
        spark,
        "shard-items",
    )
    groups = items.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    total = items.agg(F.sum("size")).first()[0] or 0
    # At most 8 * PARCELS groups can each hold that share of all bytes.
    large = {r.text_key: r.bytes for r in groups.where(F.col("bytes") * 8 * PARCELS > total).orderBy("text_key").toLocalIterator()} if total else {}
    pieces = {key: -(-size * shards * 8 // total) if size * shards > total else 1 for key, size in large.items()}
    numbers, after = {}, PARCELS
    for key in large:
        numbers[key], after = after, after + pieces[key]
    known = spark.createDataFrame([(k, numbers[k], pieces[k]) for k in large], "text_key long, number int, pieces int")
    placed = items.join(F.broadcast(known), "text_key", "left").select(
        "id",
        "size",
        "text_crc32",
        F.coalesce(F.col("number") + F.pmod(F.xxhash64("id"), F.col("pieces")), F.pmod("text_key", F.lit(PARCELS))).cast("int").alias("parcel"),
        F.pmod(F.xxhash64("id", "text_crc32"), F.lit(PARTS)).cast("int").alias("part"),
    )
    sizes = {r.parcel: r.bytes for r in placed.groupBy("parcel").agg(F.sum("size").alias("bytes")).collect()}
    dealt = spark.createDataFrame(list(karmarkar_karp(sizes, shards).items()), "parcel int, shard int")
    sharded = placed.join(F.broadcast(dealt), "parcel").drop("parcel")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sharded.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = offsets.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")
    return sharded.join(F.broadcast(offsets), ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.row_number().over(within) - 1).alias("slot")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in eight shards of nearly equal bytes."""
    docs = assign_shards(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
