"""Placement of documents in a tree of regions, racks and shards by weighted hash draws."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.sources.io import read_table

SHARDS = 40
SHARDS_A_RACK = 5
RACKS_A_REGION = 4


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. ``weight`` is its share of the rows, relative to the other shards."""

    shard: int
    rack: int
    region: int
    weight: float = 1.0


def shard_tree(shards: int, shards_a_rack: int = SHARDS_A_RACK, racks_a_region: int = RACKS_A_REGION) -> list[Shard]:
    """``shards`` equal shards, filling one rack and one region after the other."""
    racks = [n // shards_a_rack for n in range(shards)]
    return [Shard(n, rack, rack // racks_a_region) for n, rack in enumerate(racks)]


def place(key: Column, tree: list[Shard]) -> Column:
    """The struct (draw, region, rack, shard) of the leaf where ``key`` belongs.

    Each shard draws -ln(u) / weight with u hashed from the key and the shard's number. A rack's draw is the least
    below it, and so is a region's: the least of exponential draws is itself an exponential draw with the sum of
    their weights, so each level is chosen in proportion to what it holds. The descent takes the region with the
    least draw, in it the rack, and in that the shard.

    Draws of other shards don't depend on a changed one. A shard that is added, or gains weight, only attracts rows,
    and one that loses weight only gives rows away; no row moves between two subtrees whose weights stay. A null key
    is a key like any other.
    """
    unit = lambda s: (F.shiftrightunsigned(F.xxhash64(key, key.isNull(), F.lit(f"shard {s.shard}")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    leaf = lambda s: F.struct((-F.log(unit(s)) / F.lit(float(s.weight))).alias("draw"), F.lit(s.region).alias("region"), F.lit(s.rack).alias("rack"), F.lit(s.shard).alias("shard"))
    least = lambda nodes: F.array_min(F.array(*nodes))
    under = lambda level, within: {getattr(s, level): [t for t in within if getattr(t, level) == getattr(s, level)] for s in within}.values()
    return least([least([least([leaf(s) for s in rack]) for rack in under("rack", region)]) for region in under("region", tree)])


def slots(df: DataFrame, shard: str, key: str, name: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without a gap, a shard's rows being spread over many tasks.

    Rows are dealt into as many cells a shard as the session has shuffle partitions and numbered within the cell;
    the cells' counts, of which there are shards times partitions, tell where each cell begins. Rows with equal keys
    get different numbers, in any order.
    """
    cells = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(cells)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    begins = df.groupBy(shard, "_cell").count().select(shard, "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    within = F.row_number().over(Window.partitionBy(shard, "_cell").orderBy(key)) - 1
    return df.withColumn("_within", within).join(F.broadcast(begins), [shard, "_cell"]).withColumn(name, F.col("_begin") + F.col("_within")).drop("_cell", "_begin", "_within")


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every document, and the shard that it would have with one shard more.

    One row per document: ``size`` is the text's UTF-8 bytes plus 16 for the row, ``text_crc32`` its checksum; a null
    text has no bytes. An empty table gives an empty result.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(F.col("doc_id"), shard_tree(shards))["shard"].alias("shard"),
        place(F.col("doc_id"), shard_tree(shards + 1))["shard"].alias("grown_shard"),
    )
    return slots(rows, "shard", "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
