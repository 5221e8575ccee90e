"""Mixing sources to target weights: capped water-filling sets the targets, a seeded draw fills them. Spark expressions throughout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.quality import BLANK_CLASS, BLANKS
from strata.operators.relational import positions
from strata.session import cut_lineage
from strata.sources.io import read_table

#: How often a source may be repeated at most.
EPOCHS = 3
#: Parts that each source's documents are dealt to by their draw, so that no task has to add up a whole source.
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, BLANK_CLASS + "+"))).cast("long")


def water_fill(sources: DataFrame, epochs: float = EPOCHS) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: all sizes together, shared by weight, none above ``epochs`` sizes.

    What a full source can't take is shared among the others by their weights, which may fill more of them, until none
    is above its limit. Sources of weight 0 or null get nothing. The driver sees three sums per round.
    """
    weight, limit = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double"), F.col("source_size") * F.lit(float(epochs))
    level, full = 0.0, None
    while True:
        is_full = limit <= level * weight
        now = sources.agg(F.count_if(is_full).alias("full"), F.sum("source_size").alias("all"), F.sum(F.when(is_full, limit).otherwise(0)).alias("held"),
                          F.sum(F.when(is_full, 0).otherwise(weight)).alias("open")).first()
        if now.full == full or not now.open:
            return sources.withColumn("target", F.least(limit, level * weight))
        full, level = now.full, (now["all"] - now.held) / now.open


def mix(docs: DataFrame, weights: DataFrame, epochs: float = EPOCHS, seed: int = 0) -> DataFrame:
    """How much of each document a mix of ``docs`` (doc_id, source, text) by ``weights`` (source, weight) takes.

    Returns doc_id, source, size, source_size, target, repeats and taken, all but ``repeats`` in words. A source's
    documents are all taken ``repeats`` times. What then lacks to its target comes from its documents in the order of a
    seeded draw, each once more as a whole but the last one, of which its beginning is taken. So a source's ``taken`` adds
    up to its rounded target. A null source is a source like others; one without a weight gets nothing. Rows that share
    a doc_id are documents of their own. Equal seeds give equal mixes.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw"), F.shiftrightunsigned(draw, 64 - BUCKET_BITS).alias("bucket"))
    sizes = cut_lineage(sizes, "text-sizes")
    buckets = cut_lineage(sizes.groupBy("source", "bucket").agg(F.sum("size").alias("n")), "source-buckets")

    sources = buckets.groupBy("source").agg(F.sum("n").alias("source_size"))
    weights = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
    sources = water_fill(cut_lineage(sources.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "mixed-sources"), epochs)
    words = F.round("target").cast("long")
    targets = sources.select(F.col("source").alias("_source"), "source_size", "target", F.coalesce(F.try_divide(words, F.col("source_size")), F.lit(0)).cast("long").alias("repeats"))

    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("source", F.col("bucket").alias("_bucket"), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    within = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = sizes.withColumn("end", F.sum("size").over(within)).join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    lacking = words - F.col("repeats") * F.col("source_size") - F.col("start") - F.col("end") + F.col("size")
    more = F.greatest(F.lit(0), F.least("size", lacking))
    return rows.select("doc_id", "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats") + more).alias("taken"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix takes of every document if sources, in order of their names, weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    names = positions(docs.select("source").distinct().withColumn("all", F.lit(0)), ["all"], [F.col("source").asc_nulls_last()])
    return mix(docs, names.select("source", (F.pmod(F.col("position") - 1, F.lit(3)) + 1).alias("weight"))).select("doc_id", "size", "source_size", "target", "taken")
