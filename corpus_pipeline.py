"""From raw documents to packed training sequences, in stages that each work on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import remove_hits
from strata.llm.lines import drop_boilerplate
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack, read_tokenizer
from strata.llm.quality import keep_good
from strata.session import cut_lineage, settle
from strata.sources.io import read_table


def with_length(docs: DataFrame) -> DataFrame:
    """The length column brought up to date with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or that a rule learnt from the labels rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop boilerplate lines."""
    return with_length(drop_boilerplate(docs).select(docs.columns))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    copies = near_duplicates(docs).where("class_id != doc_id").select("doc_id").distinct()
    return docs.join(cut_lineage(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that consist mostly of them."""
    return with_length(remove_hits(docs, read_table(spark, sf_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into training sequences."""
    return pack(docs, read_tokenizer(), with_ids=False)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each one's result written before the next; returns the last one's."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settle(spark, lambda: stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
