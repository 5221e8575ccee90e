"""The corpus pipeline on documents made up here, stage by stage and as a whole."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import sentence

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_their_decisions_take_effect(spark, tmp_path):
    draw = random.Random(21)
    own = {n: "\n".join(sentence(draw, 30) for _ in range(4)) for n in range(40)}
    passage = sentence(draw, 14, "klmnopqrst")
    texts = dict(own)
    texts |= {n: f"{own[n]}\nAll rights are reserved here" for n in range(10)}  # boilerplate
    texts |= {n: f"{own[n]}\n{passage}" for n in (20, 21)}  # a benchmark passage
    texts |= {100: own[30], 101: own[31].replace(" ", "  ", 1), 102: own[32] + " more"}  # copies and near copies
    texts |= {200: "too short", 201: "la la la " * 60, 202: None, 203: ""}  # rejected by the basic rules
    rows = [(n, t, "en", "a", len(t or "")) for n, t in texts.items()]
    tables = {"documents": spark.createDataFrame(rows, DOCS).repartition(3), "benchmark": spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string"),
              "labels": spark.createDataFrame([(n, 1, 0) for n in range(20)] + [(200, 0, 0), (999, None, None)], "doc_id long, quality int, toxic int")}
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    found = {r.doc_id: r for r in docs.collect()}
    assert {n: r.text.rstrip("\n") for n, r in found.items()} == own and all(r.n_chars == len(r.text) for r in found.values())

    tables_before = set(os.listdir(os.path.join(spark.conf.get("spark.checkpoint.dir"), "tables")))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(own)
    assert len(set(os.listdir(os.path.join(spark.conf.get("spark.checkpoint.dir"), "tables"))) - tables_before) <= len(corpus_pipeline.STAGES)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
