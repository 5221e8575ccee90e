"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import map_slices, prepare, text_slices
from strata.llm.words import text_bytes
from strata.sources.io import read_table

#: Letters are told apart by so many symbols; 0 is the gap between words, 1 to 26 are a to z, others share the rest.
SYMBOLS = 64
GRAMS = SYMBOLS ** 3
#: Length of the random vectors. Two of them are at right angles but for about 1 / sqrt(DIMENSIONS).
DIMENSIONS = 2048
SEED = 11


@cache
def symbol_of_code_point() -> np.ndarray:
    """The symbol of every Unicode character, letters folded to lower case."""
    found = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            letter = ord(letter.lower()[0])
            found[point] = letter - 96 if 97 <= letter <= 122 else 27 + letter % (SYMBOLS - 27)
    return found


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every letter of the texts, the number of the three-symbol gram around it, and its document."""
    data, texts = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[texts]
    symbols = np.zeros(len(points) + 2, np.int32)
    symbols[1:-1] = symbol_of_code_point()[points]
    at = np.flatnonzero(symbols)
    before, after = symbols[at - 1], symbols[at + 1]
    doc = np.searchsorted(begins, at - 1, "right") - 1
    before[at - 1 == begins[doc]] = 0
    after[at == begins[doc + 1]] = 0
    return (before * SYMBOLS + symbols[at]) * SYMBOLS + after, doc


def gram_vectors() -> Iterator[tuple[int, np.ndarray]]:
    """Vectors of all grams, by first symbol: random letter vectors, permuted by place and bound by multiplication."""
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    second, third = np.roll(letters, 1, 1), letters
    pairs = (second[:, None] * third[None]).reshape(-1, DIMENSIONS)
    for n, first in enumerate(np.roll(letters, 2, 1)):
        yield n * SYMBOLS ** 2, pairs * first


def prototypes(counts: np.ndarray) -> np.ndarray:
    """What each gram adds to a document's likeness to each language, from gram counts (grams x languages).

    A language's prototype bundles the vectors of its grams by their share in it. What all prototypes have in common
    is taken off, so they point to what sets languages apart. As a document's vector is the sum of its grams' vectors,
    its product with a prototype is the sum of theirs: so the products are made once a gram, not once a document.
    """
    shares = (counts / np.maximum(counts.sum(0), 1)).astype(np.float32)
    bundles = np.zeros((counts.shape[1], DIMENSIONS), np.float32)
    for at, vectors in gram_vectors():
        bundles += shares[at:at + len(vectors)].T @ vectors
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    bundles = unit(bundles)
    if len(bundles) > 1:
        bundles = unit(bundles - bundles.mean(0))
    return np.concatenate([vectors @ bundles.T for _, vectors in gram_vectors()]) / np.float32(DIMENSIONS ** 0.5)


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each gram occurs in each language: lang, gram, n. Every task sends its sums, not its texts."""
    prepare(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in text_slices(batches):
            found, doc = grams(batch.column("text"))
            names = batch.column("lang").dictionary_encode()
            lang = names.indices.to_numpy(zero_copy_only=False)[doc]
            for n, name in enumerate(names.dictionary.to_pylist()):
                if name not in sums:
                    sums[name] = np.zeros(GRAMS, np.int64)
                sums[name] += np.bincount(found[lang == n], minlength=GRAMS)
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])], ["lang", "gram", "n"])

    return docs.select("text", "lang").mapInArrow(work, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of each text of ``docs``, learnt from the text and lang of ``labelled``: doc_id, lang_pred, score.

    The prediction is the language whose prototype has the greatest cosine with the document's vector. ``score`` is
    that cosine's lead over the next one, as a share of the two; the document's own length cancels out. A text that is
    null or has no letter is ``und`` with score 0, as is every text if nothing is labelled. Learns from all labelled
    rows; the driver gets one number for each gram and language, however many rows there are.
    """
    rows = gram_counts(labelled.where("lang is not null and text is not null")).collect()
    langs = sorted({r.lang for r in rows})
    counts = np.zeros((GRAMS, len(langs)))
    for r in rows:
        counts[r.gram, langs.index(r.lang)] = r.n
    table = docs.sparkSession.sparkContext.broadcast(prototypes(counts) if langs else np.zeros((GRAMS, 0), np.float32))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, doc = grams(batch.column("text"))
        like = np.stack([np.bincount(doc, t[found], batch.num_rows) for t in table.value.T] or [np.zeros(batch.num_rows)], 1)
        known = np.bincount(doc, minlength=batch.num_rows).astype(bool) & bool(langs)
        order = np.sort(like, 1)
        best, next_best = order[:, -1], order[:, -2] if len(langs) > 1 else np.zeros(batch.num_rows)
        score = np.where(known, (best - next_best) / np.maximum(np.abs(best) + np.abs(next_best), 1e-9), 0).clip(0, 1)
        names = np.where(known, np.array([*langs, "und"], object)[like.argmax(1)], "und")
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return map_slices(docs.select("doc_id", "text"), work, "doc_id long, lang_pred string, score double")


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by profiles of those three quarters of the documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
