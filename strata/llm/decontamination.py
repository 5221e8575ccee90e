"""Finding and removing benchmark passages in documents with a suffix automaton."""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.automaton import SuffixAutomaton, mixed_pair
from strata.llm.batches import map_slices
from strata.llm.words import LETTERS_AND_DIGITS, LOWER_ASCII, HashSet, Words, find_words
from strata.session import cut_lineage
from strata.sources.io import read_table

WINDOW = 10
#: Bytes of item text in one automaton; more items are looked for in as many blocks.
BLOCK_BYTES = 1 << 19
#: Share of hit words above which a whole document goes.
COVERAGE = 0.5

_SCANNERS = {}


class Scanner:
    """Finds the windows of a block of benchmark items in slices of documents."""

    def __init__(self, items: list[tuple], window: int):
        texts = pa.array([text for _, text in items], pa.string())
        words = find_words(texts, LETTERS_AND_DIGITS, LOWER_ASCII)
        hashes = words.hashes()
        self.items = [item for item, _ in items]
        self.automaton = SuffixAutomaton(((n, hashes[a:b]) for n, (a, b) in enumerate(zip(words.docs, words.docs[1:]))), window)
        self.words, self.pairs = HashSet(self.automaton.vocabulary), HashSet(self.automaton.pairs)

    def runs(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """The (from, to) word ranges that could hold a window: each word, or each two neighbours, stand so in some item."""
        together = np.ones(max(len(hashes) - 1, 0), bool)
        together[words.docs[1:-1][(words.docs[1:-1] > 0) & (words.docs[1:-1] < len(hashes))] - 1] = False
        shortest = self.automaton.shortest
        if shortest > 1:
            together &= self.pairs.holds(mixed_pair(hashes[:-1], hashes[1:]))
        known = self.words.holds(hashes) if shortest < 2 else np.ones(len(hashes), bool)
        if shortest < 2:
            together &= known[:-1] & known[1:]
        breaks = np.concatenate([[0], np.flatnonzero(~together) + 1, [len(hashes)]])
        found = np.stack([breaks[:-1], breaks[1:]], 1)
        return found[(found[:, 1] - found[:, 0] >= shortest) & known[np.minimum(found[:, 0], len(hashes) - 1)]]

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"), LETTERS_AND_DIGITS, LOWER_ASCII)
        hashes = words.hashes()
        hits, items = [[] for _ in words.counts], [set() for _ in words.counts]
        if len(hashes):
            runs = self.runs(words, hashes)
            for (a, b), doc in zip(runs.tolist(), (np.searchsorted(words.docs, runs[:, 0], "right") - 1).tolist()):
                ranges, found = self.automaton.scan(hashes[a:b].tolist())
                first = a - int(words.docs[doc])
                hits[doc] += [(first + s, first + e) for s, e in ranges]
                items[doc] |= found
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(words.counts, pa.int64()),
            pa.array([sorted({p for a, b in ranges for p in range(a, b)}) if ranges else [] for ranges in hits], pa.list_(pa.int32())),
            pa.array([sorted(self.items[n] for n in found if self.items[n] is not None) for found in items], pa.list_(pa.int64())),
        ], ["doc_id", "n_words", "hits", "items"])


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of ``docs`` that lie in a window of ``items``: doc_id, n_words, hits (word positions from 0), items (ids).

    Words are runs of letters and digits without regard to ASCII case. A window is ``window`` consecutive words of an
    item, or a shorter item as a whole. Items are looked for in blocks of about BLOCK_BYTES, each against all documents,
    so neither the driver nor a worker holds more than one block's automaton. Null texts have no words. Returns one row
    for each doc_id, rows that share one being copies; an item without an id hits words but isn't listed.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    def found(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared, key = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows.collect()]), uuid.uuid4().hex

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            if key not in _SCANNERS:
                _SCANNERS.clear()
                _SCANNERS[key] = Scanner(shared.value, window)
            return _SCANNERS[key].scan(batch)

        return map_slices(docs.select("doc_id", "text"), work, "doc_id long, n_words long, hits array<int>, items array<long>")

    every = reduce(DataFrame.unionAll, map(found, range(blocks)))
    joined = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return every.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), joined("hits"), joined("items"))


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, how many of its words stand in benchmark windows, and a digest of the items found."""
    hits = benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def remove_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the passages that lie in windows of ``items``, in the same columns.

    A passage is cut from its first hit word to its last; the rest of the text stays as it was. A document with more
    than ``coverage`` of its words hit goes as a whole. Rows without hits, null texts among them, stay untouched. Each row
    is judged by its own text, also where rows share a doc_id.
    """
    version = F.xxhash64("text")
    hits = benchmark_hits(docs.where("text is not null").select(version.alias("doc_id"), "text"), items, window).where("size(hits) > 0")
    hits = cut_lineage(hits.select(F.col("doc_id").alias("_version"), F.col("hits").alias("_hits"), F.col("n_words").alias("_words")), "benchmark-hits")
    joined = docs.join(hits, version == F.col("_version"), "left").where(F.col("_hits").isNull() | (F.size("_hits") <= coverage * F.col("_words")))

    def cut(text: str, hit: np.ndarray) -> str:
        words = find_words(pa.array([text]), LETTERS_AND_DIGITS, LOWER_ASCII)
        first = np.diff(hit, prepend=-2) > 1
        starts, ends = words.starts[hit[first]], words.ends[hit[np.append(first[1:], True)]]
        raw, at = text.encode(), np.concatenate([[0], ends])
        return b"".join(raw[a:b] for a, b in zip(at, np.append(starts, len(raw)))).decode()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, names = batch.column("_hits"), [n for n in batch.schema.names if n != "_hits"]
        rows = found.is_valid()
        if rows.true_count:
            new = [cut(t.as_py(), np.array(h.as_py())) for t, h in zip(batch.column("text").filter(rows), found.filter(rows))]
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pc.replace_with_mask(batch.column("text"), rows, pa.array(new, batch.schema.field("text").type)))
        return batch.select(names)

    return map_slices(joined.select(*docs.columns, "_hits"), work, docs.schema)
