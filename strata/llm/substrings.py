"""Removal of long passages that an earlier document has too, by seeding on winnowed anchors and extending the matches.

A window is ``WINDOW`` consecutive words. The anchor of a window is the least hash among its runs of ``SEED`` words, so
two documents that share a window share its anchor. Neighbouring windows mostly have the same anchor; together they are
a stretch, and the words of a stretch are the context to which a match on its anchor may extend both ways.

Documents are never paired. Stretches with one anchor and one context match as a whole, and only the first document of
each context has to be compared with other contexts of the anchor, window by window. Each step is a minimum over a key,
summed up in the tasks before the shuffle, so a passage that a third of all documents share is no special case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import map_slices
from strata.llm.words import BLANK_SEPARATED, Words, covered, find_words, range_hashes
from strata.session import cut_lineage
from strata.sources.io import read_table

WINDOW = 50
SEED = 25

#: What tells texts apart.
KEYS = ["doc_id", "version"]
#: Byte values with every white space made a blank.
TO_BLANK = np.where(BLANK_SEPARATED, np.arange(256), 32).astype(np.uint8)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by joining minima of doubled widths."""
    done, least = 1, values
    while done * 2 <= width:
        least = np.minimum(least[:len(least) - done], least[done:])
        done *= 2
    return np.minimum(least[:len(least) - (width - done)], least[width - done:])


def stretches(words: Words, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, hash of all words, first word and number of windows."""
    hashes, room = words.hashes(), words.room()
    if not (room >= window).any():
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    n = len(hashes) - seed + 1
    seeds = range_hashes(hashes, np.arange(n), np.arange(n) + seed)
    anchors = sliding_minimum(seeds, window - seed + 1)
    valid = room[:len(anchors)] >= window
    begins = valid.copy()
    begins[1:] &= ~valid[:-1] | (anchors[1:] != anchors[:-1])
    ends = valid.copy()
    ends[:-1] &= ~valid[1:] | begins[1:]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return anchors[begins], range_hashes(hashes, begins, ends + window - 1), begins, ends - begins


def find_stretches(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """The stretches of every document: doc_id, version, anchor, context, start, n."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        anchor, context, start, n = stretches(words, window, seed)
        doc = np.searchsorted(words.docs, start, "right") - 1
        return pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(doc)) for c in KEYS], pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)),
                                           pa.array((start - words.docs[doc]).astype(np.int32)), pa.array(n.astype(np.int32))], [*KEYS, "anchor", "context", "start", "n"])

    return map_slices(docs, work, "doc_id long, version int, anchor long, context long, start int, n int")


def ranges_of(batch: pa.RecordBatch, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The column ``ranges`` taken apart: row, first word in the slice, and number of windows of each range."""
    column = batch.column("ranges")
    counts = np.array([len(r) if r is not None else 0 for r in column.to_pylist()], np.int64)
    flat = column.flatten()
    row = np.repeat(np.arange(len(counts)), counts)
    take = lambda field: flat.field(field).to_numpy(zero_copy_only=False).astype(np.int64)
    return row, take("start") + docs[row], take("n")


def window_hashes(docs: DataFrame, ranges: DataFrame, window: int) -> DataFrame:
    """The hash of every window in the given ranges: doc_id, version, start, window."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        row, first, n = ranges_of(batch, words.docs)
        at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        row = np.repeat(row, n)
        found = range_hashes(words.hashes(), at, at + window)
        return pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(row)) for c in KEYS], pa.array((at - words.docs[row]).astype(np.int32)), pa.array(found.view(np.int64))], [*KEYS, "start", "window"])

    return map_slices(docs.join(ranges, KEYS), work, "doc_id long, version int, start int, window long")


def by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*KEYS).agg(F.collect_list(F.struct("start", "n")).alias("ranges"))


def repeated_windows(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """All windows of ``docs`` that a document with a smaller doc_id has too: doc_id, version, ranges (start, n windows from there).

    ``docs`` has doc_id, version and text; the version tells texts with one doc_id apart.
    """
    found = find_stretches(docs, window, seed)
    shared = cut_lineage(found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor"), "shared-anchors")
    seen = cut_lineage(found.join(shared, "anchor"), "matches")
    contexts = cut_lineage(seen.groupBy("anchor", "context").agg(F.min("doc_id").alias("first")), "contexts")
    several = cut_lineage(contexts.groupBy("anchor").count().where("count > 1").select("anchor"), "open-anchors")
    matches = seen.join(contexts, ["anchor", "context"])
    whole = matches.where("doc_id > first").select(*KEYS, "start", "n")
    edges = matches.where("doc_id = first").join(several, "anchor", "left_semi").select(*KEYS, "start", "n")
    windows = cut_lineage(window_hashes(docs, by_document(edges), window), "edge-windows")
    firsts = cut_lineage(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("window", "first"), "edge-firsts")
    single = windows.join(firsts, "window").where("doc_id > first").select(*KEYS, "start", F.lit(1).alias("n"))
    return by_document(whole.unionAll(single))


def kept_texts(words: Words, keep: np.ndarray) -> Iterator[str]:
    """Each document's kept words, joined by one blank."""
    within = np.repeat(words.texts[1:], words.counts)
    mask = covered(len(words.data), words.starts[keep], np.minimum(words.ends[keep] + 1, within[keep]))
    raw, at = TO_BLANK[words.data[mask]].tobytes(), np.concatenate([[0], np.cumsum(mask)])[words.texts]
    for a, b in zip(at[:-1], at[1:]):
        yield raw[a:b].decode().removesuffix(" ")


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, text) without the words of windows that also start in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and text, the kept words joined by one blank. Words are parted by ASCII white
    space. What is removed depends on the input alone, not on what other documents keep. Null and empty texts have no
    words; rows that share a doc_id are judged as one document and each keep what is left of their text.
    """
    docs = docs.select("doc_id", F.hash("text").alias("version"), "text")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        _, first, n = ranges_of(batch, words.docs)
        removed = covered(len(words.starts), first, first + n + window - 1)
        lost = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.docs])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(lost, pa.int64()), pa.array(list(kept_texts(words, ~removed)), pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return map_slices(docs.join(repeated_windows(docs, window, seed), KEYS, "left"), work, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, how many words it loses to earlier documents, and a digest of what it keeps."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
