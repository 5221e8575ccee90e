"""Packing of tokenised documents into sequences of one length, by multiway number partitioning."""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from strata.llm.batches import prepare, text_slices
from strata.llm.tokens import encoder
from strata.sources.io import read_table

CAPACITY = 4096
#: Longest piece that goes into a shared sequence. Shorter pieces balance better, longer ones cut fewer documents.
PIECE = 512
#: Sequences filled together.
WINDOWS = 128
#: The id that ends each document.
END_ID = 2


def near_equal_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deal items into ``windows`` with near-equal sums; the window of each item.

    Karmarkar-Karp differencing over several ways: each item begins as a partition of its own, with one full and
    otherwise empty windows. The two partitions with the largest imbalance are merged, the fullest window of one
    with the emptiest of the other, until one partition is left.
    """
    if not len(sizes):
        return np.zeros(0, np.int64)
    total, nodes, merges = len(sizes), [], []
    for item, size in enumerate(sizes.tolist()):
        sums, names = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], names[0] = size, item
        nodes.append((-size, item, sums, names))
    heapq.heapify(nodes)
    while len(nodes) > 1:
        (_, _, a, a_names), (_, age, b, b_names) = heapq.heappop(nodes), heapq.heappop(nodes)
        sums, made = a + b[::-1], np.arange(total, total + windows)
        merges.append((a_names, b_names[::-1]))
        total += windows
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(nodes, (int(sums[-1] - sums[0]), total, sums, made[order]))
    window = np.full(total + 1, -1)  # the last place takes what belongs to empty windows
    window[nodes[0][3]] = np.arange(windows)
    for left, right in reversed(merges):
        total -= windows
        mine = window[total:total + windows]
        window[left], window[right] = mine, mine
    return window[:len(sizes)]


def balance(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The window of each item, for as few windows as hold them: one is added whenever the fullest exceeds ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = near_equal_windows(sizes, windows)
        if not len(sizes) or np.bincount(found, sizes).max() <= capacity:
            return found
        windows += 1


class Packer:
    """Collects the pieces of one task and hands them out placed in sequences."""

    def __init__(self, task: int, capacity: int, piece: int, windows: int, with_ids: bool):
        self.next, self.capacity, self.piece, self.windows, self.with_ids = task << 33, capacity, piece, windows, with_ids
        self.waiting, self.size = [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Cut a document: as many full sequences as it fills, and pieces that wait for others."""
        n, start = len(ids), 0
        while start < n:
            length = self.capacity if n - start >= self.capacity else min(self.piece, n - start)
            part = ids[start:start + length]
            piece = (doc_id, start, length, part.tolist() if self.with_ids else zlib.crc32(part.astype("<u4").tobytes()), n)
            if length == self.capacity:
                yield *piece, self.next, 0
                self.next += 1
            else:
                self.waiting.append(piece)
                self.size += length
            start += length

    def full(self) -> bool:
        return self.size > (self.windows - 1) * self.capacity

    def place(self) -> Iterator[tuple]:
        """Give every waiting piece its sequence and its offset there."""
        found, ends = balance(np.array([p[2] for p in self.waiting], np.int64), self.capacity), {}
        for piece, window in zip(self.waiting, found.tolist()):
            offset = ends.get(window, 0)
            ends[window] = offset + piece[2]
            yield *piece, self.next + window, offset
        self.next += int(found.max(initial=-1)) + 1
        self.waiting, self.size = [], 0


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, piece: int = PIECE, windows: int = WINDOWS, with_ids: bool = True) -> DataFrame:
    """Cut the documents' token ids into pieces and lay these into sequences of at most ``capacity`` ids.

    ``docs`` has doc_id and text; ``tokenizer`` is the content of a tokenizer's JSON file (see WordEncoder for the
    kind that fits). Each document ends with END_ID, so a null or empty text is that id alone. Returns a row per piece:
    ``start`` is the number of the document's ids before it, ``doc_tokens`` the document's ids in all, ``offset`` its
    place in the sequence. ``with_ids`` returns the ids themselves, else their CRC-32 as 32-bit little-endian numbers.

    Each task packs what it reads, ``windows`` sequences at a time, so nothing is shuffled and memory is bounded.
    Repeated rows are packed like others. Sequence ids differ between tasks and are the same if a task runs again.
    """
    spark = docs.sparkSession
    prepare(spark)
    spec = spark.sparkContext.broadcast(tokenizer)
    column, kind = ("ids", "array<int>") if with_ids else ("ids_crc32", "long")
    names = ["doc_id", "start", "length", column, "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()) if with_ids else pa.int64(), *[pa.int64()] * 3]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        words, packer = encoder(spec.value), Packer(TaskContext.get().partitionId(), capacity, piece, windows, with_ids)
        for batch in text_slices(batches):
            ids, texts = words.encode(batch.column("text"))
            done = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), texts[:-1], texts[1:]):
                done += packer.add(doc_id, np.append(ids[a:b], np.uint32(END_ID)))
                if packer.full():
                    done += packer.place()
            if done:
                yield table(done)
        if packer.waiting:
            yield table(list(packer.place()))

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id long, start long, length long, {column} {kind}, doc_tokens long, sequence_id long, offset long")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default the word tokenizer of the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 ids; a row per piece with its place and checksum."""
    return pack(read_table(spark, sf_dir, "documents"), read_tokenizer(), with_ids=False)
