"""Documents with nearly the same words: a MinHash LSH forest finds candidates, exact Jaccard similarity decides.

Each tree of the forest sorts documents by a signature of minimum hashes; documents with a common prefix are candidates.
Prefixes are shortened from the full depth until the trees together find two documents at the least similarity with the
wanted recall. Matches on longer prefixes are among those on the shortest one, so only that level is grouped.

Pairs are never written out. Documents with equal word sets are one class from the start; candidate classes meet in
bounded blocks, where a task compares them and passes on each one's number of links and one link to its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import map_slices
from strata.llm.words import find_words, mix, ngram_hashes
from strata.session import cut_lineage
from strata.sources.io import read_table

SHINGLE = 5
SIMILARITY = 0.8
TREES = 24
DEPTH = 10
RECALL = 0.995
#: Classes, and hashes of all their shingles, that one task compares with as many others.
BLOCK_CLASSES = 2000
BLOCK_SHINGLES = 1 << 20


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix on which a pair at ``similarity`` still meets in some tree with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text as 44-bit hashes in ascending order, and the offsets of the texts.

    A text of fewer than ``size`` words, but not none, has itself as its one shingle.
    """
    words = find_words(column)
    hashes = words.hashes()
    at, found = ngram_hashes(hashes, words.room(), size)
    doc = words.doc_of_word()[at] if len(at) else np.zeros(0, np.int64)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = [mix(hashes[words.docs[d]:words.docs[d + 1]] * np.arange(1, words.counts[d] + 1, dtype=np.uint64)).sum(dtype=np.uint64) for d in short]
    doc, found = np.concatenate([doc, short]).astype(np.uint64), np.concatenate([found, np.array(whole, np.uint64)])
    keys = np.unique(doc << np.uint64(44) | found >> np.uint64(20))
    return keys & np.uint64((1 << 44) - 1), np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(44))


def signatures(docs: DataFrame, size: int, trees: int, length: int) -> DataFrame:
    """For each document: doc_id, a key of its shingle set, the set's size, and its prefix in each tree. Without words, no key."""
    factors = np.random.default_rng(7).integers(1 << 20, 1 << 32, trees * length, np.uint32) | np.uint32(1)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, docs = shingle_sets(batch.column("text"), size)
        full = np.flatnonzero(np.diff(docs))
        starts, n = docs[full], np.diff(docs)[full]
        spread = mix(shingles)
        low = spread.astype(np.uint32)
        prefixes = np.zeros((len(full), trees), np.uint64)
        for k, factor in enumerate(factors):
            least = np.minimum.reduceat(low * factor, starts) if len(full) else low
            prefixes[:, k // length] = mix(prefixes[:, k // length] + least + np.uint64(k))
        sums = np.add.reduceat(mix(spread + np.uint64(1)), starts) if len(full) else spread
        keys, sizes = np.zeros(batch.num_rows, np.int64), np.diff(docs)
        keys[full] = (sums ^ n.astype(np.uint64)).view(np.int64)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes > 0)]) * trees, pa.int32())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, mask=sizes == 0), pa.array(sizes, pa.int32()),
                                           pa.ListArray.from_arrays(offsets, pa.array(prefixes.reshape(-1).view(np.int64)))], ["doc_id", "key", "n", "prefixes"])

    return map_slices(docs, work, "doc_id long, key long, n int, prefixes array<long>")


def connected(links: DataFrame) -> DataFrame:
    """Groups of linked nodes, from rows (a, b): node, root. The root is the group's least node.

    In turn, each node hands its larger neighbours, then its smaller ones and itself, over to the least of them, until
    all nodes hang on their root. A long chain takes a number of rounds that grows with the logarithm of its length.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root")), "least-neighbours")
        links = cut_lineage(both.join(least, "a").where("b > a and b != root").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), "links")
        least = cut_lineage(links.groupBy("a").agg(F.min("b").alias("root")), "least-neighbours")
        moved = links.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = cut_lineage(moved.unionAll(least.select("a", F.col("root").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets have in common, a few thousand of the members at a time."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, column = rows[times[column] > 1], column[times[column] > 1]  # a member of one set alone is in no intersection
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        has = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
        has[rows[a:b], column[a:b] - first] = 1
        common += has @ has.T
    return common


def compare(similarity: float):
    """The comparison of one pair of blocks: each class's number of linked documents, and the least class it leads to."""
    def work(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.take(pa.array(np.unique(block.column("doc_id").to_numpy(), return_index=True)[1]))  # rows may share an id
        ids, copies = block.column("doc_id").to_numpy(), block.column("copies").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in block.column("shingles").to_pylist()]
        sizes, common = np.array([len(s) for s in sets], np.float32), intersections(sets)
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
        if key[1].as_py() != key[2].as_py():  # two blocks, of which one may be empty: each is compared with itself elsewhere
            side = block.column("side").to_numpy()
            linked &= side[:, None] != side
        np.fill_diagonal(linked, False)
        links = linked @ copies.astype(np.float64)
        root = np.arange(len(ids))
        np.fill_diagonal(linked, True)
        while True:
            least = np.where(linked, root, len(ids)).min(1)
            if (least == root).all():
                break
            root = least
        return pa.table({"doc_id": ids, "links": links.astype(np.int64), "root": ids[root]})

    return work


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """Groups of near duplicates among ``docs`` (doc_id, text): doc_id, class_id, n_links for each document.

    Two documents are linked if the Jaccard similarity of their sets of ``size`` consecutive words is at least
    ``similarity``. ``n_links`` counts the documents linked to one, its copies included; ``class_id`` is the least doc_id
    that links lead to, directly or by way of others, and so the same for a whole group. ``recall`` is the share of links
    at the least similarity that the search finds; more similar ones are missed more rarely, and no link is wrong but by
    a collision of 44-bit hashes. Null texts and texts without words have no links. Documents with null ids are left out,
    and rows that share a doc_id count as copies.

    The work grows with the square of the number of different texts in a group of candidates, shared by as many tasks as
    there are pairs of blocks; exact copies add nothing to it.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = cut_lineage(signatures(docs, size, trees, prefix_length(similarity, recall, trees)), "signatures")
    classes = cut_lineage(signed.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("n").alias("n"), F.any_value("prefixes").alias("prefixes")), "text-classes")

    buckets = classes.select("doc_id", F.posexplode("prefixes").alias("tree", "prefix"))
    leads = cut_lineage(buckets.groupBy("tree", "prefix").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last").drop("last"), "forest-matches")
    candidates = connected(buckets.join(leads, ["tree", "prefix"]).select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))
    members = candidates.unionAll(candidates.select("root", "root")).distinct().withColumnRenamed("node", "doc_id").join(classes.select("doc_id", "copies", "n"), "doc_id")
    members = cut_lineage(members, "candidates")

    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sizes = cut_lineage(members.groupBy("root").agg(blocks.alias("blocks")), "candidate-blocks")
    placed = members.join(sizes, "root").withColumn("side", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, at = shingle_sets(batch.column("text"), size)
        column = pa.array([shingles[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "root", "copies", "blocks", "side")], column], ["doc_id", "root", "copies", "blocks", "side", "shingles"])

    sent = map_slices(docs.join(placed, "doc_id"), sets, "doc_id long, root long, copies long, blocks int, side int, shingles binary")
    pairs = sent.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")})
    compared = cut_lineage(pairs.groupBy("root", "i", "j").applyInArrow(compare(similarity), "doc_id long, links long, root long"), "compared")

    groups = connected(compared.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "doc_id")
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = classes.select("key", "doc_id", "copies").join(links, "doc_id", "left").join(groups, "doc_id", "left")
    found = cut_lineage(found.select("key", F.coalesce("root", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "class-links")
    return signed.select("doc_id", "key").join(found, "key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document and its number of links."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
