"""Hard negatives by inner product: one-bit codes of rotated vectors bound every score, and only what may count is scored.

A code is the signs of a rotated vector. With it is stored how far the vector reaches along the code (its alignment) and,
since one code leaves much of a vector out, a code of what remains, again in another rotation, LEVELS times. The inner
product with an anchor is then the sum of the alignments times what the anchor has along the codes, which counting common
bits tells, up to an error that the Cauchy-Schwarz inequality bounds: the length of what no code covers times the
anchor's. Rows whose interval can't reach the best ones are left out for certain; the others are scored in integers. So the results are
exact, and the codes only save work.

Anchors and rows meet in pairs of blocks of bounded size. No block, and no list of candidates, passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import prepare
from strata.operators.relational import top_k_per_group
from strata.session import cut_lineage

#: Codes for each vector, and the bits of a number in the anchors' rotated vectors when they meet the first code, the second and so on.
LEVELS, BITS = 6, (8, 7, 6, 6, 5, 4)
#: Bytes of a block at most, rows of one at least, and pairs of an anchor and a row that are bounded at once.
BLOCK_BYTES, BLOCK_ROWS, PAIRS = 16 << 20, 2048, 1 << 19


def rotation(width: int, level: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(level).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray, rotations: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's codes, its alignments with them, and the length of what they leave."""
    rest, width = vectors.astype(np.float64), vectors.shape[1]
    codes, alignments = np.zeros((len(rest), LEVELS, width // 64), np.uint64), np.zeros((len(rest), LEVELS))
    for k, turn in enumerate(rotations):
        turned = rest @ turn
        signs = np.where(turned >= 0, 1, -1) / np.sqrt(width)
        codes[:, k], alignments[:, k] = packed(turned >= 0), (turned * signs).sum(1)
        rest = rest - alignments[:, k, None] * (signs @ turn.T)
    return codes, alignments, np.linalg.norm(rest, axis=1)


class Anchors:
    """Anchors ready to be compared with codes: each rotated vector as planes of bits."""

    def __init__(self, vectors: np.ndarray, rotations: list[np.ndarray]):
        self.vectors, self.width = vectors, vectors.shape[1]
        self.norms, self.levels = np.linalg.norm(vectors.astype(np.float64), axis=1), []
        for turn, bits in zip(rotations, BITS):
            turned = vectors.astype(np.float64) @ turn
            step = np.maximum(np.abs(turned).max(1, keepdims=True), 1e-300) * 2 / ((1 << bits) - 1)
            low = -step * ((1 << bits) - 1) / 2
            whole = np.clip(np.rint((turned - low) / step), 0, (1 << bits) - 1).astype(np.int64)
            planes = np.stack([packed((whole >> b & 1).astype(bool)) for b in range(bits)])
            self.levels.append((planes, step[:, 0], low[:, 0], whole.sum(1), np.linalg.norm(turned - (low + step * whole), axis=1)))

    def bounds(self, part: slice, codes: np.ndarray, alignments: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest possible score of each row with each anchor of ``part``."""
        norms = self.norms[part, None]
        middle = np.zeros((len(norms), len(codes)))
        error = norms * (left + 1e-9 * np.abs(alignments).sum(1)) + 1e-6
        for k, (planes, step, low, total, lost) in enumerate(self.levels):
            common = np.zeros(middle.shape, np.int32)
            for b, plane in enumerate(planes):
                for w in range(codes.shape[2]):
                    common += np.bitwise_count(plane[part, None, w] & codes[:, k, w]).astype(np.int32) << b
            ones = np.bitwise_count(codes[:, k]).sum(1, dtype=np.int64)
            along = (step[part, None] * (2.0 * common - total[part, None]) + low[part, None] * (2 * ones - self.width)) / np.sqrt(self.width)
            middle += along * alignments[:, k]
            error += lost[part, None] * np.abs(alignments[:, k])
        return middle - error, middle + error


def read_vectors(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def kth_highest(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest of each row, or nothing lower than any number if there are fewer."""
    return np.partition(values, values.shape[1] - k, axis=1)[:, values.shape[1] - k] if k <= values.shape[1] else np.full(len(values), -np.inf)


def first_k(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where each group's ``k`` highest scores are, ties by id."""
    order = np.lexsort((ids, -score, group))
    place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
    return order[place < k]


def coded(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, label, vector) with codes, alignments and the length left, all numbers as bytes."""
    width = -(-(vectors.agg(F.max(F.size("vector"))).first()[0] or 1) // 64) * 64
    prepare(vectors.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = [rotation(width, k) for k in range(LEVELS)]
        as_bytes = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
        for batch in batches:
            column = batch.column("vector")
            sizes, flat = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy()
            whole = np.zeros((len(sizes), width), np.int64)
            whole[np.arange(width) < sizes[:, None]] = flat
            codes, alignments, left = encode(whole, rotations)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), as_bytes(whole), as_bytes(codes), as_bytes(alignments), pa.array(left)],
                                             ["vec_id", "label", "vector", "codes", "alignments", "left"])

    return cut_lineage(vectors.select("vec_id", "label", "vector").mapInArrow(work, "vec_id long, label long, vector binary, codes binary, alignments binary, left double"), "vector-codes")


def meet(anchors: DataFrame, rows: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` applied to each block of ``anchors`` with each block of ``rows``."""
    spread = rows.sparkSession.sparkContext.defaultParallelism

    def blocks(df: DataFrame, parts: int) -> int:
        n, size = df.agg(F.count("*"), F.sum(F.octet_length("vector") + F.octet_length("codes") + 64)).first()
        return max(-(-(size or 0) // BLOCK_BYTES), min(parts, n // BLOCK_ROWS), 1)

    def dealt(df: DataFrame, mine: str, n: int, other: str, m: int) -> DataFrame:
        # Block numbers have one type on both sides: equal numbers of different types are sent to different tasks.
        home: Column = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(mine)
        return df.select(*[F.col(c).alias(c) for c in df.columns], home, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)).groupBy("i", "j")

    n, m = blocks(anchors, 1), blocks(rows, spread)
    return dealt(anchors, "i", n, "j", m).cogroup(dealt(rows, "j", m, "i", n)).applyInArrow(work, schema)


def block_scores(anchors: pa.Table, rows: pa.Table, choose: Callable) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, row and score of the pairs that ``choose`` keeps for their bounds, some anchors at a time."""
    vectors, ids = read_vectors(rows.column("vector")), rows.column("vec_id").to_numpy()
    width = vectors.shape[1]
    codes = np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint64).reshape(len(ids), LEVELS, -1)
    alignments = np.frombuffer(b"".join(rows.column("alignments").to_pylist())).reshape(len(ids), LEVELS)
    ready, step = Anchors(read_vectors(anchors.column("vector")), [rotation(width, k) for k in range(LEVELS)]), max(1, PAIRS // len(ids))
    for at in range(0, anchors.num_rows, step):
        part = slice(at, min(at + step, anchors.num_rows))
        a, r = np.nonzero(choose(part, *ready.bounds(part, codes, alignments, rows.column("left").to_numpy())))
        a, score = a + at, np.zeros(len(a), np.int64)
        for b in range(0, len(a), PAIRS // 16):
            few = slice(b, b + PAIRS // 16)
            score[few] = np.einsum("nd,nd->n", ready.vectors[a[few]], vectors[r[few]])
        yield a, r, score


def nearest_of_label(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Each anchor's ``k`` best other rows of its label: anchor_id, positive_id, positive_score."""
    names = ["anchor_id", "positive_id", "positive_score"]

    def work(mine: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if mine.num_rows and others.num_rows:
            anchor_ids, ids, labels, wanted = [t.column(c).to_numpy() for t, c in ((mine, "vec_id"), (others, "vec_id"), (others, "label"), (mine, "label"))]

            def choose(part: slice, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                fits = (wanted[part, None] == labels) & (anchor_ids[part, None] != ids)
                return fits & (high >= kth_highest(np.where(fits, low, -np.inf), k)[:, None])

            for a, r, score in block_scores(mine, others, choose):
                best = first_k(a, score, ids[r], k)
                found.append((anchor_ids[a[best]], ids[r[best]], score[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, names)

    best = meet(anchors, rows, work, ", ".join(f"{n} long" for n in names))
    return top_k_per_group(best, ["anchor_id"], [F.col("positive_score").desc(), F.col("positive_id").asc()], k).drop("rank")


def negatives_below(anchors: DataFrame, rows: DataFrame, k: int, least: int) -> DataFrame:
    """For each positive of each anchor, the ``k`` best rows of other labels that score from ``least`` % of it up to as much."""
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def work(mine: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if mine.num_rows and others.num_rows:
            anchor_ids, ids, labels, own = [t.column(c).to_numpy() for t, c in ((mine, "vec_id"), (others, "vec_id"), (others, "label"), (mine, "label"))]
            positives = mine.column("positives").combine_chunks()
            counts, flat = positives.value_lengths().to_numpy(), positives.flatten()
            starts = np.cumsum(counts) - counts
            tops, top_ids = flat.field("positive_score").to_numpy(), flat.field("positive_id").to_numpy()

            def choose(part: slice, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                other, kept = own[part, None] != labels, np.zeros(low.shape, bool)
                for n in range(int(counts[part].max())):
                    has = counts[part] > n
                    top = np.where(has, tops[np.minimum(starts[part] + n, len(tops) - 1)], 0)[:, None]
                    fits = other & has[:, None] & (100 * high >= least * top - 1) & (low <= top)
                    sure = fits & (100 * low >= least * top + 1) & (high <= top)
                    kept |= fits & (high >= kth_highest(np.where(sure, low, -np.inf), k)[:, None])
                return kept

            for a, r, score in block_scores(mine, others, choose):
                pair = np.repeat(np.arange(len(a)), counts[a])
                nth = np.arange(len(pair)) - np.repeat(np.cumsum(counts[a]) - counts[a], counts[a])
                positive, score = starts[a[pair]] + nth, score[pair]
                right = (least * tops[positive] <= 100 * score) & (score <= tops[positive])
                pair, positive, score = pair[right], positive[right], score[right]
                best = first_k(positive, score, ids[r[pair]], k)
                pair, positive, score = pair[best], positive[best], score[best]
                found.append((anchor_ids[a[pair]], top_ids[positive], ids[r[pair]], tops[positive], score))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)] or [pa.array([], pa.int64())] * 5, names)

    return top_k_per_group(meet(anchors, rows, work, ", ".join(f"{n} long" for n in names)), ["anchor_id", "positive_id"], [F.col("negative_score").desc(), F.col("negative_id").asc()], k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives among ``vectors`` (vec_id, label, vector of integers).

    Scores are inner products. An anchor's positives are its ``positives`` best other rows of the same label; a positive's
    negatives are the ``negatives`` best rows of other labels that score at least ``least`` % of it and no more than it.
    Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label, vector or component take no part. Of rows that share an id, the one with the least label
    and then vector counts. Shorter vectors are filled up with zeros. Scores must fit into 64 bits. All anchors are
    compared with all rows, in blocks, so the work grows with the number of both.
    """
    usable = vectors.where("vec_id is not null and label is not null and vector is not null").where(~F.exists("vector", lambda x: x.isNull()))
    one = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))).alias("row"))
    rows = coded(one.select("vec_id", "row.label", "row.vector"))
    anchors = rows.where(is_anchor)
    best = cut_lineage(nearest_of_label(anchors, rows, positives), "positives")
    told = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = negatives_below(anchors.join(told, "vec_id"), rows, negatives, least)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
