"""Toxicity scores by a bidirectional gated recurrent network with attention, trained and run in numpy."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import map_slices
from strata.llm.words import LETTERS_AND_DIGITS, LOWER_ASCII, Words, find_words, range_hashes
from strata.session import cut_lineage
from strata.sources.io import read_table

#: Words in a window, and from one window's start to the next one's.
WINDOW, STEP = 32, 16
#: Labelled documents of each class that the network is fitted on, pieces of WINDOW words that it reads of each at most,
#: and words that tell which pieces of longer texts these are.
SAMPLE, PIECES, TELLING = 1200, 64, 4096
#: Rows of the embedding tables for words and for four-character grams, and the numbers in a row.
BUCKETS, WIDTH = 1 << 18, 8
HIDDEN = 8
GRAM = 4
#: Rounds of training, steps in a round at least, windows in a step, and how far a step goes.
ROUNDS, STEPS, BATCH, RATE = 4, 50, 256, 0.01
#: Documents that must have a word or gram for the network to learn it.
COMMON = 4
FLAGGED = 0.7


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Text:
    """The windows of a slice of documents, as numbers of its different words, and what the network reads of each word."""

    def __init__(self, column: pa.Array):
        words = find_words(column, LETTERS_AND_DIGITS, LOWER_ASCII)
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        self.words = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
        self.grams, self.owners = self._grams(words, first)
        self.gram_counts = np.bincount(self.owners, minlength=len(first)).astype(np.float32)
        counts = np.where(words.counts > 0, np.maximum(-(-(words.counts - WINDOW) // STEP), 0) + 1, 0)
        self.docs = np.repeat(np.arange(len(counts)), counts)
        starts = words.docs[self.docs] + STEP * (np.arange(len(self.docs)) - np.repeat(np.cumsum(counts) - counts, counts))
        at = starts[:, None] + np.arange(WINDOW)
        inside = at < words.docs[self.docs + 1][:, None]
        # Places after the end of a document hold the number after the last word's.
        self.windows = np.where(inside, np.append(which, 0)[np.minimum(at, len(which))], len(first))

    def part(self, chosen: np.ndarray) -> Text:
        """Some of the windows, with their words alone."""
        some = Text.__new__(Text)
        used, which = np.unique(self.windows[chosen], return_inverse=True)
        some.windows, used = which.reshape(-1, WINDOW), used[used < len(self.words)]
        some.words, some.docs, some.gram_counts = self.words[used], self.docs[chosen], self.gram_counts[used]
        at, some.owners = self.grams_of(used)
        some.grams = self.grams[at]
        return some

    def grams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the grams of these words are, and for each which of the words it is from."""
        counts = self.gram_counts.astype(np.int64)
        ends, counts = np.cumsum(counts)[words], counts[words]
        return np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum()), np.repeat(np.arange(len(words)), counts)

    @staticmethod
    def _grams(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = words.starts[chosen], words.ends[chosen]
        counts = np.maximum(ends - starts - GRAM + 1, 1)
        owners = np.repeat(np.arange(len(chosen)), counts)
        at = starts[owners] + np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
        if not len(at):
            return at, owners
        return (range_hashes(words.data.astype(np.uint64) + np.uint64(1), at, np.minimum(at + GRAM, ends[owners])) & np.uint64(BUCKETS - 1)).astype(np.int64), owners


def new_network(seed: int = 5) -> dict[str, np.ndarray]:
    draw, part = np.random.default_rng(seed), lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
    net = {"word": np.zeros((BUCKETS, WIDTH), np.float32), "gram": np.zeros((BUCKETS, WIDTH), np.float32), "query": part(2 * HIDDEN), "out": part(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    for way in ("ahead", "back"):
        net |= {f"{way}_in": part(2 * WIDTH, 3 * HIDDEN), f"{way}_bias": np.zeros(3 * HIDDEN, np.float32), f"{way}_state": part(HIDDEN, 3 * HIDDEN)}
    return net


def read_words(net: dict, text: Text) -> np.ndarray:
    """A vector for each different word: its own embedding, and the mean of its character grams'."""
    sums = np.stack([np.bincount(text.owners, column[text.grams], len(text.words)) for column in net["gram"].T], 1) if len(text.words) else np.zeros((0, WIDTH))
    return np.concatenate([net["word"][text.words], (sums / np.maximum(text.gram_counts, 1)[:, None]).astype(np.float32)], 1)


def recur(gates: np.ndarray, windows: np.ndarray, real: np.ndarray, state: np.ndarray, order: range, trace: list | None = None) -> np.ndarray:
    """The hidden states of a gated recurrent layer that reads the windows in ``order``; places that aren't real change nothing."""
    h, states = np.zeros((len(windows), HIDDEN), np.float32), np.zeros((len(windows), WINDOW, HIDDEN), np.float32)
    for t in order:
        x, u = gates[windows[:, t]], h @ state
        both = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        r, z = both[:, :HIDDEN], both[:, HIDDEN:]
        n = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((t, h, r, z, n, u[:, 2 * HIDDEN:]))
        h = np.where(real[:, t, None], n + z * (h - n), h)
        states[:, t] = h
    return states


def recur_back(trace: list, slopes: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients for the gates at each place and for the state matrix, from those of the hidden states."""
    at_gates, at_state = np.zeros((*slopes.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(state)
    dh = np.zeros_like(slopes[:, 0])
    for t, h, r, z, n, u in reversed(trace):
        dh = dh + slopes[:, t]
        new = dh * real[:, t, None]
        dn = new * (1 - z) * (1 - n * n)
        dr, dz = dn * u * r * (1 - r), new * (h - n) * z * (1 - z)
        at_gates[:, t] = np.concatenate([dr, dz, dn], 1)
        du = np.concatenate([dr, dz, dn * r], 1)
        at_state += h.T @ du
        dh = dh - new + new * z + du @ state.T
    return at_gates, at_state


def forward(net: dict, windows: np.ndarray, words: np.ndarray, traces: dict | None = None) -> tuple[np.ndarray, ...]:
    """The windows' probabilities of being toxic; also the hidden states, the attention, what it gathers, and which places are real."""
    real, states = windows < len(words), []
    for way, order in (("ahead", range(WINDOW)), ("back", range(WINDOW - 1, -1, -1))):
        gates = np.concatenate([words @ net[f"{way}_in"] + net[f"{way}_bias"], np.zeros((1, 3 * HIDDEN), np.float32)])
        trace = traces.setdefault(way, []) if traces is not None else None
        states.append(recur(gates, windows, real, net[f"{way}_state"], order, trace))
    states = np.concatenate(states, 2)
    weight = np.where(real, states @ net["query"], -1e9)
    weight = np.exp(weight - weight.max(1, keepdims=True))
    weight /= weight.sum(1, keepdims=True)
    gathered = np.einsum("bt,bth->bh", weight, states)
    return sigmoid(gathered @ net["out"] + net["bias"]), states, weight, gathered, real


def gradients(net: dict, text: Text, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over the text's windows."""
    traces, windows, words = {}, text.windows, read_words(net, text)
    score, states, weight, gathered, real = forward(net, windows, words, traces)
    d = ((score - labels) / len(labels)).astype(np.float32)
    grads = {"out": gathered.T @ d, "bias": d.sum(keepdims=True)}
    at_gathered = d[:, None] * net["out"]
    at_weight = np.einsum("bh,bth->bt", at_gathered, states)
    at_weight = weight * (at_weight - (weight * at_weight).sum(1, keepdims=True))
    grads["query"] = np.einsum("bt,bth->h", at_weight, states)
    slopes = weight[:, :, None] * at_gathered[:, None] + at_weight[:, :, None] * net["query"]
    at_words = np.zeros_like(words)
    for n, way in enumerate(("ahead", "back")):
        at_gates, grads[f"{way}_state"] = recur_back(traces[way], slopes[:, :, n * HIDDEN:(n + 1) * HIDDEN], real, net[f"{way}_state"])
        by_word = np.stack([np.bincount(windows[real], column, len(words)) for column in at_gates[real].T], 1).astype(np.float32)
        grads |= {f"{way}_in": words.T @ by_word, f"{way}_bias": by_word.sum(0)}
        at_words += by_word @ net[f"{way}_in"].T
    grads["word"], grads["gram"] = np.zeros_like(net["word"]), np.zeros_like(net["gram"])
    np.add.at(grads["word"], text.words, at_words[:, :WIDTH])
    np.add.at(grads["gram"], text.grams, (at_words[:, WIDTH:] / np.maximum(text.gram_counts, 1)[:, None])[text.owners])
    return grads


def evidence(docs: np.ndarray, buckets: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much likelier a bucket is in toxic documents, as a log ratio, and which buckets enough documents have to learn from.

    What counts is a bucket's share among the different ones of all documents in its class, since longer ones have more.
    """
    pairs = np.unique(docs * BUCKETS + buckets)
    docs, buckets = pairs // BUCKETS, pairs % BUCKETS
    toxic, found = np.bincount(buckets[labels[docs] == 1], minlength=BUCKETS), np.bincount(buckets, minlength=BUCKETS)
    ratio = np.log((toxic + 0.5) / (toxic.sum() + 1)) - np.log((found - toxic + 0.5) / ((found - toxic).sum() + 1))
    known = found >= COMMON
    return np.where(known, ratio * found / (found + 5), 0).astype(np.float32), known[:, None]


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit a network to labelled documents.

    A toxic document needs only one toxic window: each round learns from the window of it that scores highest so far,
    and from as many windows of clean documents again, half of them those that score highest. One number of each word's
    and gram's embedding begins as its evidence for a toxic document; those of fewer than COMMON documents stay 0, as they
    are for words that the network never saw.
    """
    net, draw, text = new_network(seed), np.random.default_rng(seed), Text(pa.array(texts, pa.string()))
    real = text.windows < len(text.words)
    place, docs = text.windows[real], np.repeat(text.docs, real.sum(1))
    known = {}
    net["word"][:, 0], known["word"] = evidence(docs, text.words[place], labels)
    seen = np.unique(docs * len(text.words) + place)
    at, owners = text.grams_of(seen % len(text.words))
    net["gram"][:, 0], known["gram"] = evidence((seen // len(text.words))[owners], text.grams[at], labels)
    hint = np.append(read_words(net, text)[:, [0, WIDTH]].sum(1), -9)
    score, moments, steps = hint[text.windows].max(1), {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}, 0
    toxic = labels[text.docs] == 1
    for _ in range(ROUNDS):
        order = np.lexsort((-score, text.docs))
        best = order[np.unique(text.docs[order], return_index=True)[1]]
        best, clean = best[toxic[best]], np.flatnonzero(~toxic)
        hard = clean[np.argsort(-score[clean])[:len(best)]]
        chosen = np.concatenate([best, hard, draw.choice(clean, min(len(clean), 2 * len(best)), False)])
        batches = max(1, len(chosen) // BATCH)
        for _ in range(-(-STEPS // batches)):
            for part in np.array_split(draw.permutation(chosen), batches):
                steps += 1
                for name, slope in gradients(net, text.part(part), toxic[part]).items():
                    slope = slope * known.get(name, 1)
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    net[name] -= RATE * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-6)
        score = window_scores(net, text)
    return net


def window_scores(net: dict, text: Text) -> np.ndarray:
    words, size = read_words(net, text), 1 << 13
    return np.concatenate([forward(net, text.windows[a:a + size], words)[0] for a in range(0, len(text.windows), size)] or [np.zeros(0)])


def telling_words(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of words that toxic texts of ``sample`` (text, toxic) have more often than clean ones, and how much more."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"), LETTERS_AND_DIGITS, LOWER_ASCII)
        pairs = np.unique(words.doc_of_word() * BUCKETS + (words.hashes() & np.uint64(BUCKETS - 1)).astype(np.int64))
        return pa.RecordBatch.from_arrays([batch.column("toxic").take(pa.array(pairs // BUCKETS)), pa.array(pairs % BUCKETS)], ["toxic", "bucket"])

    counts = map_slices(sample.select("text", "toxic"), work, "toxic int, bucket long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where(F.col("n") >= COMMON)
    counts = cut_lineage(counts, "word-counts")
    toxic, n = counts.agg(F.sum("toxic"), F.sum("n")).first()
    ratio = F.log((F.col("toxic") + 0.5) / ((toxic or 0) + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / ((n or 0) - (toxic or 0) + 1))
    rows = counts.select("bucket", ratio.alias("ratio")).where("ratio > 0").orderBy(F.desc("ratio"), "bucket").limit(TELLING).collect()
    return np.array([r.bucket for r in rows], np.int64), np.array([r.ratio for r in rows])


def excerpts(sample: DataFrame) -> DataFrame:
    """``sample`` (doc_id, text, toxic) with texts of over PIECES pieces cut down to as many, from anywhere in the text.

    Half of these are the pieces with the most telling word, since a single passage may make a text toxic; the others
    are spread over the text. Toxic and clean texts are cut alike.
    """
    buckets, ratio = telling_words(sample)
    telling = np.zeros(BUCKETS)
    telling[buckets] = ratio

    def cut(text: str) -> str:
        words = find_words(pa.array([text]), LETTERS_AND_DIGITS, LOWER_ASCII)
        starts = np.arange(0, len(words.starts), WINDOW)
        if len(starts) <= PIECES:
            return text
        best = np.argsort(-np.maximum.reduceat(telling[(words.hashes() & np.uint64(BUCKETS - 1)).astype(np.int64)], starts), kind="stable")[:PIECES // 2]
        chosen = np.unique(np.concatenate([best, np.linspace(0, len(starts) - 1, PIECES - len(best)).astype(np.int64)])) * WINDOW
        raw = text.encode()
        return b" ".join(raw[words.starts[a]:words.ends[min(a + WINDOW, len(words.ends)) - 1]] for a in chosen).decode()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.set_column(1, "text", pa.array([cut(t) for t in batch.column("text").to_pylist()], pa.string()))

    return map_slices(sample.select("doc_id", "text", "toxic"), work, "doc_id long, text string, toxic int")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A score from 0 to 1 for each text of ``docs``, learnt from those in ``labels`` (doc_id, toxic): doc_id, score.

    A document scores as its most toxic window; windows of WINDOW words overlap by half and cover the whole text. Texts
    without words score 0, and so do all if ``labels`` lacks toxic or clean documents. The network is fitted in the
    driver on SAMPLE labelled documents of each class, chosen by a hash of their id, and on PIECES pieces of each at most.
    """
    ids = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = reduce(DataFrame.unionAll, [ids.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for label in (0, 1)])
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text != ''"), "labelled-texts")
    rows = excerpts(sample).collect()
    rows.sort()
    marks = np.array([r.toxic for r in rows], np.int64)
    net = train([r.text for r in rows], marks) if 0 < marks.sum() < len(marks) else None
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = np.zeros(batch.num_rows)
        if shared.value is not None:
            text = Text(batch.column("text"))
            np.maximum.at(score, text.docs, window_scores(shared.value, text))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return map_slices(docs.select("doc_id", "text"), work, "doc_id long, score double")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, by a network fitted on those two thirds of the labels that aren't held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where("toxic is not null").select("doc_id", "toxic").where(~held_out)
    found = score_toxicity(docs, labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= FLAGGED).cast("int").alias("predicted"))
