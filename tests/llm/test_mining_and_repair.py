"""Mixing, hard negatives and conversation repair against brute force, on small rows made up here."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import mixing, negatives, repair

TURNS = "conv_id long, turn long, role string, text string, source string"
LEGAL = re.compile(r"(s?(ua)+)?")


def faults(rows: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in rows:
        ends = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not ends else "duplicate" if (role, text) in seen else None if ends[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple]) -> tuple[int, str, list]:
    """All edits tried: the least cost, then the first audit in ASCII order, and the messages that remain."""
    choices = []
    for (_, role, text), fault in zip(rows, faults(rows)):
        stays = [(0, "K", role, text), (1, "R", "user", text), (1, "R", "assistant", text)] if fault not in ("blank", "duplicate") else []
        choices.append([(2, "D", None, None)] + [(c + 5 * (fault == "truncated"), *rest) for c, *rest in stays])
    inserts = [[()], [((5, "I", "user", ""),)], [((5, "I", "assistant", ""),)]]
    best = None
    for edits in itertools.product(*choices):
        for extra in itertools.product(*[[x[0] for x in inserts]] * (len(rows) + 1)) if len(rows) < 4 else [[()] * (len(rows) + 1)]:
            whole = [*extra[0], *itertools.chain.from_iterable((e, *x) for e, x in zip(edits, extra[1:]))]
            left = [e for e in whole if e[1] != "D"]
            if LEGAL.fullmatch("".join(e[2][:1] or "-" for e in left)):
                now = sum(e[0] for e in whole), "".join(e[1] for e in whole), [e[2:] for e in left]
                best = min(best or now, now)
    return best


def test_repair_is_the_cheapest(spark):
    draw, rows = random.Random(1), []
    # Made-up chats: any speaker, unknown ones too, blank and broken-off texts, repeats and missing turns.
    for conv in range(160):
        turn = 0
        for _ in range(draw.randint(1, 3 if conv % 2 else 7)):
            turn += draw.choice([1, 1, 1, 2])
            rows.append((conv, turn, draw.choice(["user", "user", "assistant", "assistant", "system", "tool", " "]), draw.choice(["a.", "b!", "c?", "Yes. ", "no", " \n", ""]), None))
    rows += [(900, None, "user", "Hi.", None), (900, 4, "assistant", "Yes.", None), (900, 4, "assistant", "Yes.", None), (901, None, None, None, None)]
    found = {r.conv_id: r for r in repair.repair_report(repair.repair(spark.createDataFrame(rows, TURNS).repartition(3))).collect()}
    by_conv = collections.defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn, role or "", text or ""))
    for conv, mine in by_conv.items():
        cost, audit, left = cheapest(mine)
        r, wrong, turns = found[conv], collections.Counter(faults(mine)), {t for t, *_ in mine if t is not None}
        assert (r.cost, r.audit) == (cost, audit), mine
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == (wrong["blank"], wrong["duplicate"], wrong["truncated"])
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))


def test_search_holds_only_open_rows():
    search, most = repair.Search(), 0
    for n in range(5000):
        list(search.add((n, "user" if n % 2 else "assistant", "x.", None), "u" if n % 2 else "a", None))
        most = max(most, len(search.open))
    assert most < 20
    # Nobody knows who speaks: whether a row has to go, and so the first one, is only known at the end.
    search = repair.Search()
    settled = [e for n in range(2001) for e in search.add((n, "", "x.", None), "", None)]
    settled += search.end()
    assert "".join(e[4] for e in settled) == "D" + "R" * 2000


def brute_negatives(ids, labels, vectors, every):
    scores, found = vectors @ vectors.T, []
    order = lambda a, keep: sorted((r for r in range(len(ids)) if keep(r)), key=lambda r: (-scores[a, r], ids[r]))
    for a in np.flatnonzero(ids % every == 0):
        for p in order(a, lambda r: labels[r] == labels[a] and r != a)[:5]:
            top = scores[a, p]
            hard = order(a, lambda r: labels[r] != labels[a] and 80 * top <= 100 * scores[a, r] <= 100 * top)[:5]
            found += [(ids[a], ids[p], n + 1, ids[r], top, scores[a, r]) for n, r in enumerate(hard)]
    return sorted(found)


@pytest.mark.parametrize("width", [3, 64, 100])
def test_hard_negatives_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 100)
    draw = np.random.default_rng(width)
    vectors = np.floor(draw.normal(0, 30, (400, width))).astype(int)
    vectors[50:60], vectors[60] = vectors[50], 0  # equal vectors tie
    labels = draw.integers(0, 4, 400)
    rows = [(n, int(b), v.tolist(), "x") for n, (b, v) in enumerate(zip(labels, vectors))]
    odd = [(1000, None, [1] * width, "x"), (1010, 1, None, "x"), (1020, 1, [None] * width, "x"), rows[10]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, label int, vector array<long>, codes string")
    found = sorted(tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    assert found == brute_negatives(np.arange(400), labels, vectors, 10)
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_of_blocks_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    draw = np.random.default_rng(5)
    vectors, labels = np.floor(draw.normal(0, 30, (400, 64))).astype(int), draw.integers(0, 4, 400)
    table = spark.createDataFrame([(n, int(b), v.tolist()) for n, (b, v) in enumerate(zip(labels, vectors))], "vec_id long, label int, vector array<long>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sorted(tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == brute_negatives(np.arange(400), labels, vectors, 10)


def test_bounds_hold_and_leave_most_rows_out():
    draw = np.random.default_rng(2)
    vectors = np.floor(draw.normal(0, 30, (3000, 64))).astype(np.int64)
    turns = [negatives.rotation(64, k) for k in range(negatives.LEVELS)]
    low, high = negatives.Anchors(vectors[:50], turns).bounds(slice(0, 50), *negatives.encode(vectors, turns))
    scores = vectors[:50] @ vectors.T
    assert ((low <= scores) & (scores <= high)).all()
    assert (high >= negatives.kth_highest(low, 5)[:, None]).mean() < 0.1


def test_mix_meets_its_targets(spark):
    draw, rows = random.Random(3), []
    for n, (source, size) in enumerate([("a", 400), ("b", 20), (None, 90), ("", 3), ("c", 200)]):
        rows += [(1000 * n + k, source, "w\t " * draw.choice([0, 1, 5, 40]), "x") for k in range(size)]
    rows += [(9000, "long", "w " * 30000, "x"), (9001, "none", None, "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    weights = {"a": 1, "b": 50, None: 3, "": 4, "long": 1, "none": 2}  # c has none
    found = mixing.mix(docs, spark.createDataFrame(list(weights.items()), "source string, weight int"), seed=4).collect()
    sizes, taken = collections.Counter(), collections.Counter()
    for _, source, text, _ in rows:
        sizes[source] += (text or "").count("w")
    for r in found:
        taken[r.source] += r.taken
        assert r.repeats * r.size <= r.taken <= min(r.repeats + 1, 3) * r.size and r.source_size == sizes[r.source]
    target = dict.fromkeys(sizes, 0.0)
    while (left := sum(sizes.values()) - sum(target.values())) > 1e-6:
        open_ = [s for s in weights if target[s] < 3 * sizes[s]]
        for s in open_:
            target[s] = min(3 * sizes[s], target[s] + left * weights[s] / sum(weights[o] for o in open_))
    assert len(found) == len(rows) and {r.source: pytest.approx(r.target, abs=1e-3) for r in found} == target
    assert all(taken[s] == round(t) for s, t in target.items())
    again = mixing.mix(docs.repartition(5), spark.createDataFrame(list(weights.items()), "source string, weight int"), seed=4).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixing.mix(docs.limit(0), docs.select("source", F.lit(1).alias("weight"))).count() == 0
