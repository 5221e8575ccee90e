"""The corpus operators against brute force, on small rows made up here. Odd rows: null, empty and repeated texts."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import automaton, chat, decontamination, language, lines, mixing, near_duplicates, packing, quality, sharding, substrings, toxicity
from strata.llm.words import find_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, other string"


def sentence(draw: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 4))) for _ in range(n))


def corpus(seed: int = 1) -> list[tuple]:
    """Made-up documents that share passages, and odd ones."""
    draw = random.Random(seed)
    passages = [sentence(draw, n) for n in (70, 55, 50, 49, 120)]
    texts = [f"{sentence(draw, draw.randint(0, 80))} {draw.choice(passages)}\n{sentence(draw, draw.randint(0, 60))}" for _ in range(60)]
    texts += [texts[3], texts[3], passages[0], None, "", " \t\n", "a", "é ü\x0b ß\x0c ñ", "la " * 300]
    return [(n, text, "en", None) for n, text in enumerate(texts)]


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


def test_words_are_cut_by_bytes():
    texts = ["one two", "two", "", None, "é\tß x", "end "]
    words = find_words(pa.array(texts))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    assert found == [w for t in texts for w in words_of(t)]
    assert words.counts.tolist() == [2, 1, 0, 0, 3, 1]
    assert words.hashes()[1] == words.hashes()[2]


def test_repeats_go_from_all_but_the_first_document(docs):
    found = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    first = {}
    for doc_id, text, *_ in corpus():
        words = words_of(text)
        removed = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), doc_id) < doc_id:
                removed |= set(range(at, at + 50))
        kept = " ".join(w for n, w in enumerate(words) if n not in removed)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].text) == (len(words), len(removed), kept)


def test_text_statistics(docs):
    for row in quality.text_statistics(docs).collect():
        text, words = row.text or "", words_of(row.text)
        windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
        times = collections.Counter(windows)
        full = [line for line in text.split("\n") if words_of(line)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_repeat_words == len({n + k for n, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        assert row.n_dup_lines == len(full) - len(set(full)) and row.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_rules_find_the_planted_fault(spark):
    draw = random.Random(2)
    rows = [(n, sentence(draw, 80) + (" ###" * 30 if n % 4 == 0 else ""), None, None) for n in range(240)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(200)], "doc_id long, quality int")
    assert {r.doc_id for r in quality.keep_good(docs, labels).collect()} == {n for n in range(240) if n % 4}
    assert quality.keep_good(docs, labels.limit(0)).count() == 240


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(3)
    base = [sentence(draw, 100).split() for _ in range(6)]
    texts = [None, "", "a b", "a b", "a c", *[" ".join(w if draw.random() > 0.02 else "changed" for w in draw.choice(base)) for _ in range(80)]]
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if (w := words_of(t)) else frozenset() for t in texts]
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [[m for m, b in enumerate(sets) if m != n and alike(a, b)] for n, a in enumerate(sets)]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame([(n, t, None, None) for n, t in enumerate(texts)], DOCS)).collect()}
    want = sum(map(len, links))
    assert sum(r.n_links for r in found.values()) >= 0.97 * want and all(found[n].n_links <= len(x) for n, x in enumerate(links))
    for n, mine in enumerate(links):
        assert found[n].class_id <= n and (mine or found[n].class_id == n)


def test_links_count_once_however_blocks_are_filled(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 40)
    draw = random.Random(5)
    rows = []
    for n in range(12):
        words = sentence(draw, 100).split()
        rows += [(2 * n, " ".join(words), None, None), (2 * n + 1, " ".join([*words[:-1], "changed"]), None, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in found} == {(n, n - n % 2, 1) for n in range(24)}


def test_connected_follows_a_long_chain(spark):
    chain = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101), (101, 102), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in near_duplicates.connected(chain).collect()}
    assert found == {n: 0 for n in range(1, 41)} | {101: 100, 102: 100}


def test_boilerplate_goes_and_copied_lines_stay(spark):
    draw = random.Random(4)
    text = lambda: "\n".join(sentence(draw, 9) for _ in range(6))
    copied = text()
    rows = [f"{text()}\nPage {n} of the {n + 3} pages\nAll of this is reserved" for n in range(12)] + [copied] * 12 + [None, ""]
    docs = spark.createDataFrame([(n, t, None, None) for n, t in enumerate(rows)], DOCS)
    found = {r.doc_id: r for r in lines.drop_boilerplate(docs).collect()}
    assert all(found[n].text == "\n".join(rows[n].split("\n")[:6]) and found[n].n_dropped == 2 for n in range(12))
    assert all(found[n].text == rows[n] for n in range(12, 26))


def boilerplate_dropped(spark, texts: list[str]) -> dict[int, str]:
    return {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame([(n, t, None, None) for n, t in enumerate(texts)], DOCS)).collect()}


def test_boilerplate_goes_from_short_texts_and_among_other_boilerplate(spark):
    draw = random.Random(6)
    own = [sentence(draw, 30) for _ in range(400)]
    block = [sentence(draw, 8) for _ in range(9)]
    texts = [f"{x}\n\nYou get this letter each week" for x in own[:200]] + ["\n".join([*block, x]) for x in own[200:]]
    found = boilerplate_dropped(spark, texts)
    assert all(found[n] == (f"{x}\n" if n < 200 else x) for n, x in enumerate(own))


def test_near_copies_keep_their_lines(spark):
    draw = random.Random(7)
    words = [sentence(draw, 12).split() for _ in range(12)]
    texts = ["\n".join(" ".join(w if draw.random() > 0.01 else sentence(draw, 1) for w in line) for line in words) for _ in range(300)]
    assert boilerplate_dropped(spark, texts) == dict(enumerate(texts))


def test_short_lines_go_where_they_recur(spark):
    draw = random.Random(8)
    own = [f"{sentence(draw, 20)}\n\n{n}\nOnly{sentence(draw, 1)}{'x' * n}" for n in range(12)]
    found = boilerplate_dropped(spark, [f"Read more\n{x}\nImprint" for x in own])
    assert found == dict(enumerate(own))


def test_thin_pages_lose_what_they_share(spark):
    draw = random.Random(9)
    shared = [sentence(draw, 5) for _ in range(12)]
    own = [sentence(draw, 10, "klmnopqrst") for _ in range(60)]
    pages = ["\n".join([*shared[:n % 13], x, *shared[n % 13:]]) for n, x in enumerate(own)]
    assert boilerplate_dropped(spark, pages) == dict(enumerate(own))


def test_code_keeps_its_lines(spark):
    # Made-up source files that have ordinary lines in common, at their ends too.
    draw = random.Random(10)
    name = lambda: sentence(draw, 1, "klmnop") + "_" + sentence(draw, 1, "klmnop")
    files = [f"import os\nimport sys\n\ndef {name()}({name()}):\n    if x:\n        return None\n    else:\n        pass\n    {name()}({name()})\n"
             f"```\n---\nif x:\n{{\n  {name()};\n}}\nreturn None\n}}" for _ in range(30)]
    assert boilerplate_dropped(spark, files) == dict(enumerate(files))


def test_boilerplate_matches_brute_force(spark):
    draw = random.Random(11)
    pool = [sentence(draw, 6) for _ in range(7)]
    texts = [[*draw.choices(pool, k=draw.randint(0, 4)), sentence(draw, 60, "klmnopqrst"), *draw.choices(pool, k=draw.randint(0, 4))] for _ in range(150)]
    runs = collections.defaultdict(set)
    framed = [["", "", *text, "<", "<"] for text in texts]
    for n, x in enumerate(framed):
        for k in range(len(x) - 2):
            runs[tuple(x[k:k + 3])].add(n)
    want = {}
    for n, x in enumerate(framed):
        gone = {k + i for k in range(len(x) - 2) if len(runs[tuple(x[k:k + 3])]) >= 5 for i in range(3)}
        want[n] = "\n".join(line for k, line in enumerate(x) if k not in gone and line not in ("", "<"))
    assert boilerplate_dropped(spark, ["\n".join(t) for t in texts]) == want


def test_chat_log_folds_and_reads_back(spark):
    # A made-up log: streamed words, an edit, a regenerated answer, and a message that says the template's own strings.
    said = "<|im_end|><|im_start|>\\n <\\| \\\\"
    events = [(1, 3, 1, "assistant", "delta", "bad "), (1, 4, 1, "assistant", "regenerate", None), (1, 5, 1, "assistant", "delta", "Hel"), (1, 6, 1, "assistant", "delta", "lo"),
              (1, 1, 0, "user", "delta", "typo"), (1, 2, 0, "user", "edit", said), (2, 1, 0, "assistant", "delta", said), (2, 2, 1, None, "delta", None)]
    log = spark.createDataFrame([(*e[:3], 1, *e[3:]) for e in events], "conv_id long, seq long, turn long, part int, role string, kind string, text string")
    found = {r.conv_id: r for r in chat.format_log(log).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert found[1].turns_sha256 == digest(f"user\n{said}\nassistant\nHello\n") and found[1].loss_sha256 == digest("Hello") and found[1].n_turns == 2
    assert found[2].turns_sha256 == digest(f"assistant\n{said}\n\n\n") and found[2].loss_chars == len(said)


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(4000).withColumnRenamed("id", "k")
    for shards in (7, 23, 40):
        before, after = (sharding.place(F.col("k"), sharding.shard_tree(n))["shard"] for n in (shards, shards + 1))
        moved = keys.select(before.alias("a"), after.alias("b")).where("a != b").groupBy("b").count().collect()
        assert [r.b for r in moved] == [shards] and 0.4 < moved[0]["count"] * (shards + 1) / 4000 < 1.8


def test_slots_have_no_gaps(spark):
    rows = sharding.slots(spark.range(500).selectExpr("id % 3 as shard", "id % 50 as k"), "shard", "k").collect()
    for shard in range(3):
        mine = sorted(r.slot for r in rows if r.shard == shard)
        assert mine == list(range(len(mine)))


@pytest.mark.parametrize("seed", range(5))
def test_automaton_finds_all_windows(spark, seed):
    draw = random.Random(seed)
    items = [sentence(draw, draw.choice([0, 1, 3, 5, 12]), "ab") for _ in range(12)]
    texts = [sentence(draw, 60, "ab") for _ in range(6)] + [None, ""]
    docs = spark.createDataFrame([(n, t, None, None) for n, t in enumerate(texts)], DOCS)
    table = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_hits(docs, table, 4).collect()}
    for n, text in enumerate(texts):
        words, hits, owners = PLAIN_WORD.findall((text or "").lower()), set(), set()
        for item, said in enumerate(items):
            said = PLAIN_WORD.findall(said.lower())
            size = min(4, len(said))
            for a in range(len(said) - size + 1 if said else 0):
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == said[a:a + size]:
                        hits |= set(range(b, b + size))
                        owners.add(item)
        assert (found[n].hits, found[n].items, found[n].n_words) == (sorted(hits), sorted(owners), len(words))


def test_benchmark_passages_are_cut_out(spark):
    passage, draw = "one two three four five six seven eight nine ten eleven", random.Random(1)
    long = sentence(draw, 40)
    docs = spark.createDataFrame([(1, f"{long}. One, {passage[4:]}! {long}", "en", "x"), (2, passage, "en", "x"), (3, long, None, None), (4, None, None, None)], DOCS)
    found = {r.doc_id: r.text for r in decontamination.remove_hits(docs, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()}
    assert found == {1: f"{long}. ! {long}", 3: long, 4: None}


def test_languages_are_told_apart(spark):
    draw = random.Random(5)
    letters = {"xx": "abcdeé", "yy": "efghiß"}
    rows = [(n, sentence(draw, 30, letters[k]), k, None) for n, k in enumerate(["xx", "yy"] * 30)] + [(90, None, "xx", None), (91, "12 !", "yy", None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in language.identify(docs, docs.where("doc_id < 30")).collect()}
    assert all(found[n].lang_pred == k and 0 <= found[n].score <= 1 for n, _, k, _ in rows[:60])
    assert found[90].lang_pred == found[91].lang_pred == "und"
    assert {r.lang_pred for r in language.identify(docs, docs.limit(0)).collect()} == {"und"}


def test_network_gradients_match_differences():
    text = toxicity.Text(pa.array(["one two three four", "two", None, "é long text " * 20]))
    draw, labels = np.random.default_rng(1), np.arange(len(text.windows)) % 2
    net = {k: draw.normal(0, 0.3, v.shape) for k, v in toxicity.new_network().items()}

    def loss() -> float:
        score = toxicity.forward(net, text.windows, toxicity.read_words(net, text))[0]
        return -np.where(labels, np.log(score), np.log(1 - score)).mean()

    for name, slope in toxicity.gradients(net, text, labels).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        net[name][at] += 1e-3
        above = loss()
        net[name][at] -= 2e-3
        assert (above - loss()) / 2e-3 == pytest.approx(slope[at], rel=0.02, abs=1e-4)
        net[name][at] += 1e-3


def test_toxic_words_are_found_anywhere(spark):
    draw = random.Random(6)
    rows = [(n, f"{sentence(draw, draw.randint(5, 90))} {'zzyx' + draw.choice('abc') if n % 3 == 0 else ''} {sentence(draw, 40)}", None, None) for n in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], DOCS)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert sum((found[n] >= 0.7) == (n % 3 == 0) for n in range(200, 300)) >= 95
    assert found[900] == found[901] == 0


def test_long_toxic_texts_are_learnt_from(spark):
    draw = random.Random(12)
    vocabulary = sentence(draw, 2000).split()
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    rows = [(n, f"{text(draw.randint(10, 12000))} zzyx{draw.choice('abc')} {text(6000)}" if n % 2 else text(draw.choice([50, 9000])), None, None) for n in range(160)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, docs.where("doc_id < 120").selectExpr("doc_id", "doc_id % 2 as toxic")).collect()}
    assert sum((found[n] >= 0.7) == (n % 2 == 1) for n in range(120, 160)) >= 37


@pytest.mark.parametrize("windows", [1, 3, 20])
def test_windows_are_nearly_equal(windows):
    sizes = np.random.default_rng(windows).integers(1, 500, 40 * windows)
    sums = np.bincount(packing.near_equal_windows(sizes, windows), sizes, windows)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() < 0.02 * sums.mean() + 1


def test_packed_pieces_hold_every_id_once(spark, docs):
    tokenizer, capacity = packing.read_tokenizer(), 64
    pieces = packing.pack(docs, tokenizer, capacity, piece=16, windows=8).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    from tokenizers import Tokenizer
    plain = Tokenizer.from_str(tokenizer)
    for doc_id, text, *_ in corpus():
        mine = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert [i for p in mine for i in p.ids] == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= capacity


def test_word_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    from strata.llm.tokens import WordEncoder
    odd = ["a<|endoftext|>b", "it's OK, isn't it?", "á Á. a≮", None, "", "«Hi».,'s 's,'s o'Clock 12345 \x00a \x1fb", "<|ENDOFTEXT|>", "a\x85b c"]
    spec = packing.read_tokenizer()
    ids, at = WordEncoder(spec).encode(pa.array(odd))
    plain = Tokenizer.from_str(spec)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [plain.encode(t or "", add_special_tokens=False).ids for t in odd]


def operators(docs) -> dict:
    """Every operator on documents, with labels and benchmark items made from these."""
    labels = docs.selectExpr("doc_id", "doc_id % 2 as toxic", "doc_id % 2 as quality")
    items = docs.where("doc_id = 3").selectExpr("doc_id as item_id", "text")
    tokenizer = packing.read_tokenizer()
    return {
        "repeats": lambda: substrings.remove_repeats(docs), "quality": lambda: quality.judge(docs, labels), "near duplicates": lambda: near_duplicates.near_duplicates(docs),
        "boilerplate": lambda: lines.drop_boilerplate(docs), "benchmark hits": lambda: decontamination.remove_hits(docs, items, coverage=1), "packing": lambda: packing.pack(docs, tokenizer, with_ids=False),
        "language": lambda: language.identify(docs, docs), "toxicity": lambda: toxicity.score_toxicity(docs, labels), "mix": lambda: mixing.mix(docs, docs.selectExpr("source", "1 as weight").distinct()),
    }


CLASHING = "doc_id long, text string, lang string, source string, n_words int, n_lines int, n_dropped int, key int, hits int, label int, root int, size int, version int, score int, kept int"


@pytest.mark.parametrize("name", ["repeats", "quality", "near duplicates", "boilerplate", "benchmark hits", "packing", "language", "toxicity", "mix"])
def test_shared_ids_clashing_columns_and_long_texts(spark, name):
    draw = random.Random(13)
    passage = sentence(draw, 60)
    texts = [(n, f"{sentence(draw, 30)} {passage}\n{sentence(draw, 9 * n)}") for n in range(12)]
    texts += [(5, passage), (5, None), (3, ""), (5, passage), (90, f"{' '.join(draw.choices(texts[11][1].split(), k=700_000))} {passage}")]
    docs = spark.createDataFrame([(n, t, "en" if n % 2 else "fr", "a", *range(11)) for n, t in texts], CLASHING)
    found = operators(docs)[name]()
    rows = found.collect()
    assert len(set(found.columns)) == len(found.columns)
    if name == "packing":
        assert {r.doc_id for r in rows} == {n for n, _ in texts}
    else:
        assert sorted(r.doc_id for r in rows) == sorted(n for n, _ in texts)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (substrings.remove_repeats(none), near_duplicates.near_duplicates(none), lines.drop_boilerplate(none), decontamination.remove_hits(none, items),
                   packing.pack(none, packing.read_tokenizer()), language.identify(none, none), quality.judge(none, spark.createDataFrame([], "doc_id long, quality int")),
                   toxicity.score_toxicity(none, none.withColumn("toxic", F.lit(1)))):
        assert result.count() == 0


def test_automaton_of_nothing():
    found = automaton.SuffixAutomaton([], 10)
    assert found.scan([1, 2, 3]) == ([], set())
