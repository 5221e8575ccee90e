"""Removal of boilerplate lines, found as templates of a fixed-depth parse tree. Spark expressions throughout.

The tree sorts lines by their number of words, then by their leading words; words with a digit count as variable there.
Below that depth a leaf's lines are compared word by word: places where they agree belong to its template, the others
are its variable fields.

Ordinary lines recur as well, in code above all, but among ever new neighbours. So a line only counts as boilerplate where
three neighbours in a row recur together across documents. Beyond both ends of a text stand marks that count as lines
there, so that a single line recurs at the start or the end of texts. Lines of code are never dropped.

Copies of a document repeat all its lines without any being boilerplate. So templates count once for each group of
copies and near copies, however many documents that has. Near copies are told by a sketch of their word pairs. Pages that
are alike only because boilerplate makes up most of them each have lines of their own; those count one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.near_duplicates import connected
from strata.llm.quality import BLANK_CLASS, BLANKS, bind
from strata.session import cut_lineage, settle
from strata.sources.io import read_table

#: Leading words that the tree looks at.
DEPTH = 3
#: Documents in which a template must occur, copies counting as one.
DIFFERENT = 5
#: Least hashes of word pairs in a document's sketch, and the share of them that near copies have in common.
SKETCH = 16
ALIKE = 0.75
#: Least hashes of word pairs kept of each line at least, and the share of a text's words in lines of its own that makes it no near copy.
LINE_SKETCH = 3
OWN = 0.05
#: Share of a leaf's lines that agree on a word where it is part of the template, and share of such words in a template.
AGREEMENT = 0.9
FIXED = 0.6
VARIABLE = "<*>"
#: Neighbours that must recur together.
RUN = 3
#: What tells a line of code, besides indentation: no letter, its marks, a directive or keyword at its start, or a block opened by a line in lower case.
CODE = (r"^\P{L}*$|[{}\[\];=\\]|\(\)|^[#@]\w|^[a-z].*:$"
        r"|^(?:import|from|return|def|class|pass|else|try|finally|end|fi|done|break|continue|package|using|include|require|const|let|var|public|private|static|void|function)\b")


def trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(BLANKS))


def masked(line: Column) -> Column:
    """A line's words joined by single blanks, those with a digit made variable. Most lines need no change."""
    single = F.regexp_replace(line, BLANK_CLASS + "++", " ")
    return F.when(line.rlike("[0-9\\t\\x0B\\f\\r]|  "), F.regexp_replace(single, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", VARIABLE)).otherwise(line)


def leaf_of(line: Column, words: Column) -> Column:
    """Where the tree puts a masked line, as a hash."""
    return F.xxhash64(F.size(words), F.substring_index(line, " ", DEPTH))


def parsed_lines(docs: DataFrame) -> DataFrame:
    """Each text's lines with a letter, in order: key (a hash of the text), sketch, lines.

    A line has its place in the text, its template (the masked line's hash), its leaf (null if indented like code), its
    number of words, and the least hashes of its words taken two by two: LINE_SKETCH of them, more in texts of few lines.
    """
    twos = lambda words: F.transform(F.sequence(F.lit(0), F.size(words) - 1, F.lit(2)), lambda n: F.xxhash64(F.get(words, n), F.get(words, n + 1)))
    kept = lambda lines: F.greatest(F.lit(LINE_SKETCH), F.ceil(SKETCH / F.size(lines)).cast("int"))
    parse = lambda line, place, size: bind(masked(trimmed(line)), lambda m: bind(F.split(m, " "), lambda words: F.struct(
        place.alias("place"), F.xxhash64(m).alias("template"), F.when(~(line.startswith("  ") | line.startswith("\t")), leaf_of(m, words)).alias("leaf"),
        F.size(words).alias("words"), F.slice(F.sort_array(twos(words)), 1, size).alias("pairs"))))
    lines = bind(F.split("text", "\n"), lambda raw: F.transform(raw, lambda line, n: F.when(line.rlike("\\p{L}"), parse(line, n, kept(raw)))))
    rows = docs.where("text is not null").select(F.xxhash64("text").alias("key"), F.filter(lines, lambda x: x.isNotNull()).alias("lines"))
    return rows.select("key", F.slice(F.sort_array(F.array_distinct(F.flatten("lines.pairs"))), 1, SKETCH).alias("sketch"), "lines")


def near_copies(parsed: DataFrame) -> DataFrame:
    """Groups of different sketches that are alike: node, root, both hashes of a sketch. Those like no other are left out.

    Each sketch is compared with the first one that has a hash in common with it, for each of its hashes.
    """
    sketches = cut_lineage(parsed.groupBy(F.xxhash64("sketch").alias("copy")).agg(F.any_value("sketch").alias("sketch")), "sketches")
    hashes = sketches.select("copy", F.explode("sketch").alias("hash"))
    first = hashes.groupBy("hash").agg(F.min("copy").alias("first"), F.max("copy").alias("last")).where("first < last").drop("last")
    pairs = hashes.join(cut_lineage(first, "first-sketches"), "hash").where("copy != first").select("copy", "first").distinct()
    both = pairs.join(sketches, "copy").join(sketches.select(F.col("copy").alias("first"), F.col("sketch").alias("other")), "first")
    alike = F.size(F.array_intersect("sketch", "other")) >= ALIKE * F.greatest(F.size("sketch"), F.size("other"))
    return connected(both.where(alike).select(F.col("copy").alias("a"), F.col("first").alias("b")))


def grouped(parsed: DataFrame) -> DataFrame:
    """``parsed`` with ``root``, which texts share that count once.

    Near copies share their group's. Those of them that have lines whose word pairs are in no other text of the group
    share one only with texts that have the same such lines.
    """
    node = F.xxhash64("sketch")
    groups = near_copies(parsed)
    same = parsed.groupBy(node.alias("node")).agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b").select("node", F.col("node").alias("root"))
    groups = cut_lineage(groups.unionAll(same.join(groups, "node", "left_anti")), "alike-sketches")
    alike = cut_lineage(parsed.join(groups, node == F.col("node")).select("key", "root", "lines"), "near-copies")
    pairs = alike.select("key", "root", F.explode(F.flatten("lines.pairs")).alias("pair")).groupBy("root", "pair").agg(F.min("key").alias("key"), F.max("key").alias("last"))
    own = pairs.where("key = last").groupBy("key").agg(F.collect_set("pair").alias("own"))
    mine = F.filter("lines", lambda x: F.forall(x["pairs"], lambda p: F.array_contains("own", p)))
    words = lambda lines: F.aggregate(lines, F.lit(0), lambda n, x: n + x["words"])
    apart = alike.join(own, "key").withColumn("mine", mine).where(words(F.col("mine")) >= OWN * words(F.col("lines"))).select("key", F.xxhash64("mine.template").alias("apart"))
    apart = cut_lineage(apart.groupBy("key").agg(F.min("apart").alias("apart")), "pages-apart")
    roots = alike.groupBy("key").agg(F.min("root").alias("root")).join(apart, "key", "left").select("key", F.coalesce("apart", "root").alias("root"))
    return parsed.select("key", "sketch", "lines").join(cut_lineage(roots, "roots"), "key", "left").withColumn("root", F.coalesce("root", node))


def recurring(places: DataFrame, key: str) -> DataFrame:
    """The keys found in enough groups of copies, from rows (key, root)."""
    return places.select(key, "root").distinct().groupBy(key).count().where(F.col("count") >= DIFFERENT).select(key)


def templates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Which masked lines belong to a recurring template: template (the line's hash), name. ``lines`` has key, root, leaf and template.

    Lines of code have no template.
    """
    places = cut_lineage(lines.where("leaf is not null").groupBy("leaf", "template", "root").agg(F.min("key").alias("key")), "line-places")
    same = cut_lineage(places.groupBy("template").count().where(F.col("count") >= DIFFERENT).select("template"), "fixed-templates")  # one row a root
    # Leaves that recur although none of their lines does alone: their lines differ in some words.
    others = places.join(same, "template", "left_anti")
    leaves = cut_lineage(recurring(others, "leaf"), "open-leaves")
    others = cut_lineage(others.join(leaves, "leaf", "left_semi"), "open-places")
    # Near copies have many versions of a line; one of them speaks for the group.
    chosen = others.groupBy("leaf", "root").agg(F.min("template").alias("template")).groupBy("leaf", "template").agg(F.count("*").alias("n"))
    # One text for each such line, to read the line from.
    wanted = others.select("leaf", "template", "key").unionAll(places.join(same, "template", "left_semi").select("leaf", "template", "key"))
    holders = cut_lineage(wanted.groupBy("leaf", "template").agg(F.min("key").alias("key")), "line-holders")
    texts = docs.where("text is not null").withColumn("key", F.xxhash64("text")).join(holders.select("key").distinct(), "key", "left_semi")
    texts = texts.select(F.explode(F.transform(F.split("text", "\n"), lambda x: masked(trimmed(x)))).alias("line")).withColumn("template", F.xxhash64("line"))
    inside = texts.join(holders.select("leaf", "template"), "template").groupBy("leaf", "template").agg(F.any_value("line").alias("line"))
    inside = cut_lineage(inside.where(~F.col("line").rlike(CODE)).join(chosen, ["leaf", "template"], "left"), "leaf-lines")
    words = inside.where("n > 0").select("leaf", "n", F.posexplode(F.split("line", " ")).alias("place", "word")).groupBy("leaf", "place", "word").agg(F.sum("n").alias("n"))
    places = words.groupBy("leaf", "place").agg(F.sum("n").alias("all"), F.max_by("word", "n").alias("word"), F.max("n").alias("n"))
    fixed = F.collect_list(F.when(F.col("n") >= AGREEMENT * F.col("all"), F.struct("place", "word")))
    patterns = places.groupBy("leaf").agg(fixed.alias("fixed"), F.count("*").alias("length")).where(F.size("fixed") >= FIXED * F.col("length"))
    fits = bind(F.split("line", " "), lambda w: F.forall("fixed", lambda f: F.get(w, f["place"]) == f["word"]))
    open_lines = inside.join(same, "template", "left_anti").join(cut_lineage(patterns, "patterns"), "leaf").where(fits)
    return inside.join(same, "template", "left_semi").select("template", F.col("template").alias("name")).unionAll(open_lines.select("template", F.col("leaf").alias("name")))


def boilerplate(docs: DataFrame) -> DataFrame:
    """Where the texts of ``docs`` have boilerplate: key (a hash of the text), places of the lines."""
    parsed = cut_lineage(parsed_lines(docs), "parsed-lines")
    lines = grouped(parsed).select("key", "root", F.size("lines").alias("n"), F.posexplode("lines").alias("at", "line"))
    lines = lines.select("key", "root", "n", "at", "line.place", "line.leaf", "line.template")
    known = cut_lineage(templates(docs, lines), "templates")
    # The recurring lines of each text, between the marks beyond its ends; -1 is no line's place.
    line = lambda at, place, name: F.struct(at.cast("int").alias("at"), place.cast("int").alias("place"), name.cast("long").alias("name"))
    marks = lambda first, name: [line(first + k, F.lit(-1), F.lit(name)) for k in range(RUN - 1)]
    held = lines.where("leaf is not null").join(known, "template").groupBy("key", "root", "n").agg(F.collect_set(line(F.col("at"), F.col("place"), F.col("name"))).alias("held"))
    framed = F.sort_array(F.concat(F.array(*marks(F.lit(1 - RUN), 1)), "held", F.array(*marks(F.col("n"), 2))))
    runs = bind(framed, lambda x: F.transform(F.sequence(F.lit(1), F.size(x) - RUN + 1), lambda k: F.slice(x, k, RUN)))
    runs = F.filter(runs, lambda run: F.element_at(run, -1)["at"] - run[0]["at"] == RUN - 1)
    runs = held.select("key", "root", F.explode(runs).alias("run")).select("key", "root", F.xxhash64("run.name").alias("names"), F.col("run.place").alias("places"))
    runs = cut_lineage(runs, "runs")
    found = runs.join(cut_lineage(recurring(runs, "names"), "recurring-runs"), "names", "left_semi")
    return found.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` without its boilerplate lines, with n_lines and n_dropped added in place of columns of these names.

    Kept lines stay as they were, in order. A null text stays null and has no lines, an empty one has one. Copies of a
    document don't make its lines boilerplate. Equal texts lose the same lines, whatever their doc_id.
    """
    found = settle(docs.sparkSession, lambda: boilerplate(docs), "boilerplate").select(F.col("key").alias("_key"), F.col("places").alias("_places"))
    lines = F.split("text", "\n")
    kept = F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, lambda _, n: ~F.array_contains("_places", n)), "\n"))
    dropped = F.coalesce(F.size(F.array_remove("_places", -1)), F.lit(0))
    n_lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1, F.lit(0))
    # Merged at every size, so that a table of places small enough to be sent around changes nothing.
    rows = docs.drop("n_lines", "n_dropped").join(found.hint("merge"), F.xxhash64("text") == F.col("_key"), "left")
    return rows.withColumns({"n_lines": n_lines, "n_dropped": dropped, "text": kept}).drop("_key", "_places")


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its boilerplate lines, and how many lines it had and lost."""
    return drop_boilerplate(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
