"""Text statistics and learned quality rules, as Spark column expressions throughout."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import cut_lineage
from strata.sources.io import read_table

BLANKS = " \t\n\x0b\x0c\r"
BLANK_CLASS = "[ \\t\\n\\x0B\\f\\r]"

#: Candidate thresholds come from so many quantiles of each class.
QUANTILES = 32
MAX_CONDITIONS = 4
#: A rule must find rejects with this precision on rows that it wasn't grown on.
PRECISION = 0.95


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once, however often it is used there."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text has twice or more, the first included.

    Windows are sorted by hash with their positions, so equal ones become neighbours; the work grows with n log n.
    """
    windows = lambda w: F.when(F.size(w) < 3, F.array().cast("array<struct<h:long,i:int>>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0))), lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    twice = lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)))
    starts = lambda s: F.sort_array(F.transform(twice(s), lambda x: x["i"]))
    reach = lambda p: F.aggregate(F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return bind(words, lambda w: bind(F.sort_array(windows(w)), lambda s: bind(starts(s), reach)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (with a text) plus counts over each whole text; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols (of #*$%&|<>), n_marks (ASCII punctuation), n_lines (lines with
    a word), n_dup_lines (those equal to an earlier one), n_repeat_words (see repeated_words).
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(BLANKS))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_CLASS + "+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    counts = bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).cast("long").alias("n_repeat_words")))
    line_counts = bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (docs.withColumns({"_words": counts, "_lines": line_counts, "n_symbols": without("[#*$%&|<>]").cast("long"), "n_marks": without("\\p{Punct}").cast("long")})
                .withColumns({c: F.col("_words")[c] for c in ("n_words", "word_chars", "n_repeat_words")} | {c: F.col("_lines")[c] for c in ("n_lines", "n_dup_lines")})
                .drop("_words", "_lines"))


def base_failed() -> Column:
    """Texts too short or too repetitive to be judged by learned rules."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features() -> dict[str, Column]:
    """Statistics that rules may set thresholds on, none of which grows with the text."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
    }


@dataclass(frozen=True)
class Condition:
    """A feature above its threshold, or not above it."""

    feature: str
    above: bool
    threshold: float
    step: int  #: the threshold's number among the feature's candidates

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def on_steps(self) -> Column:
        """The same test on a row whose values were replaced by the number of candidates below them."""
        value = F.col("steps")[self.feature]
        return value > self.step if self.above else value <= self.step


def every(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def candidate_thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """For each feature, the middles between neighbouring quantiles of the good and of the bad rows."""
    points = [n / QUANTILES for n in range(QUANTILES + 1)]
    quantiles = [F.percentile_approx(column, points, 10_000).alias(name) for name, column in features().items()]
    found = rows.groupBy("bad").agg(*quantiles).collect()
    values = {name: sorted({v for row in found for v in row[name] or []}) for name in features()}
    return {name: [(a + b) / 2 for a, b in zip(v, v[1:])] for name, v in values.items()}


def best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> Condition | None:
    """The condition with the greatest information gain on ``rows``, from one count per feature and step."""
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col("steps")[name].alias("step")) for name in thresholds])).alias("at")
    counts = rows.select(steps, F.col("bad").cast("long").alias("bad")).groupBy("at.feature", "at.step").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    gain, best = 1e-9, None
    for name, candidates in thresholds.items():
        mine = [r for r in counts if r.feature == name]
        all_bad, all_rows = sum(r.bad for r in mine), sum(r.n for r in mine)
        for step, threshold in enumerate(candidates):
            for above in (True, False):
                inside = [r for r in mine if (r.step > step) == above]
                bad, n = sum(r.bad for r in inside), sum(r.n for r in inside)
                if bad and n < all_rows and (now := bad * (math.log2(bad / n) - math.log2(all_bad / all_rows))) > gain:
                    gain, best = now, Condition(name, above, threshold, step)
    return best


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """A decision list by sequential covering: each rule, a conjunction of thresholds, rejects the rows that it matches.

    ``labelled`` has the columns of text_statistics, doc_id and ``bad``. Two thirds of the rows grow a rule, condition
    by condition, until it matches no good row or nothing is gained; the others prune it to its most precise beginning.
    Matched rows leave, and the next rule is learnt from the rest, until a rule isn't precise enough. All labelled rows
    count; the driver sees only counts by feature and threshold. Without bad or without good rows there are no rules.
    """
    labelled = labelled.withColumn("grows", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 > 0)
    thresholds = candidate_thresholds(labelled)
    step = lambda name: F.size(F.filter(F.lit(thresholds[name]).cast("array<double>"), lambda t: t < features()[name]))
    rows = cut_lineage(labelled.select("bad", "grows", F.struct(*[step(n).alias(n) for n in thresholds if thresholds[n]] or [F.lit(0).alias("none")]).alias("steps")), "rule-rows")
    thresholds, rules = {n: t for n, t in thresholds.items() if t}, []
    while thresholds:
        rule = []
        while len(rule) < MAX_CONDITIONS and (found := best_condition(rows.where(F.col("grows") & every([c.on_steps() for c in rule])), thresholds)):
            rule.append(found)
        if not rule:
            break
        begins = [every([c.on_steps() for c in rule[:n]]) for n in range(1, len(rule) + 1)]
        sums = rows.where(~F.col("grows")).agg(*[F.count_if(b & F.col("bad")).alias(f"bad{n}") for n, b in enumerate(begins)], *[F.count_if(b).alias(f"all{n}") for n, b in enumerate(begins)]).first()
        precision = [sums[f"bad{n}"] / max(sums[f"all{n}"], 1) for n in range(len(rule))]
        rule = rule[:precision.index(max(precision)) + 1]
        if max(precision) < PRECISION:
            break
        rules.append(rule)
        rows = rows.where(~every([c.on_steps() for c in rule]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """Whether a row with text statistics is kept: the first rule that matches rejects it."""
    chain = F.when(base_failed(), False)
    for rule in rules:
        chain = chain.when(every([c.column() for c in rule]), False)
    return chain.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics of ``docs`` (doc_id, text) with base_failed and kept, by rules learnt from ``labels`` (doc_id, quality).

    A quality of 0 is bad and 1 good; rows with another or none are left out. Null texts fail like empty ones.
    """
    stats = cut_lineage(text_statistics(docs.select("doc_id", "text")).drop("text"), "text-statistics")
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    rules = learn_rules(stats.where(~base_failed()).join(marks, "doc_id"))
    return stats.withColumns({"base_failed": base_failed(), "kept": verdict(rules)})


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The statistics of every document and whether the learnt rules keep it."""
    found = judge(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text the rules keep."""
    rejected = cut_lineage(judge(docs, labels).where("not kept").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
