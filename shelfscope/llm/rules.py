"""Rule-based quality filter that tries the most useful rules first.

Each rule rejects a document by one measured feature.  On a sample, every rule
is timed and its share of rejections counted; documents then meet the rules in
descending order of rejections per second, and the first rule that rejects ends
the evaluation.  The order decides the cost and which rule is named, never
whether a document is kept.

Words are separated by ``[\\x20\\x09-\\x0D]``.  A null or empty text has no words
and is rejected as too short.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.broadcast import write_scratch
from shelfscope.llm.arrays import WHITE_SPACE, bound, run_hashes, words_between
from shelfscope.session import read_table

# Words in a window whose repetition counts.
REPEAT_WINDOW = 5

# Documents the rules are tried on, about.
SAMPLE_ROWS = 2000
# Runs of each rule that are timed.
TRIALS = 3

SYMBOLS = "[#*$%&|<>]"


def repeated_words(words: Column, n: int = REPEAT_WINDOW) -> Column:
    """Words inside any run of ``n`` words that occurs at least twice, first occurrence included."""

    def covered(starts: Column) -> Column:
        # Each run adds the words up to the next run's start, n at most.
        added = F.transform(
            starts, lambda start, i: F.least(F.lit(n), F.coalesce(F.get(starts, i + 1) - start, F.lit(n)))
        )
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    def repeated_starts(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda run, i: (F.get(ordered, i - 1)["hash"] == run["hash"]) | (F.get(ordered, i + 1)["hash"] == run["hash"]),
        )
        return F.array_sort(F.transform(twice, lambda run: run["at"]))

    def count(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        some = bound(bound(F.sort_array(runs), repeated_starts), covered)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), some).otherwise(0)

    return bound(run_hashes(words, n), count).cast("long")


def features(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, for a text and its words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.size(F.split(text, SYMBOLS)) - 1).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


@dataclass(frozen=True)
class Rule:
    """A name and the condition, on the features, that rejects a document."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda f: f["n_words"] < 10),
    Rule("repetitive", lambda f: 100 * f["n_repeat_words"] > 20 * f["n_words"]),
)

RULES = (
    *BASE_RULES,
    Rule("symbols", lambda f: 10 * f["n_symbols"] > 3 * f["n_words"]),
    Rule("word_length", lambda f: (f["word_chars"] < 2 * f["n_words"]) | (f["word_chars"] > 25 * f["n_words"])),
    Rule("duplicate_lines", lambda f: 10 * f["n_dup_lines"] > 3 * f["n_lines"]),
)


def rejected_by(rules: tuple[Rule, ...], found: Mapping[str, Column]) -> Column:
    """The first of ``rules`` that rejects the document, or null; later ones are not evaluated."""
    verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        verdict = verdict.when(rule.rejects(found), F.lit(rule.name))
    return verdict


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on a sample of ``docs``, most first.

    A rule's cost is the shortest of ``TRIALS`` runs beyond that of a run without any rule.
    """
    n = docs.count()
    if not n:
        return rules
    sample = write_scratch(docs.select("text").sample(min(1.0, sample_rows / n), seed=0), "rule_sample")
    found = features(F.col("text"), words_between(F.col("text"), WHITE_SPACE))

    def trial(rejects: Column) -> tuple[float, int]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - start, rejected

    def least(rejects: Column) -> tuple[float, int]:
        return min(trial(rejects) for _ in range(TRIALS))

    least(rules[0].rejects(found))  # so that no rule pays for the start
    idle, _ = least(F.length("text") < 0)
    worth = {}
    for rule in rules:
        seconds, rejected = least(rule.rejects(found))
        worth[rule.name] = rejected / max(seconds - idle, idle / 100)
    return tuple(sorted(rules, key=lambda rule: -worth[rule.name]))


def keep_by_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns as they are."""
    found = features(F.col("text"), words_between(F.col("text"), WHITE_SPACE))
    return docs.where(rejected_by(ordered_rules(docs, rules), found).isNull())


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule features and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = ordered_rules(docs)
    words = docs.withColumn("words", words_between(F.col("text"), WHITE_SPACE))
    measured = words.select("doc_id", *[c.alias(n) for n, c in features(F.col("text"), F.col("words")).items()])
    found = {name: F.col(name) for name in measured.columns}
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        rejected_by(BASE_RULES, found).isNotNull().alias("base_failed"),
        rejected_by(rules, found).isNull().alias("kept"),
    )
