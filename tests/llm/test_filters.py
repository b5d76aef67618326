"""Rules, contamination and shards against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents

from shelfscope.llm import decontaminate, rules, sharding
from shelfscope.session import read_table

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def hit_words(words, windows):
    hit = set()
    for window in windows:
        n = len(window)
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) == window:
                hit.update(range(i, i + n))
    return hit


@pytest.mark.parametrize("source", ["small", "made"])
def test_contamination_equals_brute_force(spark, small_dir, source):
    if source == "small":
        docs = read_table(spark, small_dir, "documents").where("doc_id < 300")
        items = read_table(spark, small_dir, "benchmark")
    else:
        passage = " ".join(f"w{i}" for i in range(30))
        texts = [*ODD_TEXTS, passage, passage.upper() + " tail", "head " + " ".join(passage.split()[3:12]), "x y. Short item! z", "two words two words", passage]
        docs = documents(spark, texts)
        docs = docs.unionByName(docs.where("doc_id > 9")).withColumn("hit_words", F.lit("clash"))
        known = [(1, passage), (2, passage), (3, "short ITEM"), (4, None), (5, "..."), (6, " ".join(passage.split()[5:20])), (7, "two words two")]
        items = spark.createDataFrame(known, "item_id long, text string")
    windows = {}
    for item in items.collect():
        words = WORD.findall(lower(item.text))
        n = min(10, len(words))
        windows[item.item_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    found = decontaminate.find_contamination(docs, items).collect()
    assert len(found) == docs.count()
    assert sum(bool(r.hit_words) for r in found) > 2
    for row in found:
        words = WORD.findall(lower(row.text))
        assert row.n_words == len(words)
        hits = {i: hit_words(words, w) for i, w in windows.items()}
        assert set(row.hit_words) == set().union(*hits.values())
        assert sorted(row.hit_items) == sorted(i for i, h in hits.items() if h)
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not r.hit_words for r in found)


def test_texts_stay_where_they_are_unless_asked_for(spark, small_dir, capsys):
    docs, items = read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "benchmark")
    decontaminate.find_contamination(docs, items).select("doc_id", "n_words", "hit_words", "hit_items").explain("formatted")
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert moved and not any(re.search(r"\btext#", columns) for columns in moved)


def test_contamination_of_null_and_repeated_ids(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(None, passage), (None, "clean"), (1, passage), (1, passage), (1, "clean"), (2, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_contamination(docs, spark.createDataFrame([(7, passage)], "item_id long, text string"))
    expected = [(i, t, len((t or "").split()), *((12, [7]) if t == passage else (0, []))) for i, t in rows]
    assert Counter(map(repr, expected)) == Counter(repr((r.doc_id, r.text, r.n_words, len(r.hit_words), r.hit_items)) for r in found.collect())


def test_no_benchmark_means_no_hits(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(documents(spark, ODD_TEXTS), items).count() == len(ODD_TEXTS)


def test_rule_features_equal_brute_force(spark, tiny_dir):
    made = [*ODD_TEXTS, "a b c d e f a b c d e g", "line\nline\n \n \nline # $", "the " * 9, "p q r s t " * 2]
    docs = documents(spark, made).unionByName(read_table(spark, tiny_dir, "documents"))
    words_column = docs.withColumn("words", rules.words_between(F.col("text"), rules.WHITE_SPACE))
    found = words_column.select("text", *[c.alias(n) for n, c in rules.features(F.col("text"), F.col("words")).items()])
    for row in found.collect():
        text = row.text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)


def test_rule_order_never_changes_what_is_kept(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    kept = {r.doc_id for r in rules.keep_by_rules(docs).collect()}
    reverse = rules.features(F.col("text"), rules.words_between(F.col("text"), rules.WHITE_SPACE))
    again = docs.where(rules.rejected_by(rules.RULES[::-1], reverse).isNull())
    assert kept == {r.doc_id for r in again.collect()} and 0 < len(kept) < docs.count()
    assert rules.keep_by_rules(documents(spark, [])).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    # A third of the rows have the same text; ids repeat.
    texts = ["hot"] * 400 + [f"text {i}" for i in range(800)] + [None, "", None]
    docs = documents(spark, texts).withColumn("doc_id", F.col("doc_id") % 1000).withColumn("shard", F.lit("clash"))
    rows = sharding.assign_shards(docs, 7).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i % 1000, t) for i, t in enumerate(texts))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(7) for k in range(sizes[s])]


def test_full_shards_pass_documents_on_clockwise():
    counts = {place: 40 if place == 9000 else 1 for place in range(0, sharding.PLACES, 61)}
    nodes = sharding.node_places(5)
    total = sum(counts.values())
    room = {s: total // 5 + (s < total % 5) for s in range(5)}
    expected = Counter()
    for place, n in counts.items():
        clockwise = [s for at, s in nodes if at >= place] + [s for at, s in nodes if at < place]
        for _ in range(n):
            shard = next(s for s in clockwise if room[s])
            room[shard] -= 1
            expected[place, shard] += 1
    found = Counter()
    for place, first, end, shard, _ in sharding.walk(counts, 5):
        found[place, shard] += end - first
    assert found == expected


@pytest.mark.parametrize("hot, most", [(0, 0.15), (2000, 0.45)])
def test_most_documents_stay_when_a_shard_is_added(spark, hot, most):
    docs = documents(spark, [f"text {i}" for i in range(4000)] + ["hot"] * hot)
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(docs, n).collect()} for n in (16, 17))
    assert 1 / 17 <= sum(before[i] != after[i] for i in before) / len(before) < most


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_documents_than_shards(spark, n):
    rows = sharding.assign_shards(documents(spark, ["a", "a", "b"][:n]), 5).collect()
    assert len({r.shard for r in rows}) == n
