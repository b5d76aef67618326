"""Benchmark passages in documents, found by winnowing.

A text's words are the runs of ASCII letters, digits and non-ASCII characters,
with A-Z in lower case.  A document is contaminated where it has ``SPAN`` words
in a row that a benchmark item has too; an item with fewer words counts as a
whole, an item without words not at all.

Comparing every span of every document would be slow.  Winnowing keeps, of each
stretch of hashed half-spans, only the smallest: two texts that share a span
share the kept hash and its place in the span.  The kept hashes of the documents
are joined with those of the items, and only around a hit the full spans are
compared.  Null and empty texts have no words and no hits; repeated rows each
get the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.broadcast import checked_broadcast, write_scratch
from shelfscope.llm.arrays import bound, run_hashes, words_between
from shelfscope.session import read_table

SPAN = 10

# What stands between words, whether A-Z are in lower case yet or not.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"


def lower_words(text: Column) -> Column:
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return words_between(F.translate(text, capitals, capitals.lower()), SEPARATORS)


def half(span: int) -> int:
    """Words in the hashed runs; two of them, at either end, cover a span."""
    return (span + 1) // 2


def kept_positions(hashes: Column, width: int) -> Column:
    """Positions of the smallest hash in every stretch of ``width`` hashes."""

    def smallest(start: Column) -> Column:
        stretch = F.slice(hashes, start + 1, width)
        return bound(stretch, lambda s: start + F.array_position(s, F.array_min(s)).cast("int") - 1)

    starts = F.sequence(F.lit(0), F.size(hashes) - width)
    return F.when(F.size(hashes) >= width, F.array_distinct(F.transform(starts, smallest))).otherwise(
        F.array().cast("array<int>")
    )


def fingerprints(texts: DataFrame, key: list[str], span: int) -> DataFrame:
    """The kept hashes of ``words``: ``key``, ``hash`` and the hashes ``near`` it, from position ``first`` on."""
    size, reach = half(span), span - half(span)

    def around(hashes: Column) -> Column:
        return F.transform(
            kept_positions(hashes, reach + 1),
            lambda p: F.struct(
                F.get(hashes, p).alias("hash"),
                F.greatest(p - reach, F.lit(0)).alias("first"),
                F.slice(hashes, F.greatest(p - reach, F.lit(0)) + 1, p - F.greatest(p - reach, F.lit(0)) + reach + 1).alias("near"),
            ),
        )

    return texts.select(*key, F.inline(bound(run_hashes(F.col("words"), size), around)))


def spans(prints: DataFrame, key: list[str], span: int) -> DataFrame:
    """The full spans around each kept hash: ``key``, the span's hash and its first word's position."""
    reach = span - half(span)
    each = F.transform(
        F.sequence(F.lit(0), F.size("near") - 1 - reach),
        lambda i: F.struct(
            F.xxhash64(F.get("near", i), F.get("near", i + reach)).alias("span_hash"), (F.col("first") + i).alias("start")
        ),
    )
    return prints.where(F.size("near") > reach).select(*key, F.inline(each))


def benchmark_hits(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per contaminated document: ``hit_words`` (word positions) and ``hit_items`` (item ids).

    A document is named by ``hit_doc_id`` and ``hit_text``, a hash of its text.
    Items shorter than ``span`` are looked for by their own length, which takes
    one more pass over the documents for each such length.
    """
    key = ["hit_doc_id", "hit_text"]
    texts = docs.select(
        F.col("doc_id").alias("hit_doc_id"), F.xxhash64("text").alias("hit_text"), lower_words(F.col("text")).alias("words")
    )
    items = items.select("item_id", lower_words(F.col("text")).alias("words"))
    items = write_scratch(items.withColumn("span", F.least(F.size("words"), F.lit(span))).where("span > 0"), "items")
    found = []
    for n in sorted({span, *(row.span for row in items.select("span").distinct().collect())}):
        own = fingerprints(items.where(F.col("span") == n), ["item_id"], n)
        wanted = checked_broadcast(own.select("hash").distinct())
        known = spans(own, ["item_id"], n).groupBy("span_hash").agg(F.collect_set("item_id").alias("ids"))
        near_hits = fingerprints(texts, key, n).join(wanted, "hash", "left_semi")
        hits = spans(near_hits, key, n).join(checked_broadcast(known), "span_hash")
        found.append(hits.select(*key, F.struct("start", (F.col("start") + n - 1).alias("end")).alias("place"), "ids"))
    hits = reduce(DataFrame.unionByName, found).groupBy(*key).agg(
        F.collect_set("place").alias("places"), F.collect_set("ids").alias("ids")
    )
    words = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["end"])))
    return hits.select(*key, F.array_distinct(words).alias("hit_words"), F.array_distinct(F.flatten("ids")).alias("hit_items"))


def find_contamination(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` and ``hit_items``; the last two are empty without a hit.

    Existing columns of these names are replaced.  What is needed of the text is
    worked out before the join, so the text moves between machines only if the
    caller goes on to use it.
    """
    hits = benchmark_hits(docs, items, span)
    own = ["n_words", "hit_words", "hit_items"]
    kept = [docs[c] for c in docs.columns if c not in own]
    n_words = F.size(words_between(docs["text"], SEPARATORS)).cast("long")
    docs = docs.select(*kept, n_words.alias("n_words"), F.xxhash64(docs["text"]).alias("own_text_hash"))
    same = docs["doc_id"].eqNullSafe(hits["hit_doc_id"]) & (docs["own_text_hash"] == hits["hit_text"])
    return docs.join(hits, same, "left").select(
        *kept,
        docs["n_words"],
        F.coalesce(hits["hit_words"], F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce(hits["hit_items"], F.array().cast(hits.schema["hit_items"].dataType)).alias("hit_items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """The documents that share no span with a benchmark item, with their columns as they are."""
    hits = benchmark_hits(docs, items, span)
    same = docs["doc_id"].eqNullSafe(hits["hit_doc_id"]) & (F.xxhash64(docs["text"]) == hits["hit_text"])
    return docs.join(hits, same, "left_anti")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    ids = F.sort_array(F.transform("hit_items", lambda i: i.cast("string")))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
