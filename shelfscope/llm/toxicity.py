"""Toxicity scores from a weighted lexicon, matched after undoing disguises.

Before matching, a text is folded: lower case, accents dropped, look-alike
letters of other scripts and digits put back to the Latin letters they imitate,
everything else a space.  The lexicon holds word beginnings with weights; an
Aho-Corasick automaton finds all of them in one pass.  A hit inside an exception
phrase ("trash can") doesn't count.  The weights found are added up, divided by
the square root of the number of words and turned into a probability.

Entries and weights come from labelled documents: a word beginning is as heavy
as the cautious log-odds of meeting it in a toxic rather than a clean document.
Texts without a hit, empty and null ones too, get the lowest probability.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.labelled import fit_probability, is_held_out, labelled_sample, probability
from shelfscope.session import read_table

# Letters of other scripts that look like Latin ones, and those they imitate.
LOOK_ALIKES = (
    "абвгдеёзіїјкмнорсԁѕтуһхѵԛԝьԍ" "αβγεηικνορτυχωϲϳ",
    "abbrdeeeiijkmhopcdstyhxvqwbg" "abyenikvoptuxwcj",
)

# Digits and signs that stand for letters.  "1" may be i or l, so l is folded to i as well.
SUBSTITUTES = ("0134567@$!|l", "oieasbtasiii")

# Harmless phrases with words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "sore loser rule", "pond scum", "soap scum")

# Lengths of the word beginnings that may become entries.
STEM_LENGTHS = range(4, 13)

# A document counts as toxic from this probability on.
TOXIC_FROM = 0.5

# Toxic documents of the sample an entry must occur in, and the least weight.
MIN_DOCUMENTS = 4
MIN_WEIGHT = 1.5


class Folding(dict):
    """Translation table for :func:`fold`, filled as characters turn up."""

    def __missing__(self, code: int) -> str | None:
        character = chr(code)
        if unicodedata.category(character) in ("Mn", "Cf"):
            self[code] = None  # accents and invisible characters vanish
        else:
            self[code] = character if character.isalpha() else " "
        return self[code]


FOLDING = Folding(str.maketrans(*LOOK_ALIKES) | str.maketrans(*SUBSTITUTES))


def fold(text: str | None) -> str:
    """Words of ``text`` without disguises, separated and surrounded by spaces."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    return f" {text.translate(FOLDING)} "


def stem_counts(sample: DataFrame) -> DataFrame:
    """``stem``, ``toxic`` and ``clean``: documents of either label with a word that begins so."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = set(fold(text).split())
                found[label].update({w[:k] for w in words for k in STEM_LENGTHS if k <= len(w)})
        # Entries need toxic documents, but these may be in another task.
        stems = list(found[0].keys() | found[1].keys())
        for at in range(0, len(stems), 50_000):
            some = stems[at : at + 50_000]
            yield pd.DataFrame({"stem": some, "toxic": [found[1][s] for s in some], "clean": [found[0][s] for s in some]})

    counts = sample.coalesce(8).mapInPandas(count, "stem string, toxic long, clean long")
    return counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Word beginnings and their weights.

    Of beginnings of the same words the longest is kept that still has nine
    tenths of the documents, and no entry begins with another one.
    """
    n = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / (n.get(1, 0) + 1)) - F.log(clean / (n.get(0, 0) + 1))
    weight = odds - 2 * F.sqrt(1 / toxic + 1 / clean)
    found = stem_counts(sample).where(F.col("toxic") >= MIN_DOCUMENTS).withColumn("weight", weight)
    # A stem has its documents to itself, up to a few dozen stems a document: bounded by the sample.
    stems = {r["stem"]: (r["toxic"], r["weight"]) for r in found.where(F.col("weight") >= MIN_WEIGHT).collect()}
    lexicon: dict[str, float] = {}
    for stem in sorted(stems, key=lambda s: (len(s), s)):
        shorter = next((stem[:k] for k in range(len(stem) - 1, 0, -1) if stem[:k] in lexicon), None)
        if shorter is not None:
            if stems[stem][0] < 0.9 * stems[shorter][0]:
                continue
            del lexicon[shorter]
        lexicon[stem] = stems[stem][1]
    return lexicon


def automaton(lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    """Finds entries at word beginnings, and exception phrases, whose weight is None."""
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.items():
        found.add_word(f" {stem}", (len(stem), weight))
    for phrase in exceptions:
        folded = fold(phrase).rstrip()
        found.add_word(folded, (len(folded) - 1, None))
    found.make_automaton()
    return found


def density(text: str | None, finder: ahocorasick.Automaton) -> float:
    """Weight of the entries in ``text`` over the square root of its number of words."""
    folded = fold(text)
    hits = [(end - length, end, weight) for end, (length, weight) in finder.iter(folded)]
    if not hits:
        return 0.0
    excepted = [(start, end) for start, end, weight in hits if weight is None]
    total, k = 0.0, 0
    for start, _, weight in sorted(hits, key=lambda h: h[0]):
        while k < len(excepted) and excepted[k][1] < start:
            k += 1
        if weight is not None and not (k < len(excepted) and excepted[k][0] <= start):
            total += weight
    return total / max(1, len(folded.split())) ** 0.5


class ToxicityModel:
    """A lexicon and the curve that turns its densities into probabilities."""

    def __init__(self, lexicon: dict[str, float], curve: tuple[float, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.lexicon, self.curve, self.exceptions = lexicon, curve, exceptions

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``, the probability that ``text`` is toxic."""
        return docs.withColumn("score", self.chance(docs["text"]))

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that don't count as toxic, with their columns as they are."""
        return docs.where(self.chance(docs["text"]) < TOXIC_FROM)

    def chance(self, text: Column) -> Column:
        lexicon, curve, exceptions = self.lexicon, self.curve, self.exceptions

        # One text at a time leaves Arrow's memory.
        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = automaton(lexicon, exceptions)
            for texts in batches:
                yield pa.array(probability(np.array([density(t.as_py(), finder) for t in texts], float), curve))

        return scores(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn lexicon and curve from ``labels.toxic``; without both labels nothing counts as toxic."""
    sample = labelled_sample(docs, labels, "toxic")
    lexicon = learn_lexicon(sample)
    uncalibrated = ToxicityModel(lexicon, (1.0, 0.0), exceptions).score(sample)
    rows = uncalibrated.select("score", "label").toPandas()
    if rows["label"].nunique() < 2:
        return ToxicityModel(lexicon, (0.0, -30.0), exceptions)
    found = np.log(rows["score"] / (1 - rows["score"])).to_numpy()  # back to densities
    return ToxicityModel(lexicon, fit_probability(found, rows["label"].to_numpy()), exceptions)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
