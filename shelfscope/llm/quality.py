"""Quality scores from a support vector machine over Naive Bayes features.

A text's features are the n-grams it contains, each counted once: its words, and
runs of one to three word shapes.  A shape says how a word is written (capitals,
digits, its last character if that is a sign, its rough length) and whether it
repeats the word before it, so it also describes words never seen in training.
Every n-gram is hashed to one of ``N_FEATURES`` places.

Each place is scaled by the log-ratio of its rates in good and bad training
texts; a linear hinge-loss model over the scaled, length-normalised indicators
is then fitted by dual coordinate descent.  A logistic curve turns its margins
into probabilities.  Empty and null texts have no features and get the
probability of a margin equal to the model's bias.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.labelled import fit_probability, is_held_out, labelled_sample, probability
from shelfscope.session import read_table

N_FEATURES = 1 << 18
WORD_FEATURES = 1 << 17  # the first half is for words, the rest for shapes

# Words a worker remembers the codes of before it starts over.
CACHE_WORDS = 300_000

# A document counts as good from this probability on: doubtful ones stay.
KEEP_FROM = 0.3


class WordCodes(dict):
    """For each word (as UTF-8 bytes) its place and its shape, packed in one integer."""

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        last = text[-1]
        shape = (
            text.isupper() and len(text) > 1,
            text[0].isupper(),
            any(c.isdigit() for c in text),
            text.isalnum() or text[:-1].isalnum(),
            "" if last.isalnum() else last,
            min(len(text), 16) // 4,
        )
        code = zlib.crc32(repr(shape).encode()) << 17 | zlib.crc32(text.lower().encode()) % WORD_FEATURES
        self[word] = code
        return code

    def features(self, text: str | None) -> np.ndarray:
        """The distinct places of a text's n-grams, in ascending order."""
        if len(self) > CACHE_WORDS:
            self.clear()
        words = (text or "").encode().split()
        if not words:
            return np.empty(0, np.int32)
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        places = codes % np.uint64(WORD_FEATURES)
        shapes = (codes >> np.uint64(17)) * np.uint64(2)
        shapes[1:] += places[1:] == places[:-1]
        runs, found = shapes, [places]
        for n in range(3):
            mixed = (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)
            found.append(mixed + np.uint64(WORD_FEATURES))
            runs = runs[:-1] * np.uint64(1_000_003) + shapes[n + 1 :]
        return np.unique(np.concatenate(found)).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log-ratio of each feature's smoothed rate in texts of label 1 to that in texts of label 0."""
    counts = [np.ones(N_FEATURES), np.ones(N_FEATURES)]
    for features, label in zip(rows, labels):
        counts[label][features] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(
    rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0, passes: int = 12
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise squared weights plus ``cost`` times the hinge losses.

    Dual coordinate descent: each text has one dual variable between 0 and its
    cost, and is visited in random order to set it to its best value given the
    others.  Texts of the rarer label cost more, so that both labels weigh alike.
    """
    weights, bias = np.zeros(N_FEATURES), 0.0
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.array([np.mean(labels == 0), np.mean(labels == 1)])
    caps = cost * 0.5 / share[labels]
    values = [scale[f] / max(1.0, np.sqrt((scale[f] ** 2).sum())) for f in rows]
    norms = np.array([(v**2).sum() + 1.0 for v in values])
    duals = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            margin = signs[i] * (weights[rows[i]] @ values[i] + bias)
            new = min(max(duals[i] + (1 - margin) / norms[i], 0.0), caps[i])
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                duals[i] = new
    return weights, bias


class QualityModel:
    """Feature scales and weights, bias, and the curve from margins to probabilities."""

    def __init__(self, scale: np.ndarray, weights: np.ndarray, bias: float, curve: tuple[float, float]):
        self.scale, self.weights = scale.astype(np.float32), (weights * scale).astype(np.float32)
        self.bias, self.curve = bias, curve

    def margin(self, features: np.ndarray) -> float:
        length = max(1.0, float(np.sqrt((self.scale[features] ** 2).sum())))
        return float(self.weights[features].sum()) / length + self.bias

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``, the probability that ``text`` is of good quality."""
        return docs.withColumn("score", self.chance(docs["text"]))

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that count as good, with their columns as they are."""
        return docs.where(self.chance(docs["text"]) >= KEEP_FROM)

    def chance(self, text: Column) -> Column:
        # The model has a fixed size of 2 MB.
        shared = SparkSession.active().sparkContext.broadcast(self)

        # One text at a time leaves Arrow's memory.
        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model, codes = shared.value, WordCodes()
            for texts in batches:
                margins = np.array([model.margin(codes.features(t.as_py())) for t in texts], float)
                yield pa.array(probability(margins, model.curve))

        return scores(text)


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels.quality``; without both labels every text counts as good."""
    sample = labelled_sample(docs, labels, "quality")

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            found = [codes.features(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"features": found, "label": batch["label"]})

    # At most SAMPLE_ROWS rows, each with at most N_FEATURES places and mostly under a thousand.
    found = sample.mapInPandas(featurise, "features binary, label int").toArrow()
    rows = [np.frombuffer(f, np.int32) for f in found["features"].to_pylist()]
    labels_found = found["label"].to_numpy().astype(int)
    if len(set(labels_found)) < 2:
        return QualityModel(np.zeros(N_FEATURES), np.zeros(N_FEATURES), 0.0, (0.0, 30.0))
    # The curve is fitted on texts that its weights have not seen.
    part = np.arange(len(rows)) % 5 == 0
    first = fit_part(rows, labels_found, ~part)
    margins = np.array([first.margin(rows[i]) for i in np.flatnonzero(part)])
    curve = fit_probability(margins, labels_found[part])
    final = fit_part(rows, labels_found, part | True)
    final.curve = curve
    return final


def fit_part(rows: list[np.ndarray], labels: np.ndarray, chosen: np.ndarray) -> QualityModel:
    """An uncalibrated model of the chosen texts."""
    rows = [rows[i] for i in np.flatnonzero(chosen)]
    scale = log_count_ratios(rows, labels[chosen])
    return QualityModel(scale, *fit_hinge(rows, labels[chosen], scale), (1.0, 0.0))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good training text."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
