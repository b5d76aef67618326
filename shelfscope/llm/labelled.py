"""Labelled samples, held-out rows and score calibration for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.broadcast import write_scratch

# Labelled documents a classifier learns from, at most.
SAMPLE_ROWS = 6000


def is_held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """True for the documents no classifier learns from: one of ``folds`` groups by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``max_rows`` labelled documents that are not held out.

    Which ones is decided by a hash of their ids, so the sample is the same each
    time.  It is stored, since several learning steps read it.  Null labels and
    null ids are left out; an id that occurs several times gives several rows.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = known.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return write_scratch(texts.join(F.broadcast(chosen), "doc_id").select("text", "label"), f"{label}_sample")


def fit_probability(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns ``scores`` into probabilities of label 1.

    The targets are drawn in from 0 and 1 by the usual add-one rule, which keeps
    the curve finite when the scores separate the labels.
    """
    ones = labels.sum()
    targets = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    centre, spread = scores.mean(), scores.std() or 1.0
    x = np.column_stack([(scores - centre) / spread, np.ones(len(scores))])
    at = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at -= np.linalg.solve(curvature, x.T @ (p - targets) + 1e-3 * at)
    return float(at[0] / spread), float(at[1] - at[0] * centre / spread)


def probability(scores: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores * curve[0] + curve[1], -30, 30)))
