"""From raw documents to token ids: the training-corpus pipeline.

Each stage takes the documents the one before kept and is stored as Parquet
before the next one starts, so a run can be resumed or inspected at any stage.
Labels and benchmark items come from the tables beside the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.broadcast import write_scratch
from shelfscope.llm import bpe, decontaminate, near_dup, quality, toxicity
from shelfscope.session import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably good training text; doubtful ones stay."""
    model = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return model.keep(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return model.keep(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dup.drop_near_duplicates(docs)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids in place of the text."""
    return bpe.with_token_ids(docs).drop("text")


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", not_in_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
