"""Compare freshly computed reports with a published report store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["category_slug", "report", "asin"]


def report_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Which products entered, left or stayed in each report.

    Both sides are report rows (``category_slug, report, report_rank, asin``).
    A product listed twice in one report keeps its smallest rank.  Only the
    categories present in ``old`` are compared.  One full outer join on
    (category, report, asin); both sides hold at most k rows per report.
    """
    old_ranks = old.groupBy(*KEYS).agg(F.min("report_rank").alias("old_rank"))
    new_ranks = (
        new.join(old.select("category_slug").distinct(), "category_slug", "left_semi")
        .groupBy(*KEYS)
        .agg(F.min("report_rank").alias("new_rank"))
    )
    status = (
        F.when(F.col("old_rank").isNull(), F.lit("entered"))
        .when(F.col("new_rank").isNull(), F.lit("left"))
        .otherwise(F.lit("stayed"))
    )
    return (
        old_ranks.join(new_ranks, KEYS, "full_outer")
        .withColumn("status", status)
        .select(*KEYS, "status", "old_rank", "new_rank")
    )
