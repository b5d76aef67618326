"""Top-k rows per group and the three product reports built on it.

``top_k`` numbers rows with ``row_number()`` and keeps those at or under k.
Spark turns that filter into a ``WindowGroupLimit``, so every map task keeps
at most k rows per group before the shuffle.  On a very large input the
final task of a hot group would still receive k rows from every map task, so
the limit runs in two levels: first per group and bucket of map tasks, then
per group.  Each level is a bounded partial top-k; any split of rows into
buckets gives the same answer, so task retries cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.enrichment import attach_review_rank, review_ranks, with_value_score
from shelfscope.schema import (
    BEST_INVESTMENTS,
    ENRICHED_COLUMNS,
    MIN_REVIEWS,
    REPORT_NAMES,
    REPORT_SIZE,
    REPORT_TIE_BREAK,
    TOP_REVIEWS,
    TOP_SELLERS,
)

# Map-task buckets for the first level of the top-k.  With T map tasks the
# first-level tasks each see about k * T / FAN_IN rows and the second level
# k * FAN_IN rows per group.
DEFAULT_FAN_IN = 64

# Metrics a caller may rank by.
RANKABLE_METRICS = ("stars", "reviews", "price", "listPrice", "boughtInLastMonth", "value_score")


def ranking_order(metric: Column | str, tie_break: Sequence[str] = ("asin",)) -> list[Column]:
    """Metric descending (NaN first, nulls last), then the tie-break columns ascending."""
    m = F.col(metric) if isinstance(metric, str) else metric
    return [m.desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    metric: Column | str,
    k: int = REPORT_SIZE,
    rank_col: str = "report_rank",
    tie_break: Sequence[str] = ("asin",),
    fan_in: int | None = DEFAULT_FAN_IN,
) -> DataFrame:
    """The first ``k`` rows per group by ``metric`` descending, then ``tie_break``.

    Appends ``rank_col`` numbering the kept rows from 1.  Exactly
    ``min(k, rows)`` rows per group; rows equal in metric and tie-break may
    swap.  ``fan_in=None`` skips the first level.
    """
    order = ranking_order(metric, tie_break)
    groups = list(group_cols)
    if fan_in and fan_in > 1:
        bucket = "_topk_bucket"
        first = Window.partitionBy(*groups, bucket).orderBy(*order)
        df = (
            df.withColumn(bucket, F.pmod(F.spark_partition_id(), F.lit(fan_in)))
            .withColumn("_topk_rn", F.row_number().over(first))
            .where(F.col("_topk_rn") <= k)
            .drop(bucket, "_topk_rn")
        )
    final = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


# Per report: the rows it ranks and the metric it ranks them by.
def _report_rule(report: str, min_reviews: int) -> tuple[Column | None, Column]:
    if report == TOP_SELLERS:
        return F.col("boughtInLastMonth") > 0, F.col("boughtInLastMonth")
    if report == TOP_REVIEWS:
        return None, F.col("reviews")
    if report == BEST_INVESTMENTS:
        return F.col("reviews") >= min_reviews, F.col("value_score")
    raise ValueError(f"unknown report {report!r}")


def report_candidates(
    enriched: DataFrame, min_reviews: int = MIN_REVIEWS, reports: Sequence[str] | None = None
) -> DataFrame:
    """Each enriched row once per report it qualifies for, with that report's metric.

    ``Top100_seller`` takes rows bought at least once last month, ranked by
    purchases; ``Top100_reviews`` takes every row, ranked by reviews;
    ``Best_investments`` takes rows with at least ``min_reviews`` reviews,
    ranked by the rounded score.  Several reports share one scan through an
    explode; a single report is a plain filter, which reaches the scan.
    """
    wanted = [r for r in (TOP_SELLERS, TOP_REVIEWS, BEST_INVESTMENTS) if r in set(reports or REPORT_NAMES)]
    if len(wanted) == 1:
        cond, metric = _report_rule(wanted[0], min_reviews)
        rows = enriched if cond is None else enriched.where(cond)
        return rows.withColumn("report", F.lit(wanted[0])).withColumn("_metric", metric.cast("double"))
    options = []
    for report in wanted:
        cond, metric = _report_rule(report, min_reviews)
        option = _candidate(report, metric)
        options.append(option if cond is None else F.when(cond, option))
    picked = F.filter(F.array(*options), lambda c: c.isNotNull())
    return (
        enriched.select("*", F.explode(picked).alias("_cand"))
        .select("*", F.col("_cand.report").alias("report"), F.col("_cand.metric").alias("_metric"))
        .drop("_cand")
    )


def _candidate(report: str, metric: Column) -> Column:
    return F.struct(F.lit(report).alias("report"), metric.cast("double").alias("metric"))


def build_reports(
    rows: DataFrame,
    group_cols: Sequence[str] = ("category_slug",),
    k: int = REPORT_SIZE,
    min_reviews: int = MIN_REVIEWS,
    reports: Sequence[str] | None = None,
    fan_in: int | None = DEFAULT_FAN_IN,
) -> DataFrame:
    """The product reports for every group of ``rows``.

    ``rows`` are clean listings with the eleven listing columns and the group
    columns.  The score is added here; the review rank is taken over all rows
    of a group, before any report filter, so a report's ranks may have gaps.
    Rows tied on the metric are ordered by asin and then the other listing
    fields, so a report is the same rows in the same order on every run.
    Returns ``group_cols + [report, report_rank] + enriched columns``.
    """
    groups = list(group_cols)
    enriched = with_value_score(rows)
    ranks = review_ranks(rows, groups)
    cand = report_candidates(enriched, min_reviews, reports)
    kept = top_k(cand, groups + ["report"], "_metric", k=k, tie_break=REPORT_TIE_BREAK, fan_in=fan_in).drop("_metric")
    ranked = attach_review_rank(kept, ranks, groups)
    extra = [c for c in groups if c not in ENRICHED_COLUMNS]
    return ranked.select(*extra, "report", "report_rank", *ENRICHED_COLUMNS)


def single_report(
    rows: DataFrame,
    report: str,
    group_cols: Sequence[str] = ("category_slug",),
    k: int = REPORT_SIZE,
    min_reviews: int = MIN_REVIEWS,
    fan_in: int | None = DEFAULT_FAN_IN,
) -> DataFrame:
    """One report for every group, without the ``report`` column."""
    return build_reports(rows, group_cols, k, min_reviews, [report], fan_in).drop("report")


def top_sellers(rows: DataFrame, group_cols: Sequence[str] = ("category_slug",), k: int = REPORT_SIZE) -> DataFrame:
    """Per group, the k products bought most last month, among those bought at all."""
    return single_report(rows, TOP_SELLERS, group_cols, k)


def top_reviews(rows: DataFrame, group_cols: Sequence[str] = ("category_slug",), k: int = REPORT_SIZE) -> DataFrame:
    """Per group, the k products with the most reviews."""
    return single_report(rows, TOP_REVIEWS, group_cols, k)


def best_investments(
    rows: DataFrame,
    group_cols: Sequence[str] = ("category_slug",),
    k: int = REPORT_SIZE,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Per group, the k well-reviewed products with the highest rounded score."""
    return single_report(rows, BEST_INVESTMENTS, group_cols, k, min_reviews)


def top_k_by_metric(
    rows: DataFrame,
    metric: str = "reviews",
    k: int = REPORT_SIZE,
    group_cols: Sequence[str] = ("category_slug",),
    fan_in: int | None = DEFAULT_FAN_IN,
) -> DataFrame:
    """Top k rows per group by any listing metric, enriched like a report row."""
    if metric not in RANKABLE_METRICS:
        raise ValueError(f"cannot rank by {metric!r}; choose one of {', '.join(RANKABLE_METRICS)}")
    groups = list(group_cols)
    enriched = with_value_score(rows)
    kept = top_k(enriched, groups, metric, k=k, tie_break=REPORT_TIE_BREAK, fan_in=fan_in)
    ranked = attach_review_rank(kept, review_ranks(rows, groups), groups)
    extra = [c for c in groups if c not in ENRICHED_COLUMNS]
    return ranked.select(*extra, "report_rank", *ENRICHED_COLUMNS)
