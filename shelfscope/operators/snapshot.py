"""Profiles of the raw snapshot: repeats, latest captures, late rows, sketches.

All of these are single aggregations with map-side partial results, so a
product id or category holding a large share of the rows is reduced inside
each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import is_late
from shelfscope.schema import RAW_COLUMNS


def duplicate_listings(df: DataFrame) -> DataFrame:
    """Product ids seen in two or more rows, with how many distinct rows they have.

    ``distinct_rows`` compares whole rows: nulls equal each other and NaN
    equals NaN, as in Spark's grouping.  Copies are counted by product, time and
    two unrelated hashes of the rest first, so a hot id is spread out and no texts
    are shuffled.  Different rows would count as copies only if one product had them
    at the same microsecond and all 96 bits of the hashes agreed.
    """
    rest = [c for c in RAW_COLUMNS if c not in ("asin", "captured_at")]
    # The hash functions pass over nulls, so where they stand is hashed too.
    values = [value for c in rest for value in (F.col(c).isNull(), F.col(c))]
    return (
        df.where(F.col("asin").isNotNull())
        .groupBy("asin", "captured_at", F.xxhash64(*values).alias("long_hash"), F.hash(*values).alias("short_hash"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("asin")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("captured_at").alias("first_captured"),
            F.max("captured_at").alias("last_captured"),
        )
        .where(F.col("rows") >= 2)
    )


def latest_listings(df: DataFrame) -> DataFrame:
    """One row per product id: the one captured last.

    ``max`` over a struct led by ``captured_at`` is a partial aggregate, so
    unlike a row-number window it never sorts all rows of one id in one task.
    When rows share the latest time the struct order picks one of them.
    """
    rest = [c for c in RAW_COLUMNS if c not in ("asin", "captured_at")]
    latest = F.max(F.struct(F.col("captured_at"), *[F.col(c) for c in rest])).alias("_latest")
    return (
        df.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(latest)
        .select("asin", *[F.col(f"_latest.{c}").alias(c) for c in rest], F.col("_latest.captured_at").alias("captured_at"))
    )


def late_listings(df: DataFrame) -> DataFrame:
    """Per category: all rows, rows captured after the scrape window, last capture."""
    return (
        df.where(F.col("categoryName").isNotNull())
        .groupBy("categoryName")
        .agg(
            F.count(F.lit(1)).alias("all_rows"),
            F.count(F.when(is_late(), F.lit(1))).alias("late_rows"),
            F.max("captured_at").alias("last_captured"),
        )
    )


# Accuracy of the quantile summary: a returned value's rank is within
# n / PERCENTILE_ACCURACY of the exact rank, well inside 1% of the rows.
PERCENTILE_ACCURACY = 10000


def price_quantiles_approx(df: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category.

    ``percentile_approx`` keeps a mergeable quantile summary with a fixed
    error bound: each map task builds a small summary per category and only
    the summaries are shuffled.  Every returned value is one of the
    category's prices.  Null, NaN and non-positive prices are left out.
    """
    price = F.col("price")
    usable = (
        df.where(F.col("categoryName").isNotNull())
        .where(price.isNotNull() & ~F.isnan(price) & (price > 0))
    )
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], accuracy).alias("_q")
    return (
        usable.groupBy("categoryName")
        .agg(F.count(F.lit(1)).alias("prices"), q)
        .select("categoryName", "prices", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


# Theta sketch size: counts below 2**14 distinct ids are exact, larger ones
# have a relative standard error of about 0.8%.
DISTINCT_SKETCH_LG_K = 14


def distinct_products_approx(df: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Per category: exact row count and an estimate of distinct product ids.

    Theta sketches merge across map tasks; below ``2 ** lg_k`` distinct ids a
    sketch holds every id and the estimate is exact.  Sketches skip empty
    strings, so each id gets a character in front.
    """
    return (
        df.where(F.col("categoryName").isNotNull())
        .groupBy("categoryName")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("#"), "asin"), F.lit(lg_k))).alias("approx_asins"),
        )
    )
