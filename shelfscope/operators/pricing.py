"""Price bands: how listings, ratings and sales spread over price within a category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper edges of the price bands, in the shop's currency; the last band is open.
PRICE_BAND_EDGES = [10.0, 25.0, 50.0, 100.0, 250.0]


def price_band(price: Column, edges: Sequence[float] = PRICE_BAND_EDGES) -> Column:
    """Band label of a price: ``<10``, ``10-25``, ..., ``>=250``; ``unknown`` for NaN or null."""
    lows = [None] + list(edges)
    highs = list(edges) + [None]
    expr = F.when(price.isNull() | F.isnan(price), F.lit("unknown"))
    for low, high in zip(lows, highs):
        if low is None:
            expr = expr.when(price < high, F.lit(f"<{_fmt(high)}"))
        elif high is None:
            expr = expr.when(price >= low, F.lit(f">={_fmt(low)}"))
        else:
            expr = expr.when(price < high, F.lit(f"{_fmt(low)}-{_fmt(high)}"))
    return expr


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def category_price_bands(clean: DataFrame, edges: Sequence[float] = PRICE_BAND_EDGES) -> DataFrame:
    """Per category and price band: listings, mean rating, purchases, best sellers.

    ``clean`` holds clean listing rows.  One partial aggregation keyed by
    (category, band); NaN ratings are left out of the mean.
    """
    stars = F.col("stars")
    return (
        clean.withColumn("price_band", price_band(F.col("price"), edges))
        .groupBy("categoryName", "price_band")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg(F.when(~F.isnan(stars), stars)).alias("mean_stars"),
            F.sum(F.col("boughtInLastMonth").cast("long")).alias("total_bought"),
            F.count(F.when(F.col("isBestSeller"), F.lit(1))).alias("bestsellers"),
        )
    )
