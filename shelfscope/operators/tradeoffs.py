"""Products that no other product of their category beats on rating, reviews and price together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.broadcast import checked_broadcast

# Tasks that search a category first, each for a part of its offers.
PARTS = 64

OFFER_SCHEMA = "category_slug string, stars double, reviews int, price double"


def unbeaten(offers: pd.DataFrame) -> pd.DataFrame:
    """The offers, all of one category and all different, that no other one beats."""
    offers = offers.sort_values(["stars", "reviews", "price"], ascending=[False, False, True])
    # Of the offers seen so far, those that are cheapest for their reviews or more: both lists rise.
    reviews: list[int] = []
    prices: list[float] = []
    kept = []
    for n, price in zip(offers.reviews, offers.price):
        at = bisect_left(reviews, n)
        kept.append(at == len(reviews) or prices[at] > price)
        if kept[-1]:
            # Fewer reviews at no lower price are no longer the cheapest.
            first, end = bisect_left(prices, price), bisect_right(reviews, n)
            reviews[first:end], prices[first:end] = [n], [price]
    return offers[kept]


def best_tradeoffs(store: DataFrame, parts: int = PARTS) -> DataFrame:
    """The rows of ``store`` that no row of their category beats.

    A row beats another if it is rated and reviewed at least as well, costs at most
    as much, and is better in one of the three.  Equal rows don't beat each other
    and all stay.  Rows whose rating or price is NaN are left out.

    Only the lowest price for each rating and review count can be unbeaten.  These
    offers are dealt to ``parts`` tasks per category; each drops those that are beaten
    among its own, which are nearly all, and one task per category compares the rest.
    """
    rated = store.where(~F.isnan("stars") & ~F.isnan("price"))
    offers = rated.groupBy("category_slug", "stars", "reviews").agg(F.min("price").alias("price"))
    part = F.pmod(F.xxhash64("stars", "reviews"), F.lit(parts))
    found = offers.groupBy("category_slug", part).applyInPandas(lambda _, own: unbeaten(own), OFFER_SCHEMA)
    found = found.groupBy("category_slug").applyInPandas(lambda _, own: unbeaten(own), OFFER_SCHEMA)
    return rated.join(checked_broadcast(found), ["category_slug", "stars", "reviews", "price"], "left_semi").select(*store.columns)
