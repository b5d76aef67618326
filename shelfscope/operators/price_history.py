"""The price history of each product, from its repeated captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def joined_runs(runs: DataFrame, group: str) -> DataFrame:
    """``runs`` with neighbours of one price as one run, within each product and ``group``.

    A run has ``valid_from``, ``valid_to`` (null if the next run isn't known yet) and
    ``captures``; ``is_change`` tells that another price is known to come before it.
    """
    in_order = Window.partitionBy("asin", group).orderBy("valid_from")
    whole_group = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    price_before = F.lag("price").over(in_order)
    starts = runs.select(
        "*",
        (F.col("is_change") | price_before.isNull() | (price_before != F.col("price"))).alias("starts"),
        F.coalesce(F.lag("valid_to").over(in_order), "valid_from").alias("end_before"),
        (F.sum("captures").over(in_order) - F.col("captures")).alias("n_before"),
        F.sum("captures").over(whole_group).alias("n_all"),
    ).where("starts")
    return starts.select(
        "asin",
        "price",
        "valid_from",
        F.coalesce(F.lead("end_before").over(in_order), "valid_to").alias("valid_to"),
        (F.coalesce(F.lead("n_before").over(in_order), "n_all") - F.col("n_before")).alias("captures"),
        (F.col("n_before") > 0).alias("is_change"),
    )


def price_periods(listings: DataFrame, block: str = "hour") -> DataFrame:
    """Which price held from when to when: ``asin, price, valid_from, valid_to, captures``.

    A period is a longest run of a product's captures with the same price; it ends
    when the next one starts, and the last one is open.  Rows of one product and time
    are one capture, at the lowest price.  Rows without an id, a time or a positive
    price are left out.

    Captures are joined to runs within blocks of time first.  Only the first and the
    last run of a block can go on in another one, so only they are compared over all
    blocks of a product, and a product with very many captures is no single task.
    """
    known = F.col("asin").isNotNull() & F.col("captured_at").isNotNull()
    priced = listings.where(known & (F.col("price") > 0) & ~F.isnan("price"))
    captures = priced.groupBy("asin", "captured_at").agg(F.min("price").alias("price"))
    captures = captures.select(
        "asin",
        "price",
        F.col("captured_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(1).alias("captures"),
        F.lit(False).alias("is_change"),
        F.date_trunc(block, "captured_at").alias("block"),
    )
    runs = joined_runs(captures, "block")
    # A run between two changes of its block is a whole period and needs no neighbours.
    whole = F.when(F.col("is_change") & F.col("valid_to").isNotNull(), F.col("valid_from"))
    return joined_runs(runs.withColumn("whole", whole), "whole").drop("is_change")
