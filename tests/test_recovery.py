"""What stays in the stores when writes fail, and rare input in landed files.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.columns import strip_cr
from shelfscope.operators import snapshot
from shelfscope.schema import LISTING_HEADER, LISTING_SCHEMA
from shelfscope.session import run_dir
from shelfscope.sources import stores


def listing(asin, category, price=5.0):
    return (asin, f"title {asin}", "i", "u", 4.5, 10, price, 0.0, category, False, 50)


def listings(spark, rows):
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def lines(spark, *files):
    rows = [(f, n, text) for f, body in enumerate(files) for n, text in enumerate([LISTING_HEADER, *body], 1)]
    return spark.createDataFrame(rows, "file_id long, line_no int, line string")


def record(title, asin="B1", price="5"):
    return f"{asin},{title},i,u,4.5,10,{price},0,Cat,false,50"


def test_a_batch_that_runs_again_changes_nothing(spark):
    path = f"{run_dir(spark, 'test')}/store"
    rows = listings(spark, [listing("B1", "A"), listing("B1", "A"), listing("B2", "B")]).withColumn("category_slug", F.col("categoryName"))
    for batch, n_rows in [("x-0", 3), ("x-1", 6), ("x-1", 6), ("y-1", 9)]:
        stores.add_arrivals(rows, path, batch)
        assert stores.read_extract_store(spark, path).count() == n_rows


def test_only_one_carriage_return_goes(spark):
    row = spark.createDataFrame([("a\r\r", "a\r", "a")], "x string, y string, z string")
    assert tuple(row.select(*map(strip_cr, "xyz")).first()) == ("a\r", "a", "a")


def test_empty_ids_and_large_categories_are_counted(spark):
    few = listings(spark, [listing(a, "C") for a in ("", "a", "b", "b")])
    assert snapshot.distinct_products_approx(few).first().approx_asins == 3
    many = spark.range(30_000).select(F.lit("C").alias("categoryName"), F.col("id").cast("string").alias("asin"), F.col("id").cast("double").alias("price"))
    assert abs(snapshot.distinct_products_approx(many).first().approx_asins - 30_000) < 1500
