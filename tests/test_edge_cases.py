"""Hand-written listing rows that pin scoring, ranking, quoting and cleaning.

All rows are made up for the test.  Each one exercises one rule: a quoted
title with a comma or doubled quotes, a score that single precision or a
different rounding would change, tied review counts, bad fields, and rows
each cleaning rule drops.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.columns import category_slug
from shelfscope.operators import topk

# Made-up listings, one CSV line each, after the header.
LINES = [
    "A01,Pad,i,u,4.5,500,9.99,0.0,Game Hardware,True,0",
    'A02,"Dock, black",i,u,4.1,200,19.99,24.99,Game Hardware,False,300',
    "A03,Cable,i,u,4.6,200,7.99,0.0,Game Hardware,False,300",
    "A04,Stand,i,u,4.6,100,39.99,0.0,Game Hardware,False,50",
    "A05,Grip,i,u,5.0,99,0.99,0.0,Game Hardware,False,1000",
    ",No id,i,u,4.0,10,5.0,0.0,Game Hardware,False,1",
    "A07,,i,u,4.0,10,5.0,0.0,Game Hardware,False,1",
    "A08,No stars,i,u,0.0,10,5.0,0.0,Game Hardware,False,1",
    "A09,No reviews,i,u,4.0,0,5.0,0.0,Game Hardware,False,1",
    "A10,No price,i,u,4.0,10,0.0,0.0,Game Hardware,False,1",
    "A11,Negative sales,i,u,4.0,10,5.0,0.0,Game Hardware,False,-1",
    "A12,Null sales,i,u,4.0,10,5.0,0.0,Game Hardware,False,",
    "A13,Bad stars,i,u,abc,10,5.0,0.0,Game Hardware,False,1",
    'G01,"Tee 3"" long, wood",i,u,4.0,150,4.99,0.0,Golf Equipment,False,100',
    "0012345678,Ball,i,u,3.0,20,2.99,xx,Golf Equipment,False,0",
    "D01,Disc,i,u,4.0,10,9.99,0.0,Disc Golf Equipment,False,0",
]

CATEGORIES = ["Game Hardware", "Golf Equipment", "Disc Golf Equipment"]


def test_top_k_breaks_ties_by_asin_and_keeps_exactly_k(spark):
    # Made-up rows: five products tied on reviews in one category.
    rows = [("C", f"P{i}", 10) for i in (5, 3, 1, 4, 2)] + [("C", "P0", 20)]
    df = spark.createDataFrame(rows, "category_slug string, asin string, reviews int")
    got = topk.top_k(df, ["category_slug"], "reviews", k=3).orderBy("report_rank")
    assert [r.asin for r in got.collect()] == ["P0", "P1", "P2"]
    assert got.where(F.col("report_rank") > 3).count() == 0
