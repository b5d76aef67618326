"""Schemas, column lists and fixed names shared by every job.

A product listing has eleven fields.  Every layer of the pipeline keeps them
in this order: the raw snapshot (plus ``captured_at``), the per-category
extract store (plus ``category_slug``) and the published reports (plus the
score and the ranks).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The eleven listing fields, in file order.
LISTING_COLUMNS = [
    "asin",
    "title",
    "imgUrl",
    "productURL",
    "stars",
    "reviews",
    "price",
    "listPrice",
    "categoryName",
    "isBestSeller",
    "boughtInLastMonth",
]

# Prices and ratings are doubles from the first read: parsing them as single
# precision floats changes some rounded scores.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("imgUrl", T.StringType()),
        T.StructField("productURL", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("reviews", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("listPrice", T.DoubleType()),
        T.StructField("categoryName", T.StringType()),
        T.StructField("isBestSeller", T.BooleanType()),
        T.StructField("boughtInLastMonth", T.IntegerType()),
    ]
)

# The columns that can hold NaN.
DOUBLE_COLUMNS = tuple(f.name for f in LISTING_SCHEMA if isinstance(f.dataType, T.DoubleType))

# The same fields, all read as text: used to tell an empty field from one
# the typed read could not parse.
LISTING_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LISTING_COLUMNS]
)

# The header line a listing CSV file must start with.
LISTING_HEADER = ",".join(LISTING_COLUMNS)

# Raw snapshot rows also carry the time they were scraped.
RAW_COLUMNS = LISTING_COLUMNS + ["captured_at"]

# Extract store rows carry the directory slug of their category.
EXTRACT_COLUMNS = LISTING_COLUMNS + ["category_slug"]
EXTRACT_SCHEMA = T.StructType(
    list(LISTING_SCHEMA.fields) + [T.StructField("category_slug", T.StringType())]
)

# Enrichment adds these two columns.
ENRICHED_COLUMNS = LISTING_COLUMNS + ["value_score", "reviews_rank"]

# The three published reports, by name.
TOP_SELLERS = "Top100_seller"
TOP_REVIEWS = "Top100_reviews"
BEST_INVESTMENTS = "Best_investments"
REPORT_NAMES = [TOP_SELLERS, TOP_REVIEWS, BEST_INVESTMENTS]

# Column order of a report row in the report store.
REPORT_COLUMNS = ["category_slug", "report", "report_rank"] + ENRICHED_COLUMNS

# Report rows without the report name: one report over every category.
SINGLE_REPORT_COLUMNS = ["category_slug", "report_rank"] + ENRICHED_COLUMNS

# Scoring and reporting defaults: rating per (price + 0.01) rounded to two
# decimals; top 100 rows per report; 100 reviews make a product well reviewed.
SCORE_PRICE_OFFSET = 0.01
SCORE_SCALE = 2
REPORT_SIZE = 100
MIN_REVIEWS = 100

# Report order after the metric: product id first, then the remaining listing
# fields, so rows tied on metric and id still come out in one fixed order.
REPORT_TIE_BREAK = [
    "asin",
    "title",
    "imgUrl",
    "productURL",
    "stars",
    "reviews",
    "price",
    "listPrice",
    "categoryName",
    "isBestSeller",
    "boughtInLastMonth",
]

# The categories the pipeline handles when none are named.
DEFAULT_CATEGORIES = ["Game Hardware", "Golf Equipment"]

# The scrape window closes at this instant; rows captured on or after it are late.
SCRAPE_WINDOW_END = _dt.datetime(2023, 11, 1, tzinfo=_dt.timezone.utc)
