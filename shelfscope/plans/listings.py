"""Jobs over the raw listing snapshot (the ``listings`` table).

Each job takes a session and the folder holding the input tables and
returns a lazy DataFrame.  Next to each job is the SQL that states what it
returns, used by the tests to check it with an independent engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.sql import CLEAN_SQL, LISTING_COLUMNS_SQL, is_nan_sql, reports_sql
from shelfscope.operators import catalog, cleaning, pricing, snapshot, topk
from shelfscope.schema import BEST_INVESTMENTS, DEFAULT_CATEGORIES, ENRICHED_COLUMNS
from shelfscope.session import read_table

_DEFAULT_NAMES_SQL = ", ".join(f"'{n}'" for n in DEFAULT_CATEGORIES)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw snapshot table."""
    return read_table(spark, data_dir, "listings")


def filter_category_job(spark: SparkSession, data_dir: str, names: Sequence[str] | None = tuple(DEFAULT_CATEGORIES)) -> DataFrame:
    """Listing rows of the named categories, matched exactly."""
    return cleaning.filter_category(listings(spark, data_dir), names)


FILTER_CATEGORY_SQL = f"SELECT * FROM listings WHERE categoryName IN ({_DEFAULT_NAMES_SQL})"


def filter_required_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows with both a product id and a title."""
    return cleaning.filter_required(listings(spark, data_dir))


FILTER_REQUIRED_SQL = "SELECT * FROM listings WHERE asin IS NOT NULL AND title IS NOT NULL"


def filter_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows with positive rating, review count and price."""
    return cleaning.filter_positive(listings(spark, data_dir))


FILTER_POSITIVE_SQL = "SELECT * FROM listings WHERE stars > 0 AND reviews > 0 AND price > 0"


def filter_non_negative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows with zero or more purchases last month."""
    return cleaning.filter_non_negative(listings(spark, data_dir))


FILTER_NON_NEGATIVE_SQL = "SELECT * FROM listings WHERE boughtInLastMonth >= 0"


def clean_products_job(spark: SparkSession, data_dir: str, names: Sequence[str] | None = tuple(DEFAULT_CATEGORIES)) -> DataFrame:
    """Valid listing rows of the named categories."""
    return cleaning.clean_products(listings(spark, data_dir), names)


CLEAN_PRODUCTS_SQL = f"SELECT * FROM listings WHERE categoryName IN ({_DEFAULT_NAMES_SQL}) AND {CLEAN_SQL}"


def cleaning_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, rows in and rows kept by cleaning."""
    return cleaning.cleaning_summary(listings(spark, data_dir))


CLEANING_SUMMARY_SQL = f"""
SELECT categoryName, count(*) AS input_rows,
  count(*) FILTER (WHERE categoryName IS NOT NULL AND {CLEAN_SQL}) AS kept_rows,
  count(DISTINCT asin) FILTER (WHERE categoryName IS NOT NULL AND {CLEAN_SQL}) AS kept_asins
FROM listings GROUP BY categoryName
"""


def duplicate_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids that occur more than once in the snapshot."""
    return snapshot.duplicate_listings(listings(spark, data_dir))


DUPLICATE_LISTINGS_SQL = """
WITH counts AS (
  SELECT asin, count(*) AS rows, min(captured_at) AS first_captured, max(captured_at) AS last_captured
  FROM listings WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 2
), distinct_rows AS (
  SELECT asin, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM listings WHERE asin IS NOT NULL) GROUP BY asin
)
SELECT asin, rows, distinct_rows, first_captured, last_captured FROM counts JOIN distinct_rows USING (asin)
"""


def latest_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently captured row of every product."""
    return snapshot.latest_listings(listings(spark, data_dir))


def late_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, rows captured after the scrape window closed."""
    return snapshot.late_listings(listings(spark, data_dir))


LATE_LISTINGS_SQL = """
SELECT categoryName, count(*) AS all_rows,
  count(*) FILTER (WHERE captured_at >= TIMESTAMPTZ '2023-11-01 00:00:00+00') AS late_rows,
  max(captured_at) AS last_captured
FROM listings WHERE categoryName IS NOT NULL GROUP BY categoryName
"""


def price_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quantiles per category."""
    return snapshot.price_quantiles_approx(listings(spark, data_dir))


# Exact quantiles at rank ceil(q * n); the approximation returns these exactly
# while a category has fewer prices than the summary's accuracy.
PRICE_QUANTILES_EXACT_SQL = f"""
WITH p AS (
  SELECT categoryName, list_sort(list(price)) AS ps, count(*) AS n
  FROM listings
  WHERE categoryName IS NOT NULL AND price IS NOT NULL AND NOT {is_nan_sql('price')} AND price > 0
  GROUP BY categoryName
)
SELECT categoryName, n AS prices,
  ps[CAST(ceil(0.5 * n) AS BIGINT)] AS p50,
  ps[CAST(ceil(0.9 * n) AS BIGINT)] AS p90,
  ps[CAST(ceil(0.99 * n) AS BIGINT)] AS p99
FROM p
"""


def distinct_products_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products per category."""
    return snapshot.distinct_products_approx(listings(spark, data_dir))


# Exact distinct counts; the sketch is exact below 16384 ids per category.
DISTINCT_PRODUCTS_EXACT_SQL = """
SELECT categoryName, count(*) AS rows, count(DISTINCT asin) AS approx_asins
FROM listings WHERE categoryName IS NOT NULL GROUP BY categoryName
"""


def category_slug_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category name with its directory slug."""
    return catalog.category_slugs(listings(spark, data_dir))


CATEGORY_SLUG_SQL = """
SELECT DISTINCT categoryName, replace(categoryName, ' ', '_') AS category_slug
FROM listings WHERE categoryName IS NOT NULL
"""


def slug_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names that would share a directory."""
    return catalog.slug_collisions(listings(spark, data_dir))


SLUG_COLLISIONS_SQL = """
SELECT replace(categoryName, ' ', '_') AS category_slug,
  list_sort(list(DISTINCT categoryName)) AS names,
  CAST(count(DISTINCT categoryName) AS INT) AS name_count
FROM listings WHERE categoryName IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT categoryName) >= 2
"""


def cleaning_rejects_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row cleaning drops, with the first rule it breaks."""
    return cleaning.cleaning_rejects(listings(spark, data_dir))


CLEANING_REJECTS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN categoryName IS NULL THEN 'no_category'
    WHEN asin IS NULL THEN 'no_asin'
    WHEN title IS NULL THEN 'no_title'
    WHEN NOT coalesce(stars > 0, false) THEN 'stars'
    WHEN NOT coalesce(reviews > 0, false) THEN 'reviews'
    WHEN NOT coalesce(price > 0, false) THEN 'price'
    WHEN NOT coalesce(boughtInLastMonth >= 0, false) THEN 'bought'
  END AS reason FROM listings
) WHERE reason IS NOT NULL
"""


def best_investments_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every category, the 100 well-reviewed clean products with the most rating per price.

    A category is an exact ``categoryName``; ranks and scores are taken over
    the category's clean rows.
    """
    clean = cleaning.clean_products(listings(spark, data_dir), None)
    report = topk.best_investments(clean, group_cols=["categoryName"])
    return report.select(*ENRICHED_COLUMNS, "report_rank")


BEST_INVESTMENTS_ALL_CATEGORIES_SQL = f"""
WITH clean AS (SELECT * FROM listings WHERE categoryName IS NOT NULL AND {CLEAN_SQL}),
report AS ({reports_sql('clean', 'categoryName', (BEST_INVESTMENTS,))})
SELECT {LISTING_COLUMNS_SQL}, value_score, reviews_rank, report_rank FROM report
"""


def category_price_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and price band of the clean snapshot: listings, rating, sales, best sellers."""
    clean = cleaning.clean_products(listings(spark, data_dir), None)
    return pricing.category_price_bands(clean)


CATEGORY_PRICE_BANDS_SQL = f"""
SELECT categoryName,
  CASE WHEN price IS NULL OR {is_nan_sql('price')} THEN 'unknown'
       WHEN price < 10 THEN '<10' WHEN price < 25 THEN '10-25' WHEN price < 50 THEN '25-50'
       WHEN price < 100 THEN '50-100' WHEN price < 250 THEN '100-250' ELSE '>=250' END AS price_band,
  count(*) AS listings,
  avg(stars) FILTER (WHERE NOT {is_nan_sql('stars')}) AS mean_stars,
  CAST(sum(boughtInLastMonth) AS BIGINT) AS total_bought,
  count(*) FILTER (WHERE isBestSeller) AS bestsellers
FROM listings WHERE categoryName IS NOT NULL AND {CLEAN_SQL}
GROUP BY 1, 2
"""
