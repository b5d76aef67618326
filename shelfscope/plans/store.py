"""Jobs over the extract store (``category_extracts``) and the report store.

In the extract store every ``category_slug`` is a category, whatever the
``categoryName`` of its rows.  Each job returns a lazy DataFrame; the SQL
beside it states the same result over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.sql import LISTING_COLUMNS_SQL, TIE_BREAK_SQL, is_nan_sql, reports_sql, score_sql
from shelfscope.operators import catalog, diff, enrichment, topk
from shelfscope.schema import (
    BEST_INVESTMENTS,
    EXTRACT_COLUMNS,
    MIN_REVIEWS,
    REPORT_SIZE,
    SINGLE_REPORT_COLUMNS,
    TOP_REVIEWS,
    TOP_SELLERS,
)
from shelfscope.session import read_table


def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract store table."""
    return read_table(spark, data_dir, "category_extracts")


def filter_sold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of products bought at least once last month."""
    return extracts(spark, data_dir).where(F.col("boughtInLastMonth") > 0)


FILTER_SOLD_SQL = "SELECT * FROM category_extracts WHERE boughtInLastMonth > 0"


def filter_min_reviews_job(spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Stored rows with at least ``min_reviews`` reviews."""
    return extracts(spark, data_dir).where(F.col("reviews") >= min_reviews)


FILTER_MIN_REVIEWS_SQL = "SELECT * FROM category_extracts WHERE reviews >= 100"


def value_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with its rating-per-price score."""
    return enrichment.with_value_score(extracts(spark, data_dir))


VALUE_SCORE_SQL = f"SELECT *, {score_sql()} AS value_score FROM category_extracts"


def reviews_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with its dense review rank within its category."""
    store = extracts(spark, data_dir)
    return enrichment.with_reviews_rank(store, ["category_slug"]).select(*EXTRACT_COLUMNS, "reviews_rank")


REVIEWS_RANK_SQL = """
SELECT *, CAST(dense_rank() OVER (PARTITION BY category_slug ORDER BY reviews DESC NULLS LAST) AS INT) AS reviews_rank
FROM category_extracts
"""


def top_k_job(spark: SparkSession, data_dir: str, metric: str = "reviews", k: int = REPORT_SIZE) -> DataFrame:
    """Top k stored rows per category by ``metric``."""
    return topk.top_k_by_metric(extracts(spark, data_dir), metric, k)


TOP_K_SQL = f"""
WITH enriched AS (
  SELECT category_slug, {LISTING_COLUMNS_SQL}, {score_sql()} AS value_score,
    CAST(dense_rank() OVER (PARTITION BY category_slug ORDER BY reviews DESC NULLS LAST) AS INT) AS reviews_rank
  FROM category_extracts
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_slug ORDER BY reviews DESC NULLS LAST, {TIE_BREAK_SQL}) AS INT) AS report_rank
  FROM enriched
)
SELECT category_slug, report_rank, {LISTING_COLUMNS_SQL}, value_score, reviews_rank FROM ranked WHERE report_rank <= 100
"""


def _single_report_sql(report: str) -> str:
    return f"""
WITH r AS ({reports_sql('category_extracts', 'category_slug', (report,))})
SELECT {', '.join(SINGLE_REPORT_COLUMNS)} FROM r
"""


def top_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-sellers report of every stored category."""
    return topk.top_sellers(extracts(spark, data_dir)).select(*SINGLE_REPORT_COLUMNS)


TOP_SELLERS_SQL = _single_report_sql(TOP_SELLERS)


def top_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-reviewed report of every stored category."""
    return topk.top_reviews(extracts(spark, data_dir)).select(*SINGLE_REPORT_COLUMNS)


TOP_REVIEWS_SQL = _single_report_sql(TOP_REVIEWS)


def best_investments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-value report of every stored category."""
    return topk.best_investments(extracts(spark, data_dir)).select(*SINGLE_REPORT_COLUMNS)


BEST_INVESTMENTS_SQL = _single_report_sql(BEST_INVESTMENTS)


def category_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored categories with their row counts."""
    return catalog.category_catalog(extracts(spark, data_dir))


CATEGORY_CATALOG_SQL = "SELECT category_slug, count(*) AS rows FROM category_extracts GROUP BY category_slug"


def category_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary of every stored category."""
    return catalog.category_profile(extracts(spark, data_dir))


CATEGORY_PROFILE_SQL = f"""
SELECT category_slug, count(*) AS rows, count(DISTINCT asin) AS asins,
  avg(stars) FILTER (WHERE NOT {is_nan_sql('stars')}) AS mean_stars,
  min(price) FILTER (WHERE NOT {is_nan_sql('price')}) AS min_price,
  max(price) FILTER (WHERE NOT {is_nan_sql('price')}) AS max_price,
  CAST(sum(boughtInLastMonth) AS BIGINT) AS total_bought,
  count(*) FILTER (WHERE isBestSeller) AS bestsellers
FROM category_extracts GROUP BY category_slug
"""


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category requests table."""
    return read_table(spark, data_dir, "category_requests")


def category_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category request resolved to a stored slug."""
    return catalog.resolve_requests(requests(spark, data_dir), extracts(spark, data_dir))


CATEGORY_LOOKUP_SQL = """
WITH slugs AS (SELECT DISTINCT category_slug FROM category_extracts WHERE category_slug IS NOT NULL),
req AS (SELECT request_id, categoryName, match_mode, replace(categoryName, ' ', '_') AS want FROM category_requests),
hit AS (
  SELECT request_id, min(s.category_slug) AS category_slug
  FROM req JOIN slugs s
    ON (req.match_mode = 'exact' AND s.category_slug = req.want)
    OR (req.match_mode = 'substring' AND contains(s.category_slug, req.want))
  GROUP BY request_id
)
SELECT request_id, categoryName, match_mode, hit.category_slug FROM req LEFT JOIN hit USING (request_id)
"""


def category_lookup_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows of the category each request resolves to."""
    return catalog.lookup_rows(requests(spark, data_dir), extracts(spark, data_dir))


CATEGORY_LOOKUP_ROWS_SQL = f"""
WITH resolved AS ({CATEGORY_LOOKUP_SQL})
SELECT r.request_id, e.* FROM resolved r JOIN category_extracts e ON e.category_slug = r.category_slug
"""


def report_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that entered, left or stayed in each published report."""
    old = read_table(spark, data_dir, "report_store")
    store = extracts(spark, data_dir).join(
        old.select("category_slug").distinct(), "category_slug", "left_semi"
    )
    return diff.report_diff(old, topk.build_reports(store))


REPORT_DIFF_SQL = f"""
WITH fresh AS ({reports_sql('(SELECT * FROM category_extracts WHERE category_slug IN (SELECT category_slug FROM report_store))', 'category_slug')}),
old_r AS (SELECT category_slug, report, asin, CAST(min(report_rank) AS INT) AS old_rank FROM report_store GROUP BY ALL),
new_r AS (SELECT category_slug, report, asin, CAST(min(report_rank) AS INT) AS new_rank FROM fresh GROUP BY ALL)
SELECT category_slug, report, asin,
  CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'stayed' END AS status,
  old_rank, new_rank
FROM old_r FULL OUTER JOIN new_r USING (category_slug, report, asin)
"""
