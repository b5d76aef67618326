"""Jobs about single products: their price history and how they compare within a category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.sql import is_nan_sql
from shelfscope.operators.price_history import price_periods
from shelfscope.operators.tradeoffs import best_tradeoffs
from shelfscope.session import read_table


def price_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price history of every product in the snapshot."""
    return price_periods(read_table(spark, data_dir, "listings"))


PRICE_PERIODS_SQL = f"""
WITH captures AS (
  SELECT asin, captured_at, min(price) AS price FROM listings
  WHERE asin IS NOT NULL AND price > 0 AND NOT {is_nan_sql("price")} GROUP BY asin, captured_at
), marked AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY asin ORDER BY captured_at) AS starts FROM captures
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY asin ORDER BY captured_at) AS period FROM marked
), periods AS (
  SELECT asin, period, any_value(price) AS price, min(captured_at) AS valid_from, count(*) AS captures
  FROM numbered GROUP BY asin, period
)
SELECT asin, price, valid_from, lead(valid_from) OVER (PARTITION BY asin ORDER BY period) AS valid_to, captures FROM periods
"""


def best_tradeoffs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored category, the products that no other beats on rating, reviews and price together."""
    return best_tradeoffs(read_table(spark, data_dir, "category_extracts"))


BEST_TRADEOFFS_SQL = f"""
WITH rated AS (SELECT * FROM category_extracts WHERE NOT {is_nan_sql("stars")} AND NOT {is_nan_sql("price")})
SELECT * FROM rated r WHERE NOT EXISTS (
  SELECT 1 FROM rated o
  WHERE o.category_slug = r.category_slug AND o.stars >= r.stars AND o.reviews >= r.reviews AND o.price <= r.price
    AND (o.stars > r.stars OR o.reviews > r.reviews OR o.price < r.price)
)
"""
