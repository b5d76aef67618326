"""Jobs that compare snapshots, reports and their published versions over time.

Each job returns a lazy DataFrame; the SQL beside it states the same result
over the input tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import clean_flag, is_clean
from shelfscope.functions.sql import CLEAN_SQL, is_nan_sql
from shelfscope.operators import topk
from shelfscope.schema import REPORT_SIZE
from shelfscope.session import read_table


def report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published report row's rank, and the product's rank in the category's publication just before.

    Rows of publications that never went live are left out.
    """
    in_order = Window.partitionBy("category_slug").orderBy("published_at", "publication_id")
    published = read_table(spark, data_dir, "report_publications")
    published = published.withColumn("previous_id", F.lag("publication_id").over(in_order))
    ranks = read_table(spark, data_dir, "report_versions").groupBy("publication_id", "report", "asin")
    ranks = ranks.agg(F.min("report_rank").alias("report_rank"))
    before = ranks.withColumnsRenamed({"publication_id": "previous_id", "report_rank": "previous_rank"})
    history = ranks.join(published, "publication_id").join(before, ["previous_id", "report", "asin"], "left")
    return history.select("category_slug", "publication_id", "published_at", "report", "asin", "report_rank", "previous_rank")


REPORT_HISTORY_SQL = """
WITH published AS (
  SELECT *, lag(publication_id) OVER (PARTITION BY category_slug ORDER BY published_at, publication_id) AS previous_id
  FROM report_publications
), ranks AS (
  SELECT publication_id, report, asin, min(report_rank) AS report_rank FROM report_versions GROUP BY ALL
)
SELECT p.category_slug, p.publication_id, p.published_at, r.report, r.asin, r.report_rank, b.report_rank AS previous_rank
FROM published p JOIN ranks r USING (publication_id)
LEFT JOIN ranks b ON b.publication_id = p.previous_id AND b.report = r.report AND b.asin = r.asin
"""


def best_sellers(store: DataFrame) -> DataFrame:
    """``category_slug``, ``asin`` and ``boughtInLastMonth`` of each category's best-sellers report."""
    sold = store.where(F.col("boughtInLastMonth") > 0).select("category_slug", "asin", "boughtInLastMonth")
    return topk.top_k(sold, ["category_slug"], "boughtInLastMonth", k=REPORT_SIZE)


def bestseller_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored category, the share of last month's purchases that its best-sellers report covers.

    A category that sold nothing has zeros and no share.
    """
    store = read_table(spark, data_dir, "category_extracts")
    bought = F.greatest("boughtInLastMonth", F.lit(0)).cast("long")
    totals = store.groupBy("category_slug").agg(F.sum(bought).alias("total_bought"))
    report = best_sellers(store).groupBy("category_slug")
    report = report.agg(F.count("*").alias("report_rows"), F.sum("boughtInLastMonth").alias("report_bought"))
    both = totals.join(report, "category_slug", "left").fillna(0, ["report_rows", "report_bought"])
    return both.withColumn("share", F.try_divide("report_bought", "total_bought"))


BESTSELLER_SHARE_SQL = """
WITH ranked AS (
  SELECT category_slug, boughtInLastMonth AS bought,
    row_number() OVER (PARTITION BY category_slug ORDER BY boughtInLastMonth DESC) AS place
  FROM category_extracts
), sums AS (
  SELECT category_slug,
    coalesce(sum(bought) FILTER (WHERE bought > 0), 0)::BIGINT AS total_bought,
    count(*) FILTER (WHERE bought > 0 AND place <= 100) AS report_rows,
    coalesce(sum(bought) FILTER (WHERE bought > 0 AND place <= 100), 0)::BIGINT AS report_bought
  FROM ranked GROUP BY category_slug
)
SELECT *, report_bought / nullif(total_bought, 0)::DOUBLE AS share FROM sums
"""


def flag_vs_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored category, how often the scraped best-seller flag agrees with the best-sellers report."""
    store = read_table(spark, data_dir, "category_extracts")
    flags = store.select("category_slug", "asin", F.coalesce("isBestSeller", F.lit(False)).alias("flagged"), F.lit(False).alias("reported"))
    report = best_sellers(store).select("category_slug", "asin", F.lit(False).alias("flagged"), F.lit(True).alias("reported"))
    products = flags.unionByName(report).groupBy("category_slug", "asin")
    products = products.agg(F.max("flagged").alias("flagged"), F.max("reported").alias("reported"))
    flagged, reported = F.col("flagged"), F.col("reported")
    return products.groupBy("category_slug").agg(
        F.count("*").alias("products"),
        F.count_if(flagged & reported).alias("flag_and_report"),
        F.count_if(flagged & ~reported).alias("flag_only"),
        F.count_if(~flagged & reported).alias("report_only"),
        F.count_if(~flagged & ~reported).alias("neither"),
        (F.count_if(flagged == reported) / F.count("*")).alias("agreement"),
    )


FLAG_VS_SALES_SQL = """
WITH ranked AS (
  SELECT category_slug, asin, isBestSeller, boughtInLastMonth > 0 AND
    row_number() OVER (PARTITION BY category_slug ORDER BY boughtInLastMonth DESC, asin) <= 100 AS reported
  FROM category_extracts
), products AS (
  SELECT category_slug, asin, bool_or(coalesce(isBestSeller, false)) AS f, bool_or(reported) AS r
  FROM ranked GROUP BY category_slug, asin
)
SELECT category_slug, count(*) AS products, count(*) FILTER (WHERE f AND r) AS flag_and_report,
  count(*) FILTER (WHERE f AND NOT r) AS flag_only, count(*) FILTER (WHERE r AND NOT f) AS report_only,
  count(*) FILTER (WHERE NOT f AND NOT r) AS neither, count(*) FILTER (WHERE f = r) / count(*)::DOUBLE AS agreement
FROM products GROUP BY category_slug
"""


def category_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories scraped under several spellings, with the clean rows of each spelling.

    Spellings differ only in case and white space.  The main one has the most clean rows.
    """
    listings = read_table(spark, data_dir, "listings").where("categoryName is not null")
    names = listings.groupBy("categoryName").agg(F.count_if(clean_flag(require_category=False)).alias("clean_rows"))
    one_space = F.regexp_replace("categoryName", r"[ \t\n\r]+", " ")
    names = names.withColumn("plain", F.lower(F.trim(one_space)))
    same = Window.partitionBy("plain")
    names = names.withColumns({
        "spellings": F.count("*").over(same),
        "main_name": F.first("categoryName").over(same.orderBy(F.desc("clean_rows"), "categoryName")),
    })
    return names.where("spellings > 1").select("categoryName", "main_name", "clean_rows")


CATEGORY_SPELLINGS_SQL = f"""
WITH names AS (
  SELECT categoryName, count(*) FILTER (WHERE {CLEAN_SQL}) AS clean_rows,
    lower(trim(regexp_replace(categoryName, '[ \\t\\n\\r]+', ' ', 'g'))) AS plain
  FROM listings WHERE categoryName IS NOT NULL GROUP BY categoryName
)
SELECT categoryName, first_value(categoryName) OVER (PARTITION BY plain ORDER BY clean_rows DESC, categoryName) AS main_name, clean_rows
FROM names QUALIFY count(*) OVER (PARTITION BY plain) > 1
"""


def snapshot_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that came, went or stayed between the stored extracts and the new snapshot's clean rows.

    Both sides go through one aggregation, so no product's rows are joined with each other.
    """
    columns = ["categoryName", "asin", "price", "reviews"]
    old = read_table(spark, data_dir, "category_extracts").select(*columns, F.lit(False).alias("is_new"))
    new = read_table(spark, data_dir, "listings").where(is_clean()).select(*columns, F.lit(True).alias("is_new"))

    def lowest_price(side: Column) -> Column:
        return F.min(F.when(side & ~F.isnan("price"), F.col("price")))

    is_new = F.col("is_new")
    return old.unionByName(new).groupBy("categoryName", "asin").agg(
        F.when(F.min("is_new"), "added").when(~F.max("is_new"), "gone").otherwise("kept").alias("status"),
        lowest_price(~is_new).alias("old_price"),
        lowest_price(is_new).alias("new_price"),
        F.max(F.when(~is_new, F.col("reviews"))).alias("old_reviews"),
        F.max(F.when(is_new, F.col("reviews"))).alias("new_reviews"),
    )


SNAPSHOT_CHANGES_SQL = f"""
WITH old AS (
  SELECT categoryName, asin, min(price) FILTER (WHERE NOT {is_nan_sql('price')}) AS price, max(reviews) AS reviews
  FROM category_extracts GROUP BY ALL
), new AS (
  SELECT categoryName, asin, min(price) FILTER (WHERE NOT {is_nan_sql('price')}) AS price, max(reviews) AS reviews
  FROM listings WHERE categoryName IS NOT NULL AND {CLEAN_SQL} GROUP BY ALL
)
SELECT categoryName, asin,
  CASE WHEN old.reviews IS NULL THEN 'added' WHEN new.reviews IS NULL THEN 'gone' ELSE 'kept' END AS status,
  old.price AS old_price, new.price AS new_price, old.reviews AS old_reviews, new.reviews AS new_reviews
FROM old FULL JOIN new USING (categoryName, asin)
"""
