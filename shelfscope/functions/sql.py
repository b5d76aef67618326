"""SQL fragments shared by the result statements of the jobs.

Next to each job is a SQL statement saying what it returns, in plain SQL
over the input tables, so tests can check the Spark plan against an
independent engine (DuckDB).  These fragments keep the score and the
cleaning rule identical across those statements.
"""

from __future__ import annotations


def score_sql(stars: str = "stars", price: str = "price") -> str:
    """``round(stars / (price + 0.01), 2)`` rounded half up on the shortest decimal text.

    The quotient goes through its text into an exact decimal before
    rounding, which is how Spark rounds a double.  NaN and infinities have
    no decimal form; the failed cast falls back to the quotient itself, so
    they pass through unchanged.  No NaN test is used: over Parquet, DuckDB's
    column statistics leave NaN out and would fold such a test to false.
    """
    q = f"({stars} / ({price} + CAST(0.01 AS DOUBLE)))"
    return f"coalesce(CAST(round(TRY_CAST(CAST({q} AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DOUBLE), {q})"


def is_nan_sql(x: str) -> str:
    """True when ``x`` is NaN, tested on its text so column statistics cannot fold it."""
    return f"(CAST({x} AS VARCHAR) IN ('nan', '-nan'))"


# The listing validity rule; NaN compares above every number, null fails.
CLEAN_SQL = (
    "asin IS NOT NULL AND title IS NOT NULL AND stars > 0 AND reviews > 0 "
    "AND price > 0 AND boughtInLastMonth >= 0"
)

# The eleven listing columns, in file order.
LISTING_COLUMNS_SQL = (
    "asin, title, imgUrl, productURL, stars, reviews, price, listPrice, "
    "categoryName, isBestSeller, boughtInLastMonth"
)


# Report order after the metric: product id, then the remaining listing fields.
TIE_BREAK_SQL = (
    "asin, title, imgUrl, productURL, stars, reviews, price, listPrice, "
    "categoryName, isBestSeller, boughtInLastMonth"
)


def reports_sql(source: str, group: str, reports: tuple[str, ...] = ("Top100_seller", "Top100_reviews", "Best_investments"), k: int = 100) -> str:
    """The product reports over ``source`` grouped by ``group``.

    Returns ``group, report, report_rank`` and the enriched listing columns.
    """
    parts = []
    if "Top100_seller" in reports:
        parts.append(
            "SELECT *, 'Top100_seller' AS report, CAST(boughtInLastMonth AS DOUBLE) AS metric "
            "FROM enriched WHERE boughtInLastMonth > 0"
        )
    if "Top100_reviews" in reports:
        parts.append("SELECT *, 'Top100_reviews' AS report, CAST(reviews AS DOUBLE) AS metric FROM enriched")
    if "Best_investments" in reports:
        parts.append(
            "SELECT *, 'Best_investments' AS report, value_score AS metric "
            "FROM enriched WHERE reviews >= 100"
        )
    union = "\n  UNION ALL ".join(parts)
    lead = "" if group in LISTING_COLUMNS_SQL.split(", ") else f"{group}, "
    return f"""
WITH enriched AS (
  SELECT {lead}{LISTING_COLUMNS_SQL},
    {score_sql()} AS value_score,
    CAST(dense_rank() OVER (PARTITION BY {group} ORDER BY reviews DESC NULLS LAST) AS INT) AS reviews_rank
  FROM {source}
), candidates AS (
  {union}
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY {group}, report
                                    ORDER BY metric DESC NULLS LAST, {TIE_BREAK_SQL}) AS INT) AS report_rank
  FROM candidates
)
SELECT {lead}report, report_rank, {LISTING_COLUMNS_SQL}, value_score, reviews_rank
FROM ranked WHERE report_rank <= {k}
"""
