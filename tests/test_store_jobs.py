"""Jobs over the extract store and the report store, checked against their SQL."""

from __future__ import annotations

import pytest
from checking import assert_same_rows, spark_rows, sql_rows

from shelfscope.plans import store as S

CASES = [
    (S.filter_sold_job, S.FILTER_SOLD_SQL, None),
    (S.filter_min_reviews_job, S.FILTER_MIN_REVIEWS_SQL, None),
    (S.value_score_job, S.VALUE_SCORE_SQL, None),
    (S.reviews_rank_job, S.REVIEWS_RANK_SQL, None),
    (S.top_k_job, S.TOP_K_SQL, None),
    (S.top_sellers_job, S.TOP_SELLERS_SQL, None),
    (S.top_reviews_job, S.TOP_REVIEWS_SQL, None),
    (S.best_investments_job, S.BEST_INVESTMENTS_SQL, None),
    (S.category_catalog_job, S.CATEGORY_CATALOG_SQL, None),
    (S.category_profile_job, S.CATEGORY_PROFILE_SQL, None),
    (S.category_lookup_job, S.CATEGORY_LOOKUP_SQL, None),
    (S.category_lookup_rows_job, S.CATEGORY_LOOKUP_ROWS_SQL, None),
    (S.report_diff_job, S.REPORT_DIFF_SQL, None),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, cols, which):
    data_dir = small_dir if which == "small" else odd_dir
    actual = spark_rows(job(spark, data_dir))
    expected = sql_rows(data_dir, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, cols)


def test_reports_have_full_rows_where_no_ties(spark, small_dir):
    """Where (category, score, asin) is unique, whole report rows match."""
    actual = spark_rows(S.best_investments_job(spark, small_dir))
    expected = sql_rows(small_dir, S.BEST_INVESTMENTS_SQL)
    key = lambda r, cols: (r[cols.index("category_slug")], r[cols.index("asin")], r[cols.index("value_score")])
    counts = {}
    for r in expected.rows:
        k = key(r, expected.columns)
        counts[k] = counts.get(k, 0) + 1
    unique = {k for k, n in counts.items() if n == 1}
    a = [r for r in actual.rows if key(r, actual.columns) in unique]
    e = [r for r in expected.rows if key(r, expected.columns) in unique]
    from checking import Rows

    assert_same_rows(Rows(actual.columns, a), Rows(expected.columns, e))


def test_top_k_rejects_unknown_metric(spark, small_dir):
    with pytest.raises(ValueError):
        S.top_k_job(spark, small_dir, metric="title")
