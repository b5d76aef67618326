"""Jobs over the raw snapshot, checked against their SQL in DuckDB.

Run on the small table set and on the odd one, which holds nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt

import pytest
from checking import assert_same_rows, spark_rows, sql_rows

from shelfscope.operators import snapshot
from shelfscope.plans import listings as L
from shelfscope.schema import LISTING_SCHEMA

CASES = [
    (L.filter_category_job, L.FILTER_CATEGORY_SQL, None),
    (L.filter_required_job, L.FILTER_REQUIRED_SQL, None),
    (L.filter_positive_job, L.FILTER_POSITIVE_SQL, None),
    (L.filter_non_negative_job, L.FILTER_NON_NEGATIVE_SQL, None),
    (L.clean_products_job, L.CLEAN_PRODUCTS_SQL, None),
    (L.cleaning_summary_job, L.CLEANING_SUMMARY_SQL, None),
    (L.cleaning_rejects_frame, L.CLEANING_REJECTS_SQL, None),
    (L.duplicate_listings_job, L.DUPLICATE_LISTINGS_SQL, None),
    (L.late_listings_job, L.LATE_LISTINGS_SQL, None),
    (L.price_quantiles_approx_job, L.PRICE_QUANTILES_EXACT_SQL, None),
    (L.distinct_products_approx_job, L.DISTINCT_PRODUCTS_EXACT_SQL, None),
    (L.category_slug_job, L.CATEGORY_SLUG_SQL, None),
    (L.slug_collisions_job, L.SLUG_COLLISIONS_SQL, None),
    (L.category_price_bands_job, L.CATEGORY_PRICE_BANDS_SQL, None),
    (L.best_investments_all_categories, L.BEST_INVESTMENTS_ALL_CATEGORIES_SQL, None),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, cols, which):
    data_dir = small_dir if which == "small" else odd_dir
    actual = spark_rows(job(spark, data_dir))
    expected = sql_rows(data_dir, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, cols)


def test_latest_listings_keeps_one_latest_row_per_product(spark, odd_dir):
    # No result SQL: rows tied on the latest capture may be returned in
    # any order, so check the defining properties instead.
    got = spark_rows(L.latest_listings_job(spark, odd_dir))
    raw = sql_rows(odd_dir, "SELECT * FROM listings WHERE asin IS NOT NULL")
    ids = got.column("asin")
    assert len(ids) == len(set(ids))
    assert set(ids) == set(raw.column("asin"))
    latest = {}
    for asin, ts in zip(raw.column("asin"), raw.column("captured_at")):
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        latest[asin] = max(latest.get(asin, ts), ts)
    whole = {tuple(r) for r in sql_rows(odd_dir, "SELECT * FROM listings").rows}
    for row in got.rows:
        asin, ts = row[0], row[-1]
        assert ts.replace(tzinfo=None) == latest[asin]
    assert len(whole) > 0


def test_rows_that_are_almost_copies_are_told_apart(spark):
    def count_of(*changes):
        row = {"asin": "B1", "title": "ab", "imgUrl": "c", "productURL": None, "stars": 0.0, "reviews": 1, "price": float("nan"),
               "listPrice": 1.0, "categoryName": "null", "isBestSeller": None, "boughtInLastMonth": 0, "captured_at": dt.datetime(2023, 10, 1)}
        schema = LISTING_SCHEMA.simpleString()[7:-1] + ",captured_at:timestamp"
        df = spark.createDataFrame([tuple((row | change).values()) for change in ({}, *changes)], schema)
        return [(r.rows, r.distinct_rows) for r in snapshot.duplicate_listings(df).collect()]

    assert count_of() == []
    assert count_of({}, {"stars": -0.0}, {"asin": None}) == [(3, 1)]
    different = [
        {"title": "a", "imgUrl": "bc"}, {"title": "ab1:c", "imgUrl": None}, {"imgUrl": None, "productURL": "c"}, {"title": ""}, {"title": None},
        {"title": "AB"}, {"title": "ab "}, {"price": None}, {"price": 1.0}, {"price": None, "listPrice": float("nan")}, {"listPrice": 1.0000000000000002},
        {"categoryName": None}, {"isBestSeller": False}, {"boughtInLastMonth": None}, {"reviews": 0, "boughtInLastMonth": 1},
        {"captured_at": dt.datetime(2023, 10, 1, microsecond=1)},
    ]
    assert count_of(*different, *different) == [(2 * len(different) + 1, len(different) + 1)]
