"""Jobs that compare snapshots, reports and their versions, checked against their SQL."""

from __future__ import annotations

import pytest
from checking import assert_same_rows, spark_rows, sql_rows

from shelfscope.plans import analysis as A

CASES = [
    (A.report_history_job, A.REPORT_HISTORY_SQL),
    (A.bestseller_share_job, A.BESTSELLER_SHARE_SQL),
    (A.flag_vs_sales_job, A.FLAG_VS_SALES_SQL),
    (A.category_spellings_job, A.CATEGORY_SPELLINGS_SQL),
    (A.snapshot_changes_job, A.SNAPSHOT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    actual = spark_rows(job(spark, data_dir))
    expected = sql_rows(data_dir, sql)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) > 0
    assert_same_rows(actual, expected)
