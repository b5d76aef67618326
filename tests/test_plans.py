"""Physical plans: pushdown, pruning, partial top-k and no single-task shuffles."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from shelfscope.operators import  topk
from shelfscope.sources.stores import read_extract_store, rebuild_store


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_reports_use_partial_group_limits_and_no_single_partition(spark, small_dir):
    store = spark.read.parquet(f"{small_dir}/category_extracts.parquet")
    text = plan_text(topk.build_reports(store))
    assert "SinglePartition" not in text
    assert text.count("WindowGroupLimit") >= 4
    assert "Partial" in text


def test_wide_rows_reach_the_broadcast_bound_sooner(spark):
    from pyspark.sql import functions as F

    from shelfscope.functions.broadcast import checked_broadcast, table_bytes

    narrow = spark.range(1000).select("id")
    wide = narrow.select("id", F.repeat(F.lit("x"), 1000).alias("text"), F.array_repeat(F.lit(12345), 100).alias("ids"))
    assert table_bytes(narrow.limit(0)) == 0 and 8_000 <= table_bytes(narrow) < 50_000 and table_bytes(wide) > 1_500_000
    assert "ResolvedHint (strategy=broadcast)" in checked_broadcast(narrow, 100_000)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in checked_broadcast(wide, 100_000)._jdf.queryExecution().analyzed().toString()


def test_price_periods_reads_the_snapshot_once_and_joins_nothing(spark, small_dir):
    from shelfscope.operators.price_history import price_periods

    tree = plan_text(price_periods(spark.read.parquet(f"{small_dir}/listings.parquet"))).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1 and "Join" not in tree
    assert tree.count("Exchange") == 3


def test_counting_copies_shuffles_no_texts(spark, small_dir):
    from shelfscope.operators.snapshot import duplicate_listings

    text = plan_text(duplicate_listings(spark.read.parquet(f"{small_dir}/listings.parquet")))
    moved = [part.splitlines()[1] for part in text.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert len(moved) == 2 and not any("title" in columns or "Url" in columns for columns in moved)
