"""Streaming jobs: the final result equals the batch result, whatever the batching."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from checking import assert_same_rows, spark_rows, sql_rows
from shelfscope.sources.stores import read_extract_store
from shelfscope.streaming import top_sellers as TS
TOP_SELLERS_SQL = TS.TOP_SELLERS_STREAM_SQL

def _arrivals(data_dir: str, parts: int) -> tuple[str, list[str]]:
    """Split the listings file into ``parts`` files, in a shuffled row order."""
    table = pq.read_table(os.path.join(data_dir, "listings.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    folder = tempfile.mkdtemp(prefix="arrivals-")
    names = []
    step = (n + parts - 1) // parts
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return folder, names


def _table_of_several_files(data_dir: str) -> str:
    """A folder whose listings table is itself a folder of three files."""
    files, _ = _arrivals(data_dir, 3)
    folder = tempfile.mkdtemp(prefix="tables-")
    os.symlink(files, os.path.join(folder, "listings.parquet"))
    return folder


def test_top_sellers_stream_equals_batch_report(spark, small_dir):
    got = spark_rows(TS.top_sellers_stream(spark, small_dir))
    assert_same_rows(got, sql_rows(small_dir, TOP_SELLERS_SQL))


def test_top_sellers_stream_reads_a_table_of_several_files(spark, tiny_dir):
    folder = _table_of_several_files(tiny_dir)
    assert_same_rows(spark_rows(TS.top_sellers_stream(spark, folder)), sql_rows(tiny_dir, TOP_SELLERS_SQL))
