"""Tables that are replaced whole: what readers see when a write stops at any step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.session import run_dir
from shelfscope.sources import stores, versions
from shelfscope.sources.stores import RAW_LAYER_SCHEMA, read_raw_layer, write_raw_layer


def raw_rows(spark, file_ids):
    rows = [(i, f"B{i}", "t", "i", "u", 4.5, 10, 5.0, 0.0, "C", False, 50) for i in file_ids]
    return spark.createDataFrame(rows, RAW_LAYER_SCHEMA)


def files_in(spark, path):
    return sorted(r.file_id for r in read_raw_layer(spark, path).collect())


@pytest.mark.parametrize("step", ["before writing", "while writing", "before the switch"])
@pytest.mark.parametrize("plain", [True, False])
def test_a_stopped_replacement_leaves_the_old_snapshot(spark, monkeypatch, step, plain):
    path = f"{run_dir(spark, 'test')}/raw"
    write_raw_layer(raw_rows(spark, range(5)), path, replace_all=not plain)

    def stop(*args, **options):
        raise RuntimeError("stopped")

    new = raw_rows(spark, [7, 8])
    if step == "while writing":
        new = new.selectExpr("if(file_id = 8, raise_error('stopped'), file_id) AS file_id", *new.columns[1:])
    else:
        monkeypatch.setattr(stores, "new_version" if step == "before writing" else "switch_to", stop)
    with pytest.raises(Exception, match="stopped"):
        write_raw_layer(new, path, replace_all=True)
    assert files_in(spark, path) == [0, 1, 2, 3, 4]
    monkeypatch.undo()
    write_raw_layer(raw_rows(spark, [7, 8]), path, replace_all=True)
    assert files_in(spark, path) == [7, 8]


def test_replacing_takes_as_many_jobs_for_many_old_files_as_for_few(spark):
    def jobs_to_replace(old_files):
        path = f"{run_dir(spark, 'test')}/raw"
        write_raw_layer(raw_rows(spark, range(old_files)).coalesce(1), path, replace_all=True)
        spark.sparkContext.setJobGroup(path, "replacement")
        write_raw_layer(raw_rows(spark, [1]), path, replace_all=True)
        spark.sparkContext.setJobGroup("other", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(path))

    assert jobs_to_replace(300) == jobs_to_replace(3) <= 4


def test_files_are_added_to_the_current_snapshot(spark):
    path = f"{run_dir(spark, 'test')}/raw"
    for ids in ([1, 2], [3]):
        write_raw_layer(raw_rows(spark, ids), path, replace_all=True)
    write_raw_layer(raw_rows(spark, [4]), path, replace_all=False)
    assert files_in(spark, path) == [3, 4]
    old = versions.superseded_versions(spark, path)
    assert [r.file_id for r in spark.read.parquet(*old).selectExpr("int(file_id) AS file_id").orderBy("file_id").collect()] == [1, 2]
    with pytest.raises(ValueError):
        versions.superseded_versions(spark, path, keep=0)


def test_an_empty_snapshot_can_be_read(spark):
    path = f"{run_dir(spark, 'test')}/raw"
    write_raw_layer(raw_rows(spark, [1]), path, replace_all=True)
    write_raw_layer(raw_rows(spark, []), path, replace_all=True)
    assert files_in(spark, path) == []


def test_a_csv_store_is_read_with_inferred_types(spark):
    path = f"{run_dir(spark, 'test')}/categories"
    rows = raw_rows(spark, range(3)).withColumn("category_slug", F.lit("C"))
    stores.rebuild_store(rows, path, "csv", stores.CSV_WRITE_OPTIONS)
    got = stores.read_csv_inferred(spark, path)
    assert dict(got.dtypes)["reviews"] == "int"
    assert sorted(r.asin for r in got.collect()) == ["B0", "B1", "B2"]


def test_an_inferred_read_sees_only_the_latest_rebuild(spark):
    path = f"{run_dir(spark, 'test')}/categories"
    for file_ids in (range(3), [7, 8]):
        rows = raw_rows(spark, file_ids).withColumn("category_slug", F.lit("C"))
        stores.rebuild_store(rows, path, "csv", stores.CSV_WRITE_OPTIONS)
    assert sorted(r.asin for r in stores.read_csv_inferred(spark, path).collect()) == ["B7", "B8"]
