"""Readers and writers of the partitioned stores.

Three partitioned stores hold the pipeline's data:

* the raw listing layer (Parquet, partitioned by ``file_id``),
* the extract store (Parquet or headed CSV, by ``category_slug``),
* the report store (Parquet or headed CSV, by ``category_slug`` and ``report``).

Replacing a store whole writes a new version of it and then switches to that (see
:mod:`shelfscope.sources.versions`), which takes the same few steps however many
partitions there were.  Replacing part of a store uses Spark's partition overwrite.  Partitions
with new rows are replaced in one dynamic-overwrite job.  A requested
partition that came out empty is cleared by a static ``INSERT OVERWRITE``
of no rows, which is Spark's own way of emptying a partition.  Either way,
each partition changes in a single commit and all other partitions are
left untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.columns import category_slug
from shelfscope.schema import EXTRACT_SCHEMA, LISTING_SCHEMA
from shelfscope.session import path_exists
from shelfscope.sources.versions import current_folder, new_version, switch_to

# Headed CSV with RFC quoting (a quote inside a quoted field is doubled).
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"'}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clustered(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows grouped by their output partition before a partitioned write.

    Without this every task writes one file per partition it meets, so a
    large input gives tasks x partitions small files.  The ``rebalance`` hint
    shuffles rows by the partition columns and lets adaptive execution split
    a partition that is too large (a category holding a third of the rows
    is written by many tasks) and merge small ones.
    """
    return rows.hint("rebalance", *partition_cols)


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    cluster: bool = True,
) -> None:
    """Replace the partitions of ``path`` that ``rows`` has rows for; keep the rest."""
    if cluster:
        rows = clustered(rows, partition_cols)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**dict(options or {}))
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def clear_partitions(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_cols: Sequence[str],
    partitions: Iterable[Sequence[str]],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> int:
    """Empty the given partitions of the table at ``path`` (values in ``partition_cols`` order).

    Each partition is overwritten with no rows by a static ``INSERT
    OVERWRITE``; a partition that does not exist stays absent.  Values for only
    the first columns clear all partitions below them.  Returns how many were cleared.
    """
    todo = [tuple(p) for p in partitions]
    if not todo:
        return 0
    view = f"store_{uuid.uuid4().hex}"
    opts = dict(options or {})
    opts.update({"path": path, "partitionOverwriteMode": "static"})
    opt_sql = ", ".join(f"`{k}` {_sql_str(v)}" for k, v in opts.items())
    spark.sql(f"CREATE TEMPORARY VIEW `{view}` ({_ddl(schema)}) USING {fmt} OPTIONS ({opt_sql})")
    no_rows = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema.fields
        if f.name not in partition_cols
    )
    try:
        for values in todo:
            spec = [f"`{c}` = {_sql_str(v)}" for c, v in zip(partition_cols, values)]
            free = [f"`{c}`" for c in partition_cols[len(values) :]]
            selected = ", ".join([no_rows, *[f"CAST(NULL AS STRING) AS {c}" for c in free]])
            spark.sql(f"INSERT OVERWRITE TABLE `{view}` PARTITION ({', '.join(spec + free)}) SELECT {selected} WHERE false")
    finally:
        spark.catalog.dropTempView(view)
    return len(todo)


def replace_table(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    cluster: bool = True,
) -> None:
    """Replace the whole partitioned table at ``path`` with ``rows``, as its next version."""
    spark = rows.sparkSession
    name = new_version(spark, path)
    if cluster:
        rows = clustered(rows, partition_cols)
    writer = rows.write.mode("errorifexists").options(**dict(options or {})).partitionBy(*partition_cols)
    writer.format(fmt).save(f"{path}/_versions/{name}")
    switch_to(spark, path, name)


def read_store(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a partitioned store with its schema; partition values keep their text."""
    reader = spark.read.schema(schema).options(**dict(options or {}))
    return reader.format(fmt).load(current_folder(spark, path)).select(*[f.name for f in schema.fields])


# The raw listing layer: one partition per landed file, so reloading a file
# replaces exactly its rows.
RAW_LAYER_SCHEMA = T.StructType([T.StructField("file_id", T.LongType())] + list(LISTING_SCHEMA.fields))


def write_raw_layer(rows: DataFrame, path: str, replace_all: bool) -> None:
    """Write landed rows (``file_id`` plus the eleven fields) to the raw layer.

    ``replace_all`` replaces the whole layer; otherwise only the files in
    ``rows`` are replaced, so loading a file twice never doubles its rows.
    """
    rows = rows.select(*RAW_LAYER_SCHEMA.fieldNames())
    if replace_all:
        replace_table(rows, path, ["file_id"])
    else:
        write_partitions(rows, current_folder(rows.sparkSession, path), ["file_id"])


def read_raw_layer(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, RAW_LAYER_SCHEMA)


# Rows that a stream adds lie beside the store's own, by category and batch, so that
# a batch that runs again replaces its own files.
ARRIVAL_PARTITIONS = ["category_slug", "batch"]
ARRIVAL_SCHEMA = T.StructType(list(EXTRACT_SCHEMA.fields) + [T.StructField("batch", T.StringType())])


def arrivals_path(folder: str) -> str:
    return f"{folder}/_arrivals"


def add_arrivals(rows: DataFrame, path: str, batch: str) -> None:
    """Add the ``batch`` of clean rows to the extract store at ``path``; adding it again changes nothing."""
    folder = current_folder(rows.sparkSession, path)
    write_partitions(rows.withColumn("batch", F.lit(batch)), arrivals_path(folder), ARRIVAL_PARTITIONS, cluster=False)


def read_extract_store(
    spark: SparkSession, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """The extract store: the eleven listing columns and ``category_slug``, streamed rows included."""
    folder = current_folder(spark, path)
    arrivals = arrivals_path(folder)
    if not path_exists(spark, arrivals):
        return read_store(spark, path, EXTRACT_SCHEMA, fmt, options)
    streamed = read_store(spark, arrivals, ARRIVAL_SCHEMA).drop("batch")
    return read_store(spark, path, EXTRACT_SCHEMA, fmt, options).unionByName(streamed)


def with_empty_slug(store: DataFrame) -> DataFrame:
    """``store`` with the slug of the empty category name, which a partition folder can't hold, put back."""
    return store.withColumn("category_slug", F.coalesce("category_slug", category_slug()))


def replace_categories(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    slugs: Sequence[str],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace the categories ``slugs`` of the extract store at ``path`` with ``rows``.

    Every requested slug without rows is cleared, so a category without new
    rows disappears; other categories stay as they are.  A store written for
    the first time has nothing to clear; otherwise a pre-pass over the slug
    column finds which requested categories have rows.
    """
    path = current_folder(spark, path)
    existed = path_exists(spark, path)
    write_partitions(rows.select(*EXTRACT_SCHEMA.fieldNames()), path, ["category_slug"], fmt, options)
    if existed:
        present = set(distinct_values(rows, "category_slug"))
        empty = [(s,) for s in sorted(set(slugs) - present)]
        clear_partitions(spark, path, EXTRACT_SCHEMA, ["category_slug"], empty, fmt, options)
    arrivals = arrivals_path(path)
    if path_exists(spark, arrivals):
        streamed = read_store(spark, arrivals, ARRIVAL_SCHEMA).where(F.col("category_slug").isin(sorted(slugs)))
        old = [(s,) for s in sorted(distinct_values(streamed, "category_slug"))]
        clear_partitions(spark, arrivals, ARRIVAL_SCHEMA, ARRIVAL_PARTITIONS, old)


def rebuild_store(rows: DataFrame, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Replace the whole extract store, dropping categories no longer present."""
    replace_table(rows.select(*EXTRACT_SCHEMA.fieldNames()), path, ["category_slug"], fmt, options)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return it read back.

    Reading the written table back ends the lineage: later steps start from
    stored files, so a lost executor only costs the tasks of one step.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def distinct_values(df: DataFrame, col: str) -> list[str]:
    """The distinct non-null values of a small, low-cardinality column (slugs, report names)."""
    return [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect()]


# Report store rows: the enriched listing fields; the rank is kept only
# where the store is asked to keep it (published CSV reports hold the rows
# in rank order instead).
REPORT_DATA_SCHEMA = T.StructType(
    list(LISTING_SCHEMA.fields)
    + [T.StructField("value_score", T.DoubleType()), T.StructField("reviews_rank", T.IntegerType())]
)
REPORT_PARTITIONS = ["category_slug", "report"]


def report_store_schema(keep_rank: bool) -> T.StructType:
    rank = [T.StructField("report_rank", T.IntegerType())] if keep_rank else []
    parts = [T.StructField(c, T.StringType()) for c in REPORT_PARTITIONS]
    return T.StructType(rank + list(REPORT_DATA_SCHEMA.fields) + parts)


def in_rank_order(reports: DataFrame) -> DataFrame:
    """Report rows as they are written: each report in one task, ordered by rank."""
    return reports.repartition(*REPORT_PARTITIONS).sortWithinPartitions(*REPORT_PARTITIONS, "report_rank")


def replace_report_store(reports: DataFrame, path: str) -> None:
    """Replace the whole Parquet report store at ``path``, ranks included."""
    rows = in_rank_order(reports).select(*report_store_schema(keep_rank=True).fieldNames())
    replace_table(rows, path, REPORT_PARTITIONS, cluster=False)


def publish_reports(
    spark: SparkSession,
    reports: DataFrame,
    path: str,
    processed_slugs: Iterable[str],
    present: Iterable[tuple[str, str]],
    report_names: Sequence[str],
    fmt: str = "csv",
    keep_rank: bool = False,
    options: Mapping[str, str] | None = None,
) -> None:
    """Publish report rows into the report store at ``path``.

    One file per category and report, its rows in ``report_rank`` order.
    Reports of ``processed_slugs`` are replaced; those that came out empty
    (not in ``present``) are cleared; other categories are left untouched.
    """
    schema = report_store_schema(keep_rank)
    ordered = in_rank_order(reports).select(*schema.fieldNames())
    if fmt == "csv" and options is None:
        options = CSV_WRITE_OPTIONS
    path = current_folder(spark, path)
    existed = path_exists(spark, path)
    write_partitions(ordered, path, REPORT_PARTITIONS, fmt, options, cluster=False)
    if existed:
        present = set(present)
        empty = [(s, r) for s in sorted(set(processed_slugs)) for r in report_names if (s, r) not in present]
        clear_partitions(spark, path, schema, REPORT_PARTITIONS, empty, fmt, options)


# Published reports are also kept, version by version, beside the store they went to.
# Rows are written before the reports go live and the log afterwards, so rows of a
# stopped run have no entry in the log and never count.
def history_paths(reports_path: str) -> tuple[str, str]:
    """Where the report store at ``reports_path`` keeps its log of publications and their rows."""
    return f"{reports_path}/_history/publications", f"{reports_path}/_history/versions"


def read_report_history(spark: SparkSession, reports_path: str) -> tuple[DataFrame, DataFrame]:
    """The publications (``publication_id, category_slug, published_at``) and the report rows of each."""
    publications, versions = history_paths(reports_path)
    return spark.read.parquet(publications), spark.read.parquet(versions)


def read_report_store(
    spark: SparkSession, path: str, keep_rank: bool, fmt: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    return read_store(spark, path, report_store_schema(keep_rank), fmt, options)


# Inferred CSV reads: headed, RFC quoting, records may span lines.
CSV_INFER_OPTIONS = {"header": "true", "inferSchema": "true", "escape": '"', "multiLine": "true"}


def read_csv_inferred(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a directory of headed CSV files, or a CSV store, as one table, inferring column types from the data.

    Inference takes an extra pass over the files and depends on the data (a
    column of digits becomes a number and loses leading zeros), so the
    pipeline itself reads its stores with fixed schemas; this reader is for
    exploring files of unknown shape.
    """
    opts = dict(CSV_INFER_OPTIONS)
    opts.update(options or {})
    return spark.read.options(**opts).csv(current_folder(spark, path))
