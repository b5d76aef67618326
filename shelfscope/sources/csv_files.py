"""Reading listing CSV files from storage.

The typed reader takes fields by position with the fixed 11-column schema
and RFC quoting.  Spark checks each file's header against the schema, so a
file whose columns come in another order fails the read instead of loading
with swapped columns.  Unparsable fields become null; short rows are padded
and extra fields dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.schema import LISTING_SCHEMA

# Headed CSV, RFC quoting, header checked against the schema, bad fields null.
LISTING_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
}


def read_listing_csv(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Listing CSV files under ``path`` with the fixed schema.

    Set ``multiLine`` to ``true`` in ``options`` when quoted fields may hold
    line breaks; that makes each file one unsplittable read.
    """
    opts = dict(LISTING_CSV_OPTIONS)
    opts.update(options or {})
    return spark.read.schema(LISTING_SCHEMA).options(**opts).csv(path)


def with_source_file(df: DataFrame) -> DataFrame:
    """Append ``source_file``: the path of the file each row came from."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))
