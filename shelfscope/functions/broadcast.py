"""Broadcasting a join side only after its size has been checked.

Some joins pair the full line table with a side that is small in practice
(the valid files, the lines inside multi-line records) but whose size the
planner cannot know.  Planned as a shuffle join, the whole large side would
be shuffled before adaptive execution could switch to a broadcast.  Instead
the small side is written as a Parquet table in the session's shared folder
(one job), its values are measured, and it is marked for broadcast only when they
are within a bound in bytes; above the bound the join stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.session import run_dir

# Bytes a checked side may have and still be broadcast.
BROADCAST_MAX_BYTES = 64 << 20

# What a row takes beside its values.
ROW_BYTES = 16


def _value_bytes(field: T.StructField) -> Column:
    """About how many bytes the values of one column take: exact for text, from their JSON form for nested ones."""
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)) + 8
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.octet_length(F.to_json(F.struct(F.col(f"`{field.name}`"))))
    return F.lit(8)


def table_bytes(df: DataFrame) -> int:
    """About how many bytes the rows of ``df`` take in memory."""
    row = sum((_value_bytes(field) for field in df.schema), F.lit(ROW_BYTES))
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` written to the shared folder, marked for broadcast when small enough.

    Reading the written table also ends the lineage, so the joins that use it
    restart from stored files if an executor is lost.
    """
    stored = write_scratch(df, "checked_side")
    return F.broadcast(stored) if table_bytes(stored) <= max_bytes else stored


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    For an intermediate result used several times: it is computed once, and
    later steps restart from the stored files.  Nobody waits for these tables,
    so they have no marker of success: on a local file system Spark's driver
    starts a process for each folder and marker it makes.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    return df.sparkSession.read.parquet(path)
