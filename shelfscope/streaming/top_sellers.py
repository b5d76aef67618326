"""A live top-100 best-sellers list per category, kept while listing rows arrive.

Per micro-batch:

1. Clean rows bought at least once are cut to a partial top-k per category
   inside each input partition (``mapInPandas``), so a category holding a
   large share of the rows sends at most k rows per partition to the shuffle.
2. ``applyInPandasWithState`` merges those candidates with each category's
   list kept in the state store (at most k rows per category) and emits the
   new list of every category that changed.
3. The emitted lists replace those categories' partitions of the list
   table (dynamic partition overwrite), so a replayed batch rewrites the
   same partitions and the table never grows beyond k rows per category.

State and progress live in the checkpoint, so a restart continues from the
last committed batch and ends with the same lists.  The top-k of a union is
the top-k of the partial top-ks, so arrival order and batch sizes do not
change the final lists.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfscope.functions.columns import is_clean
from shelfscope.schema import REPORT_SIZE

LIST_FIELDS = [
    ("asin", T.StringType()),
    ("title", T.StringType()),
    ("boughtInLastMonth", T.IntegerType()),
    ("reviews", T.IntegerType()),
    ("stars", T.DoubleType()),
    ("price", T.DoubleType()),
]
# Doubles cross the pandas stage as their text: pandas has no NaN distinct
# from a missing value, and the text keeps every double exactly.
TEXT_FIELDS = ["stars", "price"]
_PANDAS_FIELDS = [(n, T.StringType() if n in TEXT_FIELDS else t) for n, t in LIST_FIELDS]
CANDIDATE_SCHEMA = T.StructType(
    [T.StructField("categoryName", T.StringType())] + [T.StructField(n, t) for n, t in _PANDAS_FIELDS]
)
STATE_LIST_SCHEMA = T.StructType(
    [T.StructField("categoryName", T.StringType()), T.StructField("report_rank", T.IntegerType())]
    + [T.StructField(n, t) for n, t in _PANDAS_FIELDS]
)
LIST_SCHEMA = T.StructType(
    [T.StructField("categoryName", T.StringType()), T.StructField("report_rank", T.IntegerType())]
    + [T.StructField(n, t) for n, t in LIST_FIELDS]
)
# The kept list of one category, as JSON records.
STATE_SCHEMA = T.StructType([T.StructField("rows", T.StringType())])
FIELD_NAMES = [n for n, _ in LIST_FIELDS]
# List order: purchases descending, then product id and the other kept fields ascending.
ORDER_COLUMNS = ["boughtInLastMonth", "asin", "title", "reviews", "stars", "price"]
ORDER_ASCENDING = [False, True, True, True, True, True]


def partial_top_k(k: int = REPORT_SIZE):
    """A ``mapInPandas`` function keeping at most k rows per category of one partition.

    The returned function is self-contained (it closes over plain values
    only), so Python workers need nothing beyond pandas to run it.
    """
    columns = CANDIDATE_SCHEMA.fieldNames()
    order, ascending, numeric = list(ORDER_COLUMNS), list(ORDER_ASCENDING), set(TEXT_FIELDS)

    def sort_key(col: pd.Series) -> pd.Series:
        return col.astype(float) if col.name in numeric else col

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for pdf in batches:
            if not len(pdf):
                continue
            both = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
            ordered = both.sort_values(order, ascending=ascending, kind="mergesort", na_position="last", key=sort_key)
            kept = ordered.groupby("categoryName", sort=False, dropna=False).head(k)
        if kept is not None and len(kept):
            yield kept[columns]

    return run


def merge_lists(k: int = REPORT_SIZE):
    """An ``applyInPandasWithState`` function: merge candidates into one category's kept list.

    Self-contained like :func:`partial_top_k`.  The state holds the kept
    list as JSON records.
    """
    fields = list(FIELD_NAMES)
    out_columns = STATE_LIST_SCHEMA.fieldNames()
    order, ascending, numeric = list(ORDER_COLUMNS), list(ORDER_ASCENDING), set(TEXT_FIELDS)

    def sort_key(col: pd.Series) -> pd.Series:
        return col.astype(float) if col.name in numeric else col

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        merged = pd.DataFrame(json.loads(state.get[0]) if state.exists else [], columns=fields)
        for pdf in batches:
            # Cut after each chunk: never more than k rows and one chunk are held.
            both = pd.concat([merged, pdf[fields]], ignore_index=True) if len(merged) else pdf[fields]
            merged = both.sort_values(
                order, ascending=ascending, kind="mergesort", na_position="last", key=sort_key
            ).head(k)
        merged = merged.reset_index(drop=True)
        state.update((merged.to_json(orient="records"),))
        out = merged.copy()
        out.insert(0, "report_rank", range(1, len(out) + 1))
        out.insert(0, "categoryName", key[0])
        yield out[out_columns]

    return run


def seller_candidates(stream: DataFrame) -> DataFrame:
    """Clean rows bought at least once, with the columns a list keeps."""
    cols = [F.col(c).cast("string").alias(c) if c in TEXT_FIELDS else F.col(c) for c in CANDIDATE_SCHEMA.fieldNames()]
    return stream.where(is_clean(require_category=True) & (F.col("boughtInLastMonth") > 0)).select(*cols)


def live_top_sellers(stream: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The stateful plan: partial top-k per partition, then per-category merge with state."""
    candidates = seller_candidates(stream).mapInPandas(partial_top_k(k), CANDIDATE_SCHEMA)
    return candidates.groupBy("categoryName").applyInPandasWithState(
        merge_lists(k), STATE_LIST_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def list_key(name: Column) -> Column:
    """Directory key of a category's list: ``k`` and the hex of its name.

    Exact and reversible, safe in a path for any name (slashes, accents,
    padding) and never empty, so every category gets its own partition.
    """
    return F.concat(F.lit("k"), F.hex(name))


def write_lists(lists_path: str):
    """A ``foreachBatch`` function replacing the lists of the categories a batch updated."""

    def run(batch: DataFrame, batch_id: int) -> None:
        typed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LIST_SCHEMA.fields])
        (
            typed.withColumn("list_key", list_key(F.col("categoryName")))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("list_key")
            .parquet(lists_path)
        )

    return run


def run_top_sellers_stream(
    stream: DataFrame,
    lists_path: str,
    checkpoint_path: str,
    k: int = REPORT_SIZE,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Keep the lists at ``lists_path`` current; see :func:`current_lists` to read them.

    ``state_partitions`` sets how many partitions hold the per-category state
    when the query first starts (it is kept in the checkpoint afterwards).
    A stream copies the session's settings when it starts, so the setting is
    changed only for that moment and the caller's value is put back.
    """
    writer = (
        live_top_sellers(stream, k)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_lists(lists_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set(key, previous)
    if available_now:
        query.awaitTermination()
    return query


def current_lists(spark: SparkSession, lists_path: str) -> DataFrame:
    """The current list of every category."""
    schema = T.StructType(list(LIST_SCHEMA.fields) + [T.StructField("list_key", T.StringType())])
    return spark.read.schema(schema).parquet(lists_path).select(*LIST_SCHEMA.fieldNames())


def top_sellers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot's listing rows through the live lists; return the final lists."""
    from shelfscope.session import run_dir
    from shelfscope.streaming.split import table_stream

    out = run_dir(spark, "top_sellers_stream")
    stream = table_stream(spark, data_dir, "listings")
    cores = spark.sparkContext.defaultParallelism
    run_top_sellers_stream(stream, f"{out}/lists", f"{out}/checkpoint", state_partitions=cores)
    return current_lists(spark, f"{out}/lists")


# The final lists once every row has arrived: the batch best-sellers report per category.
TOP_SELLERS_STREAM_SQL = """
SELECT categoryName, report_rank, asin, title, boughtInLastMonth, reviews, stars, price FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY categoryName
                                    ORDER BY boughtInLastMonth DESC, asin, title, reviews, stars, price) AS INT)
    AS report_rank
  FROM listings
  WHERE categoryName IS NOT NULL AND asin IS NOT NULL AND title IS NOT NULL AND stars > 0 AND reviews > 0
    AND price > 0 AND boughtInLastMonth > 0
) WHERE report_rank <= 100
"""
