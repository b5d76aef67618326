"""Whitening of embeddings, computed once for each distinct vector.

Whitened vectors are centred, uncorrelated and of variance one in every component,
so distances no longer follow the few directions in which all embeddings vary.

Entries are put on a grid first (see :func:`grid_vectors`).  Equal grid vectors are
then grouped, and all numeric work is done once a group, with the group's size as
its weight (or one, to fit on distinct vectors): the sums, the covariance, and the
whitening itself.  The result is joined back to the rows.

Each task adds up its own covariance matrix, and Spark sums these entry by entry;
only the finished matrix, as large as the dimensions squared, reaches Spark's driver.
A vector that very many rows share is copied before the join, so that its rows are
joined in many tasks.

Vectors that are null or empty, or hold null or non-finite entries, are left out.  So are those
of another length than most (of equally frequent lengths, the greatest counts), since
they share no covariance with the rest.  Repeated rows each count and each come back.
An empty table gives an empty result.  Components without variance are left out, so
vectors that are all equal have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.broadcast import write_scratch
from shelfscope.session import read_table

# A vector is copied for the join once it holds more than this share of all rows; so
# there are fewer such vectors than 1 / HOT_SHARE.
HOT_SHARE = 1 / 256

# Entries lie in steps of 1 / GRID_STEPS, numbered so that small entries stay positive.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
# Entries beyond this many steps count as this many, which keeps their squares exact enough.
GRID_LIMIT = float(1 << 40)


def is_usable(vector: Column) -> Column:
    """True if ``vector`` has entries and all of them are finite numbers."""
    limit = F.lit(float("inf"))
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) < limit), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def grid_vectors(vector: Column) -> Column:
    """``vector`` with each entry as the number of its grid step, a long."""

    def step(entry: Column) -> Column:
        steps = F.greatest(F.least(entry.cast("double") * GRID_STEPS, F.lit(GRID_LIMIT)), F.lit(-GRID_LIMIT))
        return F.floor(steps).cast("long") + GRID_ORIGIN

    return F.transform(vector, step)


def matrix_of(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimensions)


def covariance(vectors: DataFrame, column: str, means: np.ndarray, total: int) -> np.ndarray:
    """Covariance, with divisor ``total``, of the array ``column`` weighted by the column ``weight``."""
    size = len(means)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.zeros((size, size))
        for batch in batches:
            centred = matrix_of(batch.column(0), size) - means
            added += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        for row in range(size):
            columns = [np.full(size - row, row, np.int32), np.arange(row, size, dtype=np.int32), added[row, row:]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", "product"])

    parts = vectors.select(column, "weight").mapInArrow(products, "i int, j int, product double")
    matrix = np.zeros((size, size))
    for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect():
        matrix[i, j] = matrix[j, i] = product / total
    return matrix


def whitening_map(
    means: np.ndarray, directions: np.ndarray, sums: list[int], total: int, dimensions: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow that adds ``deviation`` and ``whitened`` to batches of ``x, n_rows, weight``."""
    exact_sums = np.array(sums, object)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch.column(0), dimensions)
            # Whole numbers of any size: the squares soon pass 64 bits.
            deviations = ((x.astype(object) * total - exact_sums) ** 2).sum(axis=1)
            projected = (x - means) @ directions
            offsets = np.arange(len(x) + 1, dtype=np.int32) * directions.shape[1]
            columns = [
                pa.array([Decimal(int(d)) for d in deviations], pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(projected.ravel())),
            ]
            names = [*batch.schema.names, "deviation", "whitened"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names)

    return whiten


def whiten(rows: DataFrame, vector: str, components: int = 32, weigh_copies: bool = True) -> DataFrame:
    """Whiten the grid form of the column ``vector`` on its first principal components.

    Returns the usable rows of ``rows`` plus the struct ``whitening``:

    * ``n``: the vectors the covariance was fitted on: all, or with ``weigh_copies``
      unset only the distinct ones;
    * ``deviation``: the sum over dimensions of (n * x - S) squared, exact, with S the
      dimension's sum over those vectors;
    * ``values``: the whitened components, strongest first, up to ``components``;
    * ``explained``: each component's share of the whole variance;
    * ``identity_error``: the largest entry by which the covariance of the whitened
      vectors differs from the identity.

    An existing column ``whitening`` is replaced.
    """
    spark = rows.sparkSession
    own = [c for c in rows.columns if c != "whitening"]
    usable = rows.select(F.struct(*own).alias("row"), grid_vectors(F.col(vector)).alias("x")).where(is_usable(F.col(f"row.`{vector}`")))
    counted = write_scratch(usable.groupBy("x").agg(F.count("*").alias("n_rows")), "distinct_vectors")
    lengths = counted.groupBy(F.size("x").alias("size")).agg(F.sum("n_rows").alias("n")).orderBy(F.desc("n"), F.desc("size"))
    commonest = lengths.first()
    dimensions, n_rows = commonest if commonest else (0, 0)
    distinct = counted.where(F.size("x") == dimensions).withColumn("weight", F.col("n_rows") if weigh_copies else F.lit(1).cast("long"))

    # Exact sums, one per dimension.
    by_dimension = distinct.select("weight", F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col") * F.col("weight")).alias("s"))
    sums = [r.s for r in by_dimension.orderBy("pos").collect()]
    total = n_rows if weigh_copies else distinct.count()
    means = np.array([s / total for s in sums])
    fitted = covariance(distinct, "x", means, total)
    values, vectors = np.linalg.eigh(fitted) if sums else (np.zeros(0), np.zeros((0, 0)))
    strongest = np.argsort(-values, kind="stable")[:components]
    strongest = strongest[values[strongest] > max(values, default=0) * dimensions * np.finfo(float).eps]
    directions = vectors[:, strongest] / np.sqrt(values[strongest])
    explained = (values[strongest] / np.trace(fitted)).tolist()

    schema = "x array<long>, n_rows long, weight long, deviation decimal(38,0), whitened array<double>"
    whitened = write_scratch(
        distinct.select("x", "n_rows", "weight").mapInArrow(whitening_map(means, directions, sums, total, dimensions), schema),
        "whitened_vectors",
    )
    error = np.abs(covariance(whitened, "whitened", np.zeros(len(strongest)), total) - np.eye(len(strongest))).max(initial=0)

    # Copies of the vectors that many rows share; fewer than 1 / HOT_SHARE vectors are concerned.
    copies = F.ceil(F.col("n_rows") / F.lit(max(n_rows * HOT_SHARE, 1.0))).cast("int")
    hot = whitened.where(copies > 1).select("x", copies.alias("copies"))
    spread = usable.join(F.broadcast(hot), "x", "left").select(
        "row", "x", F.floor(F.rand(7) * F.coalesce("copies", F.lit(1))).cast("int").alias("copy")
    )
    results = whitened.select(
        "x",
        F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"),
        F.struct(
            F.lit(total).cast("long").alias("n"),
            "deviation",
            F.col("whitened").alias("values"),
            F.lit(explained).cast("array<double>").alias("explained"),
            F.lit(float(error)).alias("identity_error"),
        ).alias("whitening"),
    )
    return spread.join(results, ["x", "copy"]).select("row.*", "whitening")


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the 32 strongest components, one row per embedding and component.

    A deviation too large for a long is null.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = whiten(vectors, "embedding").select("vec_id", "whitening.*")
    return found.select("*", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get("explained", F.col("at")).alias("explained"),
        "identity_error",
    )
