"""Token ids in compact binary chunks: bit-plane shuffled and compressed.

The ids of all documents, in ascending ``doc_id`` order and each closed by an
end id, are stored as a Parquet table of chunks.  A chunk holds whole documents
and is readable by itself:

* ``part``, ``chunk``: the file's place in the order and the chunk's place in it;
* ``first_token``: ids of the same part before the chunk;
* ``n_tokens``, ``doc_ids``, ``doc_tokens``: the chunk's size and documents;
* ``planes``: the ids in blocks of ``BLOCK_TOKENS`` (the last one padded with
  zeros).  A block's ids are transposed into bit planes: plane b holds bit b of
  every id.  Each plane is compressed with zstandard; planes above the highest
  used bit are left out, so a block has as many planes as ``block_planes`` says.

Spark writes the files, so they can lie in any store Spark reaches, and tasks
that are run again replace their own output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.bpe import codec
from shelfscope.session import read_table, run_dir

BLOCK_TOKENS = 1 << 16

# A chunk is closed once it holds this many ids; one long document may exceed it.
CHUNK_TOKENS = 1 << 19

CHUNK_SCHEMA = (
    "part int, chunk int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "block_planes array<int>, planes array<binary>"
)


def to_planes(ids: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Planes per block, and all planes compressed, of unsigned 32-bit ``ids``."""
    compress = zstandard.ZstdCompressor(level=1).compress
    counts, planes = [], []
    for at in range(0, len(ids), BLOCK_TOKENS):
        block = np.zeros(BLOCK_TOKENS, np.uint32)
        block[: len(ids) - at] = ids[at : at + BLOCK_TOKENS]
        counts.append(int(block.max()).bit_length())
        for bit in range(counts[-1]):
            planes.append(compress(np.packbits((block >> bit).astype(np.uint8) & 1).tobytes()))
    return counts, planes


def from_planes(n_tokens: int, counts: list[int], planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`to_planes` stored."""
    decompress = zstandard.ZstdDecompressor().decompress
    ids = np.zeros(len(counts) * BLOCK_TOKENS, np.uint32)
    stored = iter(planes)
    for k, n_planes in enumerate(counts):
        block = ids[k * BLOCK_TOKENS : (k + 1) * BLOCK_TOKENS]
        for bit in range(n_planes):
            block |= np.unpackbits(np.frombuffer(decompress(next(stored)), np.uint8)).astype(np.uint32) << np.uint32(bit)
    return ids[:n_tokens]


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encode ``text`` of ``docs`` and write the chunks, ordered by ``doc_id``, to ``path``.

    A null text counts as empty, and such a document is its end id alone.  Null
    ids come first; rows with the same id stand side by side, ordered by their text.
    """
    tie = F.xxhash64("text")
    ordered = (
        docs.select("doc_id", "text", tie.alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = codec(tokenizer), np.uint32(end_id).tobytes()
        part, chunk, first = 0, 0, 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        held = 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            counts, planes = to_planes(ids)
            row = {
                "part": part, "chunk": chunk, "first_token": first, "n_tokens": len(ids), "doc_ids": doc_ids,
                "doc_tokens": [len(p) // 4 for p in parts], "block_planes": counts, "planes": planes,
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow_schema)

        for batch in batches:
            for part, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                doc_ids.append(doc_id)
                parts.append(own.encode_whole(text) + end)
                held += len(parts[-1]) // 4
                if held >= CHUNK_TOKENS:
                    yield closed()
                    chunk, first, held, doc_ids, parts = chunk + 1, first + held, 0, [], []
        if doc_ids:
            yield closed()

    arrow_schema = pa.schema([
        ("part", pa.int32()), ("chunk", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
        ("block_planes", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary())),
    ])
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "none").parquet(path)


def chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each part starts: ``part`` and ``part_start``, the ids in all parts before it.

    One row per part, so the running total over them stays small.
    """
    sizes = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (binary).

    ``start`` counts the ids of all documents before it.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = from_planes(row.n_tokens, row.block_planes, row.planes)
                ends = np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                yield pd.DataFrame({
                    "doc_id": pd.array([None if i is None or i != i else int(i) for i in row.doc_ids], "Int64"),
                    "start": starts + row.first_token + row.part_start,
                    "n_tokens": row.doc_tokens,
                    "token_ids": [ids[i:j].tobytes() for i, j in zip(starts, ends)],
                })

    chunks = spark.read.parquet(path).join(F.broadcast(chunk_index(spark, path)), "part")
    return chunks.mapInPandas(documents, "doc_id long, start long, n_tokens long, token_ids binary")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and give each one's place and checksum."""
    path = f"{run_dir(spark, 'token_files')}/ids"
    write_token_files(read_table(spark, data_dir, "documents"), path, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
