"""Even shards from a consistent-hash ring with bounded loads.

Shards own places on a ring: each has ``NODES`` virtual nodes at hashed places.
A document is hashed to a place by its text and belongs to the next node
clockwise, unless that node's shard is full; then it goes on to the next shard
with room.  Every shard holds the same number of documents, give or take one.
A new shard takes places of its own from all others, so most documents stay where
they are: from 16 to 17 shards about a tenth of them moves, and more if one text
makes up a large part of all rows.  Equal texts start at the same place and mostly
stay together.

The walk around the ring needs only the number of documents at each of its
``PLACES``, a table of fixed size.  A document's turn at its place comes from a
distributed sort, so neither a single text with a third of all rows nor any
other hot place ends up in one task.  Null texts count as one text of size 0;
repeated rows are each placed.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.broadcast import write_scratch
from shelfscope.session import read_table

PLACES = 1 << 14
NODES = 64


def node_places(n_shards: int) -> list[tuple[int, int]]:
    """The virtual nodes in ring order: place and shard."""
    return sorted((zlib.crc32(f"shard {s} node {k}".encode()) % PLACES, s) for s in range(n_shards) for k in range(NODES))


def walk(counts: dict[int, int], n_shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each place go: (place, first turn, end turn, shard, first slot).

    ``counts`` gives the documents per place.  Places are served in ring order;
    the documents of a place fill the first shards clockwise that have room.
    """
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    slots = [0] * n_shards
    nodes = node_places(n_shards)
    plan, first = [], 0
    for place in sorted(counts):
        while first < len(nodes) and nodes[first][0] < place:
            first += 1
        turn, at = 0, first
        while turn < counts[place]:
            shard = nodes[at % len(nodes)][1]
            taken = min(room[shard], counts[place] - turn)
            if taken:
                plan.append((place, turn, turn + taken, shard, slots[shard]))
                room[shard] -= taken
                slots[shard] += taken
                turn += taken
            at += 1
    return plan


def assign_shards(docs: DataFrame, n_shards: int, key: str = "text") -> DataFrame:
    """``docs`` plus ``shard`` and ``slot``, the gapless position in the shard.

    ``key`` names the column whose hash is the document's place on the ring.
    Existing columns ``shard`` and ``slot`` are replaced.  The sorted rows are
    stored once in the shared folder, so their turns stay fixed; leave out of
    ``docs`` what the result doesn't need.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    order = ["place", "text_hash", "source_row"]
    ring = docs.select(
        F.struct(*own).alias("doc"),
        F.pmod(F.xxhash64(key), F.lit(PLACES)).cast("int").alias("place"),
        F.xxhash64(key, F.lit("order")).alias("text_hash"),
        F.monotonically_increasing_id().alias("source_row"),
    )
    ordered = ring.repartitionByRange(*order).sortWithinPartitions(*order)
    # The row number counts up within a partition, whose number is in the upper bits.
    ordered = write_scratch(ordered.select("doc", "place", F.monotonically_increasing_id().alias("row")), "ring")

    part = F.shiftright("row", 33)
    pieces = ordered.groupBy("place", part.alias("part")).agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    # One row per place and one more per partition border.
    pieces = sorted(pieces.collect(), key=lambda r: (r.place, r.part))
    counts: dict[int, int] = {}
    turns = []
    for piece in pieces:
        before = counts.get(piece.place, 0)
        turns.append((piece.place, piece.part, before - piece.first_row))
        counts[piece.place] = before + piece.n
    plan: dict[int, list] = {}
    for place, *stretch in walk(counts, n_shards):
        plan.setdefault(place, []).append(stretch)
    rows = [
        {"place": place, "part": at, "offset": offset, "stretches": [dict(zip(("first", "end", "shard", "slot"), x)) for x in plan[place]]}
        for place, at, offset in turns
    ]
    schema = "array<struct<place: int, part: long, offset: long, stretches: array<struct<first: long, end: long, shard: int, slot: long>>>>"
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))

    turn = F.col("row") + F.col("offset")
    stretch = F.get(F.filter("stretches", lambda s: (s["first"] <= turn) & (turn < s["end"])), 0)
    placed = ordered.withColumn("part", part).join(F.broadcast(table), ["place", "part"]).select("doc", turn.alias("turn"), stretch.alias("to"))
    return placed.select("doc.*", F.col("to.shard").alias("shard"), (F.col("to.slot") + F.col("turn") - F.col("to.first")).alias("slot"))


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose document counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    placed = assign_shards(docs, 16, key="text_hash")
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
