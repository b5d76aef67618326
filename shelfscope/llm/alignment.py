"""Alignment of two tokenizers' tokens on the same texts.

Side A is a byte-level BPE tokenizer, side B a sentencepiece model.  B puts a space
before each text, so A encodes the text behind a space; both then cover the same
bytes.  In each batch of documents, ``merge_asof`` finds for every token the other
side's token that covers its first byte.  Both directions together give all pairs
of tokens that overlap.  Pairs that also end together are links: after each, both
sides start anew, so links cut the tokens into groups that stand for equal bytes.

Over a whole corpus, links are counted by their pair of ids.  Of two linked tokens,
the shorter is an ending of the longer, so the number of different pairs is at most
the number of bytes in both vocabularies, however large the corpus is; that makes
the table of counts safe to broadcast.

A text that is null or empty, or that a tokenizer does not give back byte for byte
(such as one with the character U+2581, which B uses for spaces), has no tokens.
Strings of special tokens inside texts are plain text.  Repeated rows are each
aligned and counted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.broadcast import write_scratch
from shelfscope.llm.bpe import codec
from shelfscope.session import read_table

# File in TOKENIZER_DIR used for side B when no path is given.
DEFAULT_PIECES = "piece_bpe_32k.model"

# Characters aligned at once; a longer text is aligned by itself.
SLICE_CHARACTERS = 1 << 19

PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32())])
# What is known of a text's alignment, with its type in Spark.
FIELDS = {
    "n_a": "int",
    "n_b": "int",
    "n_links": "int",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "array<struct<a: int, b: int>>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
}


class Side:
    """One tokenizer: how it encodes, each id's bytes, and its ids in decimal with a mark behind."""

    def __init__(self, encode, token_bytes: Sequence[bytes], closing: str):
        self.encode, self.token_bytes = encode, list(token_bytes)
        self.lengths = np.array([len(t) for t in self.token_bytes])
        ids = range(len(self.token_bytes))
        self.decimal = np.array([f"{i}," for i in ids] + [f"{i}{closing}" for i in ids], object)

    def gives_back(self, ids: list[int], data: bytes) -> bool:
        return b"".join([self.token_bytes[i] for i in ids]) == data


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = pieces.id_to_piece(i)
    return bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=2)
def sides(a_path: str | None, b_path: str | None) -> tuple[Side, Side]:
    """The worker's two tokenizers, loaded once."""
    a = codec(a_path)
    b = sentencepiece.SentencePieceProcessor(model_file=b_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES))
    return (
        Side(lambda texts: [a.encoding.encode_ordinary(" " + t) for t in texts], a.token_bytes, "|"),
        Side(lambda texts: b.encode(texts, num_threads=1), [piece_bytes(b, i) for i in range(b.get_piece_size())], ";"),
    )


def lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def align_texts(texts: list[str | None], a: Side, b: Side, fields: Sequence[str]) -> pa.StructArray:
    """The ``fields`` of each text's alignment."""
    texts = [t or "" for t in texts]
    encoded = []
    for text, a_ids, b_ids in zip(texts, a.encode(texts), b.encode(texts)):
        data = b" " + text.encode()
        same = bool(text) and a.gives_back(a_ids, data) and b.gives_back(b_ids, data)
        encoded.append((a_ids, b_ids) if same else ([], []))

    # Tokens of all texts in a row, as tables with their document and bytes.
    ids, sizes, byte_ends, tables = [], [], [], []
    for at, side in enumerate((a, b)):
        sizes.append(np.array([len(pair[at]) for pair in encoded]))
        ids.append(np.array([i for pair in encoded for i in pair[at]], np.int32))
        lengths = side.lengths[ids[at]]
        ends = lengths.cumsum()
        byte_ends.append(ends)
        doc = np.repeat(np.arange(len(texts)), sizes[at])
        tables.append(pd.DataFrame({"doc": doc, "start": ends - lengths, "ab"[at]: np.arange(len(ends))}))

    # Each pair of overlapping tokens once, in text order.
    n_b = max(len(ids[1]), 1)
    covering = [pd.merge_asof(x, y, on="start", by="doc") for x, y in (tables, tables[::-1])]
    found = np.sort(np.concatenate([c.a.to_numpy(np.int64) * n_b + c.b.to_numpy(np.int64) for c in covering]), kind="stable")
    overlaps = np.divmod(found[np.diff(found, prepend=-1) > 0], n_b)
    together = byte_ends[0][overlaps[0]] == byte_ends[1][overlaps[1]]
    links = [tokens[together] for tokens in overlaps]

    # Every group in turn: its A tokens, then its B tokens.
    places, decimals = [], []
    for at, side in enumerate((a, b)):
        last = np.zeros(len(ids[at]), np.int64)
        last[links[at]] = 1
        places.append(2 * (last.cumsum() - last) + at)
        decimals.append(side.decimal[ids[at] + last * len(side.lengths)])
    ordered = np.concatenate(decimals)[np.argsort(np.concatenate(places), kind="stable")].tolist()
    ends = (sizes[0] + sizes[1]).cumsum()
    groups = ["".join(ordered[end - n : end])[:-1] for end, n in zip(ends, sizes[0] + sizes[1])]

    docs = tables[0].doc.to_numpy()
    n_overlaps, n_links = (np.bincount(docs[tokens[0]], minlength=len(texts)) for tokens in (overlaps, links))

    def pairs(a_side: np.ndarray, b_side: np.ndarray, n: np.ndarray) -> pa.ListArray:
        return lists(pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a_side, b_side)], fields=list(PAIR)), n)

    first = [n.cumsum() - n for n in sizes]
    columns = {
        "n_a": lambda: pa.array(sizes[0].astype(np.int32)),
        "n_b": lambda: pa.array(sizes[1].astype(np.int32)),
        "n_links": lambda: pa.array(n_links.astype(np.int32)),
        "a_ids": lambda: lists(pa.array(ids[0]), sizes[0]),
        "b_ids": lambda: lists(pa.array(ids[1]), sizes[1]),
        "overlaps": lambda: pairs(*[overlaps[at] - first[at][docs[overlaps[0]]] for at in (0, 1)], n_overlaps),
        "links": lambda: pairs(ids[0][links[0]], ids[1][links[1]], n_links),
        "groups": lambda: pa.array(groups, pa.string()),
    }
    return pa.StructArray.from_arrays([columns[f]() for f in fields], list(fields))


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Stretches of ``texts`` of about ``SLICE_CHARACTERS``."""
    start = held = 0
    for at, text in enumerate(texts):
        if held and held + len(text or "") > SLICE_CHARACTERS:
            yield start, at
            start, held = at, 0
        held += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def align(
    docs: DataFrame, fields: Sequence[str] = tuple(FIELDS), a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """``docs`` with the struct ``alignment`` in place of ``text``; it has those of these ``fields``:

    * ``n_a``, ``n_b``, ``n_links``: how many tokens and links there are;
    * ``a_ids``, ``b_ids``: the token ids of both sides;
    * ``overlaps``: positions, from 0, of all tokens that share bytes;
    * ``links``: the ids of the tokens that end together, in text order;
    * ``groups``: the ids between links, as in ``a1,a2|b1;a3|b2,b3``.

    An existing column ``alignment`` is replaced.
    """
    own = F.struct(*[c for c in docs.columns if c not in ("text", "alignment")], F.lit(0).alias("_"))
    rows = docs.select(own.alias("doc"), "text")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = sides(a_path, b_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in slices(texts):
                columns = [batch.column(0).slice(start, end - start), align_texts(texts[start:end], a, b, fields)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "alignment"])

    types = ", ".join(f"{f}: {FIELDS[f]}" for f in fields)
    found = rows.mapInArrow(aligned, f"doc {rows.schema['doc'].dataType.simpleString()}, alignment struct<{types}>")
    return found.select("doc.*", "alignment").drop("_")


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids in the array column ``links`` is linked: ``a, b, n`` and ``best``.

    ``best`` marks the pairs that no other pair of the same B id exceeds.
    """
    counts = links.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("n"))
    counts = write_scratch(counts, "pair_counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    return counts.join(F.broadcast(highest), "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment in numbers, and how usual its links are in the whole corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = F.col("alignment.groups")
    aligned = align(docs, ["n_a", "n_b", "n_links", "links", "groups"]).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        *[F.col(f"alignment.{n}").cast("long").alias(n) for n in ("n_a", "n_b", "n_links")],
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
        "alignment.links",
    )
    aligned = write_scratch(aligned, "aligned")
    linked = aligned.select("row", F.inline("links")).join(F.broadcast(pair_counts(aligned)), ["a", "b"])
    usual = linked.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return aligned.join(usual, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
