"""Byte-pair encoding and decoding of whole texts, cut at forced boundaries.

A pair of neighbouring bytes that no vocabulary token contains can never be
merged, so a text may be cut between them without changing its ids.  Texts are cut
at every such pair that ends in white space, where the tokenizer's own word
splitting also starts anew.  The fragments, mostly single words, are encoded one by
one and their ids concatenated.  Short fragments recur all the time, so a worker
remembers the ids of those it has met.

The tokenizer is a ``tokenizers`` JSON file with a byte-level BPE model.  A
null text encodes like an empty one: no ids.  Ids travel as binary columns of
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import read_table

# File in TOKENIZER_DIR used when no path is given.
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The split pattern of the byte-level pre-tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WHITE_SPACE = b"\t\n\v\f\r "

# Fragments a worker remembers, about 10 MB, and the longest it remembers, in bytes.
KNOWN_FRAGMENTS = 1 << 16
KNOWN_BYTES = 32

# Texts whose ids are held one by one before they are put together.
HELD_TEXTS = 500


def byte_of_character() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class FragmentCodec:
    """Encodes and decodes texts by fragments."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_of = byte_of_character()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("fragments", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens=special)
        self.special = [t.encode() for t in special]
        contents = tokens | {t.encode(): i for t, i in special.items()}
        self.token_bytes = [b""] * (max(contents.values()) + 1)
        inside = np.zeros((256, 256), bool)
        for token, i in contents.items():
            self.token_bytes[i] = token
            inside[list(token[:-1]), list(token[1:])] = True
        spaces = list(WHITE_SPACE)
        self.forced = np.zeros((256, 256), bool)
        self.forced[:, spaces] = ~inside[:, spaces]
        self.forced[spaces, :] = False
        self.known: dict[bytes, bytes] = {}

    def fragments(self, data: bytes) -> list[bytes]:
        """``data`` cut at all forced boundaries."""
        codes = np.frombuffer(data, np.uint8)
        cuts = [0, *(np.flatnonzero(self.forced[codes[:-1], codes[1:]]) + 1).tolist(), len(data)]
        return [data[start:end] for start, end in zip(cuts, cuts[1:])]

    def encode_fragment(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if any(token in fragment for token in self.special):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str | None) -> bytes:
        known, found = self.known, []
        for fragment in self.fragments((text or "").encode()):
            ids = known.get(fragment)
            if ids is None:
                ids = self.encode_fragment(fragment)
                if len(fragment) <= KNOWN_BYTES:
                    if len(known) >= KNOWN_FRAGMENTS:
                        known.clear()
                    known[fragment] = ids
            found.append(ids)
        return b"".join(found)

    def encode_whole(self, text: str | None) -> bytes:
        """The same ids as :meth:`encode`, found in one call, which is faster where many words are rare."""
        text = text or ""
        if any(token in text for token in self.encoding.special_tokens_set):
            return self.encode(text)
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def decode(self, ids: bytes | None) -> str:
        token_bytes = self.token_bytes
        return b"".join([token_bytes[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(path: str | None = None) -> FragmentCodec:
    """The worker's codec for the tokenizer file at ``path``, loaded once."""
    return FragmentCodec(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


def encoded(text: Column, path: str | None = None) -> Column:
    """The token ids of ``text`` as binary."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(path)
        parts = [texts[start : start + HELD_TEXTS] for start in range(0, len(texts), HELD_TEXTS)]
        found = [pa.array([own.encode(t.as_py()) for t in part], pa.binary()) for part in parts]
        return pa.concat_arrays([pa.array([], pa.binary()), *found])

    return encode(text)


def decoded(ids: Column, path: str | None = None) -> Column:
    """The text that token ids in binary form stand for."""

    @F.pandas_udf("string")
    def decode(all_ids: pd.Series) -> pd.Series:
        own = codec(path)
        return pd.Series([own.decode(i) for i in all_ids], dtype=object)

    return decode(ids)


def with_token_ids(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (binary) and ``n_tokens`` of the column ``text``.

    Existing columns of these names are replaced.  Every row comes back, in
    any number of copies; rows with a null or empty text have no ids.
    """
    ids = docs.withColumn("token_ids", encoded(F.col("text"), path))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = with_token_ids(docs).withColumn("decoded", decoded(F.col("token_ids")))
    return both.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
