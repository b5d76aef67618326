"""Encoding, token files and token counts against the tokenizer libraries."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents
from tokenizers import Tokenizer, models

from shelfscope.llm import bpe, token_counts, token_files
from shelfscope.session import read_table, run_dir


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def texts(spark, tiny_dir):
    return ODD_TEXTS + [r.text for r in read_table(spark, tiny_dir, "documents").select("text").collect()]


def test_ids_and_decoded_text_equal_the_library(spark, library, texts):
    rows = bpe.with_token_ids(documents(spark, texts)).withColumn("decoded", bpe.decoded(F.col("token_ids"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_texts_are_cut_at_white_space_only(library):
    codec = bpe.codec()
    text = "Some words, and more.\n\n  New line\tétc. " * 200
    fragments = codec.fragments(text.encode())
    assert b"".join(fragments) == text.encode() and len(fragments) > 5
    assert all(f[:1].isspace() and not g[-1:].isspace() for g, f in zip(fragments, fragments[1:]))
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_any_mix_of_spaces_and_signs_equals_the_library(library):
    codec = bpe.codec()
    pick = np.random.default_rng(3)
    parts = [" ", "  ", "\t", "\n", "\r\n", "\u00a0", "\u3000", "\u0085", "a", "don't", "12", "é", "...", "日本", "\U0001f600", "<|endoftext|>"]
    for _ in range(300):
        text = "".join(pick.choice(parts, 12))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.encode_whole(text) == codec.encode(text)


def test_clashing_columns_are_replaced(spark):
    docs = documents(spark, ["a b"]).withColumn("token_ids", F.lit(1)).withColumn("n_tokens", F.lit("x"))
    assert bpe.with_token_ids(docs).first().n_tokens == 2


@pytest.mark.parametrize("n", [0, 1, token_files.BLOCK_TOKENS, token_files.BLOCK_TOKENS + 3])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
    counts, planes = token_files.to_planes(ids)
    assert np.array_equal(token_files.from_planes(n, counts, planes), ids)


def test_token_files_return_all_documents_in_order(spark, library, texts):
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    path = f"{run_dir(spark, 'test')}/ids"
    token_files.write_token_files(docs, path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    start = 0
    for row in rows:
        text = "" if row.doc_id is None else texts[row.doc_id] or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_token_files_of_no_documents(spark):
    path = f"{run_dir(spark, 'test')}/ids"
    token_files.write_token_files(documents(spark, []), path, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_token_counts_equal_the_library_split(spark, texts):
    scores = token_counts.read_piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_PIECES))
    library = Tokenizer(models.Unigram([("<unk>", -1e4), *scores.items()], 0, False))
    counts = documents(spark, texts).withColumn("n", token_counts.token_count(F.col("text"))).collect()
    compared = 0
    for row in counts:
        words = [w.decode() for w in (row.text or "").encode().split()]
        if all(c in scores for w in words for c in w):
            assert row.n == sum(len(library.encode(token_counts.WORD_MARK + w, add_special_tokens=False).ids) for w in words)
            compared += 1
    assert compared > 100


def test_uncovered_characters_cost_their_bytes():
    counter = token_counts.WordTokenCounts({"▁": -1.0, "a": -2.0, "▁a": -2.5})
    assert counter.count("a") == 1
    assert counter.count("é a") == 3 + 1
    assert counter.count(None) == counter.count(" \n") == 0


def test_encoding_rare_words_takes_little_memory():
    codec = bpe.codec()
    codec.known.clear()
    tracemalloc.start()
    for start in range(0, 200_000, 1000):
        codec.encode(" ".join(f"word{i}" for i in range(start, start + 1000)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 16 << 20
