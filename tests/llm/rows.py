"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made up for the tests: text with nulls, blanks, odd spaces and characters.
ODD_TEXTS = [
    None, "", " \t\n", "one", "Ünï cödé  x y\u0085z", "a\r\n\r\nb \n\n c\v\fd", "<|endoftext|> in the middle<|endoftext|>",
    "don't  stop, it's 3.14%!  \U0001f600\U0001f600 日本語 テスト", "x" * 5000, "same words again " * 300, "\x00 null byte",
]


def documents(spark, texts, first_id=0):
    return spark.createDataFrame([(first_id + i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
