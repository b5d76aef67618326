"""Column helpers for working on a text's words inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java pattern of the characters between words: space and \t to \r.
WHITE_SPACE = r"[ \t-\r]+"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Without this, an expression used inside a lambda over an array may be
    computed anew for every element.
    """
    return F.get(F.transform(F.array(value), use), 0)


def words_between(text: Column, separators: str) -> Column:
    """The words of ``text``: what is left between matches of ``separators``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def run_hashes(words: Column, n: int) -> Column:
    """A 64-bit hash of each run of ``n`` neighbouring words, by the run's position; none if there are fewer."""

    def runs(hashes: Column) -> Column:
        each = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - n),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(n)]),
        )
        return F.when(F.size(hashes) >= n, each).otherwise(F.array().cast("array<bigint>"))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), runs)
