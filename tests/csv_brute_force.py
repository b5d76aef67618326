"""A plain-Python reading of landed CSV lines, used to check the Spark landing jobs.

Slow and single-process on purpose: it is the brute-force statement of what
the typed read returns.
"""

from __future__ import annotations

import csv
import io
import math
import re

COLUMNS = [
    "asin", "title", "imgUrl", "productURL", "stars", "reviews", "price",
    "listPrice", "categoryName", "isBestSeller", "boughtInLastMonth",
]
HEADER = ",".join(COLUMNS)
KINDS = ["s", "s", "s", "s", "d", "i", "d", "d", "s", "b", "i"]

_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def parse_value(text: str | None, kind: str):
    if text is None or text == "":
        return None
    if kind == "s":
        return text
    if kind == "i":
        if _INT.match(text):
            v = int(text)
            return v if -(2**31) <= v < 2**31 else None
        return None
    if kind == "d":
        if text == "NaN":
            return math.nan
        if text == "Inf":
            return math.inf
        if text == "-Inf":
            return -math.inf
        return float(text) if _DEC.match(text) else None
    if kind == "b":
        low = text.lower()
        return {"true": True, "false": False}.get(low)
    raise ValueError(kind)


def split_fields(record: str) -> list[str | None]:
    fields = next(csv.reader(io.StringIO(record)), [])
    return [f if f != "" else None for f in fields]


def typed_row(fields: list[str | None]) -> tuple:
    padded = (fields + [None] * len(COLUMNS))[: len(COLUMNS)]
    return tuple(parse_value(t, k) for t, k in zip(padded, KINDS))


def files(lines) -> dict[int, list[str]]:
    """File id to its lines in order, trailing carriage returns removed."""
    by_file: dict[int, list[tuple[int, str]]] = {}
    for file_id, line_no, line in lines:
        by_file.setdefault(file_id, []).append((line_no, line))
    return {f: [re.sub("\r$", "", t) for _, t in sorted(v)] for f, v in by_file.items()}


def valid(text_lines: list[str]) -> bool:
    return bool(text_lines) and text_lines[0] == HEADER


def open_record(text: str) -> bool:
    """Records whose values are not pinned down: backslash quotes or unbalanced quotes."""
    return '\\"' in text or text.count('"') % 2 == 1


def typed_records(lines) -> list[tuple]:
    """One record per non-blank line after a valid header: (file_id, fields...)."""
    out = []
    for file_id, text_lines in files(lines).items():
        if not valid(text_lines):
            continue
        for t in text_lines[1:]:
            if t != "":
                out.append((file_id,) + typed_row(split_fields(t)))
    return out


def multiline_records(lines) -> list[tuple[int, str, tuple]]:
    """Records of valid files where quoted fields may span lines: (file_id, text, row)."""
    out = []
    for file_id, text_lines in files(lines).items():
        if not valid(text_lines):
            continue
        body = "\n".join(text_lines[1:]) + "\n"
        reader = csv.reader(io.StringIO(body, newline=""))
        for fields in reader:
            if not fields or fields == [""]:
                continue
            raw = [f if f != "" else None for f in fields]
            out.append((file_id, "\x1f".join(fields), (file_id,) + typed_row(raw)))
    return out
