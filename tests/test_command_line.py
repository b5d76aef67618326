"""The command line runs the pipeline steps end to end."""

from __future__ import annotations

import glob
import os

from shelfscope.__main__ import build_parser, run
from shelfscope.session import run_dir


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_split_all_and_reports_all(spark, small_dir):
    root = run_dir(spark, "command_line_all")
    lines = os.path.join(small_dir, "listing_lines.parquet")
    run(build_parser().parse_args(["land-lines", "--lines", lines, "--raw", f"{root}/raw", "--rejects", f"{root}/rej"]), spark)
    run(build_parser().parse_args(["split", "--raw", f"{root}/raw", "--store", f"{root}/store", "--all"]), spark)
    run(build_parser().parse_args(["reports", "--store", f"{root}/store", "--reports", f"{root}/rep", "--stage", f"{root}/st", "--all"]), spark)
    slugs = {os.path.basename(p) for p in glob.glob(os.path.join(local(root), "rep", "category_slug=*"))}
    assert len(slugs) > 10
