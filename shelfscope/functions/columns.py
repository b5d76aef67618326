"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and is pushed into scans where Spark can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.schema import DOUBLE_COLUMNS, SCORE_PRICE_OFFSET, SCORE_SCALE, SCRAPE_WINDOW_END


def category_slug(name: Column | str = "categoryName") -> Column:
    """Directory slug of a category: each space (U+0020) becomes ``_``.

    Nothing else changes: case, padding, accents, ``/`` and other white
    space are kept, so ``Garden Tools`` and ``Garden_Tools`` share a slug.
    """
    return F.translate(_col(name), " ", "_")


def value_score(
    stars: Column | str = "stars",
    price: Column | str = "price",
    offset: float = SCORE_PRICE_OFFSET,
    scale: int = SCORE_SCALE,
) -> Column:
    """Rating per unit of price: ``round(stars / (price + offset), scale)``.

    Spark rounds half up on the shortest decimal text of the double, so
    4.1 at 19.99 gives 0.21.  NaN stays NaN; a zero divisor gives null
    rather than failing the job under ANSI mode.
    """
    quotient = F.try_divide(_col(stars), _col(price) + F.lit(float(offset)))
    return F.round(quotient, scale)


def has_required(cols: tuple[str, ...] = ("asin", "title")) -> Column:
    """True when every named column is not null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_positive(cols: tuple[str, ...] = ("stars", "reviews", "price")) -> Column:
    """True when each column is > 0.  Null fails; NaN is above every number.

    NaN is asked for by itself: file statistics leave it out, so a filter on the
    comparison alone could skip a file whose only passing value is NaN.
    """
    cond = F.lit(True)
    for c in cols:
        above = F.col(c) > 0
        cond = cond & (above | F.isnan(c) if c in DOUBLE_COLUMNS else above)
    return cond


def is_non_negative(col: str = "boughtInLastMonth") -> Column:
    """True when the column is >= 0.  Zero passes, null fails."""
    return F.col(col) >= 0


def is_clean(require_category: bool = True) -> Column:
    """The listing validity rule, for use in a filter.

    A row is clean when its category (optionally), id and title are set,
    rating, review count and price are positive and purchases last month
    are zero or more.  The condition is null where a tested value is null,
    which a filter drops; kept as a plain conjunction so Spark pushes each
    part into the Parquet scan.
    """
    cond = has_required() & is_positive() & is_non_negative()
    if require_category:
        cond = F.col("categoryName").isNotNull() & cond
    return cond


def clean_flag(require_category: bool = True) -> Column:
    """The validity rule as a never-null boolean value."""
    return F.coalesce(is_clean(require_category), F.lit(False))


def reject_rules() -> list[tuple[str, Column]]:
    """Each cleaning rule by name, as the condition a row must meet.

    The rules are listed in the order they are checked; a rejected row is
    tagged with the first one it breaks.
    """
    return [
        ("no_category", F.col("categoryName").isNotNull()),
        ("no_asin", F.col("asin").isNotNull()),
        ("no_title", F.col("title").isNotNull()),
        ("stars", F.col("stars") > 0),
        ("reviews", F.col("reviews") > 0),
        ("price", F.col("price") > 0),
        ("bought", F.col("boughtInLastMonth") >= 0),
    ]


def reject_reason() -> Column:
    """Name of the first cleaning rule a row breaks, or null for a clean row."""
    expr = None
    for name, passes in reject_rules():
        broken = ~F.coalesce(passes, F.lit(False))
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def is_late(ts: Column | str = "captured_at") -> Column:
    """True when a timestamp is on or after the close of the scrape window."""
    return _col(ts) >= F.lit(SCRAPE_WINDOW_END)


def strip_cr(line: Column | str = "line") -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
