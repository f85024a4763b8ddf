"""Column expressions shared across jobs.

Everything here builds a JVM-side ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Dashboard trend thresholds: popularity bounds and release-date cut-offs.
GROWING_MIN_POPULARITY = 70        # growing: popularity strictly above
GROWING_RELEASED_FROM = "2023-01-01"
STEADY_POPULARITY = (30, 70)       # steady: inclusive range
DECLINING_MAX_POPULARITY = 30      # declining: popularity strictly below ...
DECLINING_RELEASED_BEFORE = "2022-01-01"  # ... or released before this day

#: Regex for Unicode white space at either end of a string (Java regex, Unicode classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text that is exactly a valid ``YYYY-MM-DD`` calendar date; anything else is NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, fmt))


def release_date(c="album_release_date") -> Column:
    """The chart row's release date: ``album_release_date`` when it is a valid full date."""
    return strict_date(c)


def utrim(c) -> Column:
    """Trim Unicode white space (space, tab, newline, no-break space, ...) at both ends."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def clean_text(c) -> Column:
    """Trimmed text, with the literal ``nan`` read as missing; an empty result stays empty."""
    t = utrim(c)
    return F.when(t != F.lit("nan"), t)


def finite(c) -> Column:
    """The value when it is a finite number, else NULL (NaN and both infinities are missing)."""
    c = col_(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_even(c, digits: int) -> Column:
    """Round like NumPy: ``rint(x * 10^d) / 10^d`` (half to even on the binary value)."""
    scale = float(10 ** digits)
    return F.rint(col_(c).cast("double") * F.lit(scale)) / F.lit(scale)


def short_label(c, width: int = 30) -> Column:
    """Text cut to ``width`` code points with ``...`` appended when it is longer."""
    c = col_(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def num_artists(c="artists") -> Column:
    """Number of credited artists: commas in the credit plus one."""
    return (F.regexp_count(col_(c), F.lit(",")) + F.lit(1)).cast("int")


def is_growing(popularity="popularity", release="release_date") -> Column:
    return (col_(popularity) > GROWING_MIN_POPULARITY) & (
        col_(release) >= F.lit(GROWING_RELEASED_FROM).cast("date"))


def is_steady(popularity="popularity") -> Column:
    lo, hi = STEADY_POPULARITY
    return col_(popularity).between(lo, hi)


def is_declining(popularity="popularity", release="release_date") -> Column:
    # SQL three-valued logic: a NULL side is unknown, so OR holds when either side holds.
    return (col_(popularity) < DECLINING_MAX_POPULARITY) | (
        col_(release) < F.lit(DECLINING_RELEASED_BEFORE).cast("date"))


def trend_predicate(trend: str, popularity="popularity", release="release_date") -> Column:
    if trend == "growing":
        return is_growing(popularity, release)
    if trend == "steady":
        return is_steady(popularity)
    if trend == "declining":
        return is_declining(popularity, release)
    raise ValueError(f"unknown trend {trend!r}")


def true_(c) -> Column:
    """A predicate whose NULL counts as false."""
    return F.coalesce(col_(c), F.lit(False))
