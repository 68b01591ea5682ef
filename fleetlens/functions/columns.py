"""Scalar ``Column`` helpers.

They reproduce NumPy/pandas numerics exactly where the scores depend on it:
``clip`` maps null and NaN to null (Spark's ``greatest``/``least`` would turn
them into a bound) and ``r2`` rounds half to even on ``x * 100`` like
``numpy.round``, which neither ``round`` (half up) nor ``bround`` (exact
decimal) does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_number(x) -> Column:
    """True when ``x`` is neither null nor NaN."""
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c)


def clip(x, lo: float = 0.0, hi: float = 100.0, valid: Column | None = None) -> Column:
    """Bound ``x`` to [lo, hi]; a null or NaN input gives null.

    ``valid`` may state when ``x`` is a number in terms of its (cheap) inputs;
    then ``x`` is referenced once, which keeps nested clips linear in size
    when Catalyst substitutes them into pushed-down filters.
    """
    c = _col(x)
    ok = is_number(c) if valid is None else valid
    return F.when(ok, F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi))))


def all_numbers(*cols: str) -> Column:
    """True when every named column is neither null nor NaN."""
    out = None
    for c in cols:
        out = is_number(c) if out is None else out & is_number(c)
    return out


def rnd(x, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals, as ``numpy.round`` does."""
    scale = float(10 ** digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def r2(x) -> Column:
    """Round half to even at 2 decimals."""
    return rnd(x, 2)


def fixed(x, digits: int = 2) -> Column:
    """Text of ``x`` with ``digits`` decimals, after ``rnd`` (NumPy's rounding).

    Python's own format rounds the exact binary value instead, so the two can
    differ in the last digit where ``x * 10**digits`` lands on a half (2.675).
    """
    c = _col(x)
    return F.when(c.isNotNull(), F.format_string(f"%.{digits}f", rnd(c, digits)))


def signed_fixed(x, digits: int = 2) -> Column:
    """Like ``fixed`` with a leading plus sign above zero only (``+3.20``, ``0.00``, ``-1.50``)."""
    return F.concat(F.when(_col(x) > F.lit(0), F.lit("+")).otherwise(F.lit("")), fixed(x, digits))


def safe_div(num, den) -> Column:
    """``num / den``, null when the divisor is zero or null (never an ANSI error)."""
    return F.try_divide(_col(num), _col(den))


def correlation(x, y) -> Column:
    """Pearson's r of two columns, as an aggregate over rows where both are numbers; null if either is constant."""
    both = is_number(x) & is_number(y)
    a, b = (F.when(both, _col(c).cast("double")) for c in (x, y))
    return safe_div(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


HMS_PATTERN = r"^(\d+):([0-5]\d):([0-5]\d)$"


def hms_to_seconds(x) -> Column:
    """Seconds in an ``H:MM:SS`` text whose hours may exceed 24; unreadable gives null."""
    c = F.trim(_col(x))
    hours = F.regexp_extract(c, HMS_PATTERN, 1).try_cast("long")
    minutes = F.regexp_extract(c, HMS_PATTERN, 2).try_cast("long")
    seconds = F.regexp_extract(c, HMS_PATTERN, 3).try_cast("long")
    total = hours * F.lit(3600) + minutes * F.lit(60) + seconds
    return F.when(c.rlike(HMS_PATTERN), total)


def lenient_double(x) -> Column:
    """Read a number that may arrive as text, with a decimal comma, or as junk like ``--`` or ``NaN``."""
    text = F.trim(_col(x).cast("string"))
    number = F.regexp_replace(text, ",", ".").try_cast("double")
    return F.when(~F.isnan(number), number)


def driver_key(x) -> Column:
    """Canonical driver key: trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(_col(x)))


def fixed_id(prefix: str, n, width: int) -> Column:
    """``prefix`` plus ``n`` zero-padded to ``width`` digits, growing past it like ``zfill``."""
    return F.format_string(f"{prefix}%0{width}d", _col(n))
