"""Scalar column expressions shared by the operators (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a zone: `Z` or a +hh:mm / -hh:mm offset, optional fraction.
ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# Statuses that count as having finished the race; anything else (null included) is a DNF.
FINISHED_STATUSES = ("running", "completed")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(s) -> Column:
    """ISO-8601 text with `Z` or an offset → instant; other text or null → null."""
    s = col_(s)
    return F.when(s.rlike(ISO_ZONED), F.to_timestamp(s)).otherwise(F.lit(None).cast("timestamp"))


def is_dnf(status) -> Column:
    """True unless the status is exactly one of the finished statuses (null is a DNF)."""
    status = col_(status)
    return F.coalesce(~status.isin(*FINISHED_STATUSES), F.lit(True))


def nz(x) -> Column:
    """Null for zero: means over history skip zeros as well as nulls."""
    x = col_(x)
    return F.when(x != 0, x)


def clip(x, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; null stays null."""
    x = col_(x)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi))))


def falling_logistic(x, a: float, b: float) -> Column:
    """100 / (1 + exp(a (x - b))): high for small predicted positions."""
    x = col_(x)
    return F.lit(100.0) / (F.lit(1.0) + F.exp(F.lit(float(a)) * (x - F.lit(float(b)))))


def sigmoid(z) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_(z)))


def slug(s) -> Column:
    """Lower-case; each run outside a-z0-9 becomes one dash; outer dashes removed."""
    s = col_(s)
    return F.regexp_replace(F.regexp_replace(F.lower(s), r"[^a-z0-9]+", "-"), r"^-+|-+$", "")


def squash(s) -> Column:
    """Lower-case with all spaces removed, for loose name matching."""
    return F.replace(F.lower(col_(s)), F.lit(" "), F.lit(""))


def strip_ws(s) -> Column:
    """Strip surrounding white space, tabs and other blanks included."""
    return F.regexp_replace(col_(s), r"^\s+|\s+$", "")


def row_hash(columns) -> Column:
    """64-bit hash of the columns that tells a null from a missing neighbour."""
    return F.xxhash64(*columns, *[col_(c).isNull() for c in columns])


def run_stamp(ts) -> Column:
    """`yyyyMMdd_HHmmss` rendering of a run time, used in export folder names."""
    return F.date_format(col_(ts), "yyyyMMdd_HHmmss")
