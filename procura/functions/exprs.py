"""Column expressions shared by the procurement operators.

Everything here returns a native Spark ``Column`` so that the operators stay
inside whole-stage code generation: no Python UDFs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifecycle labels of a purchase; the dash is U+2014 (EM DASH).
STATUS_OPEN = "PO Open — Awaiting GR"
STATUS_AWAITING_INVOICE = "GR Done — Awaiting Invoice"
STATUS_BLOCKED = "Invoice Blocked"
STATUS_COMPLETE = "P2P Complete"

DELETED = "X"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(flag: str | Column) -> Column:
    """Relational liveness: the deletion flag is set and is not 'X'.

    A null flag is *not* live, as in SQL where ``NULL <> 'X'`` is unknown.
    """
    c = col(flag)
    return c.isNotNull() & (c != DELETED)


def not_deleted(flag: str | Column) -> Column:
    """Flat-path liveness: only an exact 'X' deletes; null and '' survive."""
    return ~col(flag).eqNullSafe(F.lit(DELETED))


def is_flag(flag: str | Column) -> Column:
    """True only for an exact 'X'; null counts as unset."""
    return col(flag).eqNullSafe(F.lit(DELETED))


def days(end: str | Column, start: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end``; null if either is null."""
    return F.datediff(col(end), col(start))


def false_if_null(cond: Column) -> Column:
    """A boolean that is false, never null, when its inputs are unknown."""
    return F.coalesce(cond, F.lit(False))


def dec(c: str | Column, precision: int = 38, scale: int = 0) -> Column:
    return col(c).cast(f"decimal({precision},{scale})")


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal column as a decimal with many places.

    ``sum / count`` on decimal(28,6) keeps 16 fractional digits, so a later
    half-up rounding to 1 or 2 places sees the exact value (``avg`` stops at
    6 places and could round twice).
    """
    c = col(c)
    return F.try_divide(F.sum(c).cast("decimal(28,6)"), dec(F.count(c), 20, 0))


def round_to(c: Column, places: int, precision: int = 17) -> Column:
    """Half-up rounding of an exact decimal to ``places`` digits."""
    return F.round(c, places).cast(f"decimal({precision},{places})")


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as an exact decimal; null over zero."""
    return F.try_divide(dec(numerator, 20, 0) * F.lit(100), dec(denominator, 20, 0))


def share_pct(numerator: Column, denominator: Column) -> Column:
    """Unrounded percentage as a double; null over zero."""
    return pct(numerator, denominator).cast("double")


def count_true(cond: Column) -> Column:
    """Rows where ``cond`` is true (nulls are not counted)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reporting date as a literal; None means today."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def year_month(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM")


def risk_order(level: str | Column) -> Column:
    """Sort key of a risk level: HIGH first, then MEDIUM, then LOW."""
    c = col(level)
    return F.when(c == "HIGH", 0).when(c == "MEDIUM", 1).when(c == "LOW", 2).otherwise(3)
