"""Reusable column expressions (liveness, day counts, exact rounding, shares)."""

from procura.functions.exprs import (
    STATUS_AWAITING_INVOICE,
    STATUS_BLOCKED,
    STATUS_COMPLETE,
    STATUS_OPEN,
    as_of_date,
    count_true,
    days,
    dec,
    exact_mean,
    false_if_null,
    is_flag,
    is_live,
    not_deleted,
    pct,
    risk_order,
    round_to,
    share_pct,
    year_month,
)

__all__ = [
    "STATUS_AWAITING_INVOICE",
    "STATUS_BLOCKED",
    "STATUS_COMPLETE",
    "STATUS_OPEN",
    "as_of_date",
    "count_true",
    "days",
    "dec",
    "exact_mean",
    "false_if_null",
    "is_flag",
    "is_live",
    "not_deleted",
    "pct",
    "risk_order",
    "round_to",
    "share_pct",
    "year_month",
]
