"""Exact half-up rounding of a quotient, written as DuckDB SQL text.

DuckDB divides decimals in floating point, so ``round(a / b, 2)`` can round an
exact tie down.  ``rounded_quotient`` scales both operands to integers and
rounds with integer division instead.
"""

from __future__ import annotations


def rounded_quotient(x: str, y: str, places: int, scale: int = 0) -> str:
    """SQL for ``x / y`` rounded half away from zero to ``places`` digits.

    ``scale`` is the largest number of fractional digits of ``x`` and ``y``;
    multiplying by ``10**scale`` makes both integers.  Null when ``y`` is 0.
    """
    n = f"CAST(({x}) * {10 ** (places + scale)} AS HUGEINT)"
    d = f"CAST(nullif(({y}), 0) * {10 ** scale} AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return f"(CAST({q} AS DOUBLE) / {10 ** places})"
