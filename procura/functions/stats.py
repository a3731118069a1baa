"""Exact order statistics without gathering a column in one place.

``exact_quantiles`` finds the exact values at given ranks by repeated
histogram refinement: each pass is one distributed ``groupBy`` over bucket
numbers (partially aggregated on the map side) that returns at most
``buckets`` counts per wanted rank to the driver.  The bucket holding the rank
becomes the next search range, so a decimal column spanning 10^13 units needs
about five passes whatever the row count.  Spark's exact ``percentile``
instead keeps a map of every distinct value in a single buffer.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _scale_of(dtype: T.DataType) -> int:
    if isinstance(dtype, T.DecimalType):
        return dtype.scale
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return 0
    raise TypeError(f"exact quantiles need an integral or decimal column, not {dtype}")


def _keys(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The non-null values as order-preserving integers (decimals scaled by 10^scale)."""
    scale = _scale_of(df.schema[column].dataType)
    unit = 10 ** scale
    key = (F.col(column) * F.lit(unit)).cast("bigint") if scale else F.col(column).cast("bigint")
    return df.select(key.alias("k")).filter(F.col("k").isNotNull()), unit


def _bounds(vals: DataFrame) -> tuple[int, int | None, int | None]:
    row = vals.agg(F.count(F.lit(1)).alias("n"), F.min("k").alias("lo"), F.max("k").alias("hi")).first()
    return int(row["n"]), row["lo"], row["hi"]


def exact_ranks(df: DataFrame, column: str, ranks: list[int], buckets: int = 1024,
                bounds: tuple[int, int | None, int | None] | None = None) -> tuple[int, dict[int, Decimal]]:
    """Values at 0-based ``ranks`` of the non-null ``column`` in ascending order.

    Returns ``(n, {rank: value})``; ranks outside ``[0, n)`` are left out.
    ``bounds`` (count, min and max key) may be passed when already known.
    """
    vals, unit = _keys(df, column)
    n, lo0, hi0 = bounds or _bounds(vals)
    if n == 0:
        return 0, {}
    # search state per rank: [lo, hi, rows below lo]
    state = {r: [int(lo0), int(hi0), 0] for r in set(ranks) if 0 <= r < n}
    found: dict[int, int] = {}
    while len(found) < len(state):
        open_ranks = [r for r in state if r not in found]
        widths = {r: max(1, math.ceil((state[r][1] - state[r][0] + 1) / buckets)) for r in open_ranks}
        probes = []
        for i, r in enumerate(open_ranks):
            lo, hi, _ = state[r]
            inside = F.col("k").between(lo, hi)
            probes.append(F.when(inside, F.struct(F.lit(i).alias("t"),
                                                  F.floor((F.col("k") - lo) / widths[r]).cast("bigint").alias("b"))))
        hist = (vals.select(F.explode(F.filter(F.array(*probes), lambda x: x.isNotNull())).alias("p"))
                .groupBy("p.t", "p.b").count().collect())
        counts: dict[int, dict[int, int]] = {}
        for h in hist:
            counts.setdefault(int(h["t"]), {})[int(h["b"])] = int(h["count"])
        for i, r in enumerate(open_ranks):
            lo, hi, below = state[r]
            w = widths[r]
            acc = below
            for b in sorted(counts.get(i, {})):
                c = counts[i][b]
                if acc + c > r:
                    new_lo = lo + b * w
                    state[r] = [new_lo, min(hi, new_lo + w - 1), acc]
                    break
                acc += c
            if w == 1 or state[r][0] == state[r][1]:
                found[r] = state[r][0]
    return n, {r: Decimal(v) / unit for r, v in found.items()}


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> dict[float, Decimal | None]:
    """Linear-interpolated quantiles at position ``p * (n - 1)``, exactly.

    Matches the usual "linear" definition (numpy's default, SQL's
    ``percentile_cont``).  Returns None for every p when the column is empty.
    """
    positions = {p: Decimal(str(p)) for p in probs}
    bounds = _bounds(_keys(df, column)[0])
    n = bounds[0]
    if n == 0:
        return {p: None for p in probs}
    wanted = set()
    for p in probs:
        pos = positions[p] * (n - 1)
        wanted.add(int(math.floor(pos)))
        wanted.add(int(math.ceil(pos)))
    _, values = exact_ranks(df, column, sorted(wanted), bounds=bounds)
    out: dict[float, Decimal | None] = {}
    for p in probs:
        pos = positions[p] * (n - 1)
        r0 = int(math.floor(pos))
        r1 = int(math.ceil(pos))
        frac = pos - r0
        out[p] = values[r0] + (values[r1] - values[r0]) * frac
    return out
