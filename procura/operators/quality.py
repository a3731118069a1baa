"""Integrity audits of the typed tables and profiles of the delivered extracts.

The tables are loaded as they are; key and reference rules become reports
instead of insert-time rejections, so nothing is lost and every problem is
visible.  Keys compare as exact text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions import count_true, share_pct
from procura.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def key_text(cols: list[str]) -> Column:
    """Key parts as text joined by '|', a null part written as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated or incomplete primary-key values, with whether their rows are identical.

    Keys are counted first (a cheap, partially aggregated pass over the key
    columns only); whole rows are compared only for the flagged keys, by
    their smallest and largest whole row, so no group is ever collected.
    """
    parts = []
    for name, keys in PRIMARY_KEYS.items():
        if name not in tables:
            continue
        df = tables[name]
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
        flagged = counts.filter(_any_null(keys) | (F.col("row_count") > 1))
        k = flagged.select([F.col(c).alias(f"_key_{c}") for c in keys])
        on = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k[f"_key_{c}"]) for c in keys])
        rows = df.join(k, on, "left_semi")
        whole = F.struct(*[F.col(c) for c in df.columns])
        per_key = (rows.groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("row_count"), F.min(whole).alias("_lo"), F.max(whole).alias("_hi")))
        parts.append(per_key.select(
            F.lit(name).alias("table_name"), key_text(keys).alias("key_value"),
            F.when(_any_null(keys), "null key").otherwise("repeated").alias("issue"),
            "row_count", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))
    return _union_all(parts)


def _broken(child: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str], flag: str) -> DataFrame:
    """``child`` plus a boolean column ``flag``: all FK parts set and no parent row matches."""
    keys = parent.select([F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)]).distinct()
    keys = keys.withColumn(f"_hit{flag}", F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_p{i}") for i, c in enumerate(cols)])
    joined = child.join(keys, cond, "left")
    complete = ~_any_null(cols)
    return (joined.withColumn(flag, complete & F.col(f"_hit{flag}").isNull())
            .drop(f"_hit{flag}", *[f"_p{i}" for i in range(len(cols))]))


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose complete foreign key matches no parent row; one row per broken key."""
    parts = []
    for child, cols, parent, parent_cols in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select([F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
        missing = tables[child].filter(~_any_null(cols)).join(keys, cols, "left_anti")
        parts.append(missing.select(F.lit(child).alias("child_table"), F.lit(",".join(cols)).alias("foreign_key"),
                                    key_text(PRIMARY_KEYS[child]).alias("child_key"),
                                    key_text(cols).alias("missing_value")))
    return _union_all(parts)


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows with a repeated key, rows with a null key part, orphan rows."""
    parts = []
    for name, keys in PRIMARY_KEYS.items():
        df = tables[name]
        fks = [(cols, parent, pcols) for child, cols, parent, pcols in FOREIGN_KEYS if child == name]
        flagged = df
        flags = []
        for i, (cols, parent, pcols) in enumerate(fks):
            flagged = _broken(flagged, cols, tables[parent], pcols, f"_fk{i}")
            flags.append(F.col(f"_fk{i}"))
        orphan = reduce(lambda a, b: a | b, flags) if flags else F.lit(False)
        per_key = (flagged.withColumn("_orphan", orphan)
                   .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), count_true(F.col("_orphan")).alias("o")))
        parts.append(per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(~_any_null(keys) & (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("bigint").alias("repeated_key_rows"),
            F.coalesce(F.sum(F.when(_any_null(keys), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
            F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return _union_all(parts)


def extract_profile(staged: dict[str, DataFrame]) -> DataFrame:
    """Record count per extract, plus PO spend, receipt on-time share, invoice blocked
    share and surplus invoice records where they apply (null elsewhere)."""
    def row(name: str, df: DataFrame, spend=None, on_time=None, blocked=None, surplus=None) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("record_count"),
            (spend if spend is not None else F.lit(None)).cast("decimal(23,2)").alias("total_spend"),
            (on_time if on_time is not None else F.lit(None)).cast("double").alias("on_time_pct"),
            (blocked if blocked is not None else F.lit(None)).cast("double").alias("blocked_pct"),
        ).select(F.lit(name).alias("extract"), "*")

    po = row("po_extract", staged["po_extract"], spend=F.sum("netwr"))
    pr = row("pr_extract", staged["pr_extract"])
    gr = row("gr_extract", staged["gr_extract"],
             on_time=share_pct(count_true(F.col("on_time")), F.count("on_time")))
    # Surplus records: rows minus distinct (belnr, lifnr) pairs, null equal to null.
    inv_pairs = (staged["inv_extract"].groupBy("belnr", "lifnr")
                 .agg(F.count(F.lit(1)).alias("n"), count_true(F.col("is_blocked")).alias("b"),
                      F.count("is_blocked").alias("k")))
    inv = inv_pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("record_count"),
        F.lit(None).cast("decimal(23,2)").alias("total_spend"),
        F.lit(None).cast("double").alias("on_time_pct"),
        share_pct(F.sum("b"), F.sum("k")).alias("blocked_pct"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus_invoice_rows"),
    ).select(F.lit("inv_extract").alias("extract"), "*")
    others = [d.withColumn("surplus_invoice_rows", F.lit(None).cast("bigint")) for d in (po, pr, gr)]
    return _union_all(others + [inv])
