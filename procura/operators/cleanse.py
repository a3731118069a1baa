"""Cleansing of the staged extracts (the flat path's second layer).

"First" always means the smallest ``rec_no``: the record's position in the
export.  Keep-first is written as a grouped ``min`` over a struct that leads
with ``rec_no``.  Unlike a ``row_number`` window it aggregates partially on
the map side, so a key carried by a large share of the rows collapses to one
row per input partition before the shuffle instead of landing in one task.
Null key parts group together, as the cleansing rules require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions import not_deleted


def keep_first(df: DataFrame, keys: list[str], order: str = "rec_no") -> DataFrame:
    """Keep, per key, the whole row with the smallest ``order`` value.

    ``order`` must be unique (the extract position is), so the struct minimum
    is decided by it alone.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    packed = F.struct(F.col(order), *[F.col(c) for c in rest])
    firsts = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return firsts.select([F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])


def cleanse_po(staged: DataFrame) -> DataFrame:
    """Cleanse staged PO lines, in this order:

    1. drop lines whose deletion flag is exactly 'X' (null and '' stay);
    2. keep the first record per (ebeln, matnr);
    3. a missing vendor name becomes 'Unknown Vendor', a missing group 'General';
    4. keep lines with positive quantity and price (null fails);
    5. add ``netwr_recalc = menge * netpr`` and the unrounded relative
       difference of the delivered ``netwr`` from it.

    Because (2) precedes (4), a key whose first record fails (4) disappears.
    The result is idempotent: cleansing it again changes nothing.
    """
    live = staged.filter(not_deleted("loekz"))
    first = keep_first(live, ["ebeln", "matnr"])
    filled = first.withColumns({
        "vendor_name": F.coalesce(F.col("vendor_name"), F.lit("Unknown Vendor")),
        "matkl": F.coalesce(F.col("matkl"), F.lit("General")),
    })
    valid = filled.filter((F.col("menge") > 0) & (F.col("netpr") > 0))
    recalc = F.col("menge") * F.col("netpr")
    return valid.withColumns({
        "netwr_recalc": recalc,
        "variance_from_original": F.try_divide(F.abs(F.col("netwr") - recalc).cast("double"), recalc.cast("double")),
    })


def cleanse_gr(staged: DataFrame) -> DataFrame:
    """Keep the first receipt record per (mblnr, zeile), then positive quantities.

    Fiscal year and movement type are ignored on purpose: the same document
    number and line in two years keeps one row, and reversals stay.
    """
    return keep_first(staged, ["mblnr", "zeile"]).filter(F.col("menge") > 0)


def flag_duplicate_invoices(staged: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: a smaller ``rec_no`` has the same (belnr, lifnr).

    The first record per pair is found by a partial aggregation and joined
    back on the unique ``rec_no``, so a hot invoice number or vendor never
    concentrates in one task.
    """
    firsts = (staged.groupBy("belnr", "lifnr").agg(F.min("rec_no").alias("rec_no"))
              .select("rec_no", F.lit(False).alias("is_duplicate")))
    return (staged.join(firsts, "rec_no", "left")
            .withColumn("is_duplicate", F.coalesce(F.col("is_duplicate"), F.lit(True)))
            .select(*staged.columns, "is_duplicate"))


def cleanse_invoices(staged: DataFrame) -> DataFrame:
    """Drop repeated (belnr, lifnr) records, keeping the first, then non-positive quantities.

    Equivalent to filtering ``flag_duplicate_invoices`` on ``not is_duplicate``
    but done in one partially aggregated pass.
    """
    first = keep_first(staged, ["belnr", "lifnr"])
    return (first.filter(F.col("menge") > 0)
            .withColumn("is_duplicate", F.lit(False)))


def cleanse_pr(staged: DataFrame) -> DataFrame:
    """Keep the first requisition record per (banfn, bnfpo); no other filter."""
    return keep_first(staged, ["banfn", "bnfpo"])


def count_pair(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row with the row counts of two frames, computed in a single pass."""
    tagged = (before.select(F.lit(1).alias("b"), F.lit(0).alias("a"))
              .unionByName(after.select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
    return tagged.agg(F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_before"),
                      F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_after"))


def cleanse_row_counts(staged: dict[str, DataFrame], cleansed: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after cleansing for the po, gr, inv and pr layers."""
    pairs = [("po", "po_extract"), ("gr", "gr_extract"), ("inv", "inv_extract"), ("pr", "pr_extract")]
    parts = [count_pair(staged[src], cleansed[name]).select(F.lit(name).alias("extract"), "*")
             for name, src in pairs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleanse_layer(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cleanse every staged extract into the po, gr, inv and pr layers."""
    return {
        "po": cleanse_po(staged["po_extract"]),
        "gr": cleanse_gr(staged["gr_extract"]),
        "inv": cleanse_invoices(staged["inv_extract"]),
        "pr": cleanse_pr(staged["pr_extract"]),
    }
