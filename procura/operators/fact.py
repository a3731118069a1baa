"""The flat purchase fact and the marts built on it.

Each side (requisitions, receipts, invoices) is first reduced to one row per
PO number and only then joined, so the joins never multiply lines.  Every
line of a multi-item PO carries its whole PO's totals, as in the source
process.  The per-PO aggregates are all hash-partitioned on ``ebeln``; the
three left joins share that partitioning, and adaptive execution turns any
side that turns out small into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions import (
    STATUS_AWAITING_INVOICE,
    STATUS_BLOCKED,
    STATUS_COMPLETE,
    STATUS_OPEN,
    count_true,
    days,
    exact_mean,
    false_if_null,
    pct,
    round_to,
    share_pct,
)

FACT_PO_COLUMNS = ["ebeln", "lifnr", "vendor_name", "matnr", "txz01", "matkl", "bedat",
                   "eindt", "menge", "netpr", "netwr", "ekgrp"]

# Staged columns the fact reads from each extract.  Projecting to these
# before cleansing keeps the keep-first shuffle to the columns that matter.
FACT_INPUT_COLUMNS = {
    "po_extract": ["rec_no", "loekz"] + FACT_PO_COLUMNS,
    "pr_extract": ["rec_no", "banfn", "bnfpo", "ebeln", "badat"],
    "gr_extract": ["rec_no", "mblnr", "zeile", "ebeln", "budat", "menge", "dmbtr"],
    "inv_extract": ["rec_no", "belnr", "lifnr", "ebeln", "bldat", "dmbtr", "is_blocked", "menge"],
}

FACT_COLUMNS = FACT_PO_COLUMNS + [
    "pr_date", "pr_to_po_days", "gr_date", "gr_qty", "gr_amount", "delivery_delay_days",
    "on_time_delivery", "gr_coverage_pct", "gr_posted", "inv_date", "inv_amount", "inv_count",
    "blocked_count", "gr_to_inv_days", "price_match", "inv_posted", "has_blocked_inv",
    "p2p_status",
]


def po_requisition_dates(pr: DataFrame) -> DataFrame:
    """Earliest requisition date and requisition count per PO number."""
    return (pr.filter(F.col("ebeln").isNotNull())
            .groupBy("ebeln")
            .agg(F.min("badat").alias("pr_date"), F.count(F.lit(1)).alias("pr_count")))


def po_receipt_totals(gr: DataFrame) -> DataFrame:
    """First receipt date, received quantity and amount per PO, all movement types added."""
    return (gr.filter(F.col("ebeln").isNotNull())
            .groupBy("ebeln")
            .agg(F.min("budat").alias("gr_date"),
                 F.coalesce(F.sum("menge"), F.lit(0)).cast("decimal(23,3)").alias("gr_qty"),
                 F.coalesce(F.sum("dmbtr"), F.lit(0)).cast("decimal(23,2)").alias("gr_amount")))


def po_invoice_totals(inv: DataFrame) -> DataFrame:
    """First invoice (document) date, invoiced amount, invoice and blocked counts per PO."""
    return (inv.filter(F.col("ebeln").isNotNull())
            .groupBy("ebeln")
            .agg(F.min("bldat").alias("inv_date"),
                 F.coalesce(F.sum("dmbtr"), F.lit(0)).cast("decimal(23,2)").alias("inv_amount"),
                 F.count("belnr").alias("inv_count"),
                 count_true(F.col("is_blocked")).alias("blocked_count")))


def lifecycle_status(gr_date: str = "gr_date", inv_date: str = "inv_date",
                     blocked: str = "has_blocked_inv") -> F.Column:
    """The first matching purchase lifecycle label."""
    return (F.when(F.col(gr_date).isNull(), F.lit(STATUS_OPEN))
            .when(F.col(inv_date).isNull(), F.lit(STATUS_AWAITING_INVOICE))
            .when(F.col(blocked), F.lit(STATUS_BLOCKED))
            .otherwise(F.lit(STATUS_COMPLETE)))


def with_measures(lines: DataFrame, prd: DataFrame, grt: DataFrame, invt: DataFrame,
                  price_tolerance: float = 0.05) -> DataFrame:
    """Join PO lines to per-PO requisition, receipt and invoice measures."""
    joined = (lines.join(prd.select("ebeln", "pr_date"), "ebeln", "left")
              .join(grt, "ebeln", "left")
              .join(invt, "ebeln", "left"))
    delay = days("gr_date", "eindt")
    coverage = F.try_divide(F.col("gr_qty") * F.lit(100), F.col("menge"))
    tol = F.lit(str(price_tolerance)).cast("decimal(20,10)")
    measured = joined.withColumns({
        "pr_to_po_days": days("bedat", "pr_date"),
        "delivery_delay_days": delay,
        "on_time_delivery": false_if_null(delay <= 0),
        "gr_coverage_pct": F.when(F.col("gr_qty").isNotNull(),
                                  F.least(F.greatest(coverage, F.lit(0)), F.lit(100))).cast("double"),
        "gr_posted": F.col("gr_date").isNotNull(),
        "gr_to_inv_days": days("inv_date", "gr_date"),
        "price_match": false_if_null(F.abs(F.col("inv_amount") - F.col("netwr")) < tol * F.col("netwr")),
        "inv_posted": F.col("inv_date").isNotNull(),
        "has_blocked_inv": false_if_null(F.col("blocked_count") > 0),
    })
    return measured.withColumn("p2p_status", lifecycle_status()).select(FACT_COLUMNS)


def purchase_fact(cleansed: dict[str, DataFrame | None]) -> DataFrame:
    """One row per cleansed PO line with its PO's requisition, receipt and invoice measures.

    ``cleansed`` holds the layers ``po`` (required), ``pr``, ``gr`` and
    ``inv``; a missing optional layer acts as an empty one.
    """
    po = cleansed["po"]
    if po is None:
        raise ValueError("the purchase fact needs the cleansed PO layer")
    spark = po.sparkSession
    lines = po.select(FACT_PO_COLUMNS)

    def empty(ddl: str) -> DataFrame:
        return spark.createDataFrame([], ddl)

    prd = (po_requisition_dates(cleansed["pr"]) if cleansed.get("pr") is not None
           else empty("ebeln string, pr_date date, pr_count bigint"))
    grt = (po_receipt_totals(cleansed["gr"]) if cleansed.get("gr") is not None
           else empty("ebeln string, gr_date date, gr_qty decimal(23,3), gr_amount decimal(23,2)"))
    invt = (po_invoice_totals(cleansed["inv"]) if cleansed.get("inv") is not None
            else empty("ebeln string, inv_date date, inv_amount decimal(23,2), inv_count bigint, "
                       "blocked_count bigint"))
    return with_measures(lines, prd, grt, invt)


def vendor_scorecard(fact: DataFrame) -> DataFrame:
    """Spend, punctuality, price match, blocking and lead time per (lifnr, vendor_name)."""
    rows = F.count(F.lit(1))
    return (fact.filter(F.col("lifnr").isNotNull() & F.col("vendor_name").isNotNull())
            .groupBy("lifnr", "vendor_name")
            .agg(F.count("ebeln").alias("total_pos"),
                 F.sum("netwr").alias("total_spend_inr"),
                 round_to(exact_mean("netwr"), 2).alias("avg_po_value"),
                 F.round(pct(count_true(F.col("on_time_delivery")), rows), 1)
                 .cast("decimal(4,1)").alias("on_time_delivery_rate"),
                 F.round(pct(count_true(F.col("price_match")), rows), 1)
                 .cast("decimal(4,1)").alias("invoice_match_rate"),
                 F.avg("delivery_delay_days").alias("avg_delivery_delay"),
                 share_pct(count_true(F.col("has_blocked_inv")), rows).alias("blocked_invoice_rate"),
                 F.avg("pr_to_po_days").alias("avg_pr_to_po_days"))
            .orderBy(F.col("total_spend_inr").desc_nulls_last(), F.col("lifnr").asc()))


def spend_by_material_group(fact: DataFrame) -> DataFrame:
    """Total spend and line count per material group (exact text)."""
    return (fact.groupBy("matkl")
            .agg(F.sum("netwr").alias("total_spend"), F.count(F.lit(1)).alias("po_count"))
            .orderBy(F.col("total_spend").desc_nulls_last(), F.col("matkl").asc_nulls_first()))


def etl_run_summary(fact: DataFrame, scorecard: DataFrame) -> DataFrame:
    """One-row run record: size, spend, posting and punctuality shares, top vendor.

    The fact and the scorecard are tagged and aggregated in one pass, which
    avoids joining two single-row results.
    """
    f = fact.select(F.lit(True).alias("_fact"), "netwr", "gr_posted", "inv_posted",
                    "on_time_delivery", "pr_to_po_days",
                    F.lit(None).cast("string").alias("lifnr"),
                    F.lit(None).cast("string").alias("vendor_name"),
                    F.lit(None).cast("decimal(23,2)").alias("total_spend_inr"))
    s = scorecard.select(F.lit(False).alias("_fact"),
                         F.lit(None).cast("decimal(13,2)").alias("netwr"),
                         F.lit(None).cast("boolean").alias("gr_posted"),
                         F.lit(None).cast("boolean").alias("inv_posted"),
                         F.lit(None).cast("boolean").alias("on_time_delivery"),
                         F.lit(None).cast("int").alias("pr_to_po_days"),
                         "lifnr", "vendor_name", "total_spend_inr")
    rows = F.count_if(F.col("_fact"))
    top_key = F.when(F.col("total_spend_inr").isNotNull(),
                     F.struct((-F.col("total_spend_inr")).alias("s"), F.col("lifnr").alias("l")))
    return (f.unionByName(s)
            .agg(rows.alias("fact_rows"),
                 F.sum("netwr").cast("decimal(23,2)").alias("total_spend"),
                 share_pct(count_true(F.col("gr_posted")), rows).alias("gr_posted_pct"),
                 share_pct(count_true(F.col("inv_posted")), rows).alias("inv_posted_pct"),
                 share_pct(count_true(F.col("on_time_delivery")), rows).alias("on_time_pct"),
                 F.avg("pr_to_po_days").alias("avg_pr_to_po_days"),
                 F.min_by("vendor_name", top_key).alias("top_vendor_name"),
                 F.min_by("total_spend_inr", top_key).alias("top_vendor_spend")))
