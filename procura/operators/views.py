"""The relational purchase fact and the KPI views built on it.

The fact's grain is *order item x requisition row*: requisitions join on the
order number alone, so an item with two requisitions appears twice, and the
vendor, monthly and spend views weigh such repeats in.  The first receipt
and first invoice of each order are picked with a grouped struct minimum
(partially aggregated, so a busy order never concentrates in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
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
    is_live,
    round_to,
    year_month,
)


def _first_by(df: DataFrame, group: str, order: list[F.Column], columns: list[str]) -> DataFrame:
    """The whole row per ``group`` that is smallest by ``order`` (then by all columns)."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in columns])
    return (df.groupBy(group).agg(F.min(packed).alias("_m"))
            .select(F.col(group), *[F.col(f"_m.{c}").alias(c) for c in columns if c != group]))


def first_receipt(mseg: DataFrame) -> DataFrame:
    """The earliest type-101 receipt row of each order: by posting date (nulls last),
    then document number, year and line."""
    rows = mseg.filter((F.col("bwart") == "101") & F.col("ebeln").isNotNull())
    order = [F.col("budat").isNull(), F.col("budat"), F.col("mblnr"), F.col("mjahr"), F.col("zeile")]
    first = _first_by(rows, "ebeln", order, mseg.columns)
    return first.select(mseg.columns)


def first_invoice(rbkp: DataFrame, rseg: DataFrame) -> DataFrame:
    """The earliest-posted invoice header of each order, any status: by posting date
    (nulls last), then document number and year."""
    links = rseg.filter(F.col("ebeln").isNotNull()).select("ebeln", "belnr", "gjahr")
    headers = links.join(rbkp, ["belnr", "gjahr"])
    order = [F.col("budat").isNull(), F.col("budat"), F.col("belnr"), F.col("gjahr")]
    first = _first_by(headers, "ebeln", order, rbkp.columns)
    return first.select("ebeln", *rbkp.columns)


VIEW_COLUMNS = [
    "po_number", "company_code", "vendor_number", "vendor_name", "po_date", "purch_org", "purch_group",
    "po_item", "material_number", "material_description", "material_type", "material_group", "plant",
    "po_quantity", "uom", "unit_price", "po_value", "planned_delivery_date", "pr_number", "pr_date",
    "pr_to_po_days", "gr_document", "gr_posting_date", "gr_quantity", "gr_amount", "delivery_delay_days",
    "on_time_delivery", "invoice_number", "invoice_date", "invoice_amount", "invoice_status",
    "gr_to_invoice_days", "invoice_blocked", "price_matched", "p2p_status",
]


def purchase_fact_view(ekko: DataFrame, ekpo: DataFrame, lfa1: DataFrame, mara: DataFrame,
                       eban: DataFrame, mseg: DataFrame, rbkp: DataFrame, rseg: DataFrame,
                       price_tolerance: float = 0.05) -> DataFrame:
    """Each live order's items with vendor, material type, requisition, first receipt
    and first invoice, cycle days, match flags and lifecycle status."""
    h = ekko.filter(is_live("loekz")).select(
        "ebeln", F.col("bukrs").alias("company_code"), F.col("lifnr").alias("vendor_number"),
        F.col("bedat").alias("po_date"), F.col("ekorg").alias("purch_org"), F.col("ekgrp").alias("purch_group"))
    i = ekpo.select("ebeln", F.col("ebelp").alias("po_item"), F.col("matnr").alias("material_number"),
                    F.col("txz01").alias("material_description"), F.col("matkl").alias("material_group"),
                    F.col("werks").alias("plant"), F.col("menge").alias("po_quantity"), F.col("meins").alias("uom"),
                    F.col("netpr").alias("unit_price"), F.col("netwr").alias("po_value"),
                    F.col("eindt").alias("planned_delivery_date"))
    v = lfa1.select(F.col("lifnr").alias("vendor_number"), F.col("name1").alias("vendor_name"))
    m = mara.select(F.col("matnr").alias("material_number"), F.col("mtart").alias("material_type"))
    pr = eban.filter(F.col("ebeln").isNotNull()).select("ebeln", F.col("banfn").alias("pr_number"),
                                                         F.col("badat").alias("pr_date"))
    gr = first_receipt(mseg).select("ebeln", F.col("mblnr").alias("gr_document"),
                                    F.col("budat").alias("gr_posting_date"), F.col("menge").alias("gr_quantity"),
                                    F.col("dmbtr").alias("gr_amount"))
    inv = first_invoice(rbkp, rseg).select("ebeln", F.col("belnr").alias("invoice_number"),
                                           F.col("bldat").alias("invoice_date"),
                                           F.col("dmbtr").alias("invoice_amount"),
                                           F.col("rbstat").alias("invoice_status"),
                                           F.col("budat").alias("_inv_posting"))
    # All order-keyed sides first, so they share one partitioning on ebeln;
    # the vendor and material masters are looked up last.
    joined = (h.join(i, "ebeln")
              .join(gr, "ebeln", "left")
              .join(inv, "ebeln", "left")
              .join(pr, "ebeln", "left")
              .join(v, "vendor_number", "left")
              .join(m, "material_number", "left"))
    tol = F.lit(str(price_tolerance)).cast("decimal(20,10)")
    status = (F.when(F.col("gr_document").isNull(), STATUS_OPEN)
              .when(F.col("invoice_number").isNull(), STATUS_AWAITING_INVOICE)
              .when(F.col("invoice_status") == "B", STATUS_BLOCKED)
              .otherwise(STATUS_COMPLETE))
    out = joined.withColumns({
        "po_number": F.col("ebeln"),
        "pr_to_po_days": days("po_date", "pr_date"),
        "delivery_delay_days": days("gr_posting_date", "planned_delivery_date"),
        "on_time_delivery": false_if_null(F.col("gr_posting_date") <= F.col("planned_delivery_date")),
        "gr_to_invoice_days": days("_inv_posting", "gr_posting_date"),
        "invoice_blocked": false_if_null(F.col("invoice_status") == "B"),
        "price_matched": false_if_null(F.abs(F.col("invoice_amount") - F.col("po_value"))
                                       <= tol * F.col("po_value")),
        "p2p_status": status,
    })
    return out.select(VIEW_COLUMNS)


def _pct1(numerator: F.Column, denominator: F.Column) -> F.Column:
    return F.round(F.try_divide(numerator.cast("decimal(20,0)") * 100, denominator.cast("decimal(20,0)")),
                   1).cast("double")


def vendor_kpis(view: DataFrame) -> DataFrame:
    """Orders, spend, punctuality, delay, invoice match and blocking, and cycle days per vendor."""
    rows = F.count(F.lit(1))
    invoiced = F.count("invoice_number")
    return (view.groupBy("vendor_number", "vendor_name")
            .agg(F.count_distinct("po_number").alias("total_pos"),
                 F.sum("po_value").cast("decimal(23,2)").alias("total_spend"),
                 round_to(exact_mean("po_value"), 2).alias("avg_po_value"),
                 _pct1(count_true(F.col("on_time_delivery")), rows).alias("on_time_delivery_pct"),
                 F.round(exact_mean("delivery_delay_days"), 1).cast("double").alias("avg_delay_days"),
                 _pct1(count_true(F.col("price_matched")), invoiced).alias("invoice_match_pct"),
                 _pct1(count_true(F.col("invoice_blocked")), invoiced).alias("blocked_invoice_pct"),
                 F.round(exact_mean("pr_to_po_days"), 1).cast("double").alias("avg_pr_to_po_days"),
                 F.round(exact_mean("gr_to_invoice_days"), 1).cast("double").alias("avg_gr_to_inv_days"))
            .orderBy(F.col("total_spend").desc_nulls_first(), F.col("vendor_number").asc_nulls_first()))


def monthly_kpis(view: DataFrame) -> DataFrame:
    """Monthly volume, spend, vendors, lead time, punctuality, match and status counts."""
    return (view.groupBy(year_month("po_date").alias("year_month"))
            .agg(F.count_distinct("po_number").alias("po_count"),
                 F.sum("po_value").cast("decimal(23,2)").alias("total_spend"),
                 round_to(exact_mean("po_value"), 2).alias("avg_po_value"),
                 F.count_distinct("vendor_number").alias("unique_vendors"),
                 F.round(exact_mean("pr_to_po_days"), 1).cast("double").alias("avg_pr_to_po_days"),
                 _pct1(count_true(F.col("on_time_delivery")), F.count("gr_posting_date"))
                 .alias("on_time_delivery_pct"),
                 _pct1(count_true(F.col("price_matched")), F.count("invoice_number")).alias("invoice_match_pct"),
                 count_true(F.col("p2p_status") == STATUS_COMPLETE).alias("completed_cycles"),
                 count_true(F.col("p2p_status") == STATUS_OPEN).alias("open_pos"),
                 count_true(F.col("p2p_status") == STATUS_BLOCKED).alias("blocked_invoices"))
            .orderBy(F.col("year_month").asc_nulls_first()))


def spend_analysis(view: DataFrame, approximate: bool = False, lg_config_k: int = 14) -> DataFrame:
    """Spend by material group and type, with distinct orders, materials and vendors.

    With ``approximate`` the three distinct counts come from HyperLogLog
    sketches of bounded size per group (exact in their small-cardinality
    mode), which avoids expanding every row once per distinct count.
    """
    if approximate:
        def distinct(c: str) -> F.Column:
            estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)), F.lit(0))
            return F.least(estimate, F.count(c)).cast("bigint")
    else:
        def distinct(c: str) -> F.Column:
            return F.count_distinct(c)
    per_group = (view.groupBy("material_group", "material_type")
                 .agg(distinct("po_number").alias("po_count"),
                      distinct("material_number").alias("unique_materials"),
                      distinct("vendor_number").alias("unique_vendors"),
                      F.sum("po_value").cast("decimal(23,2)").alias("total_spend"),
                      round_to(exact_mean("po_value"), 2).alias("avg_po_value")))
    # Groups are few (material group x type): the grand total is a window
    # over the aggregated table.
    total = F.sum("total_spend").over(Window.partitionBy())
    return (per_group
            .withColumn("spend_pct", F.round(F.try_divide(F.col("total_spend") * 100, total), 2).cast("double"))
            .orderBy(F.col("total_spend").desc_nulls_first(), F.col("material_group").asc_nulls_first(),
                     F.col("material_type").asc_nulls_first()))
