"""Relational reports over the typed tables.

"Live" means a deletion flag that is set and not 'X' (a null flag is not
live).  "Receipt" means a goods movement of type 101.  Reports that depend on
today take an ``as_of`` date instead.  Item tables are reduced per PO before
they meet the headers wherever the report only needs sums, counts or minima,
so joins carry one row per order instead of one per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import as_of_date, count_true, days, exact_mean, is_live, round_to, year_month

RECEIPT = "101"


def first_receipt_dates(mseg: DataFrame) -> DataFrame:
    """Earliest type-101 posting date per PO."""
    return (mseg.filter((F.col("bwart") == RECEIPT) & F.col("ebeln").isNotNull())
            .groupBy("ebeln").agg(F.min("budat").alias("first_gr_date")))


def top_vendor_spend(ekko: DataFrame, ekpo: DataFrame, lfa1: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vendors with the largest spend on live orders, with share of all spend."""
    per_po = (ekpo.filter(is_live("loekz")).groupBy("ebeln")
              .agg(F.sum("netwr").alias("s"), F.count("netwr").alias("c")))
    orders = ekko.filter(is_live("loekz")).select("ebeln", "lifnr")
    vendors = lfa1.select("lifnr", "name1")
    per_vendor = (per_po.join(orders, "ebeln").join(vendors, "lifnr")
                  .groupBy("lifnr", "name1")
                  .agg(F.count_distinct("ebeln").alias("total_pos"),
                       F.sum("s").cast("decimal(23,2)").alias("total_spend_inr"),
                       F.try_divide(F.sum("s").cast("decimal(28,6)"), F.sum("c").cast("decimal(20,0)"))
                       .alias("_mean")))
    # Vendors are master data: the grand total is a window over the
    # per-vendor table, never over the items.
    total = F.sum("total_spend_inr").over(Window.partitionBy())
    return (per_vendor
            .withColumn("spend_pct", F.round(F.try_divide(F.col("total_spend_inr") * 100, total), 2).cast("double"))
            .orderBy(F.col("total_spend_inr").desc_nulls_last(), F.col("lifnr").asc())
            .limit(n)
            .select(F.col("lifnr").alias("vendor_number"), F.col("name1").alias("vendor_name"), "total_pos",
                    "total_spend_inr", round_to(F.col("_mean"), 2).alias("avg_po_value"), "spend_pct"))


def cycle_times(ekko: DataFrame, ekpo: DataFrame, eban: DataFrame, mseg: DataFrame,
                rseg: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Requisition, order, first receipt and first invoice dates and the days between them."""
    orders = (ekko.filter(is_live("loekz")).select("ebeln", "lifnr", "bedat")
              .join(ekpo.select("ebeln"), "ebeln", "left_semi"))
    first_gr = first_receipt_dates(mseg).filter(F.col("first_gr_date").isNotNull())
    first_inv = (rseg.filter(F.col("ebeln").isNotNull()).select("ebeln", "belnr", "gjahr")
                 .join(rbkp.select("belnr", "gjahr", "budat"), ["belnr", "gjahr"])
                 .groupBy("ebeln").agg(F.min("budat").alias("first_inv_date")))
    pr_dates = eban.filter(F.col("ebeln").isNotNull()).select("ebeln", F.col("badat").alias("pr_date")).distinct()
    out = (orders.join(first_gr, "ebeln")
           .join(first_inv, "ebeln", "left")
           .join(pr_dates, "ebeln", "left"))
    return (out.select(F.col("ebeln").alias("po_number"), F.col("lifnr").alias("vendor"), "pr_date",
                       F.col("bedat").alias("po_date"), "first_gr_date", "first_inv_date",
                       days("bedat", "pr_date").alias("pr_to_po_days"),
                       days("first_gr_date", "bedat").alias("po_to_gr_days"),
                       days("first_inv_date", "first_gr_date").alias("gr_to_inv_days"),
                       days("first_inv_date", "pr_date").alias("total_p2p_days"))
            .orderBy(F.col("total_p2p_days").desc_nulls_last(), "po_number", F.col("pr_date").asc_nulls_first()))


def vendor_on_time(ekko: DataFrame, ekpo: DataFrame, lfa1: DataFrame, mseg: DataFrame) -> DataFrame:
    """Per vendor, the share of live orders first received by their due date, and the mean delay."""
    due = ekpo.groupBy("ebeln").agg(F.min("eindt").alias("due"))
    orders = (ekko.filter(is_live("loekz")).select("ebeln", "lifnr")
              .join(due, "ebeln")
              .join(first_receipt_dates(mseg), "ebeln", "left")
              .join(lfa1.select("lifnr", "name1"), "lifnr"))
    delay = days("first_gr_date", "due")
    per_order = orders.select("lifnr", "name1", delay.alias("delay"),
                              F.coalesce(F.col("first_gr_date") <= F.col("due"), F.lit(False)).alias("on_time"))
    rows = F.count(F.lit(1))
    return (per_order.groupBy("lifnr", "name1")
            .agg(rows.alias("total_pos"), count_true(F.col("on_time")).alias("on_time_count"),
                 F.round(F.try_divide(count_true(F.col("on_time")).cast("decimal(20,0)") * 100,
                                      rows.cast("decimal(20,0)")), 1).cast("double").alias("on_time_pct"),
                 F.round(exact_mean("delay"), 1).cast("double").alias("avg_delay_days"))
            .orderBy(F.col("on_time_pct").desc_nulls_last(), F.col("lifnr").asc())
            .withColumnRenamed("lifnr", "vendor_number").withColumnRenamed("name1", "vendor_name"))


def aging_bucket(days_overdue: Column) -> Column:
    return (F.when(days_overdue > 60, "CRITICAL (>60 days)")
            .when(days_overdue > 30, "HIGH (31-60 days)")
            .when(days_overdue > 0, "MEDIUM (1-30 days)")
            .otherwise("Not Yet Due"))


def open_po_aging(ekko: DataFrame, ekpo: DataFrame, lfa1: DataFrame, mseg: DataFrame,
                  as_of=None) -> DataFrame:
    """Live, undelivered items of orders without any receipt, aged against their due date."""
    received = mseg.filter(F.col("bwart") == RECEIPT).select("ebeln")
    items = ekpo.filter(is_live("loekz") & is_live("elikz"))
    headers = ekko.filter(is_live("loekz")).select("ebeln", "lifnr")
    overdue = days(as_of_date(as_of), "eindt")
    return (items.join(headers, "ebeln")
            .join(lfa1.select("lifnr", "name1"), "lifnr")
            .join(received, "ebeln", "left_anti")
            .select(F.col("ebeln").alias("po_number"), F.col("lifnr").alias("vendor_number"),
                    F.col("name1").alias("vendor_name"), F.col("matnr").alias("material"),
                    F.col("txz01").alias("description"), F.col("eindt").alias("expected_delivery"),
                    overdue.alias("days_overdue"), F.col("menge").alias("ordered_qty"),
                    F.col("netwr").alias("po_value_inr"), aging_bucket(overdue).alias("aging_bucket"))
            .orderBy(F.col("days_overdue").desc_nulls_last(), "po_number"))


def block_reason(amount: Column, po_value: Column) -> Column:
    diff = F.abs(amount - po_value)
    return (F.when((po_value > 0) & (diff > F.lit(0.10).cast("decimal(3,2)") * po_value), "Price > 10% Variance")
            .when((po_value > 0) & (diff > F.lit(0.05).cast("decimal(3,2)") * po_value), "Price > 5% Variance")
            .otherwise("Quantity Mismatch / Other"))


def blocked_invoices(rbkp: DataFrame, lfa1: DataFrame, rseg: DataFrame, ekpo: DataFrame,
                     as_of=None) -> DataFrame:
    """Items of blocked invoices with price variance against the order item and days blocked."""
    headers = rbkp.filter(F.col("rbstat") == "B").select("belnr", "gjahr", "lifnr", "bldat", "budat",
                                                          F.col("dmbtr").alias("invoice_amount"))
    lines = rseg.select("belnr", "gjahr", "ebeln", "ebelp")
    items = ekpo.select("ebeln", "ebelp", F.col("netwr").alias("po_value"))
    joined = (headers.join(lfa1.select("lifnr", "name1"), "lifnr")
              .join(lines, ["belnr", "gjahr"]).join(items, ["ebeln", "ebelp"]))
    amount, value = F.col("invoice_amount"), F.col("po_value")
    variance = F.round(F.try_divide((amount - value) * 100, value), 2).cast("double")
    return (joined.select(F.col("belnr").alias("invoice_number"), F.col("lifnr").alias("vendor_number"),
                          F.col("name1").alias("vendor_name"), F.col("bldat").alias("invoice_date"),
                          "invoice_amount", "po_value", variance.alias("price_variance_pct"),
                          days(as_of_date(as_of), "budat").alias("days_blocked"),
                          block_reason(amount, value).alias("block_reason"))
            .orderBy(F.col("days_blocked").desc_nulls_first(), "invoice_number"))


def monthly_spend(ekko: DataFrame, ekpo: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Order count, spend, mean item value and vendors per month for the last ``months`` months."""
    since = F.add_months(as_of_date(as_of), -months)
    headers = ekko.filter(is_live("loekz") & (F.col("bedat") >= since)).select("ebeln", "lifnr", "bedat")
    per_po = ekpo.groupBy("ebeln").agg(F.sum("netwr").alias("s"), F.count("netwr").alias("c"))
    return (headers.join(per_po, "ebeln")
            .groupBy(year_month("bedat").alias("year_month"))
            .agg(F.count_distinct("ebeln").alias("po_count"),
                 F.sum("s").cast("decimal(23,2)").alias("total_spend_inr"),
                 round_to(F.try_divide(F.sum("s").cast("decimal(28,6)"), F.sum("c").cast("decimal(20,0)")), 2)
                 .alias("avg_po_value"),
                 F.count_distinct("lifnr").alias("unique_vendors"))
            .orderBy("year_month"))


def clearing_backlog(mseg: DataFrame, ekko: DataFrame, lfa1: DataFrame, rseg: DataFrame,
                     rbkp: DataFrame, as_of=None, min_age_days: int = 30) -> DataFrame:
    """Receipts older than ``min_age_days`` whose order has no posted ('A') invoice."""
    today = as_of_date(as_of)
    receipts = mseg.filter((F.col("bwart") == RECEIPT) & (days(today, "budat") > min_age_days))
    posted = (rseg.select("belnr", "gjahr", "ebeln")
              .join(rbkp.filter(F.col("rbstat") == "A").select("belnr", "gjahr"), ["belnr", "gjahr"], "left_semi")
              .select("ebeln"))
    return (receipts.select("ebeln", "matnr", "budat", "dmbtr")
            .join(ekko.select("ebeln", "lifnr"), "ebeln")
            .join(lfa1.select("lifnr", "name1"), "lifnr")
            .join(posted, "ebeln", "left_anti")
            .select(F.col("ebeln").alias("po_number"), F.col("lifnr").alias("vendor"),
                    F.col("name1").alias("vendor_name"), F.col("matnr").alias("material"),
                    F.col("budat").alias("gr_posting_date"), F.col("dmbtr").alias("gr_amount"),
                    days(today, "budat").alias("days_uncleared"),
                    F.lit("No Invoice Posted").alias("clearing_issue"))
            .orderBy(F.col("days_uncleared").desc_nulls_last(), "po_number"))
