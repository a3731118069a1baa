"""Headline KPIs, their grades and the dashboard's chart datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import count_true, exact_mean, share_pct

KPI_COLUMNS = ["total_pos", "total_spend_inr", "avg_po_value", "avg_pr_to_po_days", "median_pr_to_po",
               "avg_gr_to_inv_days", "on_time_delivery_rate", "avg_delivery_delay", "invoice_match_rate",
               "blocked_invoice_rate", "gr_posted_rate"]


def headline_kpis(fact: DataFrame) -> DataFrame:
    """The eleven headline KPIs of the purchase fact, unrounded, in one aggregation.

    The exact median is taken over day counts, whose distinct values are
    bounded by the calendar, so the aggregation buffer stays small however
    many rows the fact holds.
    """
    rows = F.count(F.lit(1))
    return fact.agg(
        rows.alias("total_pos"),
        F.sum("netwr").cast("decimal(23,2)").alias("total_spend_inr"),
        exact_mean("netwr").cast("double").alias("avg_po_value"),
        F.avg("pr_to_po_days").alias("avg_pr_to_po_days"),
        F.median("pr_to_po_days").cast("double").alias("median_pr_to_po"),
        F.avg("gr_to_inv_days").alias("avg_gr_to_inv_days"),
        share_pct(count_true(F.col("on_time_delivery")), rows).alias("on_time_delivery_rate"),
        F.avg("delivery_delay_days").alias("avg_delivery_delay"),
        share_pct(count_true(F.col("price_match")), rows).alias("invoice_match_rate"),
        share_pct(count_true(F.col("has_blocked_inv")), rows).alias("blocked_invoice_rate"),
        share_pct(count_true(F.col("gr_posted")), rows).alias("gr_posted_rate"),
    )


def _grade(value: F.Column, green, amber, higher_is_better: bool) -> F.Column:
    if higher_is_better:
        g = F.when(value >= green, "green")
        g = g.when(value >= amber, "amber") if amber is not None else g
    else:
        g = F.when(value <= green, "green")
        g = g.when(value <= amber, "amber") if amber is not None else g
    return g.otherwise("red")


def kpi_grades(kpis: DataFrame, on_time_target: float = 90, on_time_floor: float = 75,
               match_target: float = 95, match_floor: float = 85,
               blocked_target: float = 5, blocked_ceiling: float = 10) -> DataFrame:
    """Green, amber or red for delivery, invoice match and blocked invoices; null is red."""
    rules = [
        ("on_time_delivery_rate", on_time_target, on_time_floor, True),
        ("invoice_match_rate", match_target, match_floor, True),
        ("blocked_invoice_rate", blocked_target, blocked_ceiling, False),
    ]
    return _graded(kpis, rules)


def _graded(kpis: DataFrame, rules) -> DataFrame:
    rows = [F.struct(F.lit(name).alias("kpi"), F.col(name).cast("double").alias("value"),
                     _grade(F.col(name), green, amber, up).alias("grade"))
            for name, green, amber, up in rules]
    return kpis.select(F.explode(F.array(*rows)).alias("g")).select("g.*")


def cycle_time_grades(kpis: DataFrame, pr_to_po_target: float = 3, gr_to_inv_target: float = 7,
                      **targets) -> DataFrame:
    """The three KPI grades plus requisition-to-order and receipt-to-invoice targets."""
    rules = [
        ("on_time_delivery_rate", targets.get("on_time_target", 90), targets.get("on_time_floor", 75), True),
        ("invoice_match_rate", targets.get("match_target", 95), targets.get("match_floor", 85), True),
        ("blocked_invoice_rate", targets.get("blocked_target", 5), targets.get("blocked_ceiling", 10), False),
        ("avg_pr_to_po_days", pr_to_po_target, None, False),
        ("avg_gr_to_inv_days", gr_to_inv_target, None, False),
    ]
    return _graded(kpis, rules)


def top_material_groups(group_spend: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` groups with the largest spend, in millions (a top-k report)."""
    return (group_spend.orderBy(F.col("total_spend").desc_nulls_last(), F.col("matkl").asc_nulls_first())
            .limit(n)
            .select("matkl", (F.col("total_spend").cast("double") / 1_000_000).alias("total_spend_mn")))


def status_distribution(fact: DataFrame) -> DataFrame:
    """Row count and share of each lifecycle status.

    Statuses are few, so the grand total is a window over the small
    aggregated table, never over the fact.
    """
    counts = fact.groupBy("p2p_status").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return (counts.withColumn("share_pct", share_pct(F.col("row_count"), total))
            .orderBy(F.col("row_count").desc(), F.col("p2p_status").asc_nulls_first()))


def vendor_delivery_bands(scorecard: DataFrame, green: float = 90, amber: float = 75) -> DataFrame:
    """Vendors by ascending on-time rate (nulls last, shown as 0) with a colour band."""
    rate = F.coalesce(F.col("on_time_delivery_rate").cast("double"), F.lit(0.0))
    return (scorecard.select("lifnr", "vendor_name", "on_time_delivery_rate", rate.alias("on_time_rate"))
            .withColumn("band", F.when(F.col("on_time_rate") >= green, "green")
                        .when(F.col("on_time_rate") >= amber, "amber").otherwise("red"))
            .orderBy(F.col("on_time_delivery_rate").asc_nulls_last(), F.col("lifnr").asc())
            .select("lifnr", "vendor_name", "on_time_rate", "band"))
