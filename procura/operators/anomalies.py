"""Anomaly detectors over the flat purchase fact, and the combined report.

Each detector returns the flagged rows with their evidence plus
``anomaly_type`` and ``risk_level``.  Thresholds are keyword arguments and are
applied to exact decimals, so a value exactly on a threshold behaves as the
rule says.  Global statistics (total spend, mean and deviation, quartiles)
are computed once as scalars and applied as literals: each row is compared
with a constant instead of being joined to a one-row table.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import days, is_live, risk_order
from procura.functions.stats import exact_quantiles
from procura.session import stored

DUPLICATE = "Potential Duplicate Invoice"
PRICE = "Invoice Price Deviation > 5%"
QUANTITY = "GR/IR Quantity Mismatch > 10%"
MAVERICK = "Maverick Buying — No PR Found"  # the dash is U+2014
CONCENTRATION = "Vendor Concentration Risk"
EARLY_INVOICE = "Invoice Posted Before GR"
Z_OUTLIER = "Statistical Outlier PO Value (Z-score > 3)"
IQR_OUTLIER = "Statistical Outlier PO Value (IQR)"

REPORT_COLUMNS = [
    ("anomaly_type", "string"), ("risk_level", "string"), ("ebeln", "string"),
    ("lifnr", "string"), ("vendor_name", "string"), ("inv_date", "date"),
    ("inv_amount", "decimal(23,2)"), ("days_since_last", "int"), ("netwr", "decimal(23,2)"),
    ("price_dev_pct", "double"), ("matnr", "string"), ("menge", "decimal(13,3)"),
    ("gr_qty", "decimal(23,3)"), ("gr_qty_diff_pct", "double"), ("bedat", "date"),
    ("matkl", "string"), ("spend_pct", "double"), ("gr_date", "date"), ("days_early", "int"),
    ("z_score", "double"),
]


def _dec_lit(value) -> F.Column:
    d = Decimal(str(value))
    return F.lit(d)


def _tagged(df: DataFrame, anomaly_type: str, risk: F.Column | str) -> DataFrame:
    risk_col = F.lit(risk) if isinstance(risk, str) else risk
    return df.withColumns({"anomaly_type": F.lit(anomaly_type), "risk_level": risk_col})


class RowRule(NamedTuple):
    """A finding that a row of the fact shows by itself: when it holds, its risk, and the evidence by column name."""

    anomaly_type: str
    holds: F.Column
    risk: F.Column
    evidence: dict[str, F.Column]


WHO = ["ebeln", "lifnr", "vendor_name"]


def _own(*names: str) -> dict[str, F.Column]:
    return {n: F.col(n) for n in names}


def flagged_rows(fact: DataFrame, rule: RowRule) -> DataFrame:
    return _tagged(fact.filter(rule.holds), rule.anomaly_type, rule.risk).select(
        *WHO, *[c.alias(n) for n, c in rule.evidence.items()], "anomaly_type", "risk_level")


def with_last_repeat(fact: DataFrame, window_days: int) -> DataFrame:
    """All rows of the fact, with ``days_since_last`` where the vendor's same invoiced amount came 0..window_days earlier.

    The predecessor of a row is another row of the same day when the row is not the day's first, otherwise the latest
    earlier day of its (vendor, amount) group.  Both follow from a table of days, so the ordering never has to run over a whole group: a group
    holding a large share of the rows still spreads over many tasks.  Only days that repeat something are joined.
    """
    group, date, tie = ["lifnr", "inv_amount"], "inv_date", ["ebeln", "matnr"]
    dated = fact.filter(F.col("lifnr").isNotNull() & F.col("inv_amount").isNotNull() & F.col(date).isNotNull())
    per_day = (dated.groupBy(*group, date).agg(F.min(F.struct(*tie)).alias("_first"), F.count(F.lit(1)).alias("_rows"))
               .withColumn("_gap", days(date, F.lag(date).over(Window.partitionBy(*group).orderBy(date)))))
    repeating = per_day.filter((F.col("_rows") > 1) | F.col("_gap").between(0, window_days))
    is_first = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_first.{c}")) for c in tie])
    gap = F.when(F.col("_rows").isNotNull(), F.when(is_first, F.col("_gap")).otherwise(0))
    return (fact.join(repeating, [*group, date], "left").withColumn("days_since_last", F.when(gap.between(0, window_days), gap))
            .drop("_first", "_rows", "_gap"))


def duplicate_rule(window_days: float) -> RowRule:
    """Same vendor and invoiced amount as the previous row, for rows that have ``days_since_last``."""
    return RowRule(DUPLICATE, F.col("days_since_last") <= _dec_lit(window_days), F.lit("HIGH"), _own("inv_date", "inv_amount", "days_since_last"))


def price_rule(tolerance: float, high_above: float = 10) -> RowRule:
    """Invoiced amount off the order value by more than ``tolerance`` either way."""
    inv, net = F.col("inv_amount"), F.col("netwr")
    off = F.round(F.try_divide((inv - net) * F.lit(100), net), 2)
    return RowRule(PRICE, F.abs(inv - net) > _dec_lit(tolerance) * net,
                   F.when(off.isNull() | (F.abs(off) > _dec_lit(high_above)), "HIGH").otherwise("MEDIUM"),
                   {**_own("netwr", "inv_amount"), "price_dev_pct": off.cast("double")})


def quantity_rule(tolerance: float, high_above: float = 25) -> RowRule:
    """Received quantity off the ordered quantity by more than ``tolerance``."""
    got, ordered = F.col("gr_qty"), F.col("menge")
    off = F.round(F.try_divide(F.abs(got - ordered) * F.lit(100), ordered), 2)
    return RowRule(QUANTITY, (ordered > 0) & (F.abs(got - ordered) > _dec_lit(tolerance) * ordered),
                   F.when(off > _dec_lit(high_above), "HIGH").otherwise("MEDIUM"),
                   {**_own("matnr", "menge", "gr_qty"), "gr_qty_diff_pct": off.cast("double")})


def maverick_rule() -> RowRule:
    """Lines bought without any requisition."""
    return RowRule(MAVERICK, F.col("pr_date").isNull(), F.lit("MEDIUM"), _own("bedat", "netwr", "matkl"))


def early_invoice_rule() -> RowRule:
    """First invoice dated before the first goods receipt."""
    return RowRule(EARLY_INVOICE, F.col("inv_date") < F.col("gr_date"), F.lit("HIGH"),
                   {**_own("gr_date", "inv_date", "inv_amount"), "days_early": days("gr_date", "inv_date")})


class Spend(NamedTuple):
    """What all order values come to."""

    total: Decimal | None
    mean: float | None
    deviation: float | None


def vendor_spend(fact: DataFrame) -> DataFrame:
    """Order value per vendor, with the count and squares that the overall spread follows from."""
    return fact.groupBy("lifnr", "vendor_name").agg(
        F.sum("netwr").alias("netwr"), F.count("netwr").alias("n"), F.sum(F.col("netwr") * F.col("netwr")).alias("squares"))


def overall_spend(vendors: DataFrame) -> Spend:
    """Total, mean and population deviation of all order values, from the sums per vendor."""
    total, n, squares = vendors.agg(F.sum("netwr"), F.sum("n"), F.sum("squares")).first()
    if not n:
        return Spend(None, None, None)
    mean = Fraction(total) / n
    return Spend(total, float(mean), math.sqrt(Fraction(squares) / n - mean * mean))


def outlier_rule(spend: Spend, z: float) -> RowRule:
    """Order values more than ``z`` population standard deviations from the mean."""
    score = F.abs(F.col("netwr").cast("double") - F.lit(spend.mean)) / F.lit(spend.deviation or None)  # without spread there is no outlier
    return RowRule(Z_OUTLIER, score > float(z), F.lit("MEDIUM"), {**_own("netwr", "matkl"), "z_score": score})


def _exceeds(spend: Spend, share: float) -> F.Column:
    """Whether a known vendor's spend exceeds ``share`` of all spend, if that is positive."""
    total = F.lit(spend.total if spend.total and spend.total > 0 else None).cast("decimal(38,2)")
    return F.col("lifnr").isNotNull() & F.col("vendor_name").isNotNull() & (F.col("netwr") > _dec_lit(share) * total)


def concentrated(vendors: DataFrame, spend: Spend, share: float) -> DataFrame:
    """The vendors whose spend exceeds ``share`` of all spend."""
    part = F.col("netwr").cast("double") * 100.0 / F.lit(float(spend.total or 0) or None)
    return _tagged(vendors.filter(_exceeds(spend, share)).withColumn("spend_pct", part), CONCENTRATION, "HIGH").select(
        "lifnr", "vendor_name", F.col("netwr").cast("decimal(23,2)").alias("netwr"), "spend_pct", "anomaly_type", "risk_level")


def duplicate_invoices(fact: DataFrame, window_days: int = 30) -> DataFrame:
    """Same vendor and invoiced amount as the previous row, 0..window_days later."""
    return flagged_rows(with_last_repeat(fact, window_days), duplicate_rule(window_days))


def price_deviations(fact: DataFrame, tolerance: float = 0.05, high_above: float = 10) -> DataFrame:
    """Invoiced amount off the order value by more than ``tolerance`` either way."""
    return flagged_rows(fact, price_rule(tolerance, high_above))


def quantity_mismatches(fact: DataFrame, tolerance: float = 0.10, high_above: float = 25) -> DataFrame:
    """Received quantity off the ordered quantity by more than ``tolerance``."""
    return flagged_rows(fact, quantity_rule(tolerance, high_above))


def maverick_buying(fact: DataFrame) -> DataFrame:
    """Lines bought without any requisition."""
    return flagged_rows(fact, maverick_rule())


def vendor_concentration(fact: DataFrame, share: float = 0.40) -> DataFrame:
    """Vendors whose spend exceeds ``share`` of all spend (null-vendor rows included)."""
    vendors = vendor_spend(fact)
    return concentrated(vendors, overall_spend(vendors), share)


def invoice_before_receipt(fact: DataFrame) -> DataFrame:
    """First invoice dated before the first goods receipt."""
    return flagged_rows(fact, early_invoice_rule())


def value_outliers(fact: DataFrame, z: float = 3.0) -> DataFrame:
    """Order values more than ``z`` population standard deviations from the mean."""
    return flagged_rows(fact, outlier_rule(overall_spend(vendor_spend(fact)), z))


def iqr_outliers(fact: DataFrame, k: float = 1.5) -> DataFrame:
    """Order values more than ``k`` interquartile ranges outside the quartiles."""
    q = exact_quantiles(fact, "netwr", [0.25, 0.75])
    spark = fact.sparkSession
    schema = ("ebeln string, lifnr string, vendor_name string, netwr decimal(13,2), matkl string, "
              "q1 double, q3 double, anomaly_type string, risk_level string")
    if q[0.25] is None:
        return spark.createDataFrame([], schema)
    q1, q3 = q[0.25], q[0.75]
    iqr = q3 - q1
    kk = Decimal(str(k))
    low, high = q1 - kk * iqr, q3 + kk * iqr
    net = F.col("netwr")
    out = fact.filter(net.isNotNull() & ((net < F.lit(low)) | (net > F.lit(high))))
    return _tagged(out.select("ebeln", "lifnr", "vendor_name", "netwr", "matkl",
                              F.lit(float(q1)).alias("q1"), F.lit(float(q3)).alias("q3")),
                   IQR_OUTLIER, "MEDIUM")


def anomaly_report(fact: DataFrame, ordered: bool = True, window_days: int = 30, price_tolerance: float = 0.05,
                   quantity_tolerance: float = 0.10, concentration_share: float = 0.40, z: float = 3.0) -> DataFrame:
    """The rows of all seven detectors in one fixed twenty-column report, HIGH risk first.

    Three passes over the fact: spend per vendor, invoice days that repeat an amount, and one in which
    every row lists its findings.  ``ordered=False`` skips the final sort for consumers that aggregate the report anyway.
    """
    vendors = stored(vendor_spend(fact))
    spend = overall_spend(vendors)
    rules = [duplicate_rule(window_days), price_rule(price_tolerance), quantity_rule(quantity_tolerance), maverick_rule(),
             early_invoice_rule(), outlier_rule(spend, z)]

    def finding(rule: RowRule) -> F.Column:
        known = {**_own(*WHO), **rule.evidence, "anomaly_type": F.lit(rule.anomaly_type), "risk_level": rule.risk}
        return F.when(rule.holds, F.struct(*[known.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_COLUMNS]))

    # The outer form keeps the optimizer from building the list a second time in a filter.
    found = (with_last_repeat(fact, window_days).select(F.explode_outer(F.array_compact(F.array(*map(finding, rules)))).alias("found"))
             .filter(F.col("found").isNotNull()).select("found.*"))
    large = concentrated(vendors, spend, concentration_share)
    report = found.unionByName(large.select(
        *[(F.col(c) if c in large.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_COLUMNS]))
    return report.orderBy(*report_order()) if ordered else report


#: Thresholds that a review tries by default: percent, days or standard deviations, as the detector has them.
REVIEWED = {
    "price_deviations": [1, 2, 5, 10, 20], "quantity_mismatches": [5, 10, 15, 25, 50], "duplicate_invoices": [7, 15, 30, 60, 90],
    "value_outliers": [2, 2.5, 3, 4, 5], "vendor_concentration": [10, 20, 30, 40, 50],
}


def threshold_review(fact: DataFrame, thresholds: dict[str, list[float]] | None = None) -> DataFrame:
    """How many findings, and how much order value, each detector would flag at each of its ``thresholds``.

    All thresholds are counted in one pass over the fact, after one each for the spend per vendor and the repeated
    invoice days.  Detectors that ``thresholds`` does not name keep their defaults in ``REVIEWED``.
    """
    wanted = {**REVIEWED, **(thresholds or {})}
    if unknown := wanted.keys() - REVIEWED.keys():
        raise ValueError(f"no thresholds for {sorted(unknown)}")
    tried = {name: sorted({Decimal(str(t)).quantize(Decimal("0.01")) for t in values}) for name, values in wanted.items()}
    vendors = stored(vendor_spend(fact))
    spend = overall_spend(vendors)
    rules = {"price_deviations": lambda t: price_rule(t / 100), "quantity_mismatches": lambda t: quantity_rule(t / 100),
             "duplicate_invoices": duplicate_rule, "value_outliers": lambda t: outlier_rule(spend, t)}

    def counted(rows: DataFrame, flags: list[tuple[str, Decimal, F.Column]]) -> DataFrame | None:
        sums = [x for i, (_, _, holds) in enumerate(flags) for x in (
            F.count_if(holds).alias(f"n{i}"), F.sum(F.when(holds, F.col("netwr"))).alias(f"v{i}"))]
        lines = [F.struct(F.lit(name).alias("detector"), F.lit(t).cast("decimal(9,2)").alias("threshold"), F.col(f"n{i}").alias("findings"),
                          F.coalesce(f"v{i}", F.lit(0)).cast("decimal(33,2)").alias("flagged_value")) for i, (name, t, _) in enumerate(flags)]
        return rows.agg(*sums).select(F.inline(F.array(*lines))) if flags else None

    longest = max(map(float, tried["duplicate_invoices"]), default=0)
    by_row = [(name, t, rule(t).holds) for name, rule in rules.items() for t in tried[name]]
    by_vendor = [("vendor_concentration", t, _exceeds(spend, t / 100)) for t in tried["vendor_concentration"]]
    parts = [counted(with_last_repeat(fact, math.ceil(longest)), by_row), counted(vendors, by_vendor)]
    empty = fact.sparkSession.createDataFrame([], "detector string, threshold decimal(9,2), findings bigint, flagged_value decimal(33,2)")
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None], empty)


def report_order() -> list[F.Column]:
    """Highest risk first; order and material spread the few risk levels over many tasks."""
    return [risk_order("risk_level"), F.col("ebeln"), F.col("matnr"), F.col("anomaly_type")]


def anomaly_summary(report: DataFrame) -> DataFrame:
    """Anomaly counts in total, per risk level and per anomaly type, in one pass."""
    per = report.groupBy("risk_level", "anomaly_type").agg(F.count(F.lit(1)).alias("n"))
    scoped = per.select(F.explode(F.array(
        F.struct(F.lit("total").alias("scope"), F.lit("ALL").alias("label"), F.col("n")),
        F.struct(F.lit("risk_level").alias("scope"), F.col("risk_level").alias("label"), F.col("n")),
        F.struct(F.lit("anomaly_type").alias("scope"), F.col("anomaly_type").alias("label"), F.col("n")),
    )).alias("s")).select("s.*")
    counts = scoped.groupBy("scope", "label").agg(F.sum("n").cast("bigint").alias("anomaly_count"))
    # The total row exists even for an empty report.
    spark = report.sparkSession
    total_zero = spark.createDataFrame([("total", "ALL", 0)], "scope string, label string, anomaly_count bigint")
    return (counts.unionByName(total_zero)
            .groupBy("scope", "label").agg(F.max("anomaly_count").alias("anomaly_count"))
            .orderBy(F.when(F.col("scope") == "total", 0).when(F.col("scope") == "risk_level", 1).otherwise(2),
                     "label"))


def split_orders(ekko: DataFrame, ekpo: DataFrame, limit: float = 50000, window_days: int = 7,
                 min_orders: int = 3) -> DataFrame:
    """Small orders that, with the vendor's other small orders of the past week, reach ``limit``.

    The window holds the vendor's small orders dated ``bedat - window_days``
    to ``bedat`` inclusive, so it depends only on (vendor, day).  Orders are
    first summed per vendor and day (partially aggregated), and the sliding
    window runs over that daily table, whose size per vendor is bounded by
    the calendar rather than by the vendor's order volume.
    """
    lim = _dec_lit(limit)
    orders = (ekko.filter(is_live("loekz") & F.col("lifnr").isNotNull() & F.col("bedat").isNotNull())
              .select("ebeln", "lifnr", "bedat"))
    values = ekpo.groupBy("ebeln").agg(F.sum("netwr").alias("po_value"))
    valued = (orders.join(values, "ebeln", "left")
              .withColumn("po_value", F.coalesce(F.col("po_value"), F.lit(0)).cast("decimal(23,2)")))
    small = valued.filter(F.col("po_value") < lim)
    daily = small.groupBy("lifnr", "bedat").agg(F.count(F.lit(1)).alias("n"), F.sum("po_value").alias("v"))
    w = Window.partitionBy("lifnr").orderBy(F.unix_date("bedat")).rangeBetween(-window_days, 0)
    windows = daily.select("lifnr", "bedat",
                           F.sum("n").over(w).cast("bigint").alias("window_po_count"),
                           F.sum("v").over(w).cast("decimal(33,2)").alias("window_value"))
    hits = windows.filter((F.col("window_po_count") >= min_orders) & (F.col("window_value") >= lim))
    return (small.join(hits, ["lifnr", "bedat"], "inner")
            .select("ebeln", "lifnr", "bedat", "po_value", "window_po_count", "window_value"))
