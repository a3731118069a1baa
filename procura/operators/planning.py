"""Purchase planning: lead times, price trends, proposed vendors and stocking classes from past orders.

All reduce the order items to small tables first (a row per lead time in days, per month, or per
material), and order only those.  Limits are compared as whole numbers, so that they hold exactly.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import days, is_flag, is_live
from procura.session import stored


def _whole(amount: Column, places: int) -> Column:
    """A decimal column as a whole number of its smallest units."""
    return (amount * F.lit(10**places).cast("decimal(6,0)")).cast("decimal(38,0)")


def _ordered_items(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Live items of live, dated orders that name a material."""
    headers = ekko.filter(is_live("loekz") & F.col("bedat").isNotNull()).select("ebeln", "lifnr", "bedat")
    return (ekpo.filter(is_live("loekz") & F.col("matnr").isNotNull()).select("ebeln", "matnr", "menge", "netpr", "netwr")
            .join(headers, "ebeln"))


def supplier_lead_time_profile(ekko: DataFrame, ekpo: DataFrame, mseg: DataFrame) -> DataFrame:
    """Distribution of the days from order to first receipt, per vendor and material."""
    headers = ekko.filter(is_live("loekz") & F.col("bedat").isNotNull()).select("ebeln", "lifnr", "bedat")
    first = (mseg.filter((F.col("bwart") == "101") & F.col("budat").isNotNull())
             .groupBy("ebeln", "ebelp").agg(F.min("budat").alias("first_gr_date")))
    samples = (ekpo.select("ebeln", "ebelp", "matnr").distinct().join(headers, "ebeln").join(first, ["ebeln", "ebelp"])
               .groupBy("lifnr", "matnr", days("first_gr_date", "bedat").alias("d")).agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy("lifnr", "matnr")
    ranked = samples.withColumns({"upto": F.sum("n").over(group.orderBy("d")), "total": F.sum("n").over(group)})
    n, d = F.col("n"), F.col("d").cast("bigint")
    moments = ranked.groupBy("lifnr", "matnr").agg(
        F.sum("n").alias("items"), F.min("d").alias("min_days"),
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * 5, F.col("d"))).alias("p50_days"),
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * 9, F.col("d"))).alias("p90_days"),
        F.max("d").alias("max_days"), F.sum(n * d).alias("s"), F.sum(n * d * d).alias("ss"))
    return moments.select("lifnr", "matnr", "items", "min_days", "p50_days", "p90_days", "max_days",
                          (F.col("s") / F.col("items")).alias("avg_days"),
                          (F.sqrt((F.col("items") * F.col("ss") - F.col("s") * F.col("s")).cast("double"))
                           / F.col("items")).alias("sd_days"))


def _average_price(value: str, quantity: str, places: int = 4) -> Column:
    """value / quantity, rounded half up to two or more places, from whole hundred-thousandths and thousandths."""
    doubled = F.col(value) * F.lit(Decimal(2 * 10**(places - 2))) + F.col(quantity)
    divisor = F.col(quantity) * F.lit(Decimal(2))
    units = (doubled - doubled % divisor) / divisor  # leaves no remainder, so that nothing is rounded here
    return (units.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal({11 + places},{places})")


def vendor_price_trend(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Average unit price per material, vendor and month, against the market and the vendor's earlier prices."""
    items = _ordered_items(ekko, ekpo).filter(F.col("netpr").isNotNull() & (F.col("menge") > 0))
    monthly = (items.groupBy("matnr", "lifnr", F.date_format("bedat", "yyyy-MM").alias("year_month"))
               .agg(F.sum("menge").cast("decimal(23,3)").alias("ordered_qty"),
                    _whole(F.sum(F.col("netpr") * F.col("menge")).cast("decimal(32,5)"), 5).alias("value"))
               .withColumn("qty", _whole(F.col("ordered_qty"), 3)))
    market = Window.partitionBy("matnr", "year_month")
    priced = monthly.withColumns({"all_value": F.sum("value").over(market), "all_qty": F.sum("qty").over(market)}).select(
        "matnr", "lifnr", "year_month", "ordered_qty", _average_price("value", "qty").alias("avg_price"),
        _average_price("all_value", "all_qty").alias("market_price"))
    history = Window.partitionBy("matnr", "lifnr").orderBy("year_month")

    def change(old: Column) -> Column:
        return F.try_divide((F.col("avg_price") - old).cast("double") * 100, old.cast("double"))

    return priced.select("*", change(F.lag("avg_price").over(history)).alias("change_pct"),
                         change(F.first("avg_price").over(history)).alias("creep_pct"))


def vendor_offers(ekko: DataFrame, ekpo: DataFrame, lfa1: DataFrame, as_of: dt.date, window_days: int = 365) -> DataFrame:
    """(matnr, lifnr, price): what each usable vendor took for a material on average, over the orders of the last ``window_days``."""
    vendors = lfa1.filter(~is_flag("sperr") & ~is_flag("loevm")).select("lifnr")
    recent = ekko.filter(F.col("bedat").between(F.lit(as_of - dt.timedelta(window_days)), F.lit(as_of)))
    items = _ordered_items(recent.join(vendors, "lifnr", "left_semi"), ekpo).filter(F.col("netpr").isNotNull() & (F.col("menge") > 0))
    sums = items.groupBy("matnr", "lifnr").agg(_whole(F.sum(F.col("netpr") * F.col("menge")).cast("decimal(32,5)"), 5).alias("value"),
                                               _whole(F.sum("menge").cast("decimal(23,3)"), 3).alias("qty"))
    return sums.select("matnr", "lifnr", _average_price("value", "qty", 2).cast("decimal(11,2)").alias("price"))


def sourcing_proposals(eban: DataFrame, ekko: DataFrame, ekpo: DataFrame, lfa1: DataFrame, mseg: DataFrame, as_of: dt.date) -> DataFrame:
    """The cheapest recent vendor for every open requisition, and whether the goods can arrive when wanted.

    A vendor's lead time is what nine in ten of its earlier receipts of the material kept to.  Of equal prices the smallest vendor
    number wins.  Without offers there is no proposal.
    """
    unconverted = F.col("ebeln").isNull() | (F.col("ebeln") == "")
    wanted = eban.filter(is_live("loekz") & unconverted).distinct().select("banfn", "bnfpo", "matnr", "menge", "lfdat")
    best = vendor_offers(ekko, ekpo, lfa1, as_of).groupBy("matnr").agg(
        F.count(F.lit(1)).alias("offers"), F.min(F.struct("price", "lifnr")).alias("best"))
    lead = supplier_lead_time_profile(ekko, ekpo, mseg).select("lifnr", "matnr", F.col("p90_days").alias("lead_days"))
    book = best.select("matnr", "offers", F.col("best.lifnr").alias("lifnr"), F.col("best.price").alias("unit_price")).join(lead, ["lifnr", "matnr"], "left")
    return wanted.join(book, "matnr", "left").select(
        "banfn", "bnfpo", "matnr", "menge", "lfdat", F.coalesce("offers", F.lit(0)).alias("offers"), F.col("lifnr").alias("proposed_vendor"),
        "unit_price", "lead_days", (F.date_add(F.lit(as_of), F.col("lead_days")) <= F.col("lfdat")).alias("in_time"))


def with_total_before(rows: DataFrame, amount: str, *order: Column) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over all rows earlier in ``order``, and ``total``, that over all rows.

    The rows are cut into ranges; each range is summed up on its own and starts from the total of those before it, so that no task needs all
    rows.  ``order`` must tell all rows apart.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over a row per range
    starts = placed.groupBy("_range").agg(F.sum(amount).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"), F.sum("_sum").over(Window.partitionBy()).alias("total"))
    inside = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(starts, "_range")
            .withColumn("before", F.col("_start") + F.col("_inside")).drop("_range", "_start", "_inside"))


def material_abc_xyz(ekko: DataFrame, ekpo: DataFrame, a_share: float = 0.8, b_share: float = 0.95,
                     x_variation: float = 0.5, y_variation: float = 1.0) -> DataFrame:
    """Each material's class by its part in all spend (A, B, C) and by the steadiness of its monthly demand (X, Y, Z).
    """
    month = F.year("bedat") * 12 + F.month("bedat")
    items = _ordered_items(ekko, ekpo)
    monthly = items.groupBy("matnr", month.alias("m")).agg(
        F.sum(F.coalesce("netwr", F.lit(0))).cast("decimal(23,2)").alias("spend"),
        _whole(F.sum(F.coalesce("menge", F.lit(0))).cast("decimal(23,3)"), 3).alias("qty"))
    span = items.agg((F.max(month) - F.min(month) + 1).cast("decimal(6,0)").alias("months"))  # one row
    square = (F.col("qty") * F.col("qty")).cast("decimal(38,0)")
    materials = monthly.groupBy("matnr").agg(F.sum("spend").cast("decimal(23,2)").alias("spend"),
                                             F.sum("qty").cast("decimal(38,0)").alias("s"),
                                             F.sum(square).cast("decimal(38,0)").alias("ss")).crossJoin(span)
    summed = with_total_before(materials, "spend", F.desc("spend"), F.asc("matnr"))
    ranked = summed.withColumns({"before": F.col("before").cast("decimal(25,2)"), "total": F.col("total").cast("decimal(25,2)"),
                                 "spread": (F.col("months") * F.col("ss") - F.col("s") * F.col("s")).cast("decimal(38,0)")})

    def share_below(limit: float) -> Column:
        part = Fraction(str(limit))
        return F.col("before") * F.lit(Decimal(part.denominator)) < F.col("total") * F.lit(Decimal(part.numerator))

    def steady(limit: float) -> Column:
        part = Fraction(str(limit)) ** 2
        squared = (F.col("s") * F.col("s")).cast("decimal(38,0)")
        return (F.col("s") > 0) & (F.col("spread") * F.lit(Decimal(part.denominator)) <= squared * F.lit(Decimal(part.numerator)))

    variation = F.when(F.col("s") > 0, F.sqrt(F.col("spread").cast("double")) / F.col("s").cast("double"))
    return ranked.select("matnr", "spend", F.when(share_below(a_share), "A").when(share_below(b_share), "B").otherwise("C").alias("abc"),
                         variation.alias("variation"),
                         F.when(steady(x_variation), "X").when(steady(y_variation), "Y").otherwise("Z").alias("xyz"))
