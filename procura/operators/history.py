"""What happened to each order, in which order, and what the books said at each month end.

Both work on changes: an event or a signed amount with its date.  Paths are put together per order, whose events are
bounded by the calendar; balances are running totals over one row per month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import days, is_live

#: The activities of an order; those of one day count in this order.
ACTIVITIES = ["Requisition", "Order", "Receipt", "Reversal", "Return", "Invoice", "Payment"]
MOVEMENTS = {"101": "Receipt", "102": "Reversal", "122": "Return"}


def event_log(ekko: DataFrame, eban: DataFrame, mseg: DataFrame, rbkp: DataFrame, rseg: DataFrame, payment: DataFrame) -> DataFrame:
    """(ebeln, activity, event_date): the distinct dated events of every order, deleted orders included.

    An invoice belongs to the orders that its lines name, and so do its payments unless they are void.
    """
    def events(rows: DataFrame, activity: str | Column, date: str) -> DataFrame:
        return rows.select("ebeln", (F.lit(activity) if isinstance(activity, str) else activity).alias("activity"), F.col(date).alias("event_date"))

    movement = F.create_map(*[F.lit(x) for pair in MOVEMENTS.items() for x in pair])[F.col("bwart")]
    invoices = (rseg.select("belnr", "gjahr", "ebeln").filter("ebeln is not null").distinct()
                .join(rbkp.select("belnr", "gjahr", "budat").distinct(), ["belnr", "gjahr"]))
    paid = payment.filter(~F.col("xvoid").eqNullSafe("X")).select("belnr", "gjahr", "augdt").distinct()
    every = reduce(DataFrame.unionByName, [
        events(eban, "Requisition", "badat"), events(ekko, "Order", "bedat"),
        events(mseg.filter(F.col("bwart").isin(*MOVEMENTS)), movement, "budat"),
        events(invoices, "Invoice", "budat"), events(invoices.join(paid, ["belnr", "gjahr"]), "Payment", "augdt")])
    return every.filter("event_date is not null").distinct().join(ekko.select("ebeln"), "ebeln", "left_semi")


def order_paths(log: DataFrame) -> DataFrame:
    """Each path that orders take through their activities: how many take it, their share, and the median days from first to last event."""
    rank = F.array_position(F.array(*map(F.lit, ACTIVITIES)), F.col("activity"))
    orders = (log.groupBy("ebeln").agg(F.sort_array(F.collect_list(F.struct("event_date", rank.alias("rank"), "activity"))).alias("events"))
              .select(F.array_join(F.transform("events", lambda e: e.activity), " > ").alias("path"),
                      days(F.element_at("events", -1).event_date, F.col("events")[0].event_date).alias("days")))
    # The exact median keeps a count per number of days, not per order.
    paths = orders.groupBy("path").agg(F.count(F.lit(1)).alias("orders"), F.median("days").alias("median_days"))
    return paths.crossJoin(F.broadcast(paths.agg(F.sum("orders").alias("every")))).select(
        "path", "orders", (F.col("orders") * 100.0 / F.col("every")).alias("share_pct"), "median_days")


def month_end_balances(ekko: DataFrame, ekpo: DataFrame, mseg: DataFrame, rseg: DataFrame, rbkp: DataFrame, payment: DataFrame) -> DataFrame:
    """Open order items, goods received but not invoiced, and unpaid invoices at the end of every month that has orders, or lies between such.

    An item is open from its order until its first receipt.  Every document adds to or takes from the month of its date; what is
    older than the first month counts in that month.
    """
    measures = ["open_items", "open_value", "grir_balance", "unpaid_amount"]

    def changes(rows: DataFrame, date: Column, **amounts: Column) -> DataFrame:
        return rows.select(F.last_day(date).alias("month_end"), *[F.coalesce(amounts.get(m, F.lit(0)), F.lit(0)).cast("decimal(20,2)").alias(m) for m in measures])

    headers = ekko.filter(is_live("loekz") & F.col("bedat").isNotNull()).select("ebeln", "bedat")
    received = (mseg.filter((F.col("bwart") == "101") & F.col("budat").isNotNull()).groupBy("ebeln", "ebelp").agg(F.min("budat").alias("received")))
    items = (ekpo.filter(is_live("loekz")).select("ebeln", "ebelp", "netwr").join(headers, "ebeln").join(received, ["ebeln", "ebelp"], "left"))
    invoices = rbkp.filter("budat is not null").select("belnr", "gjahr", "budat", "rbstat", "dmbtr")
    billed = rseg.select("belnr", "gjahr", F.col("dmbtr").alias("billed")).join(
        invoices.filter(~F.col("rbstat").eqNullSafe("R")), ["belnr", "gjahr"])
    posted = invoices.filter("rbstat = 'A'")
    payments = (payment.distinct().filter(~F.col("xvoid").eqNullSafe("X") & F.col("augdt").isNotNull())
                .select("belnr", "gjahr", "augdt", (F.coalesce("dmbtr", F.lit(0)) + F.coalesce("sknto", F.lit(0))).alias("paid"))
                .join(posted, ["belnr", "gjahr"]))
    value = F.col("dmbtr")
    every = reduce(DataFrame.unionByName, [
        changes(items, F.col("bedat"), open_items=F.lit(1), open_value=F.col("netwr")),
        changes(items.filter("received is not null"), F.greatest("received", "bedat"), open_items=F.lit(-1), open_value=-F.col("netwr")),
        changes(mseg.filter(F.col("bwart").isin(*MOVEMENTS)), F.col("budat"), grir_balance=F.when(F.col("bwart") == "101", value).otherwise(-value)),
        changes(billed, F.col("budat"), grir_balance=-F.col("billed")),
        changes(posted, F.col("budat"), unpaid_amount=value),
        changes(payments, F.greatest("augdt", "budat"), unpaid_amount=-F.col("paid"))]).filter("month_end is not null")
    span = ekko.agg(F.min("bedat").alias("first"), F.max("bedat").alias("last")).filter("first is not null")
    months = span.select(F.explode(F.expr("sequence(trunc(first, 'MM'), trunc(last, 'MM'), interval 1 month)")).alias("month")).select(
        F.last_day("month").alias("month_end"))
    monthly = every.groupBy("month_end").agg(*[F.sum(m).alias(m) for m in measures])
    # From here on there is a row per month.
    inside = (monthly.crossJoin(F.broadcast(span.select(F.last_day("first").alias("opening"))))
              .withColumn("month_end", F.greatest("month_end", "opening")).groupBy("month_end").agg(*[F.sum(m).alias(m) for m in measures]))
    upto = Window.orderBy("month_end")
    kinds = ["bigint", "decimal(23,2)", "decimal(24,2)", "decimal(24,2)"]
    return months.join(inside, "month_end", "left").select(
        "month_end", *[F.coalesce(F.sum(m).over(upto), F.lit(0)).cast(k).alias(m) for m, k in zip(measures, kinds)])
