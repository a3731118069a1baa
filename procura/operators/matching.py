"""Document matching: three-way match, GR/IR balance and repeated invoice headers.

Receipts and invoice lines are brought to one row per order item by a
single aggregation over their tagged union, instead of joining the two
document tables to each other; the item table is joined once at the end.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import as_of_date, days, is_flag, is_live
from procura.session import stored


def _receipt_sign() -> F.Column:
    b = F.col("bwart")
    return F.when(b == "101", 1).when(b.isin("102", "122"), -1)


def counted_invoice_lines(rseg: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Invoice lines whose header exists and is not reversed (a null status counts)."""
    headers = rbkp.filter(~F.col("rbstat").eqNullSafe("R")).select("belnr", "gjahr")
    return rseg.join(headers, ["belnr", "gjahr"], "left_semi")


def item_document_totals(mseg: DataFrame, rseg: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Per (ebeln, ebelp): signed received quantity and value, invoiced quantity and amount.

    A side's sums are null when the item has no row on that side.
    """
    gr = (mseg.filter(F.col("ebeln").isNotNull() & F.col("ebelp").isNotNull() & _receipt_sign().isNotNull())
          .select("ebeln", "ebelp", F.lit(True).alias("_gr"),
                  (F.col("menge") * _receipt_sign()).alias("gq"), (F.col("dmbtr") * _receipt_sign()).alias("gv"),
                  F.lit(None).cast("decimal(13,3)").alias("iq"), F.lit(None).cast("decimal(13,2)").alias("iv")))
    ir = (counted_invoice_lines(rseg, rbkp).filter(F.col("ebeln").isNotNull() & F.col("ebelp").isNotNull())
          .select("ebeln", "ebelp", F.lit(False).alias("_gr"),
                  F.lit(None).cast("decimal(14,3)").alias("gq"), F.lit(None).cast("decimal(14,2)").alias("gv"),
                  F.col("menge").alias("iq"), F.col("dmbtr").alias("iv")))
    has_gr, has_ir = F.count_if(F.col("_gr")), F.count_if(~F.col("_gr"))
    return (gr.unionByName(ir).groupBy("ebeln", "ebelp")
            .agg(F.when(has_gr > 0, F.sum("gq")).cast("decimal(23,3)").alias("received_qty"),
                 F.coalesce(F.sum("gv"), F.lit(0)).cast("decimal(23,2)").alias("gr_value"),
                 F.when(has_ir > 0, F.sum("iq")).cast("decimal(23,3)").alias("invoiced_qty"),
                 F.when(has_ir > 0, F.sum("iv")).cast("decimal(23,2)").alias("invoiced_amount"),
                 F.coalesce(F.sum("iv"), F.lit(0)).cast("decimal(23,2)").alias("ir_value")))


def three_way_match(ekpo: DataFrame, mseg: DataFrame, rseg: DataFrame, rbkp: DataFrame,
                    quantity_tolerance: float = 0.10, price_tolerance: float = 0.05) -> DataFrame:
    """Ordered vs received vs invoiced quantity, and invoiced vs ordered price, per item."""
    items = ekpo.select("ebeln", "ebelp", F.col("menge").alias("ordered_qty"),
                        F.col("netpr").alias("po_price")).distinct()
    totals = item_document_totals(mseg, rseg, rbkp)
    qt = F.lit(str(quantity_tolerance)).cast("decimal(20,10)")
    pt = Fraction(str(price_tolerance))  # whole numbers on both sides keep the comparison exact
    rq, oq, iq = F.col("received_qty"), F.col("ordered_qty"), F.col("invoiced_qty")
    expected = iq * F.col("po_price")
    return (items.join(totals, ["ebeln", "ebelp"], "left")
            .select("ebeln", "ebelp", "ordered_qty", "po_price", "received_qty", "invoiced_qty", "invoiced_amount",
                    (F.abs(rq - oq) <= qt * oq).alias("receipt_ok"),
                    (F.abs(iq - rq) <= qt * rq).alias("invoice_qty_ok"),
                    (F.abs(F.col("invoiced_amount") - expected) * F.lit(Decimal(pt.denominator))
                     <= expected * F.lit(Decimal(pt.numerator))).alias("price_ok")))


def grir_balance(mseg: DataFrame, rseg: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Goods-received value against invoiced value per order item, and the open balance."""
    totals = item_document_totals(mseg, rseg, rbkp)
    return totals.select("ebeln", "ebelp", "gr_value", "ir_value",
                         (F.col("gr_value") - F.col("ir_value")).cast("decimal(24,2)").alias("balance"))


def previous_in_order(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` plus ``_prev``: the ``order`` columns of the previous row of its group, or null.

    Rows are range-partitioned in (group, order) order and written once, so a
    group or day holding a large share of the rows is spread over many
    pieces.  Inside a piece the predecessor comes from a window per (piece,
    group); the first row of a group in a piece takes the largest row of that
    group in the nearest earlier piece, from a small table with at most one
    row per piece and group.  ``group`` and ``order`` columns must be non-null.
    """
    pieces = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = stored(rows.repartitionByRange(pieces, *group, *order).withColumn("_piece", F.spark_partition_id()))
    key = F.struct(*[F.col(c).alias(c) for c in order])
    local = keyed.withColumn("_prev_here", F.lag(key).over(Window.partitionBy("_piece", *group).orderBy(*order)))
    last = keyed.groupBy("_piece", *group).agg(F.max(key).alias("_last"))
    earlier = last.select("_piece", *group,
                          F.last("_last", ignorenulls=True).over(
                              Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
                          .alias("_prev_piece"))
    return (local.join(earlier, ["_piece", *group])
            .withColumn("_prev", F.coalesce(F.col("_prev_here"), F.col("_prev_piece")))
            .drop("_piece", "_prev_here", "_prev_piece"))


def duplicate_invoice_headers(rbkp: DataFrame, window_days: int = 30) -> DataFrame:
    """Invoice headers repeating a vendor's gross amount within ``window_days`` of the
    previous header in (document date, number, year) order.

    The predecessor is found with ``previous_in_order``, which never needs a
    whole (vendor, amount) group in one task.
    """
    rows = rbkp.filter(F.col("lifnr").isNotNull() & F.col("dmbtr").isNotNull() & F.col("bldat").isNotNull())
    with_prev = previous_in_order(rows, ["lifnr", "dmbtr"], ["bldat", "belnr", "gjahr"])
    gap = days("bldat", F.col("_prev.bldat"))
    return (with_prev.withColumn("days_since_last", gap)
            .filter(F.col("days_since_last").between(0, window_days))
            .select("belnr", "gjahr", "lifnr", "bldat", "dmbtr", "rbstat",
                    F.col("_prev.belnr").alias("prev_belnr"), F.col("_prev.gjahr").alias("prev_gjahr"),
                    "days_since_last"))


def near_duplicate_invoice_numbers(rbkp: DataFrame) -> DataFrame:
    """Pairs of invoices of one vendor and amount whose numbers differ by one typing error, the earlier invoice first.

    A typing error is a character replaced, left out or added, or two neighbours swapped.  Two such numbers agree once a character is left out of
    either, so each number is looked up under all its shortened forms instead of being compared with every other.  Few different numbers share a
    form, however many invoices a vendor has.  Invoices without vendor, amount or number take no part.
    """
    whose = ["lifnr", "dmbtr"]
    headers = rbkp.select(*whose, "belnr", "gjahr", "bldat").dropna(subset=[*whose, "belnr"]).distinct()
    shorter = F.transform(F.sequence(F.lit(1), F.length("belnr")), lambda i: F.concat(
        F.substring("belnr", F.lit(1), i - 1), F.substring("belnr", i + 1, F.length("belnr"))))
    forms = (headers.select(*whose, "belnr").distinct().filter(F.length("belnr") > 0)
             .select(*whose, "belnr", F.explode(F.array_union(F.array("belnr"), shorter)).alias("form")))
    a, b = F.col("belnr"), F.col("other")
    swapped = F.exists(F.sequence(F.lit(1), F.length(a)), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b)
    alike = F.length(a) == F.length(b)
    error = (F.when((F.levenshtein(a, b) == 1) & alike, "Replaced").when(F.levenshtein(a, b) == 1, "Left Out or Added")
             .when(alike & swapped, "Swapped"))
    pairs = (forms.join(forms.withColumnRenamed("belnr", "other"), [*whose, "form"]).filter(a < b).select(*whose, "belnr", "other").distinct()
             .withColumn("error", error).filter("error is not null"))
    named = lambda side, number: headers.select(*whose, F.col("belnr").alias(number), F.struct("bldat", "belnr", "gjahr").alias(side))
    both = (pairs.join(named("one", "belnr"), [*whose, "belnr"]).join(named("two", "other"), [*whose, "other"])
            .withColumns({"first": F.least("one", "two"), "second": F.greatest("one", "two")}))
    return both.select("lifnr", "dmbtr", F.col("first.belnr").alias("belnr"), F.col("first.gjahr").alias("gjahr"), F.col("first.bldat").alias("bldat"),
                       F.col("second.belnr").alias("repeated_belnr"), F.col("second.gjahr").alias("repeated_gjahr"),
                       days("second.bldat", "first.bldat").alias("days_later"), "error")


def open_requisitions(eban: DataFrame, as_of=None) -> DataFrame:
    """Live requisitions not yet converted into an order, aged in days."""
    unconverted = F.col("ebeln").isNull() | (F.col("ebeln") == "")
    return (eban.filter(is_live("loekz") & unconverted)
            .select("banfn", "bnfpo", "matnr", "menge", "badat", "lfdat", "werks", "ekgrp", "afnam",
                    days(as_of_date(as_of), "badat").alias("days_open"))
            .orderBy(F.col("days_open").desc_nulls_last(), "banfn", "bnfpo"))


def blocked_vendor_orders(ekko: DataFrame, ekpo: DataFrame, lfa1: DataFrame) -> DataFrame:
    """Live orders placed with vendors carrying a posting block or deletion flag."""
    flagged = lfa1.filter(is_flag("sperr") | is_flag("loevm")).select("lifnr", "name1", "sperr", "loevm")
    orders = ekko.filter(is_live("loekz")).select("ebeln", "lifnr", "bedat").join(flagged, "lifnr")
    values = ekpo.join(orders.select("ebeln"), "ebeln", "left_semi").groupBy("ebeln").agg(F.sum("netwr").alias("po_value"))
    return (orders
            .join(values, "ebeln", "left")
            .select("ebeln", "lifnr", "name1", "sperr", "loevm", "bedat",
                    F.coalesce(F.col("po_value"), F.lit(0)).cast("decimal(23,2)").alias("po_value"))
            .orderBy(F.col("po_value").desc_nulls_last(), "ebeln"))
