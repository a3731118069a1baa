"""What to pay next, and how vendors have been paid so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions import as_of_date, count_true, days, is_flag, share_pct
from procura.operators.controls import payment_term_compliance
from procura.operators.matching import duplicate_invoice_headers


def vendor_payment_behaviour(rbkp: DataFrame, payment: DataFrame, payment_term: DataFrame, as_of=None) -> DataFrame:
    """Per vendor the usual delay of payments and the discounts that were offered and lost.

    All but the number of invoices covers settled invoices.  Medians count distinct numbers of days, so that a vendor with
    any number of invoices needs little memory.
    """
    rows = payment_term_compliance(rbkp, payment, payment_term, as_of, also=("bldat",))
    paid = F.col("paid_date").isNotNull()
    late, on_time = F.col("status") == "Paid Late", F.col("status") == "Paid On Time"
    lost = F.col("discount_offered") - F.col("discount_taken")
    total = lambda c, kind: F.coalesce(F.sum(F.when(paid, c)), F.lit(0)).cast(kind)
    return rows.groupBy("lifnr").agg(
        F.count(F.lit(1)).alias("invoices"), count_true(paid).alias("settled"),
        F.median(F.when(paid, days("paid_date", "bldat"))).alias("median_days_to_pay"),
        F.median(F.when(paid, F.col("days_late"))).alias("median_days_late"),
        share_pct(count_true(late), count_true(late | on_time)).alias("late_pct"),
        total(F.col("discount_offered"), "decimal(23,2)").alias("discount_offered"),
        total(F.when(lost > 0, lost), "decimal(34,2)").alias("discount_lost"))


def payment_proposal(rbkp: DataFrame, payment: DataFrame, payment_term: DataFrame, lfa1: DataFrame, as_of=None,
                     next_run=None) -> DataFrame:
    """Every open invoice with the reason to pay it now, to wait or to hold it back.

    Paid are invoices that fall due, or whose discount ends, before ``next_run`` (a week later by default).
    Invoices of blocked vendors, repeated invoices and those without terms are held.
    """
    day = as_of_date(as_of)
    until = F.date_add(day, 7) if next_run is None else as_of_date(next_run)
    rows = payment_term_compliance(rbkp, payment, payment_term, as_of, also=("bldat", "budat", "ztag1"))
    rows = rows.filter(F.col("paid_date").isNull() & F.col("invoice_amount").isNotNull() & (F.col("budat").isNull() | (F.col("budat") <= day)))
    blocked = lfa1.filter(is_flag("sperr") | is_flag("loevm")).select("lifnr", F.lit(True).alias("blocked")).distinct()
    repeated = duplicate_invoice_headers(rbkp).select("belnr", "gjahr", F.lit(True).alias("repeated")).distinct()
    ends = F.date_add("bldat", F.col("ztag1"))
    rows = (rows.join(blocked, "lifnr", "left").join(repeated, ["belnr", "gjahr"], "left")
            .withColumn("open_amount", (F.col("invoice_amount") - F.col("paid_amount") - F.col("discount_taken")).cast("decimal(24,2)")))
    left = F.least(F.col("discount_offered") - F.col("discount_taken"), F.col("open_amount"))
    rows = rows.withColumn("discount", F.when((ends >= day) & (left > 0), left).otherwise(0).cast("decimal(24,2)"))
    rows = rows.withColumn("proposal", F.when(F.col("blocked"), "Blocked Vendor").when(F.col("repeated"), "Duplicate Invoice")
                           .when(F.col("due_date").isNull(), "No Terms").when(F.col("due_date") < until, "Due")
                           .when((F.col("discount") > 0) & (ends < until), "Discount Ends").otherwise("Wait"))
    pay = F.when(F.col("proposal").isin("Due", "Discount Ends"), F.col("open_amount") - F.col("discount")).otherwise(0)
    return rows.select("belnr", "gjahr", "lifnr", "due_date", "open_amount", "discount", "proposal", pay.cast("decimal(24,2)").alias("pay_amount"))


def amounts_to_pay(proposal: DataFrame) -> DataFrame:
    """Invoices and amount that a proposal pays to each vendor."""
    return (proposal.filter(F.col("proposal").isin("Due", "Discount Ends")).groupBy("lifnr")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("pay_amount").alias("pay_amount")))
