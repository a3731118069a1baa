"""Multi-level spend rollup, vendor risk ranking and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import is_live, year_month


#: Items that one task of the spend rollup joins, sorts and sums up; more items make more tasks, not larger ones.
ITEMS_A_TASK = 200_000


def spend_rollup(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Live spend per (month, group, vendor), with subtotals per (month, group), per
    month, and a grand total; ``grouping_level`` 0 to 3 tells the levels apart,
    so a null in the data stays distinct from a subtotal.

    Orders are counted without a list of the distinct ones per level.  Sorted within
    its order, an item is marked with the number of levels at which it opens a group that
    the order had not been in, and each level adds up these marks.
    """
    keys = ["year_month", "matkl", "lifnr"]
    headers = ekko.filter(is_live("loekz")).select("ebeln", "lifnr", year_month("bedat").alias("year_month"))
    items = ekpo.filter(is_live("loekz")).select("ebeln", "matkl", "netwr")
    in_order = Window.partitionBy("ebeln").orderBy(*keys)
    opens = F.when(F.row_number().over(in_order) == 1, 4)
    for levels, key in zip((3, 2, 1), keys):
        opens = opens.when(~F.col(key).eqNullSafe(F.lag(key).over(in_order)), levels)
    tasks = ekpo.count() // ITEMS_A_TASK + 1
    rows = items.repartition(tasks, "ebeln").join(headers.repartition(tasks, "ebeln"), "ebeln").select(*keys, "netwr", opens.otherwise(0).alias("_opens"))
    gid = F.col("_gid")
    level = F.when(gid == 0, 0).when(gid == 1, 1).when(gid == 3, 2).otherwise(3)
    return (rows.rollup(*keys)
            .agg(F.grouping_id().alias("_gid"), F.sum("netwr").cast("decimal(23,2)").alias("spend"),
                 F.count(F.lit(1)).alias("item_count"),
                 F.array(*[F.count_if(F.col("_opens") > n) for n in range(4)]).alias("_orders"))
            .select(level.cast("int").alias("grouping_level"), *keys, "spend", "item_count",
                    F.col("_orders")[level].alias("po_count"))
            .orderBy("grouping_level", *[F.col(key).asc_nulls_first() for key in keys]))


def vendor_risk_profile(scorecard: DataFrame, report: DataFrame) -> DataFrame:
    """Each scorecard vendor with its anomaly counts in total and at HIGH and MEDIUM risk."""
    counts = (report.filter(F.col("lifnr").isNotNull() & F.col("vendor_name").isNotNull())
              .groupBy("lifnr", "vendor_name")
              .agg(F.count(F.lit(1)).alias("anomaly_count"),
                   F.count_if(F.col("risk_level") == "HIGH").alias("high_count"),
                   F.count_if(F.col("risk_level") == "MEDIUM").alias("medium_count")))
    zero = F.lit(0).cast("bigint")
    return (scorecard.select("lifnr", "vendor_name", "total_spend_inr", "on_time_delivery_rate",
                             "invoice_match_rate")
            .join(counts, ["lifnr", "vendor_name"], "left")
            .select("lifnr", "vendor_name", "total_spend_inr", "on_time_delivery_rate", "invoice_match_rate",
                    F.coalesce("anomaly_count", zero).alias("anomaly_count"),
                    F.coalesce("high_count", zero).alias("high_count"),
                    F.coalesce("medium_count", zero).alias("medium_count"))
            .orderBy(F.col("high_count").desc(), F.col("anomaly_count").desc(),
                     F.col("total_spend_inr").desc_nulls_last(), "lifnr"))


def approx_cycle_time_quantiles(cycles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order-to-receipt days per vendor.

    ``percentile_approx`` keeps a bounded quantile summary per vendor (rank
    error about 1/accuracy of the vendor's rows) and merges summaries across
    partitions, so a vendor holding many orders costs no more memory.
    """
    return (cycles.filter(F.col("po_to_gr_days").isNotNull())
            .groupBy("vendor")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("po_to_gr_days", [0.5, 0.9], accuracy).alias("_q"))
            .select("vendor", "n", F.col("_q")[0].cast("int").alias("p50_po_to_gr_days"),
                    F.col("_q")[1].cast("int").alias("p90_po_to_gr_days"))
            .orderBy(F.col("vendor").asc_nulls_first()))


def heavy_hitter_materials(ekpo: DataFrame, support: float = 0.01) -> DataFrame:
    """Materials carrying at least ``support`` of all items with a material.

    Counting is one partially aggregated pass: each task reduces its rows to
    one count per material before the shuffle, so a material on a large share
    of the items costs one row per task.  The counts are exact, which is
    within any approximation bound.  Materials are master data, so the total
    is a window over the per-material table.
    """
    counts = (ekpo.filter(F.col("matnr").isNotNull())
              .groupBy("matnr").agg(F.count(F.lit(1)).alias("item_count_est")))
    total = F.sum("item_count_est").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .filter(F.col("item_count_est") >= F.lit(support) * F.col("_n"))
            .select("matnr", "item_count_est", (F.col("item_count_est") / F.col("_n")).alias("share_est"))
            .orderBy(F.col("item_count_est").desc(), "matnr"))


def invoice_audit_sample(rbkp: DataFrame, k: int = 5, seed: int = 0, salt_buckets: int = 64) -> DataFrame:
    """Up to ``k`` distinct invoice headers per vendor, chosen uniformly at random.

    Each distinct row gets a pseudo-random key from a seeded 64-bit hash of
    the whole row, and the ``k`` smallest keys per vendor are kept.  The top-k
    runs in two stages: first per (vendor, salt bucket), then per vendor over
    at most ``k * salt_buckets`` candidates, so a vendor with a large share
    of the invoices is spread over many tasks.  Same seed and input, same
    sample.
    """
    cols = rbkp.columns
    rows = rbkp.dropDuplicates()
    keyed = rows.withColumn("_r", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    keyed = keyed.withColumn("_salt", F.pmod(F.col("_r"), F.lit(salt_buckets)))
    w1 = Window.partitionBy("lifnr", "_salt").orderBy("_r", *cols)
    stage1 = keyed.withColumn("_i", F.row_number().over(w1)).filter(F.col("_i") <= k)
    w2 = Window.partitionBy("lifnr").orderBy("_r", *cols)
    return stage1.withColumn("_j", F.row_number().over(w2)).filter(F.col("_j") <= k).select(cols)
