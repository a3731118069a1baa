"""Streams maintained by Structured Streaming's own state: staging and running totals.

None of these uses a watermark: the rules count every row however late it
arrives, so state is kept for every group.  Groups are vendors x months or
vendors x days (bounded by master data and the calendar), except the
distinct-order state of the monthly spend, which holds one entry per
(month, order) in the distributed state store.  Each trigger publishes the
complete result atomically (see ``common.publish_batch``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions import count_true, days, is_live, year_month
from procura.plans.publish import read_published
from procura.sources.schemas import EXTRACTS, staged_schema
from procura.sources.tables import read_table
from procura.streaming.common import extract_stream, publish_batch, run_to_end, table_stream


def _checkpoint(root: str, name: str) -> str:
    return os.path.join(root, "_checkpoints", name)


def stream_extract_ingest(spark: SparkSession, source_dir: str, out_root: str,
                          names: tuple[str, ...] = tuple(EXTRACTS), max_files_per_trigger: int | None = None
                          ) -> dict[str, DataFrame]:
    """Stage each extract into a typed Parquet table as its records arrive.

    The file sink commits every micro-batch atomically through its metadata
    log, and the checkpoint records which source files were consumed, so a
    restart resumes without losing or repeating records.
    """
    started = {}
    for name in names:
        staged = extract_stream(spark, source_dir, name, max_files_per_trigger=max_files_per_trigger)
        target = os.path.join(out_root, "staged", name)
        started[name] = (staged.writeStream.format("parquet")
                         .option("checkpointLocation", _checkpoint(out_root, name))
                         .trigger(availableNow=True).start(target), target)
    # The extracts stream independently: all queries run at once.
    for q, _ in started.values():
        run_to_end(q)
    return {name: spark.read.schema(staged_schema(name)).parquet(target) for name, (_, target) in started.items()}


def _start_complete(df: DataFrame, out_root: str, name: str):
    return (df.writeStream.outputMode("complete").option("checkpointLocation", _checkpoint(out_root, name))
            .foreachBatch(publish_batch(out_root, name, name)).trigger(availableNow=True).start())


def _complete(df: DataFrame, out_root: str, name: str) -> None:
    run_to_end(_start_complete(df, out_root, name))


def _latest(spark: SparkSession, out_root: str, name: str, schema) -> DataFrame:
    df = read_published(spark, out_root, name, name, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def stream_receipt_delivery_stats(spark: SparkSession, source_dir: str, out_root: str,
                                  ekpo: DataFrame | None = None) -> DataFrame:
    """On-time and late receipt lines per vendor and month, as receipts stream in.

    The due date of an item is its earliest non-null ``eindt``; it comes
    from the item table (a static side, aggregated once per trigger).
    """
    ekpo = ekpo if ekpo is not None else read_table(spark, source_dir, "ekpo")
    due = ekpo.groupBy("ebeln", "ebelp").agg(F.min("eindt").alias("due")).filter(F.col("due").isNotNull())
    # Items grow with the stream, so they are never broadcast whole.
    due = due.hint("merge")
    receipts = (table_stream(spark, source_dir, "mseg")
                .filter((F.col("bwart") == "101") & F.col("lifnr").isNotNull() & F.col("budat").isNotNull()))
    late = F.col("budat") > F.col("due")
    stats = (receipts.join(due, ["ebeln", "ebelp"])
             .groupBy("lifnr", year_month("budat").alias("year_month"))
             .agg(F.count(F.lit(1)).alias("receipt_lines"),
                  count_true(~late).alias("on_time_lines"),
                  count_true(late).alias("late_lines"),
                  F.coalesce(F.sum(F.when(late, days("budat", "due"))), F.lit(0)).cast("bigint").alias("late_days")))
    _complete(stats, out_root, "receipt_delivery_stats")
    return _latest(spark, out_root, "receipt_delivery_stats",
                   "lifnr string, year_month string, receipt_lines bigint, on_time_lines bigint, "
                   "late_lines bigint, late_days bigint").orderBy("lifnr", "year_month")


def stream_invoice_block_monitor(spark: SparkSession, source_dir: str, out_root: str) -> DataFrame:
    """Invoices and blocked invoices (count and value) per vendor and posting day."""
    headers = table_stream(spark, source_dir, "rbkp").filter(F.col("budat").isNotNull())
    blocked = F.col("rbstat") == "B"
    monitor = (headers.groupBy("lifnr", "budat")
               .agg(F.count(F.lit(1)).alias("invoice_count"),
                    F.sum("dmbtr").cast("decimal(23,2)").alias("invoice_amount"),
                    count_true(blocked).alias("blocked_count"),
                    F.coalesce(F.sum(F.when(blocked, F.col("dmbtr"))), F.lit(0)).cast("decimal(23,2)")
                    .alias("blocked_amount")))
    _complete(monitor, out_root, "invoice_block_monitor")
    return _latest(spark, out_root, "invoice_block_monitor",
                   "lifnr string, budat date, invoice_count bigint, invoice_amount decimal(23,2), "
                   "blocked_count bigint, blocked_amount decimal(23,2)").orderBy("lifnr", "budat")


def stream_monthly_spend(spark: SparkSession, source_dir: str, out_root: str,
                         ekko: DataFrame | None = None) -> DataFrame:
    """Monthly spend, distinct orders and distinct vendors of live orders as items stream in.

    Three streaming aggregations share the item stream: spend per month, and
    distinct orders and vendors per month through streaming deduplication
    followed by a count.  Their latest published results are joined by month.
    """
    ekko = ekko if ekko is not None else read_table(spark, source_dir, "ekko")
    # Orders grow with the stream, so they are never broadcast whole.
    headers = (ekko.filter(is_live("loekz")).select("ebeln", "lifnr", year_month("bedat").alias("year_month"))
               .hint("merge"))

    def items() -> DataFrame:
        return table_stream(spark, source_dir, "ekpo").select("ebeln", "netwr").join(headers, "ebeln")

    queries = [
        _start_complete(items().groupBy("year_month").agg(F.sum("netwr").cast("decimal(23,2)").alias("total_spend")),
                        out_root, "monthly_spend_total"),
        _start_complete(items().dropDuplicates(["year_month", "ebeln"]).groupBy("year_month")
                        .agg(F.count(F.lit(1)).alias("po_count")), out_root, "monthly_spend_orders"),
        _start_complete(items().filter(F.col("lifnr").isNotNull()).dropDuplicates(["year_month", "lifnr"])
                        .groupBy("year_month").agg(F.count(F.lit(1)).alias("unique_vendors")),
                        out_root, "monthly_spend_vendors"),
    ]
    for q in queries:
        run_to_end(q)
    total = _latest(spark, out_root, "monthly_spend_total", "year_month string, total_spend decimal(23,2)")
    orders = _latest(spark, out_root, "monthly_spend_orders", "year_month string, po_count bigint")
    vendors = _latest(spark, out_root, "monthly_spend_vendors", "year_month string, unique_vendors bigint")
    # A null month (orders without a date) is a group of its own: join null-safely.
    t = total.withColumnRenamed("year_month", "_t_month")
    v = vendors.withColumnRenamed("year_month", "_v_month")
    return (orders.join(t, orders["year_month"].eqNullSafe(t["_t_month"]), "left")
            .join(v, orders["year_month"].eqNullSafe(v["_v_month"]), "left")
            .select("year_month", "po_count", "total_spend",
                    F.coalesce(F.col("unique_vendors"), F.lit(0)).cast("bigint").alias("unique_vendors"))
            .orderBy(F.col("year_month").asc_nulls_first()))
