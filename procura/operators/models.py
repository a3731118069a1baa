"""Learned and statistical models over the purchasing data.

All fitting runs on Spark: MLlib estimators aggregate over partitions
(``treeAggregate``), and the statistical models are grouped aggregates
joined back to the rows they score.  Nothing is collected to the driver
except fitted coefficients and cluster centres, whose size depends on the
feature count, not on the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions import days, is_flag, is_live
from procura.session import stored


def _log1p(c: str) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def _classifier(categorical: list[str], numeric: list[str], label: str = "label", seed: int = 7) -> Pipeline:
    """Indexed and one-hot categorical features plus numeric ones into a logistic regression."""
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=encoded + numeric, outputCol="raw_features", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True))
    stages.append(LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01))
    return Pipeline(stages=stages)


def _probability() -> F.Column:
    return vector_to_array(F.col("probability"))[1]


# ---------------------------------------------------------------- late deliveries

def item_delivery_features(ekko: DataFrame, ekpo: DataFrame, mseg: DataFrame, lfa1: DataFrame,
                           mara: DataFrame) -> DataFrame:
    """One row per live order item with its delivery features and first receipt date."""
    headers = ekko.filter(is_live("loekz")).select("ebeln", "lifnr", "bedat", "ekgrp")
    first = (mseg.filter((F.col("bwart") == "101") & F.col("ebeln").isNotNull())
             .groupBy("ebeln", "ebelp").agg(F.min("budat").alias("first_gr_date")))
    vendors = lfa1.select("lifnr", F.col("land1").alias("vendor_country"))
    materials = mara.select("matnr", "mtart")
    items = (ekpo.filter(is_live("loekz")).select("ebeln", "ebelp", "matnr", "matkl", "werks", "menge", "netwr",
                                                  "eindt", "elikz")
             .join(headers, "ebeln").join(first, ["ebeln", "ebelp"], "left")
             .join(vendors, "lifnr", "left").join(materials, "matnr", "left"))
    return items.withColumns({
        "lead_days": days("eindt", "bedat").cast("double"),
        "no_lead": (F.col("eindt").isNull() | F.col("bedat").isNull()).cast("double"),
        "log_qty": _log1p("menge"),
        "log_value": _log1p("netwr"),
        "order_month": F.month("bedat").cast("double"),
    }).fillna("?", ["lifnr", "matkl", "werks", "vendor_country", "mtart"])


LATE_CATEGORICAL = ["lifnr", "matkl", "werks", "vendor_country", "mtart"]
LATE_NUMERIC = ["known_lead", "no_lead", "log_qty", "log_value", "known_month"]


def with_usual_dates(features: DataFrame) -> DataFrame:
    """Add lead time and order month with the average in place of unknown ones."""
    usual = features.agg(F.avg("lead_days"), F.avg("order_month")).first()
    return features.withColumns({"known_lead": F.coalesce("lead_days", F.lit(usual[0] or 0.0)),
                                 "known_month": F.coalesce("order_month", F.lit(usual[1] or 0.0))})


def late_delivery_training(features: DataFrame) -> DataFrame:
    """Received items with a due date, labelled 1 when first received after it."""
    rows = features.filter(F.col("first_gr_date").isNotNull() & F.col("eindt").isNotNull())
    return rows.withColumn("label", (F.col("first_gr_date") > F.col("eindt")).cast("double"))


def late_delivery_model(ekko: DataFrame, ekpo: DataFrame, mseg: DataFrame, lfa1: DataFrame, mara: DataFrame,
                        seed: int = 7) -> DataFrame:
    """Probability that each open item (live, not delivered, no receipt yet) arrives late.

    An item whose due or order date is unknown counts with the average lead time or month.
    """
    # Every optimiser pass reads the training rows: store them instead of
    # recomputing the joins each time.
    features = with_usual_dates(stored(item_delivery_features(ekko, ekpo, mseg, lfa1, mara)))
    model = _classifier(LATE_CATEGORICAL, LATE_NUMERIC, seed=seed).fit(late_delivery_training(features))
    open_items = features.filter(F.col("first_gr_date").isNull() & ~is_flag("elikz"))
    return (model.transform(open_items)
            .select("ebeln", "ebelp", "lifnr", "matnr", "eindt", "lead_days",
                    _probability().alias("late_probability"))
            .orderBy(F.col("late_probability").desc(), "ebeln", "ebelp"))


# ---------------------------------------------------------------- blocked invoices

def invoice_features(rbkp: DataFrame, rseg: DataFrame, ekpo: DataFrame, mseg: DataFrame) -> DataFrame:
    """One row per invoice header with price, quantity and timing deviations of its lines."""
    price = ekpo.groupBy("ebeln", "ebelp").agg(F.min("netpr").alias("netpr"))
    # Only what was received up to the invoice's posting is known when it comes in.
    dated = rseg.join(rbkp.select("belnr", "gjahr", "budat"), ["belnr", "gjahr"])
    movements = (mseg.filter(F.col("bwart").isin("101", "102", "122"))
                 .groupBy("ebeln", "ebelp", F.col("budat").alias("moved"))
                 .agg(F.sum(F.when(F.col("bwart") == "101", F.col("menge")).otherwise(-F.col("menge"))).alias("qty")))
    received = (dated.select("ebeln", "ebelp", "budat").distinct().join(movements, ["ebeln", "ebelp"])
                .filter(F.col("moved") <= F.col("budat")).groupBy("ebeln", "ebelp", "budat")
                .agg(F.sum("qty").alias("received_qty"), F.max("moved").alias("last_gr_date")))
    lines = (dated.join(price, ["ebeln", "ebelp"], "left").join(received, ["ebeln", "ebelp", "budat"], "left")
             .groupBy("belnr", "gjahr")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum("dmbtr").alias("line_amount"),
                  F.sum(F.col("menge") * F.col("netpr")).alias("expected_amount"),
                  F.sum("menge").alias("invoiced_qty"),
                  F.sum("received_qty").alias("received_qty"),
                  F.count_if(F.col("ebeln").isNull()).alias("lines_without_po"),
                  F.max("last_gr_date").alias("last_gr_date")))

    def rel(a: str, b: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col(a) - F.col(b), F.col(b)).cast("double"), F.lit(0.0))

    return (rbkp.join(lines, ["belnr", "gjahr"], "left")
            .withColumns({
                "price_dev": rel("line_amount", "expected_amount"),
                "qty_dev": rel("invoiced_qty", "received_qty"),
                "days_after_receipt": F.coalesce(days("bldat", "last_gr_date").cast("double"), F.lit(0.0)),
                "posting_lag": F.coalesce(days("budat", "bldat").cast("double"), F.lit(0.0)),
                "log_amount": _log1p("dmbtr"),
                "no_po_share": F.coalesce(F.try_divide(F.col("lines_without_po"), F.col("lines")), F.lit(0.0)),
            })
            .withColumn("abs_price_dev", F.abs("price_dev"))
            .withColumn("abs_qty_dev", F.abs("qty_dev"))
            .fillna("?", ["lifnr"]))


BLOCK_NUMERIC = ["price_dev", "abs_price_dev", "qty_dev", "abs_qty_dev", "days_after_receipt", "posting_lag",
                 "log_amount", "no_po_share"]


def invoice_block_model(rbkp: DataFrame, rseg: DataFrame, ekpo: DataFrame, mseg: DataFrame,
                        seed: int = 7) -> DataFrame:
    """Block probability of every invoice, learned from headers posted ('A') or blocked ('B').

    Invoices are split in two halves by a hash of their key; each half is scored by the model of the other one.
    """
    features = stored(invoice_features(rbkp, rseg, ekpo, mseg).withColumn(
        "half", F.pmod(F.xxhash64("belnr", "gjahr"), F.lit(2))))
    labelled = (features.filter(F.col("rbstat").isin("A", "B"))
                .withColumn("label", (F.col("rbstat") == "B").cast("double")))
    scored = [_classifier(["lifnr"], BLOCK_NUMERIC, seed=seed).fit(labelled.filter(F.col("half") != half))
              .transform(features.filter(F.col("half") == half)) for half in (0, 1)]
    columns = ["belnr", "gjahr", "lifnr", "bldat", "dmbtr", "rbstat", "price_dev", "qty_dev",
               _probability().alias("block_probability")]
    return (scored[0].select(*columns).unionByName(scored[1].select(*columns))
            .orderBy(F.col("block_probability").desc(), "belnr", "gjahr"))


# ---------------------------------------------------------------- vendor segments

def vendor_segments(scorecard: DataFrame, report: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Vendors clustered by spend, punctuality, invoice match, blocking and anomaly rate (k-means)."""
    anomalies = (report.filter(F.col("lifnr").isNotNull() & F.col("vendor_name").isNotNull())
                 .groupBy("lifnr", "vendor_name").agg(F.count(F.lit(1)).alias("anomalies")))
    v = (scorecard.join(anomalies, ["lifnr", "vendor_name"], "left")
         .select("lifnr", "vendor_name", "total_pos", "total_spend_inr",
                 _log1p("total_spend_inr").alias("log_spend"),
                 F.coalesce(F.col("on_time_delivery_rate").cast("double"), F.lit(0.0)).alias("on_time_rate"),
                 F.coalesce(F.col("invoice_match_rate").cast("double"), F.lit(0.0)).alias("match_rate"),
                 F.coalesce(F.col("blocked_invoice_rate"), F.lit(0.0)).alias("blocked_rate"),
                 F.coalesce(F.try_divide(F.coalesce(F.col("anomalies"), F.lit(0)), F.col("total_pos")).cast("double"),
                            F.lit(0.0)).alias("anomaly_rate")))
    v = stored(v)
    numeric = ["log_spend", "on_time_rate", "match_rate", "blocked_rate", "anomaly_rate"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=numeric, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", k=k, seed=seed, predictionCol="segment", maxIter=20),
    ])
    model = pipeline.fit(v)
    return (model.transform(v)
            .select("lifnr", "vendor_name", "total_spend_inr", "on_time_rate", "match_rate", "blocked_rate",
                    "anomaly_rate", F.col("segment").cast("int").alias("segment"))
            .orderBy("segment", "lifnr"))


# ---------------------------------------------------------------- spend forecast

def monthly_spend_forecast(ekko: DataFrame, ekpo: DataFrame, horizon: int = 3) -> DataFrame:
    """Spend per material group in the ``horizon`` months after the last month of any order.

    The forecast follows a least-squares line through the group's monthly spend, from its first month to that
    last one; months without spend count as zero.  Sums of the months with spend and the closed form for
    the months themselves give the line, so a history never has to sit in one task.  A
    group with one month of history is forecast at that month's spend.
    """
    headers = ekko.filter(is_live("loekz") & F.col("bedat").isNotNull()).select("ebeln", "bedat")
    items = ekpo.filter(is_live("loekz")).select("ebeln", "matkl", "netwr")
    month_index = (F.year("bedat") * 12 + F.month("bedat") - 1).alias("m")
    monthly = (items.join(headers, "ebeln").groupBy("matkl", month_index)
               .agg(F.coalesce(F.sum("netwr").cast("double"), F.lit(0.0)).alias("spend")))
    groups = monthly.groupBy("matkl").agg(F.min("m").alias("first_m"), F.max("m").alias("own_last"),
                                          F.sum("spend").alias("sy"), F.sum(F.col("m") * F.col("spend")).alias("smy"))
    last = groups.agg(F.max("own_last").alias("last_m"))  # one row
    # Months are numbered 0 to n - 1 from the group's first.
    n = F.col("n").cast("double")
    fit = groups.crossJoin(last).withColumn("n", F.col("last_m") - F.col("first_m") + 1)
    sx, sxx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    sxy = F.col("smy") - F.col("first_m") * F.col("sy")
    den = n * sxx - sx * sx
    fit = fit.withColumn("slope", F.when(den != 0, (n * sxy - sx * F.col("sy")) / den).otherwise(F.lit(0.0)))
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * sx) / n - F.col("slope") * F.col("first_m"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    future = fit.select("matkl", "slope", "intercept", "last_m", "n", steps)
    target = F.col("last_m") + F.col("step")
    return (future.select(
        "matkl",
        F.format_string("%04d-%02d", (target / 12).cast("int"), (target % 12 + 1).cast("int")).alias("year_month"),
        "step",
        F.greatest(F.col("intercept") + F.col("slope") * target, F.lit(0.0)).alias("forecast_spend"),
        F.col("slope").alias("monthly_trend"), F.col("n").alias("history_months"))
        .orderBy(F.col("matkl").asc_nulls_first(), "step"))


# ---------------------------------------------------------------- receipt anomaly scores

MEASURES = ["qty", "unit_value", "delay"]


def _spread(rows: DataFrame, group: list[str], min_history: int, level: str) -> DataFrame:
    """``rows`` plus ``level``: median and spread of each measure over the row's group, or null if too few are known."""
    keys = [F.coalesce(F.col(c), F.lit("")).alias(f"_{c}") for c in group] or [F.lit("").alias("_all")]
    names = [f"_{c}" for c in group] or ["_all"]
    keyed = rows.select("*", *keys)
    middle = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"),
                                       *[F.percentile_approx(m, 0.5, 1000).alias(f"_{m}") for m in MEASURES])
    away = keyed.join(middle, names).groupBy(*names).agg(*[
        part for m in MEASURES for part in (
            F.percentile_approx(F.abs(F.col(m) - F.col(f"_{m}")), 0.5, 1000).alias(f"_{m}_mad"),
            F.avg(F.abs(F.col(m) - F.col(f"_{m}"))).alias(f"_{m}_mean"))])
    # Consistent with a normal deviation; when more than half the group
    # is identical the MAD is 0 and the mean absolute deviation is used.
    scale = {m: F.when(F.col(f"_{m}_mad") > 0, F.col(f"_{m}_mad") * 1.4826).otherwise(F.col(f"_{m}_mean") * 1.2533)
             for m in MEASURES}
    known = middle.join(away, names).filter(F.col("_n") >= min_history).select(*names, F.struct(*[
        F.struct(F.col(f"_{m}").alias("middle"), scale[m].alias("scale")).alias(m) for m in MEASURES]).alias(level))
    return keyed.join(known, names, "left").drop(*names)


def receipt_anomaly_scores(mseg: DataFrame, ekpo: DataFrame, min_history: int = 3) -> DataFrame:
    """Unusualness of each receipt's quantity, unit value and timing against comparable receipts.

    Comparable are those of the same vendor and material if there are at least ``min_history``, else those
    of the material, else all.  The model is the median and the median absolute deviation of each
    measure there, from bounded ``percentile_approx`` summaries.  A receipt's score is the root mean
    square of its three robust z-scores; a measure that is missing, or the same for all, adds nothing.
    """
    due = ekpo.groupBy("ebeln", "ebelp").agg(F.min("eindt").alias("due"))
    rows = (mseg.filter(F.col("bwart") == "101")
            .join(due, ["ebeln", "ebelp"], "left")
            .withColumns({
                "qty": F.col("menge").cast("double"),
                "unit_value": F.try_divide(F.col("dmbtr"), F.col("menge")).cast("double"),
                "delay": days("budat", "due").cast("double"),
            }))
    levels = {"by_pair": ["lifnr", "matnr"], "by_material": ["matnr"], "by_all": []}
    scored = stored(rows)
    for level, group in levels.items():
        scored = _spread(scored, group, min_history if group else 1, level)
    scored = scored.withColumn("usual", F.coalesce(*levels))
    scored = scored.withColumns({f"{m}_z": F.coalesce(F.when(
        F.col(f"usual.{m}.scale") > 0, F.abs(F.col(m) - F.col(f"usual.{m}.middle")) / F.col(f"usual.{m}.scale")), F.lit(0.0))
        for m in MEASURES})
    score = F.sqrt((F.col("qty_z") ** 2 + F.col("unit_value_z") ** 2 + F.col("delay_z") ** 2) / 3)
    return (scored.select("mblnr", "mjahr", "zeile", "ebeln", "ebelp", "lifnr", "matnr", "budat", "qty",
                          "unit_value", "delay", "qty_z", "unit_value_z", "delay_z", score.alias("anomaly_score"))
            .orderBy(F.col("anomaly_score").desc(), "mblnr", "mjahr", "zeile"))
