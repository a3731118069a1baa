"""Models learn planted signals on made-up data and score every row they should."""

import datetime as dt
import random
from decimal import Decimal

from procura.operators import models
from procura.sources.tables import conform_table


def _tables(spark, n=400, seed=3):
    rnd = random.Random(seed)
    ekko, ekpo, mseg = [], [], []
    for i in range(n):
        vendor = "SLOW" if i % 2 else "FAST"
        bedat = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(300))
        due = bedat + dt.timedelta(days=10)
        ebeln = f"{i:010d}"
        ekko.append((ebeln, vendor, bedat, ""))
        ekpo.append((ebeln, "00010", "M1", "G1", "W1", Decimal("5.000"), Decimal("50.00"), due, "", ""))
        if i < n - 40:  # the last 40 items are still open
            late = rnd.random() < (0.9 if vendor == "SLOW" else 0.1)
            budat = due + dt.timedelta(days=5 if late else -1)
            mseg.append((f"5{i:09d}", 2024, "0001", "101", ebeln, "00010", vendor, Decimal("5.000"),
                         Decimal("50.00"), budat))
    t = {
        "ekko": conform_table(spark.createDataFrame(ekko, "ebeln string, lifnr string, bedat date, loekz string"),
                              "ekko"),
        "ekpo": conform_table(spark.createDataFrame(ekpo, "ebeln string, ebelp string, matnr string, matkl string, "
                                                          "werks string, menge decimal(13,3), netwr decimal(13,2), "
                                                          "eindt date, loekz string, elikz string"), "ekpo"),
        "mseg": conform_table(spark.createDataFrame(mseg, "mblnr string, mjahr smallint, zeile string, bwart string, "
                                                          "ebeln string, ebelp string, lifnr string, "
                                                          "menge decimal(13,3), dmbtr decimal(13,2), budat date"),
                              "mseg"),
        "lfa1": conform_table(spark.createDataFrame([("SLOW", "IN"), ("FAST", "IN")], "lifnr string, land1 string"),
                              "lfa1"),
        "mara": conform_table(spark.createDataFrame([("M1", "ROH")], "matnr string, mtart string"), "mara"),
    }
    return t


def test_late_delivery_model_learns_vendor_lateness_on_held_out_items(spark):
    t = _tables(spark)
    features = models.with_usual_dates(
        models.item_delivery_features(t["ekko"], t["ekpo"], t["mseg"], t["lfa1"], t["mara"]))
    train, test = models.late_delivery_training(features).randomSplit([0.7, 0.3], seed=11)
    model = models._classifier(models.LATE_CATEGORICAL, models.LATE_NUMERIC).fit(train)
    scored = model.transform(test).select("label", models._probability().alias("p")).collect()
    correct = sum((r["p"] > 0.5) == (r["label"] == 1.0) for r in scored)
    assert correct / len(scored) > 0.8


def test_late_delivery_model_scores_every_open_item(spark):
    t = _tables(spark)
    out = models.late_delivery_model(t["ekko"], t["ekpo"], t["mseg"], t["lfa1"], t["mara"]).collect()
    assert len(out) == 40 and all(0.0 <= r["late_probability"] <= 1.0 for r in out)
    slow = [r["late_probability"] for r in out if r["lifnr"] == "SLOW"]
    fast = [r["late_probability"] for r in out if r["lifnr"] == "FAST"]
    assert min(slow) > max(fast)


def test_monthly_spend_forecast_follows_a_linear_trend(spark):
    rows_h, rows_i = [], []
    for m in range(1, 7):
        e = f"{m:010d}"
        rows_h.append((e, "V", dt.date(2024, m, 15), ""))
        rows_i.append((e, "00010", "G1", Decimal(100 * m), ""))
    ekko = conform_table(spark.createDataFrame(rows_h, "ebeln string, lifnr string, bedat date, loekz string"), "ekko")
    ekpo = conform_table(spark.createDataFrame(rows_i, "ebeln string, ebelp string, matkl string, "
                                                       "netwr decimal(13,2), loekz string"), "ekpo")
    out = models.monthly_spend_forecast(ekko, ekpo, horizon=2).collect()
    assert [(r["year_month"], round(r["forecast_spend"], 6)) for r in out] == [("2024-07", 700.0), ("2024-08", 800.0)]


def test_receipt_anomaly_scores_single_out_the_odd_receipt(spark):
    rows = [(f"G{i}", 2024, "0001", "101", "E", "00010", "V", "M", Decimal("10.000"), Decimal("100.00"),
             dt.date(2024, 1, 10)) for i in range(9)]
    rows.append(("GX", 2024, "0001", "101", "E", "00010", "V", "M", Decimal("95.000"), Decimal("950.00"),
                 dt.date(2024, 1, 10)))
    rows.append(("GY", 2024, "0001", "101", "E", "00010", "V", "M", Decimal("11.000"), Decimal("110.00"),
                 dt.date(2024, 1, 10)))
    mseg = conform_table(spark.createDataFrame(rows, "mblnr string, mjahr smallint, zeile string, bwart string, "
                                                     "ebeln string, ebelp string, lifnr string, matnr string, "
                                                     "menge decimal(13,3), dmbtr decimal(13,2), budat date"), "mseg")
    ekpo = conform_table(spark.createDataFrame([("E", "00010", dt.date(2024, 1, 12))],
                                               "ebeln string, ebelp string, eindt date"), "ekpo")
    out = models.receipt_anomaly_scores(mseg, ekpo).collect()
    assert out[0]["mblnr"] == "GX" and out[0]["anomaly_score"] > out[1]["anomaly_score"]


def test_forecast_covers_groups_that_stopped_buying(spark):
    ekko = conform_table(spark.createDataFrame(
        [("1", "V", dt.date(2024, 1, 5), ""), ("2", "V", dt.date(2024, 4, 5), "")],
        "ebeln string, lifnr string, bedat date, loekz string"), "ekko")
    ekpo = conform_table(spark.createDataFrame(
        [("1", "00010", "OLD", Decimal(300), ""), ("2", "00010", "NEW", Decimal(50), "")],
        "ebeln string, ebelp string, matkl string, netwr decimal(13,2), loekz string"), "ekpo")
    out = {r["matkl"]: (r["year_month"], round(r["forecast_spend"], 6)) for r in
           models.monthly_spend_forecast(ekko, ekpo, horizon=1).collect()}
    # 300, 0, 0, 0 has the line 210 - 90 m, which is below zero in month 4.
    assert out == {"OLD": ("2024-05", 0.0), "NEW": ("2024-05", 50.0)}


def test_every_receipt_is_scored_against_the_closest_history(spark):
    row = lambda n, vendor, material, qty: (f"G{n}", 2024, "0001", "101", "E", "00010", vendor, material, Decimal(qty),
                                            Decimal(qty) * 10, dt.date(2024, 1, 10))
    rows = [row(i, "V", "M", 10 + i % 2) for i in range(10)] + [row(50, "NEW", "M", 90), row(51, None, None, 500)]
    mseg = conform_table(spark.createDataFrame(rows, "mblnr string, mjahr smallint, zeile string, bwart string, ebeln string, "
                                               "ebelp string, lifnr string, matnr string, menge decimal(13,3), "
                                               "dmbtr decimal(13,2), budat date"), "mseg")
    ekpo = conform_table(spark.createDataFrame([("E", "00010", dt.date(2024, 1, 12))],
                                               "ebeln string, ebelp string, eindt date"), "ekpo")
    out = models.receipt_anomaly_scores(mseg, ekpo).collect()
    assert len(out) == 12 and {out[0]["mblnr"], out[1]["mblnr"]} == {"G50", "G51"} and out[1]["anomaly_score"] > 3


def test_block_model_learns_price_deviations_without_later_receipts(spark):
    headers, lines = [], []
    for i in range(300):
        blocked = i % 4 == 0
        headers.append((f"{i}", 2024, "V", dt.date(2024, 1, 5), dt.date(2024, 1, 6), Decimal(150 if blocked else 100), "B" if blocked else "A"))
        lines.append((f"{i}", 2024, "001", f"E{i}", "00010", Decimal(10), Decimal(150 if blocked else 100)))
    rbkp = conform_table(spark.createDataFrame(headers, "belnr string, gjahr smallint, lifnr string, bldat date, budat date, "
                                               "dmbtr decimal(13,2), rbstat string"), "rbkp")
    rseg = conform_table(spark.createDataFrame(lines, "belnr string, gjahr smallint, buzei string, ebeln string, ebelp string, "
                                               "menge decimal(13,3), dmbtr decimal(13,2)"), "rseg")
    ekpo = conform_table(spark.createDataFrame([(f"E{i}", "00010", Decimal(10)) for i in range(300)],
                                               "ebeln string, ebelp string, netpr decimal(11,2)"), "ekpo")
    receipts = lambda day: conform_table(spark.createDataFrame(
        [(f"{i}", 2024, "0001", "101", f"E{i}", "00010", Decimal(10), day) for i in range(300)],
        "mblnr string, mjahr smallint, zeile string, bwart string, ebeln string, ebelp string, menge decimal(13,3), budat date"), "mseg")
    out = models.invoice_block_model(rbkp, rseg, ekpo, receipts(dt.date(2024, 1, 4))).collect()
    assert len(out) == 300 and {r["rbstat"] for r in out[:75]} == {"B"}
    late = models.invoice_features(rbkp, rseg, ekpo, receipts(dt.date(2024, 2, 1)))
    assert late.filter("received_qty is not null").count() == 0
