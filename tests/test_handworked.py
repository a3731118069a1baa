"""A six-order case worked by hand, and the edge cases of the flat path's rules.

Vendors, orders and amounts are made up for the test.  Dates are in 2025;
each order has one item, receipts are type 101 and invoice document and
posting dates are equal.
"""

import math

import pytest

from extract_rows import extract
from procura.operators import anomalies, cleanse, fact, kpis

ORDERS = [
    # po, vendor, name, pr date, po date, due, qty, price, receipt (date, qty), invoice (date, amount, status)
    ("P1", "V1", "North", "2025-01-07", "2025-01-10", "2025-01-20", 10, 100, ("2025-01-20", 10), ("2025-01-25", 1000, "A")),
    ("P2", "V1", "North", "2025-01-10", "2025-01-15", "2025-01-30", 10, 100, ("2025-02-03", 10), ("2025-02-24", 1000, "A")),
    ("P3", "V2", "South", None, "2025-02-01", "2025-02-10", 20, 50, ("2025-02-10", 14), ("2025-02-08", 700, "A")),
    ("P4", "V2", "South", "2025-02-04", "2025-02-05", "2025-02-15", 10, 200, ("2025-02-14", 10), ("2025-02-20", 2100, "B")),
    ("P5", "V3", "West", "2025-02-20", "2025-03-01", "2025-03-10", 100, 60, None, None),
    ("P6", "V3", "West", "2025-03-03", "2025-03-05", "2025-03-15", 10, 100, ("2025-03-15", 9), None),
]


def _layers(spark):
    po, pr, gr, inv = [], [], [], []
    for i, (p, v, name, prd, pod, due, qty, price, rec, invc) in enumerate(ORDERS):
        po.append({"EBELN": p, "LIFNR": v, "VENDOR_NAME": name, "MATNR": f"M{i}", "MATKL": "G1", "BEDAT": pod,
                   "EINDT": due, "MENGE": f"{qty}.000", "NETPR": f"{price}.00", "NETWR": f"{qty * price}.00",
                   "LOEKZ": ""})
        if prd:
            pr.append({"BANFN": f"R{i}", "BNFPO": "00010", "BADAT": prd, "EBELN": p, "MENGE": f"{qty}.000"})
        if rec:
            gr.append({"MBLNR": f"G{i}", "MJAHR": "2025", "ZEILE": "0001", "BWART": "101", "EBELN": p,
                       "MENGE": f"{rec[1]}.000", "BUDAT": rec[0], "DMBTR": f"{rec[1] * price}.00", "ON_TIME": "True"})
        if invc:
            inv.append({"BELNR": f"I{i}", "GJAHR": "2025", "BLDAT": invc[0], "BUDAT": invc[0], "LIFNR": v,
                        "EBELN": p, "MENGE": "1.000", "DMBTR": f"{invc[1]}.00", "RBSTAT": invc[2],
                        "IS_BLOCKED": "True" if invc[2] == "B" else "False"})
    staged = {"po_extract": extract(spark, "po_extract", po), "pr_extract": extract(spark, "pr_extract", pr),
              "gr_extract": extract(spark, "gr_extract", gr), "inv_extract": extract(spark, "inv_extract", inv)}
    return staged, cleanse.cleanse_layer(staged)


@pytest.fixture(scope="module")
def worked(spark):
    staged, cleansed = _layers(spark)
    f = fact.purchase_fact(cleansed).persist()
    return {r["ebeln"]: r for r in f.collect()}, f


def test_fact_rows(worked):
    rows, _ = worked
    expect = {
        "P1": (3, 0, True, 100.0, 5, True, "P2P Complete"),
        "P2": (5, 4, False, 100.0, 21, True, "P2P Complete"),
        "P3": (None, 0, True, 70.0, -2, False, "P2P Complete"),
        "P4": (1, -1, True, 100.0, 6, False, "Invoice Blocked"),
        "P5": (9, None, False, None, None, False, "PO Open — Awaiting GR"),
        "P6": (2, 0, True, 90.0, None, False, "GR Done — Awaiting Invoice"),
    }
    for po, (pr_po, delay, on_time, cov, gr_inv, match, status) in expect.items():
        r = rows[po]
        assert (r["pr_to_po_days"], r["delivery_delay_days"], r["on_time_delivery"], r["gr_coverage_pct"],
                r["gr_to_inv_days"], r["price_match"], r["p2p_status"]) == (pr_po, delay, on_time, cov, gr_inv,
                                                                          match, status), po


def test_headline_kpis(worked):
    _, f = worked
    k = kpis.headline_kpis(f).first()
    assert k["total_pos"] == 6 and float(k["total_spend_inr"]) == 12000 and k["avg_po_value"] == 2000
    assert k["avg_pr_to_po_days"] == 4 and k["median_pr_to_po"] == 3 and k["avg_gr_to_inv_days"] == 7.5
    assert math.isclose(k["avg_delivery_delay"], 0.6)
    assert math.isclose(k["on_time_delivery_rate"], 400 / 6)
    assert math.isclose(k["invoice_match_rate"], 200 / 6)
    assert math.isclose(k["blocked_invoice_rate"], 100 / 6)
    assert math.isclose(k["gr_posted_rate"], 500 / 6)
    grades = {r["kpi"]: r["grade"] for r in kpis.kpi_grades(kpis.headline_kpis(f)).collect()}
    assert grades == {"on_time_delivery_rate": "red", "invoice_match_rate": "red", "blocked_invoice_rate": "red"}


def test_scorecard_rates(worked):
    _, f = worked
    sc = {r["vendor_name"]: r for r in fact.vendor_scorecard(f).collect()}
    got = {n: (float(r["on_time_delivery_rate"]), float(r["invoice_match_rate"]), r["blocked_invoice_rate"])
           for n, r in sc.items()}
    assert got == {"North": (50.0, 100.0, 0.0), "South": (100.0, 0.0, 50.0), "West": (50.0, 0.0, 0.0)}


def test_anomaly_report(worked):
    _, f = worked
    report = anomalies.anomaly_report(f).collect()
    got = sorted((r["risk_level"], r["anomaly_type"], r["ebeln"]) for r in report)
    assert got == sorted([
        ("HIGH", anomalies.DUPLICATE, "P2"), ("HIGH", anomalies.PRICE, "P3"), ("HIGH", anomalies.QUANTITY, "P3"),
        ("HIGH", anomalies.EARLY_INVOICE, "P3"), ("HIGH", anomalies.CONCENTRATION, None),
        ("MEDIUM", anomalies.MAVERICK, "P3"),
    ])
    assert [r["risk_level"] for r in report] == sorted([r["risk_level"] for r in report])  # HIGH before MEDIUM
    conc = [r for r in report if r["anomaly_type"] == anomalies.CONCENTRATION][0]
    assert conc["vendor_name"] == "West" and round(conc["spend_pct"], 2) == 58.33
    price = [r for r in report if r["anomaly_type"] == anomalies.PRICE][0]
    assert price["price_dev_pct"] == -30.0
    dup = [r for r in report if r["anomaly_type"] == anomalies.DUPLICATE][0]
    assert dup["days_since_last"] == 30
    summary = {(r["scope"], r["label"]): r["anomaly_count"] for r in anomalies.anomaly_summary(
        anomalies.anomaly_report(f)).collect()}
    assert summary[("total", "ALL")] == 6 and summary[("risk_level", "HIGH")] == 5


def test_first_duplicate_with_zero_quantity_removes_key(spark):
    po = extract(spark, "po_extract", [
        {"EBELN": "A", "MATNR": "M", "MENGE": "0.000", "NETPR": "5.00", "NETWR": "0.00", "LOEKZ": ""},
        {"EBELN": "A", "MATNR": "M", "MENGE": "3.000", "NETPR": "5.00", "NETWR": "15.00", "LOEKZ": ""},
    ])
    assert cleanse.cleanse_po(po).count() == 0


def test_deleted_first_duplicate_lets_second_survive_and_null_flag_stays(spark):
    po = extract(spark, "po_extract", [
        {"EBELN": "A", "MATNR": "M", "MENGE": "1.000", "NETPR": "5.00", "NETWR": "5.00", "LOEKZ": "X"},
        {"EBELN": "A", "MATNR": "M", "MENGE": "2.000", "NETPR": "5.00", "NETWR": "11.00", "LOEKZ": ""},
        {"EBELN": "B", "MATNR": None, "MENGE": "1.000", "NETPR": "5.00", "NETWR": "5.00", "LOEKZ": None},
    ])
    rows = {r["ebeln"]: r for r in cleanse.cleanse_po(po).collect()}
    assert rows["A"]["rec_no"] == 2 and math.isclose(rows["A"]["variance_from_original"], 0.1)
    assert rows["B"]["vendor_name"] == "Unknown Vendor" and rows["B"]["matkl"] == "General"


def test_cleansing_is_idempotent(spark):
    po = extract(spark, "po_extract", [
        {"EBELN": "A", "MATNR": "M", "MENGE": "1.000", "NETPR": "5.00", "NETWR": "5.00", "LOEKZ": ""},
        {"EBELN": "A", "MATNR": "M", "MENGE": "2.000", "NETPR": "5.00", "NETWR": "10.00", "LOEKZ": ""},
        {"EBELN": "C", "MATNR": "M", "MENGE": "2.000", "NETPR": "5.00", "NETWR": "10.00", "LOEKZ": "X"},
    ])
    once = cleanse.cleanse_po(po)
    twice = cleanse.cleanse_po(once.drop("netwr_recalc", "variance_from_original"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_bad_dates_and_numbers_stage_as_null(spark):
    # Deliberately malformed values, made up for the test.
    po = extract(spark, "po_extract", [
        {"EBELN": "A", "BEDAT": "2024-02-30", "EINDT": "00000000", "MENGE": "abc", "NETPR": "1e3",
         "NETWR": "99999999999999.99"},
    ]).first()
    assert po["bedat"] is None and po["eindt"] is None and po["menge"] is None
    assert po["netpr"] is None and po["netwr"] is None


def _fact_rows(spark, rows):
    schema = ("ebeln string, lifnr string, vendor_name string, matnr string, matkl string, bedat date, "
              "netwr decimal(13,2), menge decimal(13,3), gr_qty decimal(23,3), inv_date date, "
              "inv_amount decimal(23,2), pr_date date, gr_date date")
    return spark.createDataFrame(rows, schema)


def test_duplicate_window_edges(spark):
    import datetime as dt
    from decimal import Decimal

    base = dt.date(2025, 1, 1)
    rows = [(f"P{d}", "V", "N", None, None, None, None, None, None, base + dt.timedelta(days=d), Decimal("5.00"),
             None, None) for d in (0, 30, 60, 91)]
    flagged = {r["ebeln"]: r["days_since_last"] for r in anomalies.duplicate_invoices(_fact_rows(spark, rows)).collect()}
    assert flagged == {"P30": 30, "P60": 30}


def test_price_and_quantity_thresholds(spark):
    from decimal import Decimal

    rows = [
        ("A", "V", "N", "M", "G", None, Decimal("1000.00"), Decimal("10"), None, None, Decimal("1100.04"), None, None),
        ("B", "V", "N", "M", "G", None, Decimal("1000.00"), Decimal("10"), None, None, Decimal("1050.00"), None, None),
        ("C", "V", "N", "M", "G", None, Decimal("0.00"), Decimal("10"), None, None, Decimal("5.00"), None, None),
        ("D", "V", "N", "M", "G", None, Decimal("1.00"), Decimal("10"), Decimal("13"), None, None, None, None),
        ("E", "V", "N", "M", "G", None, Decimal("1.00"), Decimal("10"), Decimal("9"), None, None, None, None),
    ]
    f = _fact_rows(spark, rows)
    price = {r["ebeln"]: (r["price_dev_pct"], r["risk_level"]) for r in anomalies.price_deviations(f).collect()}
    assert price == {"A": (10.0, "MEDIUM"), "C": (None, "HIGH")}
    qty = {r["ebeln"]: (r["gr_qty_diff_pct"], r["risk_level"]) for r in anomalies.quantity_mismatches(f).collect()}
    assert qty == {"D": (30.0, "HIGH")}


def test_value_outliers_z_score(spark):
    from decimal import Decimal

    rows = [(f"P{i}", "V", "N", None, "G", None, Decimal("10.00"), None, None, None, None, None, None)
            for i in range(10)]
    rows.append(("BIG", "V", "N", None, "G", None, Decimal("1000.00"), None, None, None, None, None, None))
    out = anomalies.value_outliers(_fact_rows(spark, rows)).collect()
    assert [r["ebeln"] for r in out] == ["BIG"] and round(out[0]["z_score"], 3) == 3.162
    assert anomalies.value_outliers(_fact_rows(spark, rows[:10])).count() == 0
