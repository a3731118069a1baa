"""The combined anomaly report and the threshold review against each detector run on its own."""

import os
from decimal import Decimal

import pytest

from procura import jobs
from procura.operators import anomalies
from procura.session import stored


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fact(request, spark, data_root):
    return stored(jobs.purchase_fact(spark, os.path.join(data_root, request.param)))


DETECTORS = {
    "price_deviations": lambda f, t: anomalies.price_deviations(f, t / 100), "quantity_mismatches": lambda f, t: anomalies.quantity_mismatches(f, t / 100),
    "duplicate_invoices": anomalies.duplicate_invoices, "value_outliers": anomalies.value_outliers,
    "vendor_concentration": lambda f, t: anomalies.vendor_concentration(f, t / 100)}


def test_report_has_the_rows_of_all_detectors(fact):
    parts = [anomalies.duplicate_invoices(fact, 60), anomalies.price_deviations(fact, 0.2), anomalies.quantity_mismatches(fact, 0.3),
             anomalies.maverick_buying(fact), anomalies.vendor_concentration(fact, 0.1), anomalies.invoice_before_receipt(fact), anomalies.value_outliers(fact, 2)]
    report = anomalies.anomaly_report(fact, window_days=60, price_tolerance=0.2, quantity_tolerance=0.3, concentration_share=0.1, z=2)
    assert [c for c, _ in anomalies.REPORT_COLUMNS] == report.columns
    alone = sorted(repr(sorted((k, str(v)) for k, v in r.asDict().items() if v is not None)) for p in parts for r in p.collect())
    together = sorted(repr(sorted((k, str(v)) for k, v in r.asDict().items() if v is not None)) for r in report.collect())
    assert together == alone and len(alone) > 100


def test_review_equals_detectors_run_once_per_threshold(fact):
    asked = {"price_deviations": [3, 3.0, 50], "value_outliers": [1, 2.5], "duplicate_invoices": [0, 45]}
    got = {(r.detector, r.threshold): r for r in anomalies.threshold_review(fact, asked).collect()}
    tried = {**anomalies.REVIEWED, **asked}
    assert got.keys() == {(name, Decimal(str(t)).quantize(Decimal("0.01"))) for name, values in tried.items() for t in values}
    value = {(r.ebeln, r.matnr): r.netwr for r in fact.collect()}
    for (name, threshold), r in got.items():
        found = DETECTORS[name](fact, float(threshold)).collect()
        assert r.findings == len(found), (name, threshold)
        if name in ("price_deviations", "value_outliers", "vendor_concentration"):
            assert r.flagged_value == sum(f.netwr or 0 for f in found)
        if name == "quantity_mismatches":
            assert r.flagged_value == sum(value[f.ebeln, f.matnr] or 0 for f in found)


def test_review_of_an_empty_fact(fact):
    rows = anomalies.threshold_review(fact.limit(0)).collect()
    assert len(rows) == 25 and all((r.findings, r.flagged_value) == (0, 0) for r in rows)
    assert anomalies.anomaly_report(fact.limit(0)).count() == 0
    with pytest.raises(ValueError):
        anomalies.threshold_review(fact, {"no_such_detector": [1]})
