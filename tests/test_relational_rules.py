"""Rules of the relational reports and views on small typed tables (all rows made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from procura.operators import reports, views
from procura.sources.tables import conform_table

D = dt.date
AS_OF = D(2025, 4, 30)


def _t(spark, name, ddl, rows):
    return conform_table(spark.createDataFrame(rows, ddl), name)


@pytest.fixture
def tables(spark):
    lfa1 = _t(spark, "lfa1", "lifnr string, name1 string", [("V1", "North"), ("V2", "South")])
    mara = _t(spark, "mara", "matnr string, mtart string", [("M1", "ROH")])
    ekko = _t(spark, "ekko", "ebeln string, lifnr string, bedat date, loekz string", [
        ("P1", "V1", D(2025, 1, 10), ""),      # two items, two requisitions
        ("P2", "V1", D(2025, 2, 1), None),     # null deletion flag: not live here
        ("P3", "V2", D(2025, 2, 5), ""),       # invoice exactly 5% above the item value
        ("P4", "V2", D(2025, 3, 1), ""),       # only a reversed invoice
        ("P5", "V2", D(2025, 3, 2), ""),       # zero item value, blocked invoice
    ])
    ekpo = _t(spark, "ekpo", "ebeln string, ebelp string, matnr string, menge decimal(13,3), "
                             "netwr decimal(13,2), eindt date, loekz string, elikz string", [
        ("P1", "00010", "M1", Decimal("1"), Decimal("100.00"), D(2025, 1, 20), "", ""),
        ("P1", "00020", "M1", Decimal("1"), Decimal("50.00"), D(2025, 1, 20), "", ""),
        ("P2", "00010", "M1", Decimal("1"), Decimal("10.00"), D(2025, 2, 10), "", ""),
        ("P3", "00010", "M1", Decimal("1"), Decimal("2000.00"), D(2025, 2, 15), "", ""),
        ("P4", "00010", "M1", Decimal("1"), Decimal("10.00"), D(2025, 3, 30), "", ""),
        ("P5", "00010", "M1", Decimal("1"), Decimal("0.00"), D(2025, 3, 30), "", ""),
    ])
    eban = _t(spark, "eban", "banfn string, bnfpo string, ebeln string, badat date", [
        ("R1", "00010", "P1", D(2025, 1, 5)), ("R2", "00010", "P1", D(2025, 1, 7))])
    mseg = _t(spark, "mseg", "mblnr string, mjahr smallint, zeile string, bwart string, ebeln string, "
                             "ebelp string, budat date, dmbtr decimal(13,2)", [
        ("G1", 2025, "0001", "101", "P1", "00010", D(2025, 1, 20), Decimal("100.00")),
        ("G3", 2025, "0001", "101", "P3", "00010", D(2025, 2, 14), Decimal("2000.00")),
        ("G4", 2025, "0001", "101", "P4", "00010", D(2025, 3, 30), Decimal("10.00")),   # 31 days before as_of
        ("G5", 2025, "0001", "101", "P5", "00010", D(2025, 3, 31), Decimal("0.00")),    # 30 days before as_of
    ])
    rbkp = _t(spark, "rbkp", "belnr string, gjahr smallint, lifnr string, bldat date, budat date, "
                             "dmbtr decimal(13,2), rbstat string", [
        ("I3", 2025, "V2", D(2025, 2, 20), D(2025, 2, 20), Decimal("2100.00"), "A"),
        ("I4", 2025, "V2", D(2025, 4, 2), D(2025, 4, 2), Decimal("10.00"), "R"),
        ("I5", 2025, "V2", D(2025, 4, 5), D(2025, 4, 5), Decimal("7.00"), "B"),
    ])
    rseg = _t(spark, "rseg", "belnr string, gjahr smallint, buzei string, ebeln string, ebelp string", [
        ("I3", 2025, "001", "P3", "00010"), ("I4", 2025, "001", "P4", "00010"), ("I5", 2025, "001", "P5", "00010")])
    return dict(lfa1=lfa1, mara=mara, ekko=ekko, ekpo=ekpo, eban=eban, mseg=mseg, rbkp=rbkp, rseg=rseg)


def _view(t):
    return views.purchase_fact_view(t["ekko"], t["ekpo"], t["lfa1"], t["mara"], t["eban"], t["mseg"],
                                    t["rbkp"], t["rseg"]).collect()


def test_view_grain_liveness_and_flags(tables):
    rows = _view(tables)
    by_po = {}
    for r in rows:
        by_po.setdefault(r["po_number"], []).append(r)
    assert len(by_po["P1"]) == 4            # two items x two requisitions
    assert "P2" not in by_po                # a null deletion flag is not live
    p3 = by_po["P3"][0]
    assert p3["price_matched"] is True and p3["p2p_status"] == "P2P Complete"   # exactly 5% matches
    assert by_po["P4"][0]["p2p_status"] == "P2P Complete"                       # reversed counts as complete
    p5 = by_po["P5"][0]
    assert p5["price_matched"] is False and p5["invoice_blocked"] is True and p5["p2p_status"] == "Invoice Blocked"


def test_clearing_backlog_age_boundary_and_reversed_invoice(tables):
    t = tables
    out = reports.clearing_backlog(t["mseg"], t["ekko"], t["lfa1"], t["rseg"], t["rbkp"], as_of=AS_OF).collect()
    got = {r["po_number"]: r["days_uncleared"] for r in out}
    assert got["P4"] == 31 and "P5" not in got      # 31 days is backlog, 30 is not; reversed stays listed
    assert "P3" not in got                           # posted ('A') invoice clears it
    assert {r["clearing_issue"] for r in out} == {"No Invoice Posted"}


def test_blocked_invoice_on_zero_value_item(tables):
    t = tables
    out = reports.blocked_invoices(t["rbkp"], t["lfa1"], t["rseg"], t["ekpo"], as_of=AS_OF).collect()
    assert len(out) == 1
    r = out[0]
    assert r["invoice_number"] == "I5" and r["price_variance_pct"] is None
    assert r["block_reason"] == "Quantity Mismatch / Other" and r["days_blocked"] == 25


def test_aging_buckets_at_their_edges(spark):
    lfa1 = _t(spark, "lfa1", "lifnr string, name1 string", [("V", "Only")])
    overdue = [0, 1, 30, 31, 60, 61]
    ekko = _t(spark, "ekko", "ebeln string, lifnr string, loekz string", [(f"P{d}", "V", "") for d in overdue])
    ekpo = _t(spark, "ekpo", "ebeln string, ebelp string, eindt date, loekz string, elikz string",
              [(f"P{d}", "00010", AS_OF - dt.timedelta(days=d), "", "") for d in overdue])
    mseg = _t(spark, "mseg", "mblnr string, bwart string, ebeln string", [("G", "102", "P0")])
    out = {r["po_number"]: r["aging_bucket"] for r in reports.open_po_aging(ekko, ekpo, lfa1, mseg, as_of=AS_OF).collect()}
    assert [out[f"P{d}"] for d in overdue] == ["Not Yet Due", "MEDIUM (1-30 days)", "MEDIUM (1-30 days)",
                                               "HIGH (31-60 days)", "HIGH (31-60 days)", "CRITICAL (>60 days)"]
