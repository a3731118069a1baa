"""Payment proposals and vendors' payment history against direct calculations in plain Python."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pyarrow.parquet as pq
import pytest

from procura import jobs
from procura.plans.publish import latest_run
from procura.sources.tables import read_table

AS_OF = dt.date(2025, 6, 30)
CENT = Decimal("0.01")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def invoices(spark, folder):
    """Posted invoices as dictionaries with their terms and what was paid by AS_OF."""
    rows = lambda name: [r.asDict() for r in read_table(spark, folder, name).collect()]
    terms = {t["zterm"]: t for t in rows("payment_term") if t["zterm"] is not None}
    payments = {(p["augbl"], p["auggj"], p["posnr"]): p for p in rows("payment")}
    paid = defaultdict(list)
    for p in payments.values():
        if p["augdt"] and p["augdt"] <= AS_OF and p["xvoid"] != "X":
            paid[p["belnr"], p["gjahr"]].append(p)
    found = []
    for i in rows("rbkp"):
        if i["rbstat"] != "A":
            continue
        t, ps = terms.get(i["zterm"], {}), paid[i["belnr"], i["gjahr"]]
        after = lambda n: None if i["bldat"] is None or t.get(n) is None else i["bldat"] + dt.timedelta(t[n])
        amount, taken = sum(p["dmbtr"] or 0 for p in ps), sum(p["sknto"] or 0 for p in ps)
        settled = bool(ps) and i["dmbtr"] is not None and amount + taken >= i["dmbtr"]
        offered = None if i["dmbtr"] is None else (i["dmbtr"] * (t.get("zprz1") or 0) / 100).quantize(CENT, ROUND_HALF_UP)
        found.append(i | {"due": after("ztag3"), "discount_end": after("ztag1"), "amount": amount, "taken": taken, "offered": offered,
                          "paid_on": max(p["augdt"] for p in ps) if settled else None})
    return found


def test_vendor_payment_behaviour(spark, folder, invoices):
    vendors = defaultdict(list)
    for i in invoices:
        vendors[i["lifnr"]].append(i)
    wanted = {}
    for v, rows in vendors.items():
        settled = [i for i in rows if i["paid_on"]]
        late = [(i["paid_on"] - i["due"]).days for i in settled if i["due"]]
        waits = [(i["paid_on"] - i["bldat"]).days for i in settled if i["bldat"]]
        lost = sum(max(i["offered"] - i["taken"], 0) for i in settled)
        wanted[v] = (len(rows), len(settled), median(waits) if waits else None, median(late) if late else None,
                     pytest.approx(100 * sum(d > 0 for d in late) / len(late)) if late else None, sum(i["offered"] for i in settled), lost)
    assert {r.lifnr: tuple(r)[1:] for r in jobs.vendor_payment_behaviour(spark, folder, AS_OF).collect()} == wanted
    assert any(w[6] for w in wanted.values())


def test_payment_proposal(spark, folder, invoices):
    blocked = {v.lifnr for v in read_table(spark, folder, "lfa1").collect() if "X" in (v.sperr, v.loevm)}
    repeated = {(r.belnr, r.gjahr) for r in jobs.duplicate_invoice_headers(spark, folder).collect()}
    until = AS_OF + dt.timedelta(7)
    wanted = []
    for i in invoices:
        if i["paid_on"] or i["dmbtr"] is None or (i["budat"] and i["budat"] > AS_OF):
            continue
        open_ = i["dmbtr"] - i["amount"] - i["taken"]
        in_time = i["discount_end"] is not None and AS_OF <= i["discount_end"]
        discount = max(min(i["offered"] - i["taken"], open_), 0) if in_time else 0
        proposal = ("Blocked Vendor" if i["lifnr"] in blocked else "Duplicate Invoice" if (i["belnr"], i["gjahr"]) in repeated
                    else "No Terms" if i["due"] is None else "Due" if i["due"] < until
                    else "Discount Ends" if discount > 0 and i["discount_end"] < until else "Wait")
        wanted.append((i["belnr"], i["gjahr"], i["lifnr"], i["due"], open_, discount, proposal,
                       open_ - discount if proposal in ("Due", "Discount Ends") else 0))
    got = [tuple(r) for r in jobs.payment_proposal_run(spark, folder, AS_OF).collect()]
    key = lambda r: (str(r[:2]), str(r[2]))
    assert sorted(got, key=key) == sorted(wanted, key=key)
    root = jobs._run_root(spark, folder, "payment_proposal")
    run, tables = latest_run(spark, root, "payment_proposal")
    assert tables == ["payment_proposal", "amounts_to_pay"]
    per_vendor = pq.read_table(os.path.join(root, "runs", run, "amounts_to_pay")).to_pylist()
    assert sum(v["pay_amount"] for v in per_vendor) == sum(w[7] for w in wanted)
