"""Order paths, month-end balances, sourcing proposals and payment findings against direct calculations in plain Python."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import median

import pyarrow.parquet as pq
import pytest

from procura import jobs
from procura.operators import history, planning
from procura.sources.schemas import table_schema
from procura.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


class Rows(dict):
    __getattr__ = dict.get


def rows(folder, name):
    return [Rows(r) for r in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()]


def once(found):
    return list({repr(r): r for r in found}.values())


def live(row):
    return row.loekz not in (None, "X")


def frame(spark, name, values):
    """A table from dicts; fields that are not given are null."""
    schema = table_schema(name)
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)


def day(text):
    return dt.date.fromisoformat(text)


def test_paths_of_orders(spark, folder):
    events = {o.ebeln: {(o.bedat, 1, "Order")} if o.bedat else set() for o in rows(folder, "ekko")}
    add = lambda order, date, rank, name: events[order].add((date, rank, name)) if date and order in events else None
    for r in rows(folder, "eban"):
        add(r.ebeln, r.badat, 0, "Requisition")
    for m in rows(folder, "mseg"):
        if m.bwart in ("101", "102", "122"):
            add(m.ebeln, m.budat, 2 + ["101", "102", "122"].index(m.bwart), {"101": "Receipt", "102": "Reversal", "122": "Return"}[m.bwart])
    headers = {(i.belnr, i.gjahr): i for i in rows(folder, "rbkp")}
    orders = defaultdict(set)
    for line in rows(folder, "rseg"):
        if (line.belnr, line.gjahr) in headers:
            orders[line.belnr, line.gjahr].add(line.ebeln)
            add(line.ebeln, headers[line.belnr, line.gjahr].budat, 5, "Invoice")
    for p in rows(folder, "payment"):
        for order in orders.get((p.belnr, p.gjahr), ()) if p.xvoid != "X" else ():
            add(order, p.augdt, 6, "Payment")
    paths = defaultdict(list)
    for seen in filter(None, events.values()):
        ordered = sorted(seen)
        paths[" > ".join(e[2] for e in ordered)].append((ordered[-1][0] - ordered[0][0]).days)
    every = sum(map(len, paths.values()))
    got = {r.path: r for r in jobs.process_mining_run(spark, folder).collect()}
    assert got.keys() == paths.keys()
    for path, spans in paths.items():
        assert (got[path].orders, got[path].median_days) == (len(spans), median(spans))
        assert got[path].share_pct == pytest.approx(100 * len(spans) / every)


def test_events_of_one_day_reversals_and_repeated_rows(spark):
    one, two, three = day("2024-01-01"), day("2024-01-02"), day("2024-01-05")
    movement = {"ebeln": "1", "bwart": "101", "budat": two}
    log = history.event_log(
        frame(spark, "ekko", [{"ebeln": "1", "bedat": one, "loekz": "X"}, {"ebeln": "2"}, {"ebeln": "3", "bedat": one}]),
        frame(spark, "eban", [{"ebeln": "1", "badat": one}] * 2 + [{"ebeln": "9", "badat": one}]),
        frame(spark, "mseg", [movement, movement, movement | {"bwart": "102"}, movement | {"budat": three}, movement | {"bwart": "999"}]),
        frame(spark, "rbkp", [{"belnr": "7", "gjahr": 2024, "budat": two}, {"belnr": "8", "gjahr": 2024}]),
        frame(spark, "rseg", [{"belnr": "7", "gjahr": 2024, "ebeln": "1"}] * 2 + [{"belnr": "8", "gjahr": 2024, "ebeln": "3"}]),
        frame(spark, "payment", [{"belnr": "7", "gjahr": 2024, "augdt": three, "xvoid": "X"}, {"belnr": "8", "gjahr": 2024, "augdt": three}]))
    assert sorted(map(tuple, history.order_paths(log).collect())) == [
        ("Order > Payment", 1, 50.0, 4.0), ("Requisition > Order > Receipt > Reversal > Invoice > Receipt", 1, 50.0, 4.0)]


def test_balances_at_every_month_end(spark, folder):
    ekko, ekpo, mseg, rseg, rbkp = (rows(folder, n) for n in ("ekko", "ekpo", "mseg", "rseg", "rbkp"))
    orders = {o.ebeln: o for o in ekko}
    headers = {(i.belnr, i.gjahr): i for i in rbkp}
    first = {}
    for m in mseg:
        if m.bwart == "101" and m.budat:
            first[m.ebeln, m.ebelp] = min(m.budat, first.get((m.ebeln, m.ebelp), m.budat))
    items = [(orders[i.ebeln].bedat, first.get((i.ebeln, i.ebelp)), i.netwr or 0) for i in ekpo
             if i.ebeln in orders and live(i) and live(orders[i.ebeln]) and orders[i.ebeln].bedat]
    moved = [(m.budat, (m.dmbtr or 0) * (1 if m.bwart == "101" else -1)) for m in mseg if m.budat and m.bwart in ("101", "102", "122")]
    billed = [(headers[k].budat, line.dmbtr or 0) for line in rseg if (k := (line.belnr, line.gjahr)) in headers
              and headers[k].budat and headers[k].rbstat != "R"]
    posted = [i for i in rbkp if i.rbstat == "A" and i.budat]
    paid = [(max(p.augdt, headers[k].budat), (p.dmbtr or 0) + (p.sknto or 0)) for p in once(rows(folder, "payment"))
            if (k := (p.belnr, p.gjahr)) in headers and headers[k] in posted and p.augdt and p.xvoid != "X"]
    got = jobs.month_end_close_run(spark, folder).collect()
    assert len({r.month_end for r in got}) == len(got)
    dates = [o.bedat for o in ekko if o.bedat]
    end, last = min(dates).replace(day=1), max(dates)
    wanted = []
    while end <= last:
        end = (end + dt.timedelta(32)).replace(day=1)
        d = end - dt.timedelta(1)
        still = [v for ordered, received, v in items if ordered <= d and not (received and received <= d)]
        wanted.append((d, len(still), sum(still), sum(v for t, v in moved if t <= d) - sum(v for t, v in billed if t <= d),
                       sum(i.dmbtr or 0 for i in posted if i.budat <= d) - sum(v for t, v in paid if t <= d)))
    assert sorted(map(tuple, got)) == wanted


def test_months_without_documents(spark):
    tables = [frame(spark, "ekko", [{"ebeln": "1", "bedat": day("2024-01-31"), "loekz": ""}, {"ebeln": "2", "bedat": day("2024-04-01")}]),
              frame(spark, "ekpo", [{"ebeln": "1", "ebelp": "1", "netwr": Decimal(5), "loekz": ""}]),
              frame(spark, "mseg", [{"ebeln": "1", "ebelp": "1", "bwart": "101", "budat": day("2024-03-01")},
                                    {"bwart": "101", "budat": day("2023-01-01"), "dmbtr": Decimal(7)}]),
              *(frame(spark, n, []) for n in ("rseg", "rbkp", "payment"))]
    got = [tuple(r)[1:4] for r in sorted(history.month_end_balances(*tables).collect())]
    assert got == [(1, 5, 7), (1, 5, 7), (0, 0, 7), (0, 0, 7)]
    assert history.month_end_balances(frame(spark, "ekko", []), *tables[1:]).count() == 0


AS_OF = day("2025-06-30")


def test_proposed_vendors(spark, folder):
    usable = {v.lifnr for v in rows(folder, "lfa1") if v.sperr != "X" and v.loevm != "X"}
    orders = {o.ebeln: o for o in rows(folder, "ekko") if live(o) and o.bedat and o.lifnr in usable and 0 <= (AS_OF - o.bedat).days <= 365}
    sums = defaultdict(lambda: [Fraction(0), Fraction(0)])
    for i in rows(folder, "ekpo"):
        if i.ebeln in orders and live(i) and i.matnr is not None and i.netpr is not None and (i.menge or 0) > 0:
            total = sums[i.matnr, orders[i.ebeln].lifnr]
            total[0] += Fraction(i.netpr) * Fraction(i.menge)
            total[1] += Fraction(i.menge)
    offers = defaultdict(list)
    for (matnr, lifnr), (value, quantity) in sums.items():
        price = value / quantity
        offers[matnr].append(((Decimal(price.numerator) / price.denominator).quantize(Decimal("0.01"), ROUND_HALF_UP), lifnr))
    lead = {(r.lifnr, r.matnr): r.p90_days for r in planning.supplier_lead_time_profile(
        *(read_table(spark, folder, n) for n in ("ekko", "ekpo", "mseg"))).collect()}
    wanted = []
    for r in once(rows(folder, "eban")):
        if live(r) and not r.ebeln:
            price, lifnr = min(offers.get(r.matnr, [(None, None)]))
            needed = lead.get((lifnr, r.matnr))
            in_time = None if needed is None or r.lfdat is None else AS_OF + dt.timedelta(needed) <= r.lfdat
            wanted.append((r.banfn, r.bnfpo, r.matnr, r.menge, r.lfdat, len(offers.get(r.matnr, [])), lifnr, price, needed, in_time))
    assert sorted(map(repr, map(tuple, jobs.sourcing_proposal_run(spark, folder, AS_OF).collect()))) == sorted(map(repr, wanted))


def test_ties_blocked_vendors_and_materials_without_offers(spark):
    vendors = [{"lifnr": "A", "sperr": "X"}, {"lifnr": "B"}, {"lifnr": "C", "loevm": ""}, {"lifnr": "D", "loevm": "X"}]
    dates = {"A": "2025-06-30", "B": "2024-06-30", "C": "2025-01-01", "D": "2025-01-01", "E": "2025-01-01"}
    orders = [{"ebeln": v, "lifnr": v, "loekz": "", "bedat": day(d)} for v, d in dates.items()] + [
        {"ebeln": "old", "lifnr": "B", "loekz": "", "bedat": day("2024-06-29")}]
    item = {"ebelp": "1", "matnr": "m", "menge": Decimal(2), "netpr": Decimal(10), "loekz": ""}
    items = [item | {"ebeln": v} for v in "BC"] + [item | {"ebeln": v, "netpr": Decimal(1)} for v in ("A", "D", "E", "old")]
    open_ = [{"banfn": str(i), "bnfpo": "1", "matnr": m, "loekz": ""} for i, m in enumerate(["m", "other", None])]
    got = planning.sourcing_proposals(*(frame(spark, n, v) for n, v in (
        ("eban", open_), ("ekko", orders), ("ekpo", items), ("lfa1", vendors), ("mseg", []))), AS_OF)
    assert [(r.offers, r.proposed_vendor, r.unit_price) for r in sorted(got.collect())] == [(2, "B", Decimal(10)), (0, None, None), (0, None, None)]


def test_payment_findings(spark, folder):
    payments = [p for p in once(rows(folder, "payment")) if p.xvoid != "X"]
    headers = {(i.belnr, i.gjahr): i for i in rows(folder, "rbkp")}
    blocked = {v.lifnr for v in rows(folder, "lfa1") if "X" in (v.sperr, v.loevm)}
    paid = defaultdict(Decimal)
    for p in payments:
        paid[p.belnr, p.gjahr] += (p.dmbtr or 0) + (p.sknto or 0)
    ordered = sorted((i for i in headers.values() if i.lifnr and i.dmbtr is not None and i.bldat), key=lambda i: (i.lifnr, i.dmbtr, i.bldat, i.belnr, i.gjahr))
    twice = {(b.belnr, b.gjahr) for a, b in zip(ordered, ordered[1:])
             if (a.lifnr, a.dmbtr) == (b.lifnr, b.dmbtr) and (b.bldat - a.bldat).days <= 30 and (a.belnr, a.gjahr) in paid}
    wanted = []
    for p in payments:
        key = p.belnr, p.gjahr
        i = headers.get(key)
        holds = {"No Invoice": not i, "Invoice Not Released": i and i.rbstat in ("B", "R"), "Blocked Vendor": p.lifnr in blocked,
                 "Other Payee": i and None not in (i.lifnr, p.lifnr) and i.lifnr != p.lifnr,
                 "Overpaid": i and i.dmbtr is not None and paid[key] > i.dmbtr, "Duplicate Invoice": key in twice}
        wanted += [repr((p.augbl, p.auggj, p.posnr, name, p.augdt, p.lifnr, p.belnr, p.gjahr, p.dmbtr)) for name, found in holds.items() if found]
    assert sorted(repr(tuple(r)) for r in jobs.payment_control_run(spark, folder).collect()) == sorted(wanted)
