"""Planning and control reports against direct calculations with exact fractions."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from procura.operators import planning
from procura.sources.tables import read_table


@pytest.fixture(scope="module")
def orders(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ekko, ekpo, mseg = (read_table(spark, folder, n) for n in ("ekko", "ekpo", "mseg"))
    live = {r.ebeln: r for r in ekko.collect() if r.loekz not in (None, "X") and r.bedat}
    return (ekko, ekpo, mseg), live, ekpo.collect(), mseg.collect()


def half_up(value, places):
    return Decimal(math.floor(value * 10**places + Fraction(1, 2))).scaleb(-places)


def test_lead_times(orders):
    frames, live, items, movements = orders
    first = {}
    for m in movements:
        if m.bwart == "101" and m.budat:
            first[m.ebeln, m.ebelp] = min(m.budat, first.get((m.ebeln, m.ebelp), m.budat))
    samples = defaultdict(list)
    for ebeln, ebelp, matnr in {(i.ebeln, i.ebelp, i.matnr) for i in items}:
        if ebeln in live and (ebeln, ebelp) in first:
            samples[live[ebeln].lifnr, matnr].append((first[ebeln, ebelp] - live[ebeln].bedat).days)
    got = {(r.lifnr, r.matnr): r for r in planning.supplier_lead_time_profile(*frames).collect()}
    assert got.keys() == samples.keys()
    for key, values in samples.items():
        values.sort()
        rank = lambda tenths: values[-(-len(values) * tenths // 10) - 1]
        r, mean = got[key], sum(values) / len(values)
        assert (r.items, r.min_days, r.p50_days, r.p90_days, r.max_days) == (len(values), values[0], rank(5), rank(9), values[-1])
        assert (r.avg_days, r.sd_days) == pytest.approx((mean, math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))))


def test_price_trend(orders):
    frames, live, items, _ = orders
    sums = defaultdict(lambda: [Fraction(0), Fraction(0)])
    for i in items:
        if i.matnr and i.netpr is not None and i.menge and i.menge > 0 and i.loekz not in (None, "X") and i.ebeln in live:
            month = live[i.ebeln].bedat.strftime("%Y-%m")
            for key in ((i.matnr, live[i.ebeln].lifnr, month), (i.matnr, month)):
                sums[key][0] += Fraction(i.netpr) * Fraction(i.menge)
                sums[key][1] += Fraction(i.menge)
    price = {k: half_up(v / q, 4) for k, (v, q) in sums.items()}
    got = planning.vendor_price_trend(*frames[:2]).collect()
    assert len(got) == sum(len(k) == 3 for k in price)
    for r in got:
        earlier = sorted(k[2] for k in price if k[:2] == (r.matnr, r.lifnr) and len(k) == 3 and k[2] < r.year_month)
        assert (r.avg_price, r.market_price) == (price[r.matnr, r.lifnr, r.year_month], price[r.matnr, r.year_month])
        assert (r.change_pct is None) == (not earlier)
        if earlier:
            old = price[r.matnr, r.lifnr, earlier[-1]]
            assert r.change_pct == pytest.approx(float(100 * (r.avg_price - old) / old))


def test_stocking_classes(orders):
    frames, live, items, _ = orders
    used = [i for i in items if i.matnr and i.loekz not in (None, "X") and i.ebeln in live]
    month = lambda i: live[i.ebeln].bedat.year * 12 + live[i.ebeln].bedat.month
    months = range(min(map(month, used)), max(map(month, used)) + 1)
    spend, demand = Counter(), defaultdict(Counter)
    for i in used:
        spend[i.matnr] += Fraction(i.netwr or 0)
        demand[i.matnr][month(i)] += Fraction(i.menge or 0)
    expected, before = {}, Fraction(0)
    for m in sorted(spend, key=lambda m: (-spend[m], m)):
        abc = "A" if before < Fraction(8, 10) * sum(spend.values()) else "B" if before < Fraction(95, 100) * sum(spend.values()) else "C"
        before += spend[m]
        mean = sum(demand[m].values()) / len(months)
        squared = sum((demand[m][k] - mean) ** 2 for k in months) / len(months) / mean**2 if mean > 0 else None
        expected[m] = (abc, "Z" if squared is None or squared > 1 else "Y" if squared > Fraction(1, 4) else "X")
    assert {r.matnr: (r.abc, r.xyz) for r in planning.material_abc_xyz(*frames[:2]).collect()} == expected
