"""Properties of the approximate, sampled and iterative queries, checked against brute force.

All inputs are made up for the test.
"""

import math
import os
import random
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from procura import jobs
from procura.functions.stats import exact_quantiles
from procura.operators import rollups, vendors, views
from procura.sources.tables import conform_table


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    for n in (1, 2, 7, 1000):
        vals = [Decimal(rnd.randrange(-10**6, 10**6)) / 100 for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x decimal(13,2)")
        got = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 1.0])
        want = np.quantile(np.array([float(v) for v in vals]), [0.0, 0.25, 0.5, 0.75, 1.0])
        assert [float(got[p]) for p in (0.0, 0.25, 0.5, 0.75, 1.0)] == pytest.approx(list(want), abs=1e-9)


def _view(spark, rows):
    schema = ("po_number string, vendor_number string, material_number string, material_group string, "
              "material_type string, po_value decimal(13,2)")
    return spark.createDataFrame(rows, schema)


def test_approx_spend_analysis_counts_within_bounds(spark):
    rnd = random.Random(9)
    rows = [(f"P{rnd.randrange(5000)}", f"V{rnd.randrange(60)}", f"M{rnd.randrange(3000)}", "BIG", "ROH",
             Decimal("1.00")) for _ in range(20000)]
    rows += [(f"Q{i % 40}", "V1", f"N{i % 7}", "SMALL", None, Decimal("2.00")) for i in range(300)]
    v = _view(spark, rows)
    exact = {(r[0], r[1]): r for r in views.spend_analysis(v).collect()}
    approx = {(r[0], r[1]): r for r in views.spend_analysis(v, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a["total_spend"] == e["total_spend"] and a["spend_pct"] == e["spend_pct"]
        for c in ("po_count", "unique_materials", "unique_vendors"):
            if e[c] < 100:
                assert a[c] == e[c], (key, c)
            else:
                assert abs(a[c] - e[c]) <= 0.05 * e[c], (key, c, a[c], e[c])


def test_approx_cycle_time_quantiles_rank_bounds(spark):
    rnd = random.Random(2)
    rows = [("V1", rnd.randrange(0, 60)) for _ in range(5000)] + [("V2", d) for d in (5, 1, 9, 3)]
    cycles = spark.createDataFrame(rows, "vendor string, po_to_gr_days int")
    out = {r["vendor"]: r for r in rollups.approx_cycle_time_quantiles(cycles).collect()}
    assert (out["V2"]["p50_po_to_gr_days"], out["V2"]["p90_po_to_gr_days"]) == (3, 9)
    values = sorted(d for v, d in rows if v == "V1")
    n = len(values)
    for p, col in ((0.5, "p50_po_to_gr_days"), (0.9, "p90_po_to_gr_days")):
        x = out["V1"][col]
        lo, hi = values.index(x) + 1, n - values[::-1].index(x)
        assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n


def test_heavy_hitters_are_exactly_the_frequent_materials(spark):
    rows = [("E", f"{i:05d}", "HOT") for i in range(300)] + [("E", f"{i:05d}", f"M{i % 400}") for i in range(700)]
    ekpo = conform_table(spark.createDataFrame(rows, "ebeln string, ebelp string, matnr string"), "ekpo")
    out = rollups.heavy_hitter_materials(ekpo).collect()
    assert [r["matnr"] for r in out] == ["HOT"] and out[0]["item_count_est"] == 300
    assert math.isclose(out[0]["share_est"], 0.3)


def test_invoice_audit_sample_sizes_membership_and_seed(spark):
    rows = [(f"B{i}", 2024, f"V{i % 3}" if i % 10 else None) for i in range(200)]
    rows += rows[:5]  # exact repeats count once
    rbkp = conform_table(spark.createDataFrame(rows, "belnr string, gjahr smallint, lifnr string"), "rbkp")
    a = rollups.invoice_audit_sample(rbkp, k=5, seed=1).collect()
    b = rollups.invoice_audit_sample(rbkp, k=5, seed=1).collect()
    c = rollups.invoice_audit_sample(rbkp, k=5, seed=2).collect()
    per = {}
    for r in a:
        per.setdefault(r["lifnr"], set()).add(r["belnr"])
    assert {k: len(v) for k, v in per.items()} == {"V0": 5, "V1": 5, "V2": 5, None: 5}
    assert len(a) == len({(r["belnr"], r["gjahr"]) for r in a})
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) and sorted(map(tuple, a)) != sorted(map(tuple, c))
    small = rollups.invoice_audit_sample(rbkp.filter(F.col("belnr").isin("B1", "B2")), k=5, seed=1)
    assert small.count() == 2


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    keys = {}
    for lifnr, name, phone in rows:
        find(lifnr)
        nm = " ".join(name.casefold().split()) if name else ""
        ph = "".join(ch for ch in (phone or "") if ch in "0123456789")
        for key in ([("n", nm)] if nm else []) + ([("p", ph)] if len(ph) >= 7 else []):
            if key in keys:
                parent[find(lifnr)] = find(keys[key])
            else:
                keys[key] = lifnr
    groups = {}
    for lifnr in parent:
        groups.setdefault(find(lifnr), set()).add(lifnr)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g}


def test_vendor_identity_clusters_match_union_find(spark):
    rows = [
        ("0001", "Acme  Ltd", "+91 22 1234 5678"), ("0002", "ACME LTD", None), ("0003", "Zeta", "91-22-12345678"),
        ("0004", "Straße AG", None), ("0005", "STRASSE AG", "12"), ("0006", "Solo", "999"),
        ("0007", "   ", "0000000"), ("0008", "Other", "00-000-00"), ("0009", None, None), ("0009", None, None),
    ]
    lfa1 = conform_table(spark.createDataFrame(rows, "lifnr string, name1 string, telf1 string"), "lfa1")
    jobs_out = {r["lifnr"]: (r["cluster_id"], r["cluster_size"]) for r in
                vendors.vendor_identity_clusters(lfa1).collect()}
    assert jobs_out == _brute_clusters(rows)
    assert jobs_out["0003"] == ("0001", 3) and jobs_out["0005"] == ("0004", 2)


def test_plans_stay_inside_the_jvm(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    for name in ("purchase_fact", "purchase_fact_view", "cycle_times", "three_way_match"):
        plan = getattr(jobs, name)(spark, src)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_duplicate_headers_split_a_hot_group_exactly(spark):
    import datetime as dt

    from procura.operators.matching import duplicate_invoice_headers

    rnd = random.Random(4)
    rows = []
    for i in range(600):  # one vendor and amount carry most headers, many on the same days
        hot = i % 5 != 0
        rows.append((f"{rnd.randrange(10**9):010d}", 2024 + i % 2, "HOT" if hot else f"V{i % 7}",
                     dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(40)),
                     Decimal("99.00") if hot else Decimal(rnd.randrange(3)), "A"))
    rbkp = conform_table(spark.createDataFrame(rows, "belnr string, gjahr smallint, lifnr string, bldat date, "
                                                     "dmbtr decimal(13,2), rbstat string"), "rbkp")
    got = {(r["belnr"], r["gjahr"]): (r["prev_belnr"], r["prev_gjahr"], r["days_since_last"])
           for r in duplicate_invoice_headers(rbkp.repartition(16)).collect()}
    want = {}
    groups = {}
    for belnr, gjahr, lifnr, bldat, dmbtr, _ in rows:
        groups.setdefault((lifnr, dmbtr), []).append((bldat, belnr, gjahr))
    for members in groups.values():
        members.sort()
        for prev, cur in zip(members, members[1:]):
            gap = (cur[0] - prev[0]).days
            if 0 <= gap <= 30:
                want[(cur[1], cur[2])] = (prev[1], prev[2], gap)
    assert got == want


def test_a_long_chain_of_vendors_is_one_cluster(spark):
    rows = [(f"{i:04d}", f"company {i // 2}", f"555000{(i + 1) // 2:04d}") for i in range(300)]
    out = vendors.vendor_identity_clusters(spark.createDataFrame(rows, "lifnr string, name1 string, telf1 string")).collect()
    assert len(out) == 300 and {r["cluster_id"] for r in out} == {"0000"}


def test_predecessors_do_not_depend_on_the_number_of_partitions(spark):
    from procura.operators.matching import previous_in_order

    rnd = random.Random(8)
    rows = spark.createDataFrame([(rnd.choice("aab"), rnd.randrange(20), i) for i in range(400)], "g string, day int, n int")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("3", "150"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted((r.g, r.day, r.n, r._prev) for r in previous_in_order(rows, ["g"], ["day", "n"]).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and sum(r[3] is None for r in found[0]) == 2
