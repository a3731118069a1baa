"""Extracts against typed tables, compared with sums in plain Python."""

import os
from collections import defaultdict

import pytest

from procura import jobs
from procura.sources.tables import read_table

SIDES = {"po": ("po_extract", "ekpo", ("ebeln",), "netwr"), "pr": ("pr_extract", "eban", ("banfn",), None),
         "gr": ("gr_extract", "mseg", ("mblnr", "mjahr"), "dmbtr"), "inv": ("inv_extract", "rseg", ("belnr", "gjahr"), "dmbtr")}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_differing_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    wanted = []
    for extract, (left, right, key, amount) in SIDES.items():
        frames = jobs.staged(spark, folder, left), read_table(spark, folder, right)
        shared = sorted(set(frames[0].columns) & set(frames[1].columns))
        totals = defaultdict(lambda: [0] * 6)
        for side, frame in enumerate(frames):
            for row in {tuple(r) for r in frame.select(shared).collect()}:
                r = dict(zip(shared, row))
                t = totals[tuple(r[k] for k in key)]
                for i, value in enumerate((1, r["menge"], r[amount] if amount else 0)):
                    t[2 * i + side] += value or 0
        for k, t in totals.items():
            if t[::2] != t[1::2]:
                finding = "Only In Extract" if not t[1] else "Only In Table" if not t[0] else "Differs"
                wanted.append((extract, k[0], int(k[1]) if len(k) > 1 and k[1] is not None else None, finding, *map(float, t)))
    got = [(*r[:4], *map(float, r[4:])) for r in jobs.source_reconciliation_run(spark, folder).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, wanted))
