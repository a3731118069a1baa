"""Invoice numbers with typing errors against an edit distance between all numbers of a vendor."""

import datetime as dt
import os
import random

from procura.operators import matching, planning
from procura.sources.tables import read_table


def typing_error(a, b):
    """By trying every change of ``a``."""
    letters = set(b)
    return (b in {a[:i] + a[i + 1:] for i in range(len(a))} or b in {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
            or a != b and (b in {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
                           or b in {a[:i] + a[i + 1:i + 2] + a[i] + a[i + 2:] for i in range(len(a))}))


def test_numbers_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [{"belnr": "".join(rng.choices("012a", k=rng.randint(0, 6))) if rng.random() < 0.97 else None, "gjahr": rng.choice([2024, 2025]),
             "lifnr": rng.choice(["A", "A", "B", None]), "dmbtr": rng.choice([1, 1, 2, None]), "bldat": dt.date(2024, 1, rng.randint(1, 31))} for _ in range(400)]
    rows = list({(r["belnr"], r["gjahr"]): r for r in rows}.values())
    columns = ["belnr", "gjahr", "lifnr", "dmbtr", "bldat"]
    frame = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows + rows[:9]], "belnr string, gjahr int, lifnr string, dmbtr int, bldat date")
    order = lambda r: (r["bldat"], r["belnr"], r["gjahr"])
    wanted = [(a["lifnr"], a["belnr"], a["gjahr"], b["belnr"], b["gjahr"], (b["bldat"] - a["bldat"]).days)
              for a in rows for b in rows if None not in (a["belnr"], b["belnr"], a["lifnr"], a["dmbtr"]) and "" not in (a["belnr"], b["belnr"])
              and (a["lifnr"], a["dmbtr"]) == (b["lifnr"], b["dmbtr"]) and order(a) < order(b) and typing_error(a["belnr"], b["belnr"])]
    got = [(r.lifnr, r.belnr, r.gjahr, r.repeated_belnr, r.repeated_gjahr, r.days_later) for r in matching.near_duplicate_invoice_numbers(frame).collect()]
    assert sorted(got) == sorted(wanted) and len(got) > 50


def test_stocking_classes_do_not_depend_on_partitions(spark, data_root):
    tables = [read_table(spark, os.path.join(data_root, "sf0.001"), n) for n in ("ekko", "ekpo")]
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), set()
    try:
        for partitions in (1, 8, 200):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.add(repr(sorted(planning.material_abc_xyz(*tables).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == 1
