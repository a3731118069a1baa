"""CSV deliveries: records keep their place whatever the splits.  All values are made up for the test."""

import os

import pytest

from procura.plans import delivery
from procura.plans.publish import latest_run, read_published
from procura.sources.deliveries import numbered_records, read_delivery, take_in
from procura.sources.extracts import extract_path, stage_extract
from procura.sources.schemas import EXTRACTS, staged_schema

TEXTS = ["plain", 'a "quoted" word', "two\nlines", "\n\n", 'ends with "', "comma, and\n\"both\"\n", " blanks ", "Straße\r\nzwei", None, ""]
COLUMNS = [c for c, _ in EXTRACTS["po_extract"]]


def orders(n):
    """Records whose order number is their position."""
    return [{**dict.fromkeys(COLUMNS, None), "EBELN": str(i + 1), "TXZ01": TEXTS[i * 7 % len(TEXTS)], "MENGE": ["1.000", "", "x", None][i % 4],
             "EINDT": ["2024-02-29", "2024-02-30", "00000000"][i % 3], "LOEKZ": TEXTS[i % len(TEXTS)]} for i in range(n)]


def write(path, rows, columns=COLUMNS, ending="\n"):
    """A null is nothing, an empty text a pair of quotation marks."""
    field = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if v == "" or any(c in v for c in ',"\n\r') else v
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(ending.join([",".join(columns), *(",".join(field(r[c]) for c in columns) for r in rows), ""]))


def expected(rows):
    return sorted(((i + 1, r["EBELN"], r["TXZ01"], r["MENGE"], r["EINDT"], r["LOEKZ"]) for i, r in enumerate(rows)), key=repr)


@pytest.mark.parametrize("split, files, ending", [(300, 1, "\n"), (300, 3, "\r\n"), (1 << 27, 1, "\r\n"), (1 << 27, 3, "\n")])
def test_splits_and_files_do_not_change_records(spark, tmp_path, split, files, ending):
    rows, path = orders(90), tmp_path / "po_extract.csv"
    path.mkdir()
    for i in range(files):
        write(path / f"part-{i}.csv", rows[i * 90 // files:(i + 1) * 90 // files], COLUMNS[::-1], ending)
    settings = {"spark.sql.files.maxPartitionBytes": str(split), "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = read_delivery(spark, str(path), "po_extract").select("REC_NO", "EBELN", "TXZ01", "MENGE", "EINDT", "LOEKZ").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_every_unreadable_value_is_listed_once_and_reruns_replace(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    for n in (7, 13):
        rows = orders(n)
        write(source / "po_extract.csv", rows)
        found = delivery.csv_delivery_run(spark, str(source), out).collect()
        wanted = [("po", i + 1, "EINDT", r["EINDT"]) for i, r in enumerate(rows) if i % 3] + [("po", i + 1, "MENGE", "x") for i in range(2, n, 4)]
        assert sorted(map(tuple, found)) == sorted(wanted)
        staged = read_published(spark, out, "staged", "po_extract", staged_schema("po_extract"))
        assert staged.count() == n and staged.filter("eindt is not null").count() == len(range(0, n, 3))
        assert read_published(spark, out, "staged", "gr_extract", staged_schema("gr_extract")).count() == 0
    assert latest_run(spark, out, "quarantine")[0] == latest_run(spark, out, "staged")[0]


def test_unreadable_values_come_with_their_staged_record(spark, tmp_path):
    write(tmp_path / "po_extract.csv", orders(7))
    staged = take_in(spark, str(tmp_path))
    found = {r.rec_no: r.unreadable and [tuple(v) for v in r.unreadable] for r in staged["po_extract"].collect()}
    assert found == {1: None, 2: [("EINDT", "2024-02-30")], 3: [("MENGE", "x"), ("EINDT", "00000000")], 4: None, 5: [("EINDT", "2024-02-30")],
                     6: [("EINDT", "00000000")], 7: [("MENGE", "x")]}
    assert [df.count() for df in staged.values()] == [7, 0, 0, 0]


def test_orders_are_required(spark, tmp_path):
    write(tmp_path / "gr_extract.csv", [], [c for c, _ in EXTRACTS["gr_extract"]])
    with pytest.raises(FileNotFoundError):
        delivery.csv_delivery_run(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_extracts_are_staged_like_the_given_ones(spark, data_root, tmp_path, folder):
    source = os.path.join(data_root, folder)
    for name in EXTRACTS:
        given = spark.read.parquet(extract_path(source, name)).orderBy("REC_NO").drop("REC_NO")
        write(tmp_path / f"{name}.csv", [r.asDict() for r in given.collect()], given.columns)
    delivery.csv_delivery_run(spark, str(tmp_path), str(tmp_path / "out"))
    for name in EXTRACTS:
        staged = read_published(spark, str(tmp_path / "out"), "staged", name, staged_schema(name)).drop("rec_no")
        wanted = stage_extract(spark, extract_path(source, name), name).drop("rec_no")
        assert staged.exceptAll(wanted).isEmpty() and wanted.exceptAll(staged).isEmpty()


def test_header_without_records(spark, tmp_path):
    write(tmp_path / "pr_extract.csv", [], [c for c, _ in EXTRACTS["pr_extract"]])
    assert [r.position for r in numbered_records(spark, str(tmp_path / "pr_extract.csv")).collect()] == [0]
    assert read_delivery(spark, str(tmp_path / "pr_extract.csv"), "pr_extract").count() == 0
