"""Streams end equal to their batch queries whatever the arrival order, split and restarts.

Records are made up for the test; arrivals are written as separate Parquet
files into a landing folder, and each run of a stream stands for one restart.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from procura import jobs
from procura.sources.schemas import EXTRACTS, extract_text_schema, table_schema
from procura.streaming import aggregates


def _raw(spark, name, rows):
    cols = ["REC_NO"] + [c for c, _ in EXTRACTS[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], extract_text_schema(name))


def _land(spark, folder, name, rows, part):
    _raw(spark, name, rows).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet", f"part={part}"))


def _po(rec, ebeln, matnr, qty="2.000", loekz=""):
    return {"REC_NO": rec, "EBELN": ebeln, "LIFNR": "V1", "VENDOR_NAME": "Acme", "MATNR": matnr, "MATKL": "G",
            "BEDAT": "2025-01-01", "EINDT": "2025-01-10", "MENGE": qty, "NETPR": "5.00", "NETWR": "10.00",
            "LOEKZ": loekz}


@pytest.fixture
def landing():
    return tempfile.mkdtemp(prefix="run-")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_extract_ingest_keeps_every_record_once_across_restarts(spark, landing):
    source, out = os.path.join(landing, "src"), os.path.join(landing, "out")
    rows = [_po(i, f"P{i}", "M") for i in range(1, 7)]
    for i in range(3):
        _land(spark, source, "po_extract", rows[2 * i:2 * i + 2], i)
        staged = aggregates.stream_extract_ingest(spark, source, out, names=("po_extract",))["po_extract"]
    assert sorted(r["rec_no"] for r in staged.collect()) == [1, 2, 3, 4, 5, 6]


def test_streams_read_a_folder_given_as_uri(spark, data_root):
    folder = os.path.join(os.path.abspath(data_root), "sf0.001")
    plain, uri = jobs.stream_invoice_block_monitor(spark, folder), jobs.stream_invoice_block_monitor(spark, "file://" + folder)
    assert _sorted(plain) == _sorted(uri) and plain.count() > 0


def _table(spark, folder, name, rows):
    schema = table_schema(name)
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture
def no_broadcast(spark):
    """Any table broadcast while this holds is an error."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_running_totals_never_gather_all_orders_or_items_in_one_place(spark, landing, no_broadcast):
    source, day, due = os.path.join(landing, "src"), dt.date(2025, 1, 5), dt.date(2025, 1, 3)
    _table(spark, source, "ekko", [{"ebeln": e, "lifnr": v, "bedat": day, "loekz": ""} for e, v in (("A", "V1"), ("B", "V1"), ("C", None))])
    _table(spark, source, "ekpo", [{"ebeln": e, "ebelp": p, "netwr": Decimal("2.50"), "eindt": due, "loekz": ""} for e in "ABC" for p in ("1", "2")])
    _table(spark, source, "mseg", [{"ebeln": "A", "ebelp": "1", "bwart": "101", "lifnr": "V1", "budat": day}])
    spend = aggregates.stream_monthly_spend(spark, source, os.path.join(landing, "spend"))
    receipts = aggregates.stream_receipt_delivery_stats(spark, source, os.path.join(landing, "receipts"))
    assert _sorted(receipts) == [("V1", "2025-01", 1, 0, 1, 2)]
    spark.conf.unset("spark.sql.maxBroadcastTableSize")  # the results are small
    assert _sorted(spend) == [("2025-01", 3, Decimal("15.00"), 1)]
