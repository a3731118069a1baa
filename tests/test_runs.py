"""End-to-end runs: published layers equal their queries, CSV layers, and SQL access to views."""

import os
import tempfile

import pytest

from procura import jobs
from procura.plans import relational
from procura.plans.publish import latest_run, read_published
from procura.testing import diff, rows_of_spark


def _rows(df):
    return sorted(map(repr, df.collect()))


def _same(a, b):
    problems = diff(rows_of_spark(a), rows_of_spark(b))
    assert not problems, "\n".join(problems)


def test_tables_and_views_are_available_to_sql(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    audit = {r["table_name"]: r for r in relational.relational_load_audit(
        spark, src, tempfile.mkdtemp(prefix="run-")).collect()}
    assert set(audit) == {"lfa1", "mara", "eban", "ekko", "ekpo", "mseg", "rbkp", "rseg"}
    assert audit["ekpo"]["row_count"] == spark.read.parquet(os.path.join(src, "ekpo.parquet")).count()
    via_sql = spark.sql("SELECT count(*) AS n FROM vw_p2p_fact").first()["n"]
    assert via_sql == jobs.purchase_fact_view(spark, src).count()
    assert spark.sql("SELECT count(*) AS n FROM vw_vendor_kpi").first()["n"] == jobs.vendor_kpis(spark, src).count()


def test_concurrent_publishers_to_one_folder_all_commit(spark):
    from concurrent.futures import ThreadPoolExecutor

    from procura.plans.publish import latest_run, publish

    root = tempfile.mkdtemp(prefix="run-")
    layers = [f"layer{i}" for i in range(6)]

    def one(layer):
        df = spark.range(100).withColumnRenamed("id", "n")
        return publish(spark, root, layer, {"t": df})

    with ThreadPoolExecutor(max_workers=6) as pool:
        runs = list(pool.map(one, layers))
    for layer, run in zip(layers, runs):
        assert latest_run(spark, root, layer) == (run, ["t"])
        assert read_published(spark, root, layer, "t", "n bigint").count() == 100


def test_a_failed_listing_of_commits_is_an_error(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "record.json.gz").write_bytes(b"not gzip: made up to fail")
    with pytest.raises(Exception):
        latest_run(spark, str(tmp_path), "fact")
    assert latest_run(spark, str(tmp_path / "new"), "fact") is None
