"""Reading delivered extracts and typed tables (values made up for the test)."""

import os
import tempfile

from procura.sources.extracts import load_staging, stage_extract
from procura.sources.tables import conform_table


def test_csv_extract_is_read_as_text_and_typed_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "gr_extract.csv")
    with open(path, "w") as f:
        # Columns in a different order than the layout; every value is text.
        f.write("ZEILE,MBLNR,REC_NO,MJAHR,BWART,EBELN,MATNR,WERKS,LGORT,MENGE,MEINS,BUDAT,LIFNR,DMBTR,WAERS,ON_TIME\n")
        f.write("0001,0050000001,7,2024,101,0045000001,000000000010000014,1100,0001,28.000,BOX,2024-04-26,"
                "0000100011,6171.76,INR,True\n")
        f.write("0002,0050000001,8,20x4,101,0045000001,,1100,0001,n/a,BOX,2024-02-30,,1.5,INR,yes\n")
    rows = {r["rec_no"]: r for r in stage_extract(spark, path, "gr_extract").collect()}
    first, second = rows[7], rows[8]
    assert (first["zeile"], first["mblnr"], first["ebeln"], first["mjahr"]) == ("0001", "0050000001", "0045000001", 2024)
    assert str(first["menge"]) == "28.000" and first["on_time"] is True and str(first["budat"]) == "2024-04-26"
    assert second["mjahr"] is None and second["menge"] is None and second["budat"] is None
    assert second["on_time"] is None and str(second["dmbtr"]) == "1.50"


def test_missing_optional_extracts_map_to_none(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(data_root, "sf0.001", "po_extract.parquet")
    spark.read.parquet(src).write.parquet(os.path.join(folder, "po_extract.parquet"))
    staged = load_staging(spark, folder)
    assert staged["po_extract"].count() > 0
    assert staged["gr_extract"] is None and staged["pr_extract"] is None and staged["inv_extract"] is None


def test_conform_table_fills_only_absent_columns(spark):
    df = spark.createDataFrame([("0001", None), ("0002", "X")], "ebeln string, loekz string")
    rows = conform_table(df, "ekko").collect()
    assert [r["loekz"] for r in rows] == [None, "X"]          # present nulls stay null
    assert {r["bstyp"] for r in rows} == {"F"} and all(r["created_at"] is not None for r in rows)
    assert conform_table(spark.createDataFrame([("1",)], "ebeln string"), "ekpo").first()["webre"] == "X"
