"""Why flat and relational reports disagree: the delivered extracts against the typed tables, document by document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions import count_true

#: Per comparison the extract, the table, the columns of document and fiscal year, and that of the amount.
COMPARED = {
    "po": ("po_extract", "ekpo", "ebeln", None, "netwr"),
    "pr": ("pr_extract", "eban", "banfn", None, None),
    "gr": ("gr_extract", "mseg", "mblnr", "mjahr", "dmbtr"),
    "inv": ("inv_extract", "rseg", "belnr", "gjahr", "dmbtr"),
}


def document_totals(staged: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """Lines, quantity and amount of every document on both sides.

    Rows of a side that agree in all columns that both sides have count once.  Nulls and missing documents count as 0.
    """
    sides = []
    for name, (extract, table, document, year, amount) in COMPARED.items():
        shared = [c for c in staged[extract].columns if c in tables[table].columns]
        for side, rows in (("extract", staged[extract]), ("table", tables[table])):
            sides.append(rows.select(shared).distinct().select(
                F.lit(name).alias("extract"), F.col(document).alias("document"),
                (F.col(year) if year else F.lit(None)).cast("smallint").alias("fiscal_year"), F.lit(side).alias("side"),
                F.col("menge").cast("decimal(13,3)").alias("qty"),
                (F.col(amount) if amount else F.lit(0)).cast("decimal(13,2)").alias("amount")))
    total = lambda side, c, kind: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(c))), F.lit(0)).cast(kind).alias(f"{side}_{c}")
    return reduce(DataFrame.unionByName, sides).groupBy("extract", "document", "fiscal_year").agg(
        *[count_true(F.col("side") == side).alias(f"{side}_lines") for side in ("extract", "table")],
        *[total(side, c, kind) for c, kind in (("qty", "decimal(23,3)"), ("amount", "decimal(23,2)")) for side in ("extract", "table")])


def differs() -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(f"extract_{c}") != F.col(f"table_{c}") for c in ("lines", "qty", "amount")])


def differing_documents(totals: DataFrame) -> DataFrame:
    """The documents whose sides disagree, and how."""
    finding = (F.when(F.col("table_lines") == 0, "Only In Extract").when(F.col("extract_lines") == 0, "Only In Table")
               .otherwise("Differs").alias("finding"))
    figures = [f"{side}_{c}" for c in ("lines", "qty", "amount") for side in ("extract", "table")]
    return totals.filter(differs()).select("extract", "document", "fiscal_year", finding, *figures)


def compared_documents(totals: DataFrame) -> DataFrame:
    """Documents compared and differing per extract."""
    return totals.groupBy("extract").agg(F.count(F.lit(1)).alias("compared"), count_true(differs()).alias("differing"))
