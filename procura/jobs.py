"""Runnable jobs: each reads the purchasing tables under ``data_dir`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table or extract, named
``<table>.parquet`` (``ekko.parquet``, ``po_extract.parquet`` ...).  The jobs
are thin: they load inputs with declared schemas and call the operators in
``procura.operators``, which do all the work.  Reports that depend on the
current day run as of ``REPORT_DATE`` unless another ``as_of`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from procura.operators import anomalies, cleanse, fact, kpis, reports, views
from procura.session import stored
from procura.sources.extracts import extract_path, stage_extract
from procura.sources.tables import read_table

REPORT_DATE = dt.date(2026, 1, 1)


# ---------------------------------------------------------------- flat path

def staged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered extract under ``data_dir`` and type its fields by name."""
    return stage_extract(spark, extract_path(data_dir, name), name)


def stage_po_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PO extract typed by field name, every record kept."""
    return staged(spark, data_dir, "po_extract")


def stage_pr_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requisition extract typed by field name, every record kept."""
    return staged(spark, data_dir, "pr_extract")


def stage_gr_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goods-receipt extract typed by field name, every record kept."""
    return staged(spark, data_dir, "gr_extract")


def stage_inv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice extract typed by field name, every record kept."""
    return staged(spark, data_dir, "inv_extract")


def cleanse_po(spark: SparkSession, data_dir: str) -> DataFrame:
    """PO lines without deleted ones, first record per (order, material), names filled, positive only."""
    return cleanse.cleanse_po(stage_po_extract(spark, data_dir))


def cleanse_gr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, first record per (document, line), positive quantities only."""
    return cleanse.cleanse_gr(stage_gr_extract(spark, data_dir))


def flag_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice record, flagged when an earlier record has its number and vendor."""
    return cleanse.flag_duplicate_invoices(stage_inv_extract(spark, data_dir))


def cleanse_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices without repeated (number, vendor) records and without non-positive quantities."""
    return cleanse.cleanse_invoices(stage_inv_extract(spark, data_dir))


def cleanse_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requisitions, first record per (requisition, item)."""
    return cleanse.cleanse_pr(stage_pr_extract(spark, data_dir))


def _staged_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four extracts under ``data_dir``, staged."""
    return {n: staged(spark, data_dir, n) for n in ("po_extract", "pr_extract", "gr_extract", "inv_extract")}


def cleanse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleansing for each extract."""
    st = _staged_all(spark, data_dir)
    return cleanse.cleanse_row_counts(st, cleanse.cleanse_layer(st))


def po_requisition_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest requisition date and requisition count per order."""
    return fact.po_requisition_dates(cleanse_pr(spark, data_dir))


def po_receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """First receipt date, received quantity and amount per order."""
    return fact.po_receipt_totals(cleanse_gr(spark, data_dir))


def po_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """First invoice date, invoiced amount, invoice and blocked counts per order."""
    return fact.po_invoice_totals(cleanse_invoices(spark, data_dir))


def purchase_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat purchase fact built from the four extracts."""
    inputs = {n: df.select(fact.FACT_INPUT_COLUMNS[n]) for n, df in _staged_all(spark, data_dir).items()}
    return fact.purchase_fact(cleanse.cleanse_layer(inputs))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, punctuality, price match, blocking and lead time per vendor."""
    return fact.vendor_scorecard(purchase_fact(spark, data_dir))


def spend_by_material_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and line count per material group."""
    return fact.spend_by_material_group(purchase_fact(spark, data_dir))


def etl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the flat fact with its top vendor."""
    f = stored(purchase_fact(spark, data_dir))
    return fact.etl_run_summary(f, fact.vendor_scorecard(f))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts and headline shares of each delivered extract."""
    from procura.operators.quality import extract_profile as profile

    return profile(_staged_all(spark, data_dir))


# ---------------------------------------------------------------- anomalies

def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose invoice repeats the vendor and amount within 30 days."""
    return anomalies.duplicate_invoices(purchase_fact(spark, data_dir))


def price_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows invoiced more than 5% off the order value."""
    return anomalies.price_deviations(purchase_fact(spark, data_dir))


def quantity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows received more than 10% off the ordered quantity."""
    return anomalies.quantity_mismatches(purchase_fact(spark, data_dir))


def maverick_buying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows bought without a requisition."""
    return anomalies.maverick_buying(purchase_fact(spark, data_dir))


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors holding more than 40% of all spend."""
    return anomalies.vendor_concentration(stored(purchase_fact(spark, data_dir)))


def invoice_before_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows invoiced before their first receipt."""
    return anomalies.invoice_before_receipt(purchase_fact(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose value is more than three standard deviations from the mean."""
    return anomalies.value_outliers(stored(purchase_fact(spark, data_dir)))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose value lies more than 1.5 IQR outside the quartiles."""
    return anomalies.iqr_outliers(stored(purchase_fact(spark, data_dir)))


def anomaly_report(spark: SparkSession, data_dir: str, thresholds: dict | None = None) -> DataFrame:
    """All seven detectors in one twenty-column report, highest risk first.

    ``thresholds`` are the keyword arguments of ``anomalies.anomaly_report``, such as ``{"price_tolerance": 0.1}``.
    """
    return anomalies.anomaly_report(stored(purchase_fact(spark, data_dir)), **(thresholds or {}))


def anomaly_summary(spark: SparkSession, data_dir: str, thresholds: dict | None = None) -> DataFrame:
    """Anomaly counts in total, per risk level and per type."""
    return anomalies.anomaly_summary(anomalies.anomaly_report(stored(purchase_fact(spark, data_dir)), ordered=False, **(thresholds or {})))


def split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small orders that with the vendor's other small orders of the week reach the approval limit."""
    return anomalies.split_orders(read_table(spark, data_dir, "ekko"), read_table(spark, data_dir, "ekpo"))


# ---------------------------------------------------------------- KPIs

def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven headline KPIs of the flat fact."""
    return kpis.headline_kpis(purchase_fact(spark, data_dir))


def kpi_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green, amber or red grades of the delivery, match and blocking KPIs."""
    return kpis.kpi_grades(headline_kpis(spark, data_dir))


def cycle_time_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI grades plus requisition-to-order and receipt-to-invoice targets."""
    return kpis.cycle_time_grades(headline_kpis(spark, data_dir))


def top_material_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six material groups with the largest spend, in millions."""
    return kpis.top_material_groups(spend_by_material_group(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and share of each lifecycle status."""
    return kpis.status_distribution(purchase_fact(spark, data_dir))


def vendor_delivery_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors by on-time rate with a colour band."""
    return kpis.vendor_delivery_bands(vendor_scorecard(spark, data_dir))


# ---------------------------------------------------------------- relational

def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """The named typed tables under ``data_dir``, conformed to their schemas."""
    return [read_table(spark, data_dir, n) for n in names]


def top_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vendors with the largest live spend and their share of all spend."""
    return reports.top_vendor_spend(*tables(spark, data_dir, "ekko", "ekpo", "lfa1"))


def cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requisition, order, receipt and invoice dates and the days between them per live order."""
    return reports.cycle_times(*tables(spark, data_dir, "ekko", "ekpo", "eban", "mseg", "rseg", "rbkp"))


def vendor_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vendor's live orders first received by the due date, and the mean delay."""
    return reports.vendor_on_time(*tables(spark, data_dir, "ekko", "ekpo", "lfa1", "mseg"))


def open_po_aging(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Live undelivered items of orders without receipts, in overdue buckets."""
    return reports.open_po_aging(*tables(spark, data_dir, "ekko", "ekpo", "lfa1", "mseg"), as_of=as_of)


def blocked_invoices(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Items of blocked invoices with price variance, days blocked and probable reason."""
    return reports.blocked_invoices(*tables(spark, data_dir, "rbkp", "lfa1", "rseg", "ekpo"), as_of=as_of)


def monthly_spend(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Monthly orders, spend, mean item value and vendors of the last twelve months."""
    return reports.monthly_spend(*tables(spark, data_dir, "ekko", "ekpo"), as_of=as_of)


def clearing_backlog(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Receipts older than 30 days whose order has no posted invoice."""
    return reports.clearing_backlog(*tables(spark, data_dir, "mseg", "ekko", "lfa1", "rseg", "rbkp"), as_of=as_of)


def first_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest receipt line of each order."""
    return views.first_receipt(read_table(spark, data_dir, "mseg"))


def first_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest-posted invoice header of each order."""
    return views.first_invoice(*tables(spark, data_dir, "rbkp", "rseg"))


VIEW_INPUTS = ("ekko", "ekpo", "lfa1", "mara", "eban", "mseg", "rbkp", "rseg")


def purchase_fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational purchase fact: live items with first receipt and first invoice."""
    return views.purchase_fact_view(*tables(spark, data_dir, *VIEW_INPUTS))


def vendor_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor KPIs over the relational fact."""
    return views.vendor_kpis(purchase_fact_view(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs over the relational fact."""
    return views.monthly_kpis(purchase_fact_view(spark, data_dir))


def spend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by material group and type with distinct orders, materials and vendors."""
    return views.spend_analysis(purchase_fact_view(spark, data_dir))


def approx_spend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spend analysis with sketch-based distinct counts."""
    return views.spend_analysis(purchase_fact_view(spark, data_dir), approximate=True)


# ---------------------------------------------------------------- audits

AUDITED = ("lfa1", "mara", "eban", "ekko", "ekpo", "mseg", "rbkp", "rseg")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or incomplete primary keys of the typed tables."""
    from procura.operators.quality import key_violations as violations

    return violations({n: read_table(spark, data_dir, n) for n in AUDITED})


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the typed tables whose foreign key has no parent."""
    from procura.operators.quality import orphan_rows as orphans

    return orphans({n: read_table(spark, data_dir, n) for n in AUDITED})


# ---------------------------------------------------------------- matching and rollups

def three_way_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, received and invoiced quantity and price per item, within tolerances."""
    from procura.operators import matching

    return matching.three_way_match(*tables(spark, data_dir, "ekpo", "mseg", "rseg", "rbkp"))


def grir_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods-received against invoiced value per item."""
    from procura.operators import matching

    return matching.grir_balance(*tables(spark, data_dir, "mseg", "rseg", "rbkp"))


def duplicate_invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice headers repeating a vendor's amount within 30 days."""
    from procura.operators import matching

    return matching.duplicate_invoice_headers(read_table(spark, data_dir, "rbkp"))


def near_duplicate_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that were probably entered twice, under numbers that differ by a typing error."""
    from procura.operators import matching

    return matching.near_duplicate_invoice_numbers(read_table(spark, data_dir, "rbkp"))


def open_requisitions(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Live requisitions not yet converted into an order, aged."""
    from procura.operators import matching

    return matching.open_requisitions(read_table(spark, data_dir, "eban"), as_of=as_of)


def blocked_vendor_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders with vendors carrying a posting block or deletion flag."""
    from procura.operators import matching

    return matching.blocked_vendor_orders(*tables(spark, data_dir, "ekko", "ekpo", "lfa1"))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live spend by month, group and vendor with subtotals and a grand total."""
    from procura.operators import rollups

    return rollups.spend_rollup(*tables(spark, data_dir, "ekko", "ekpo"))


def vendor_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's scorecard with its anomaly counts by risk level."""
    from procura.operators import rollups

    f = stored(purchase_fact(spark, data_dir))
    return rollups.vendor_risk_profile(fact.vendor_scorecard(f), anomalies.anomaly_report(f, ordered=False))


def approx_cycle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order-to-receipt days per vendor."""
    from procura.operators import rollups

    return rollups.approx_cycle_time_quantiles(cycle_times(spark, data_dir))


def heavy_hitter_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials carrying at least 1% of all items."""
    from procura.operators import rollups

    return rollups.heavy_hitter_materials(read_table(spark, data_dir, "ekpo"))


def invoice_audit_sample(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Up to five random invoice headers per vendor."""
    from procura.operators import rollups

    return rollups.invoice_audit_sample(read_table(spark, data_dir, "rbkp"), k=k, seed=seed)


def vendor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor numbers that likely belong to one company."""
    from procura.operators import vendors
    from procura.session import checkpoint_dir

    checkpoint_dir(spark)
    return vendors.vendor_identity_clusters(read_table(spark, data_dir, "lfa1"))


# ---------------------------------------------------------------- planning and controls

def supplier_lead_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-to-receipt days per vendor and material."""
    from procura.operators import planning

    return planning.supplier_lead_time_profile(*tables(spark, data_dir, "ekko", "ekpo", "mseg"))


def vendor_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit prices per material, vendor and month, and how far they crept."""
    from procura.operators import planning

    return planning.vendor_price_trend(*tables(spark, data_dir, "ekko", "ekpo"))


def material_abc_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocking class of each material by spend and steadiness of demand."""
    from procura.operators import planning

    return planning.material_abc_xyz(*tables(spark, data_dir, "ekko", "ekpo"))


def payment_term_compliance(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Payment of each posted invoice against its terms."""
    from procura.operators import controls

    return controls.payment_term_compliance(*tables(spark, data_dir, "rbkp", "payment", "payment_term"), as_of)


def vendor_payment_behaviour(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """How late each vendor is usually paid, and the discounts lost."""
    from procura.operators import payables

    return payables.vendor_payment_behaviour(*tables(spark, data_dir, "rbkp", "payment", "payment_term"), as_of)


def receipt_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contradictions between goods-movement headers and lines."""
    from procura.operators import controls

    return controls.receipt_document_audit(*tables(spark, data_dir, "mkpf", "mseg"))


# ---------------------------------------------------------------- end-to-end runs

def _run_root(spark: SparkSession, data_dir: str, path: str) -> str:
    """The published-output folder of one path's runs over ``data_dir``."""
    import hashlib

    from procura.session import shared_dir

    return shared_dir(spark, path, hashlib.sha1(data_dir.encode()).hexdigest()[:16])


def flat_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, cleanse, build and publish the flat path; return the stored fact."""
    from procura.plans import flat

    return flat.flat_etl_run(spark, data_dir, _run_root(spark, data_dir, "flat"))


def csv_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the extracts delivered as ``<extract>.csv`` with a header; return the values that could not be read."""
    from procura.plans import delivery

    return delivery.csv_delivery_run(spark, data_dir, _run_root(spark, data_dir, "delivery"))


def _published_flat_root(spark: SparkSession, data_dir: str) -> str:
    """The flat path's published layers over ``data_dir``, running it first if none is committed."""
    from procura.plans import flat
    from procura.plans.publish import latest_run

    root = _run_root(spark, data_dir, "flat")
    if latest_run(spark, root, "analytics") is None:
        flat.flat_etl_run(spark, data_dir, root)
    return root


def anomaly_detection_run(spark: SparkSession, data_dir: str, thresholds: dict | None = None) -> DataFrame:
    """The detectors over the purchase fact that the flat run stored (run ``flat_etl_run`` to refresh)."""
    from procura.plans import flat

    return flat.anomaly_detection_run(spark, _published_flat_root(spark, data_dir), **(thresholds or {}))


def kpi_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard datasets from the stored fact and marts (run ``flat_etl_run`` to refresh)."""
    from procura.plans import flat

    return flat.kpi_dashboard_run(spark, _published_flat_root(spark, data_dir))


def relational_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform, publish and register the typed tables; return their integrity audit."""
    from procura.plans import relational

    return relational.relational_load_audit(spark, data_dir, _run_root(spark, data_dir, "relational"))


def relational_reporting_run(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Publish the relational fact, its views and the seven reports; return the fact."""
    from procura.plans import relational

    return relational.relational_reporting_run(spark, data_dir, _run_root(spark, data_dir, "relational"), as_of)


def process_mining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event history of every order; return the paths that orders take."""
    from procura.plans import relational

    return relational.process_mining_run(spark, data_dir, _run_root(spark, data_dir, "process"))


def month_end_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish open orders, uninvoiced receipts and unpaid invoices at every month end."""
    from procura.operators import history
    from procura.plans import relational

    balances = history.month_end_balances(*tables(spark, data_dir, "ekko", "ekpo", "mseg", "rseg", "rbkp", "payment"))
    return relational.publish_result(spark, _run_root(spark, data_dir, "close"), "month_end_balances", balances)


def sourcing_proposal_run(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Publish a proposed vendor for every open requisition."""
    from procura.operators import planning
    from procura.plans import relational

    proposals = planning.sourcing_proposals(*tables(spark, data_dir, "eban", "ekko", "ekpo", "lfa1", "mseg"), as_of)
    return relational.publish_result(spark, _run_root(spark, data_dir, "sourcing"), "sourcing_proposals", proposals)


def payment_control_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish what is wrong with supplier payments."""
    from procura.plans import relational

    return relational.payment_control_run(spark, data_dir, _run_root(spark, data_dir, "payments"))


def payment_proposal_run(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, next_run=None) -> DataFrame:
    """Publish which open invoices to pay now, and which to hold back."""
    from procura.plans import relational

    return relational.payment_proposal_run(spark, data_dir, _run_root(spark, data_dir, "payment_proposal"), as_of, next_run)


def source_reconciliation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the documents on which extracts and typed tables disagree, and how many were compared."""
    from procura.operators import reconciliation
    from procura.plans.publish import publish, read_layer

    names = [table for _, table, *_ in reconciliation.COMPARED.values()]
    totals = stored(reconciliation.document_totals(_staged_all(spark, data_dir), dict(zip(names, tables(spark, data_dir, *names)))))
    differences = reconciliation.differing_documents(totals)
    root = _run_root(spark, data_dir, "reconciliation")
    run = publish(spark, root, "reconciliation", {"differences": differences, "compared": reconciliation.compared_documents(totals)})
    return read_layer(spark, root, run, "differences", differences.schema)


def threshold_review_run(spark: SparkSession, data_dir: str, thresholds: dict | None = None) -> DataFrame:
    """Publish how much each anomaly detector flags at other thresholds."""
    from procura.plans import relational

    review = anomalies.threshold_review(stored(purchase_fact(spark, data_dir)), thresholds)
    return relational.publish_result(spark, _run_root(spark, data_dir, "thresholds"), "threshold_review", review)


# ---------------------------------------------------------------- streams

def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return _run_root(spark, data_dir, f"stream/{name}")


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the four extracts as record streams; returns the staged PO extract."""
    from procura.streaming import aggregates

    return aggregates.stream_extract_ingest(spark, data_dir, _stream_root(spark, data_dir, "ingest"))["po_extract"]


def stream_receipt_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and late receipt lines per vendor and month, maintained from a stream."""
    from procura.streaming import aggregates

    return aggregates.stream_receipt_delivery_stats(spark, data_dir, _stream_root(spark, data_dir, "receipts"))


def stream_invoice_block_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and blocked invoices per vendor and posting day, maintained from a stream."""
    from procura.streaming import aggregates

    return aggregates.stream_invoice_block_monitor(spark, data_dir, _stream_root(spark, data_dir, "invoices"))


def stream_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly live spend, orders and vendors, maintained from a stream of items."""
    from procura.streaming import aggregates

    return aggregates.stream_monthly_spend(spark, data_dir, _stream_root(spark, data_dir, "monthly"))


def stream_duplicate_invoice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-amount invoice alerts, maintained from a stream of headers."""
    from procura.streaming import ledger

    return ledger.stream_duplicate_invoice_alerts(spark, data_dir, _stream_root(spark, data_dir, "alerts"))


def stream_cleanse_po(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed PO layer, maintained from a stream of extract records."""
    from procura.streaming import ledger

    return ledger.stream_cleanse_po(spark, data_dir, _stream_root(spark, data_dir, "cleanse_po"))


def stream_purchase_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat purchase fact, maintained from streams of the four extracts."""
    from procura.streaming import ledger

    return ledger.stream_purchase_fact(spark, data_dir, _stream_root(spark, data_dir, "fact"))


# ---------------------------------------------------------------- models

def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival probability of every open item."""
    from procura.operators import models

    return models.late_delivery_model(*tables(spark, data_dir, "ekko", "ekpo", "mseg", "lfa1", "mara"))


def invoice_block_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block probability of every invoice header."""
    from procura.operators import models

    return models.invoice_block_model(*tables(spark, data_dir, "rbkp", "rseg", "ekpo", "mseg"))


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments of vendors by k-means."""
    from procura.operators import models

    f = stored(purchase_fact(spark, data_dir))
    return models.vendor_segments(fact.vendor_scorecard(f), anomalies.anomaly_report(f, ordered=False))


def monthly_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next three months' spend per material group from a linear trend."""
    from procura.operators import models

    return models.monthly_spend_forecast(*tables(spark, data_dir, "ekko", "ekpo"))


def receipt_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust unusualness score of every receipt against its vendor-material history."""
    from procura.operators import models

    return models.receipt_anomaly_scores(*tables(spark, data_dir, "mseg", "ekpo"))
