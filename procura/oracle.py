"""Reference SQL per query name, for testing the Spark jobs against DuckDB.

The SQL reads the same tables, registered as views under their own names.
"""

from __future__ import annotations

from procura.operators import flat_sql as f
from procura.operators import relational_sql as r


def oracle_queries() -> dict[str, str]:
    return {
        "stage_po_extract": f.STAGE_PO_EXTRACT_SQL,
        "stream_extract_ingest": f.STAGE_PO_EXTRACT_SQL,
        "stream_cleanse_po": f.CLEANSE_PO_SQL,
        "stream_purchase_fact": f.PURCHASE_FACT_SQL,
        "stream_duplicate_invoice_alerts": r.DUPLICATE_INVOICE_HEADERS_SQL,
        "stream_receipt_delivery_stats": r.RECEIPT_DELIVERY_STATS_SQL,
        "stream_invoice_block_monitor": r.INVOICE_BLOCK_MONITOR_SQL,
        "stream_monthly_spend": r.STREAM_MONTHLY_SPEND_SQL,
        "stage_pr_extract": f.STAGE_PR_EXTRACT_SQL,
        "stage_gr_extract": f.STAGE_GR_EXTRACT_SQL,
        "stage_inv_extract": f.STAGE_INV_EXTRACT_SQL,
        "cleanse_po": f.CLEANSE_PO_SQL,
        "cleanse_gr": f.CLEANSE_GR_SQL,
        "flag_duplicate_invoices": f.FLAG_DUPLICATE_INVOICES_SQL,
        "cleanse_invoices": f.CLEANSE_INVOICES_SQL,
        "cleanse_pr": f.CLEANSE_PR_SQL,
        "cleanse_row_counts": f.CLEANSE_ROW_COUNTS_SQL,
        "po_requisition_dates": f.PO_REQUISITION_DATES_SQL,
        "po_receipt_totals": f.PO_RECEIPT_TOTALS_SQL,
        "po_invoice_totals": f.PO_INVOICE_TOTALS_SQL,
        "purchase_fact": f.PURCHASE_FACT_SQL,
        "flat_etl_run": f.PURCHASE_FACT_SQL,
        "kpi_dashboard_run": f.HEADLINE_KPIS_SQL,
        "vendor_scorecard": f.VENDOR_SCORECARD_SQL,
        "spend_by_material_group": f.SPEND_BY_MATERIAL_GROUP_SQL,
        "etl_run_summary": f.ETL_RUN_SUMMARY_SQL,
        "extract_profile": f.EXTRACT_PROFILE_SQL,
        "headline_kpis": f.HEADLINE_KPIS_SQL,
        "status_distribution": f.STATUS_DISTRIBUTION_SQL,
        "duplicate_invoices": f.DUPLICATE_INVOICES_SQL,
        "price_deviations": f.PRICE_DEVIATIONS_SQL,
        "quantity_mismatches": f.QUANTITY_MISMATCHES_SQL,
        "maverick_buying": f.MAVERICK_BUYING_SQL,
        "invoice_before_receipt": f.INVOICE_BEFORE_RECEIPT_SQL,
        "value_outliers": f.VALUE_OUTLIERS_SQL,
        "vendor_concentration": f.VENDOR_CONCENTRATION_SQL,
        "anomaly_report": f.ANOMALY_REPORT_SQL,
        "anomaly_detection_run": f.ANOMALY_REPORT_SQL,
        "anomaly_summary": f.ANOMALY_SUMMARY_SQL,
        "kpi_grades": f.KPI_GRADES_SQL,
        "cycle_time_grades": f.CYCLE_TIME_GRADES_SQL,
        "top_material_groups": f.TOP_MATERIAL_GROUPS_SQL,
        "vendor_delivery_bands": f.VENDOR_DELIVERY_BANDS_SQL,
        "vendor_risk_profile": f.VENDOR_RISK_PROFILE_SQL,
        "iqr_outliers": f.IQR_OUTLIERS_SQL,
        "top_vendor_spend": r.TOP_VENDOR_SPEND_SQL,
        "cycle_times": r.CYCLE_TIMES_SQL,
        "vendor_on_time": r.VENDOR_ON_TIME_SQL,
        "monthly_spend": r.MONTHLY_SPEND_SQL,
        "first_receipt": r.FIRST_RECEIPT_SQL,
        "first_invoice": r.FIRST_INVOICE_SQL,
        "three_way_match": r.THREE_WAY_MATCH_SQL,
        "grir_balance": r.GRIR_BALANCE_SQL,
        "duplicate_invoice_headers": r.DUPLICATE_INVOICE_HEADERS_SQL,
        "open_requisitions": r.OPEN_REQUISITIONS_SQL,
        "blocked_vendor_orders": r.BLOCKED_VENDOR_ORDERS_SQL,
        "split_orders": r.SPLIT_ORDERS_SQL,
        "spend_rollup": r.SPEND_ROLLUP_SQL,
        "key_violations": r.KEY_VIOLATIONS_SQL,
        "orphan_rows": r.ORPHAN_ROWS_SQL,
        "relational_load_audit": r.RELATIONAL_LOAD_AUDIT_SQL,
        "heavy_hitter_materials": r.HEAVY_HITTER_MATERIALS_SQL,
    }
