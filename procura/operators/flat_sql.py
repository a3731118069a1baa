"""Reference SQL (DuckDB dialect) for the flat path, used to test the Spark operators.

Each constant computes one result from the raw extracts registered as views
under their own names (``po_extract``, ``pr_extract``, ``gr_extract``,
``inv_extract``).  The statements are written independently of the Spark
code: windows with ``row_number`` for keep-first, plain ``lag`` for the
duplicate check, ``quantile_cont`` for quartiles.
"""

from __future__ import annotations

from procura.operators.sql_text import rounded_quotient as _rq

_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
_BOOL = "CASE WHEN {c} = 'True' THEN true WHEN {c} = 'False' THEN false END"


def _d(c: str) -> str:
    return _DATE.format(c=c)


def _b(c: str) -> str:
    return _BOOL.format(c=c)


STAGED_PO_CTE = f"""staged_po AS (
  SELECT REC_NO AS rec_no, EBELN AS ebeln, BUKRS AS bukrs, BSART AS bsart, LIFNR AS lifnr,
         VENDOR_NAME AS vendor_name, EKORG AS ekorg, EKGRP AS ekgrp, {_d('BEDAT')} AS bedat,
         WERKS AS werks, MATNR AS matnr, TXZ01 AS txz01, MATKL AS matkl,
         TRY_CAST(MENGE AS DECIMAL(13,3)) AS menge, MEINS AS meins,
         TRY_CAST(NETPR AS DECIMAL(11,2)) AS netpr, TRY_CAST(NETWR AS DECIMAL(13,2)) AS netwr,
         {_d('EINDT')} AS eindt, ELIKZ AS elikz, REPOS AS repos, LOEKZ AS loekz
  FROM po_extract)"""

STAGED_PR_CTE = f"""staged_pr AS (
  SELECT REC_NO AS rec_no, BANFN AS banfn, BNFPO AS bnfpo, MATNR AS matnr, TXZ01 AS txz01,
         TRY_CAST(MENGE AS DECIMAL(13,3)) AS menge, MEINS AS meins, {_d('BADAT')} AS badat,
         EBELN AS ebeln, WERKS AS werks, EKGRP AS ekgrp, LIFNR AS lifnr, AFNAM AS afnam
  FROM pr_extract)"""

STAGED_GR_CTE = f"""staged_gr AS (
  SELECT REC_NO AS rec_no, MBLNR AS mblnr, TRY_CAST(MJAHR AS SMALLINT) AS mjahr, ZEILE AS zeile,
         BWART AS bwart, EBELN AS ebeln, MATNR AS matnr, WERKS AS werks, LGORT AS lgort,
         TRY_CAST(MENGE AS DECIMAL(13,3)) AS menge, MEINS AS meins, {_d('BUDAT')} AS budat,
         LIFNR AS lifnr, TRY_CAST(DMBTR AS DECIMAL(13,2)) AS dmbtr, WAERS AS waers,
         {_b('ON_TIME')} AS on_time
  FROM gr_extract)"""

STAGED_INV_CTE = f"""staged_inv AS (
  SELECT REC_NO AS rec_no, BELNR AS belnr, BUKRS AS bukrs, TRY_CAST(GJAHR AS SMALLINT) AS gjahr,
         {_d('BLDAT')} AS bldat, {_d('BUDAT')} AS budat, LIFNR AS lifnr, EBELN AS ebeln,
         MBLNR AS mblnr, MATNR AS matnr, TRY_CAST(MENGE AS DECIMAL(13,3)) AS menge,
         TRY_CAST(DMBTR AS DECIMAL(13,2)) AS dmbtr, WAERS AS waers, RBSTAT AS rbstat,
         TRY_CAST(PRICE_VARIANCE_PCT AS DECIMAL(7,2)) AS price_variance_pct,
         {_b('IS_BLOCKED')} AS is_blocked
  FROM inv_extract)"""

CLEANSED_PO_CTE = """po_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ebeln, matnr ORDER BY rec_no) AS rn
    FROM staged_po WHERE loekz IS DISTINCT FROM 'X') WHERE rn = 1),
cleansed_po AS (
  SELECT rec_no, ebeln, bukrs, bsart, lifnr, coalesce(vendor_name, 'Unknown Vendor') AS vendor_name,
         ekorg, ekgrp, bedat, werks, matnr, txz01, coalesce(matkl, 'General') AS matkl, menge, meins,
         netpr, netwr, eindt, elikz, repos, loekz,
         CAST(menge * netpr AS DECIMAL(25,5)) AS netwr_recalc,
         CAST(abs(netwr - menge * netpr) AS DOUBLE) / CAST(menge * netpr AS DOUBLE) AS variance_from_original
  FROM po_first WHERE menge > 0 AND netpr > 0)"""

CLEANSED_GR_CTE = """cleansed_gr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mblnr, zeile ORDER BY rec_no) AS rn FROM staged_gr)
  WHERE rn = 1 AND menge > 0)"""

FLAGGED_INV_CTE = """flagged_inv AS (
  SELECT *, row_number() OVER (PARTITION BY belnr, lifnr ORDER BY rec_no) > 1 AS is_duplicate
  FROM staged_inv)"""

CLEANSED_INV_CTE = """cleansed_inv AS (
  SELECT * FROM flagged_inv WHERE NOT is_duplicate AND menge > 0)"""

CLEANSED_PR_CTE = """cleansed_pr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY banfn, bnfpo ORDER BY rec_no) AS rn FROM staged_pr)
  WHERE rn = 1)"""

PR_DATES_CTE = """pr_dates AS (
  SELECT ebeln, min(badat) AS pr_date, count(*) AS pr_count FROM cleansed_pr
  WHERE ebeln IS NOT NULL GROUP BY ebeln)"""

GR_TOTALS_CTE = """gr_totals AS (
  SELECT ebeln, min(budat) AS gr_date, CAST(coalesce(sum(menge), 0) AS DECIMAL(23,3)) AS gr_qty,
         CAST(coalesce(sum(dmbtr), 0) AS DECIMAL(23,2)) AS gr_amount
  FROM cleansed_gr WHERE ebeln IS NOT NULL GROUP BY ebeln)"""

INV_TOTALS_CTE = """inv_totals AS (
  SELECT ebeln, min(bldat) AS inv_date, CAST(coalesce(sum(dmbtr), 0) AS DECIMAL(23,2)) AS inv_amount,
         count(belnr) AS inv_count, count(*) FILTER (WHERE is_blocked) AS blocked_count
  FROM cleansed_inv WHERE ebeln IS NOT NULL GROUP BY ebeln)"""

FACT_CTE = """fact0 AS (
  SELECT p.ebeln, p.lifnr, p.vendor_name, p.matnr, p.txz01, p.matkl, p.bedat, p.eindt, p.menge,
         p.netpr, p.netwr, p.ekgrp, r.pr_date, datediff('day', r.pr_date, p.bedat) AS pr_to_po_days,
         g.gr_date, g.gr_qty, g.gr_amount, datediff('day', p.eindt, g.gr_date) AS delivery_delay_days,
         coalesce(datediff('day', p.eindt, g.gr_date) <= 0, false) AS on_time_delivery,
         CASE WHEN g.gr_qty IS NOT NULL THEN
           least(greatest(CAST(g.gr_qty AS DOUBLE) * 100 / CAST(p.menge AS DOUBLE), 0), 100) END AS gr_coverage_pct,
         g.gr_date IS NOT NULL AS gr_posted, i.inv_date, i.inv_amount, i.inv_count, i.blocked_count,
         datediff('day', g.gr_date, i.inv_date) AS gr_to_inv_days,
         coalesce(abs(i.inv_amount - p.netwr) * 100 < 5 * p.netwr, false) AS price_match,
         i.inv_date IS NOT NULL AS inv_posted, coalesce(i.blocked_count > 0, false) AS has_blocked_inv
  FROM cleansed_po p
  LEFT JOIN pr_dates r ON r.ebeln = p.ebeln
  LEFT JOIN gr_totals g ON g.ebeln = p.ebeln
  LEFT JOIN inv_totals i ON i.ebeln = p.ebeln),
fact AS (
  SELECT *, CASE WHEN gr_date IS NULL THEN 'PO Open — Awaiting GR'
                 WHEN inv_date IS NULL THEN 'GR Done — Awaiting Invoice'
                 WHEN has_blocked_inv THEN 'Invoice Blocked'
                 ELSE 'P2P Complete' END AS p2p_status
  FROM fact0)"""

SCORECARD_CTE = f"""scorecard AS (
  SELECT lifnr, vendor_name, count(ebeln) AS total_pos, sum(netwr) AS total_spend_inr,
         {_rq("sum(netwr)", "count(netwr)", 2, 2)} AS avg_po_value,
         {_rq("100 * count(*) FILTER (WHERE on_time_delivery)", "count(*)", 1)} AS on_time_delivery_rate,
         {_rq("100 * count(*) FILTER (WHERE price_match)", "count(*)", 1)} AS invoice_match_rate,
         avg(delivery_delay_days) AS avg_delivery_delay,
         100.0 * count(*) FILTER (WHERE has_blocked_inv) / count(*) AS blocked_invoice_rate,
         avg(pr_to_po_days) AS avg_pr_to_po_days
  FROM fact WHERE lifnr IS NOT NULL AND vendor_name IS NOT NULL GROUP BY lifnr, vendor_name)"""

_FACT_CHAIN = [STAGED_PO_CTE, STAGED_PR_CTE, STAGED_GR_CTE, STAGED_INV_CTE, CLEANSED_PO_CTE, CLEANSED_GR_CTE,
               FLAGGED_INV_CTE, CLEANSED_INV_CTE, CLEANSED_PR_CTE, PR_DATES_CTE, GR_TOTALS_CTE, INV_TOTALS_CTE,
               FACT_CTE]


def _with(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


STAGE_PO_EXTRACT_SQL = _with([STAGED_PO_CTE], "SELECT * FROM staged_po")
STAGE_PR_EXTRACT_SQL = _with([STAGED_PR_CTE], "SELECT * FROM staged_pr")
STAGE_GR_EXTRACT_SQL = _with([STAGED_GR_CTE], "SELECT * FROM staged_gr")
STAGE_INV_EXTRACT_SQL = _with([STAGED_INV_CTE], "SELECT * FROM staged_inv")
CLEANSE_PO_SQL = _with([STAGED_PO_CTE, CLEANSED_PO_CTE], "SELECT * FROM cleansed_po")
CLEANSE_GR_SQL = _with([STAGED_GR_CTE, CLEANSED_GR_CTE], "SELECT * FROM cleansed_gr")
FLAG_DUPLICATE_INVOICES_SQL = _with([STAGED_INV_CTE, FLAGGED_INV_CTE], "SELECT * FROM flagged_inv")
CLEANSE_INVOICES_SQL = _with([STAGED_INV_CTE, FLAGGED_INV_CTE, CLEANSED_INV_CTE], "SELECT * FROM cleansed_inv")
CLEANSE_PR_SQL = _with([STAGED_PR_CTE, CLEANSED_PR_CTE], "SELECT * FROM cleansed_pr")
CLEANSE_ROW_COUNTS_SQL = _with(_FACT_CHAIN[:9], """
SELECT 'po' AS extract, (SELECT count(*) FROM staged_po) AS rows_before, (SELECT count(*) FROM cleansed_po) AS rows_after
UNION ALL SELECT 'gr', (SELECT count(*) FROM staged_gr), (SELECT count(*) FROM cleansed_gr)
UNION ALL SELECT 'inv', (SELECT count(*) FROM staged_inv), (SELECT count(*) FROM cleansed_inv)
UNION ALL SELECT 'pr', (SELECT count(*) FROM staged_pr), (SELECT count(*) FROM cleansed_pr)""")
PO_REQUISITION_DATES_SQL = _with([STAGED_PR_CTE, CLEANSED_PR_CTE, PR_DATES_CTE], "SELECT * FROM pr_dates")
PO_RECEIPT_TOTALS_SQL = _with([STAGED_GR_CTE, CLEANSED_GR_CTE, GR_TOTALS_CTE], "SELECT * FROM gr_totals")
PO_INVOICE_TOTALS_SQL = _with([STAGED_INV_CTE, FLAGGED_INV_CTE, CLEANSED_INV_CTE, INV_TOTALS_CTE],
                              "SELECT * FROM inv_totals")
PURCHASE_FACT_SQL = _with(_FACT_CHAIN, "SELECT * FROM fact")
VENDOR_SCORECARD_SQL = _with(_FACT_CHAIN + [SCORECARD_CTE], "SELECT * FROM scorecard")
SPEND_BY_MATERIAL_GROUP_SQL = _with(_FACT_CHAIN, """
SELECT matkl, sum(netwr) AS total_spend, count(*) AS po_count FROM fact GROUP BY matkl""")
ETL_RUN_SUMMARY_SQL = _with(_FACT_CHAIN + [SCORECARD_CTE], """,
top AS (SELECT vendor_name, total_spend_inr FROM scorecard WHERE total_spend_inr IS NOT NULL
        ORDER BY total_spend_inr DESC, lifnr LIMIT 1)
SELECT count(*) AS fact_rows, sum(netwr) AS total_spend,
       100.0 * count(*) FILTER (WHERE gr_posted) / nullif(count(*), 0) AS gr_posted_pct,
       100.0 * count(*) FILTER (WHERE inv_posted) / nullif(count(*), 0) AS inv_posted_pct,
       100.0 * count(*) FILTER (WHERE on_time_delivery) / nullif(count(*), 0) AS on_time_pct,
       avg(pr_to_po_days) AS avg_pr_to_po_days,
       (SELECT vendor_name FROM top) AS top_vendor_name, (SELECT total_spend_inr FROM top) AS top_vendor_spend
FROM fact""")
EXTRACT_PROFILE_SQL = _with(_FACT_CHAIN[:4], """
SELECT 'po_extract' AS extract, count(*) AS record_count, sum(netwr) AS total_spend, NULL::DOUBLE AS on_time_pct,
       NULL::DOUBLE AS blocked_pct, NULL::BIGINT AS surplus_invoice_rows FROM staged_po
UNION ALL SELECT 'pr_extract', count(*), NULL, NULL, NULL, NULL FROM staged_pr
UNION ALL SELECT 'gr_extract', count(*), NULL,
       100.0 * count(*) FILTER (WHERE on_time) / nullif(count(on_time), 0), NULL, NULL FROM staged_gr
UNION ALL SELECT 'inv_extract', count(*), NULL, NULL,
       100.0 * count(*) FILTER (WHERE is_blocked) / nullif(count(is_blocked), 0),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT belnr, lifnr FROM staged_inv)) FROM staged_inv""")

HEADLINE_KPIS_SQL = _with(_FACT_CHAIN, """
SELECT count(*) AS total_pos, sum(netwr) AS total_spend_inr, avg(netwr) AS avg_po_value,
       avg(pr_to_po_days) AS avg_pr_to_po_days, median(pr_to_po_days) AS median_pr_to_po,
       avg(gr_to_inv_days) AS avg_gr_to_inv_days,
       100.0 * count(*) FILTER (WHERE on_time_delivery) / count(*) AS on_time_delivery_rate,
       avg(delivery_delay_days) AS avg_delivery_delay,
       100.0 * count(*) FILTER (WHERE price_match) / count(*) AS invoice_match_rate,
       100.0 * count(*) FILTER (WHERE has_blocked_inv) / count(*) AS blocked_invoice_rate,
       100.0 * count(*) FILTER (WHERE gr_posted) / count(*) AS gr_posted_rate
FROM fact""")

STATUS_DISTRIBUTION_SQL = _with(_FACT_CHAIN, """
SELECT p2p_status, count(*) AS row_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM fact GROUP BY p2p_status""")

# The seven detectors as self-contained SELECTs over the ``fact`` CTE, with
# the columns each one fills in the combined report.
DUPLICATE_BODY = """SELECT ebeln, lifnr, vendor_name, inv_date, inv_amount,
       datediff('day', prev_date, inv_date) AS days_since_last,
       'Potential Duplicate Invoice' AS anomaly_type, 'HIGH' AS risk_level
FROM (SELECT *, lag(inv_date) OVER (PARTITION BY lifnr, inv_amount
                                    ORDER BY inv_date NULLS LAST, ebeln, matnr NULLS FIRST) AS prev_date
      FROM fact WHERE lifnr IS NOT NULL AND inv_amount IS NOT NULL) o
WHERE inv_date IS NOT NULL AND prev_date IS NOT NULL AND datediff('day', prev_date, inv_date) BETWEEN 0 AND 30"""

PRICE_BODY = f"""SELECT ebeln, lifnr, vendor_name, netwr, inv_amount, CAST(d AS DOUBLE) AS price_dev_pct,
       'Invoice Price Deviation > 5%' AS anomaly_type,
       CASE WHEN d IS NULL OR abs(d) > 10 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level
FROM (SELECT *, {_rq("100 * (inv_amount - netwr)", "netwr", 2, 2)} AS d FROM fact
      WHERE inv_amount IS NOT NULL AND netwr IS NOT NULL AND abs(inv_amount - netwr) * 100 > 5 * netwr) x"""

QUANTITY_BODY = f"""SELECT ebeln, lifnr, vendor_name, matnr, menge, gr_qty, CAST(d AS DOUBLE) AS gr_qty_diff_pct,
       'GR/IR Quantity Mismatch > 10%' AS anomaly_type, CASE WHEN d > 25 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level
FROM (SELECT *, {_rq("100 * abs(gr_qty - menge)", "menge", 2, 3)} AS d FROM fact
      WHERE gr_qty IS NOT NULL AND menge > 0 AND abs(gr_qty - menge) * 10 > menge) x"""

MAVERICK_BODY = """SELECT ebeln, lifnr, vendor_name, bedat, netwr, matkl, 'Maverick Buying — No PR Found' AS anomaly_type,
       'MEDIUM' AS risk_level FROM fact WHERE pr_date IS NULL"""

CONCENTRATION_BODY = """SELECT lifnr, vendor_name, netwr, CAST(netwr AS DOUBLE) * 100 / CAST(t AS DOUBLE) AS spend_pct,
       'Vendor Concentration Risk' AS anomaly_type, 'HIGH' AS risk_level
FROM (SELECT lifnr, vendor_name, sum(netwr) AS netwr FROM fact
      WHERE lifnr IS NOT NULL AND vendor_name IS NOT NULL GROUP BY lifnr, vendor_name) v,
     (SELECT sum(netwr) AS t FROM fact) tot
WHERE t > 0 AND netwr * 100 > 40 * t"""

EARLY_INVOICE_BODY = """SELECT ebeln, lifnr, vendor_name, gr_date, inv_date, inv_amount,
       datediff('day', inv_date, gr_date) AS days_early, 'Invoice Posted Before GR' AS anomaly_type, 'HIGH' AS risk_level
FROM fact WHERE gr_date IS NOT NULL AND inv_date IS NOT NULL AND inv_date < gr_date"""

Z_OUTLIER_BODY = """SELECT ebeln, lifnr, vendor_name, netwr, matkl, abs(CAST(netwr AS DOUBLE) - m) / sd AS z_score,
       'Statistical Outlier PO Value (Z-score > 3)' AS anomaly_type, 'MEDIUM' AS risk_level
FROM fact, (SELECT avg(CAST(netwr AS DOUBLE)) AS m, stddev_pop(CAST(netwr AS DOUBLE)) AS sd FROM fact) s
WHERE netwr IS NOT NULL AND sd > 0 AND abs(CAST(netwr AS DOUBLE) - m) / sd > 3"""

_DETECTORS = [
    (DUPLICATE_BODY, ["ebeln", "lifnr", "vendor_name", "inv_date", "inv_amount", "days_since_last"]),
    (PRICE_BODY, ["ebeln", "lifnr", "vendor_name", "netwr", "inv_amount", "price_dev_pct"]),
    (QUANTITY_BODY, ["ebeln", "lifnr", "vendor_name", "matnr", "menge", "gr_qty", "gr_qty_diff_pct"]),
    (MAVERICK_BODY, ["ebeln", "lifnr", "vendor_name", "bedat", "netwr", "matkl"]),
    (CONCENTRATION_BODY, ["lifnr", "vendor_name", "netwr", "spend_pct"]),
    (EARLY_INVOICE_BODY, ["ebeln", "lifnr", "vendor_name", "gr_date", "inv_date", "inv_amount", "days_early"]),
    (Z_OUTLIER_BODY, ["ebeln", "lifnr", "vendor_name", "netwr", "matkl", "z_score"]),
]

DUPLICATE_INVOICES_SQL = _with(_FACT_CHAIN, DUPLICATE_BODY)
PRICE_DEVIATIONS_SQL = _with(_FACT_CHAIN, PRICE_BODY)
QUANTITY_MISMATCHES_SQL = _with(_FACT_CHAIN, QUANTITY_BODY)
MAVERICK_BUYING_SQL = _with(_FACT_CHAIN, MAVERICK_BODY)
VENDOR_CONCENTRATION_SQL = _with(_FACT_CHAIN, CONCENTRATION_BODY)
INVOICE_BEFORE_RECEIPT_SQL = _with(_FACT_CHAIN, EARLY_INVOICE_BODY)
VALUE_OUTLIERS_SQL = _with(_FACT_CHAIN, Z_OUTLIER_BODY)

IQR_OUTLIERS_SQL = _with(_FACT_CHAIN, """,
q AS (SELECT quantile_cont(CAST(netwr AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(netwr AS DOUBLE), 0.75) AS q3 FROM fact)
SELECT ebeln, lifnr, vendor_name, netwr, matkl, CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3,
       'Statistical Outlier PO Value (IQR)' AS anomaly_type, 'MEDIUM' AS risk_level
FROM fact, q WHERE netwr < q1 - 1.5 * (q3 - q1) OR netwr > q3 + 1.5 * (q3 - q1)""")

_REPORT_COLUMNS = [
    ("anomaly_type", "VARCHAR"), ("risk_level", "VARCHAR"), ("ebeln", "VARCHAR"), ("lifnr", "VARCHAR"),
    ("vendor_name", "VARCHAR"), ("inv_date", "DATE"), ("inv_amount", "DECIMAL(23,2)"), ("days_since_last", "INTEGER"),
    ("netwr", "DECIMAL(23,2)"), ("price_dev_pct", "DOUBLE"), ("matnr", "VARCHAR"), ("menge", "DECIMAL(13,3)"),
    ("gr_qty", "DECIMAL(23,3)"), ("gr_qty_diff_pct", "DOUBLE"), ("bedat", "DATE"), ("matkl", "VARCHAR"),
    ("spend_pct", "DOUBLE"), ("gr_date", "DATE"), ("days_early", "INTEGER"), ("z_score", "DOUBLE"),
]


def _widened(body: str, filled: list[str]) -> str:
    have = set(filled) | {"anomaly_type", "risk_level"}
    cols = ", ".join(f"CAST({'d.' + c if c in have else 'NULL'} AS {t}) AS {c}" for c, t in _REPORT_COLUMNS)
    return f"SELECT {cols} FROM ({body}) d"


REPORT_CTE = "report AS (\n" + "\nUNION ALL\n".join(_widened(b, c) for b, c in _DETECTORS) + ")"

ANOMALY_REPORT_SQL = _with(_FACT_CHAIN + [REPORT_CTE], "SELECT * FROM report")

ANOMALY_SUMMARY_SQL = _with(_FACT_CHAIN + [REPORT_CTE], """
SELECT 'total' AS scope, 'ALL' AS label, count(*) AS anomaly_count FROM report
UNION ALL SELECT 'risk_level', risk_level, count(*) FROM report GROUP BY risk_level
UNION ALL SELECT 'anomaly_type', anomaly_type, count(*) FROM report GROUP BY anomaly_type""")

KPI_GRADES_SQL = HEADLINE_KPIS_SQL.replace("\nSELECT count(*) AS total_pos", "\n, k AS (SELECT count(*) AS total_pos", 1) + """)
SELECT 'on_time_delivery_rate' AS kpi, on_time_delivery_rate AS value,
       CASE WHEN on_time_delivery_rate >= 90 THEN 'green' WHEN on_time_delivery_rate >= 75 THEN 'amber' ELSE 'red' END AS grade FROM k
UNION ALL SELECT 'invoice_match_rate', invoice_match_rate,
       CASE WHEN invoice_match_rate >= 95 THEN 'green' WHEN invoice_match_rate >= 85 THEN 'amber' ELSE 'red' END FROM k
UNION ALL SELECT 'blocked_invoice_rate', blocked_invoice_rate,
       CASE WHEN blocked_invoice_rate <= 5 THEN 'green' WHEN blocked_invoice_rate <= 10 THEN 'amber' ELSE 'red' END FROM k"""

CYCLE_TIME_GRADES_SQL = KPI_GRADES_SQL + """
UNION ALL SELECT 'avg_pr_to_po_days', avg_pr_to_po_days, CASE WHEN avg_pr_to_po_days <= 3 THEN 'green' ELSE 'red' END FROM k
UNION ALL SELECT 'avg_gr_to_inv_days', avg_gr_to_inv_days, CASE WHEN avg_gr_to_inv_days <= 7 THEN 'green' ELSE 'red' END FROM k"""

TOP_MATERIAL_GROUPS_SQL = _with(_FACT_CHAIN, """
SELECT matkl, CAST(sum(netwr) AS DOUBLE) / 1000000 AS total_spend_mn FROM fact GROUP BY matkl
ORDER BY sum(netwr) DESC NULLS LAST, matkl LIMIT 6""")

VENDOR_DELIVERY_BANDS_SQL = _with(_FACT_CHAIN + [SCORECARD_CTE], """
SELECT lifnr, vendor_name, coalesce(on_time_delivery_rate, 0) AS on_time_rate,
       CASE WHEN coalesce(on_time_delivery_rate, 0) >= 90 THEN 'green'
            WHEN coalesce(on_time_delivery_rate, 0) >= 75 THEN 'amber' ELSE 'red' END AS band
FROM scorecard""")

VENDOR_RISK_PROFILE_SQL = _with(_FACT_CHAIN + [REPORT_CTE, SCORECARD_CTE], """,
c AS (SELECT lifnr, vendor_name, count(*) AS anomaly_count, count(*) FILTER (WHERE risk_level = 'HIGH') AS high_count,
             count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_count
      FROM report WHERE lifnr IS NOT NULL AND vendor_name IS NOT NULL GROUP BY lifnr, vendor_name)
SELECT s.lifnr, s.vendor_name, s.total_spend_inr, s.on_time_delivery_rate, s.invoice_match_rate,
       coalesce(c.anomaly_count, 0) AS anomaly_count, coalesce(c.high_count, 0) AS high_count,
       coalesce(c.medium_count, 0) AS medium_count
FROM scorecard s LEFT JOIN c ON c.lifnr = s.lifnr AND c.vendor_name = s.vendor_name""")
