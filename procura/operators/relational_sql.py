"""Reference SQL (DuckDB dialect) for the relational reports, views and audits.

Each constant computes one result from the typed tables registered as views
under their own names (``ekko``, ``ekpo``, ``lfa1`` ...).  Reports that need
a reporting date use ``DATE '2026-01-01'``, the default of the registered
jobs.  Written straight from the report definitions, with correlated
``EXISTS``, lateral-style window picks and ``ROLLUP``, independently of the
Spark code.
"""

from __future__ import annotations

from procura.operators.sql_text import rounded_quotient as _rq

AS_OF = "DATE '2026-01-01'"

TOP_VENDOR_SPEND_SQL = f"""
WITH j AS (
  SELECT h.ebeln, h.lifnr, v.name1, i.netwr FROM ekko h JOIN ekpo i ON i.ebeln = h.ebeln
  JOIN lfa1 v ON v.lifnr = h.lifnr
  WHERE h.loekz IS NOT NULL AND h.loekz <> 'X' AND i.loekz IS NOT NULL AND i.loekz <> 'X'),
g AS (
  SELECT lifnr, name1, count(DISTINCT ebeln) AS total_pos, sum(netwr) AS total_spend_inr,
         {_rq("sum(netwr)", "count(netwr)", 2, 2)} AS avg_po_value FROM j GROUP BY lifnr, name1)
SELECT lifnr AS vendor_number, name1 AS vendor_name, total_pos, total_spend_inr, avg_po_value,
       {_rq("100 * total_spend_inr", "sum(total_spend_inr) OVER ()", 2, 2)} AS spend_pct
FROM g ORDER BY total_spend_inr DESC, lifnr LIMIT 10"""

CYCLE_TIMES_SQL = """
WITH o AS (
  SELECT h.ebeln, h.lifnr, h.bedat FROM ekko h
  WHERE h.loekz IS NOT NULL AND h.loekz <> 'X' AND EXISTS (SELECT 1 FROM ekpo i WHERE i.ebeln = h.ebeln)),
gr AS (SELECT ebeln, min(budat) AS first_gr_date FROM mseg WHERE bwart = '101' GROUP BY ebeln),
inv AS (SELECT s.ebeln, min(k.budat) AS first_inv_date FROM rseg s JOIN rbkp k ON k.belnr = s.belnr
        AND k.gjahr = s.gjahr GROUP BY s.ebeln),
pr AS (SELECT DISTINCT ebeln, badat FROM eban WHERE ebeln IS NOT NULL)
SELECT o.ebeln AS po_number, o.lifnr AS vendor, pr.badat AS pr_date, o.bedat AS po_date, gr.first_gr_date,
       inv.first_inv_date, datediff('day', pr.badat, o.bedat) AS pr_to_po_days,
       datediff('day', o.bedat, gr.first_gr_date) AS po_to_gr_days,
       datediff('day', gr.first_gr_date, inv.first_inv_date) AS gr_to_inv_days,
       datediff('day', pr.badat, inv.first_inv_date) AS total_p2p_days
FROM o JOIN gr ON gr.ebeln = o.ebeln AND gr.first_gr_date IS NOT NULL
LEFT JOIN inv ON inv.ebeln = o.ebeln LEFT JOIN pr ON pr.ebeln = o.ebeln"""

VENDOR_ON_TIME_SQL = f"""
WITH o AS (
  SELECT h.ebeln, h.lifnr, v.name1,
         (SELECT min(eindt) FROM ekpo i WHERE i.ebeln = h.ebeln) AS due,
         (SELECT min(budat) FROM mseg m WHERE m.ebeln = h.ebeln AND m.bwart = '101') AS gr
  FROM ekko h JOIN lfa1 v ON v.lifnr = h.lifnr
  WHERE h.loekz IS NOT NULL AND h.loekz <> 'X' AND EXISTS (SELECT 1 FROM ekpo i WHERE i.ebeln = h.ebeln))
SELECT lifnr AS vendor_number, name1 AS vendor_name, count(*) AS total_pos,
       count(*) FILTER (WHERE gr <= due) AS on_time_count,
       {_rq("100 * count(*) FILTER (WHERE gr <= due)", "count(*)", 1)} AS on_time_pct,
       {_rq("sum(datediff('day', due, gr))", "count(datediff('day', due, gr))", 1)} AS avg_delay_days
FROM o GROUP BY lifnr, name1"""

MONTHLY_SPEND_SQL = f"""
SELECT strftime(h.bedat, '%Y-%m') AS year_month, count(DISTINCT h.ebeln) AS po_count,
       sum(i.netwr) AS total_spend_inr, {_rq("sum(i.netwr)", "count(i.netwr)", 2, 2)} AS avg_po_value,
       count(DISTINCT h.lifnr) AS unique_vendors
FROM ekko h JOIN ekpo i ON i.ebeln = h.ebeln
WHERE h.loekz IS NOT NULL AND h.loekz <> 'X' AND h.bedat >= CAST({AS_OF} - INTERVAL 12 MONTH AS DATE)
GROUP BY 1"""

FIRST_RECEIPT_CTE = """first_gr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ebeln ORDER BY budat NULLS LAST, mblnr, mjahr, zeile) AS rn
    FROM mseg WHERE bwart = '101' AND ebeln IS NOT NULL) WHERE rn = 1)"""

FIRST_INVOICE_CTE = """first_inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.ebeln, k.*, row_number() OVER (PARTITION BY s.ebeln ORDER BY k.budat NULLS LAST, k.belnr, k.gjahr) AS rn
    FROM (SELECT DISTINCT ebeln, belnr, gjahr FROM rseg WHERE ebeln IS NOT NULL) s
    JOIN rbkp k ON k.belnr = s.belnr AND k.gjahr = s.gjahr) WHERE rn = 1)"""

FIRST_RECEIPT_SQL = "WITH " + FIRST_RECEIPT_CTE + "\nSELECT * FROM first_gr"
FIRST_INVOICE_SQL = "WITH " + FIRST_INVOICE_CTE + "\nSELECT * FROM first_inv"
THREE_WAY_MATCH_SQL = """
WITH items AS (SELECT DISTINCT ebeln, ebelp, menge AS ordered_qty, netpr AS po_price FROM ekpo),
gr AS (SELECT ebeln, ebelp, sum(CASE WHEN bwart = '101' THEN menge ELSE -menge END) AS received_qty
       FROM mseg WHERE bwart IN ('101', '102', '122') GROUP BY ebeln, ebelp),
ir AS (SELECT s.ebeln, s.ebelp, sum(s.menge) AS invoiced_qty, sum(s.dmbtr) AS invoiced_amount FROM rseg s
       WHERE EXISTS (SELECT 1 FROM rbkp k WHERE k.belnr = s.belnr AND k.gjahr = s.gjahr
                     AND k.rbstat IS DISTINCT FROM 'R') GROUP BY s.ebeln, s.ebelp)
SELECT items.*, gr.received_qty, ir.invoiced_qty, ir.invoiced_amount,
       abs(gr.received_qty - ordered_qty) <= 0.10 * ordered_qty AS receipt_ok,
       abs(ir.invoiced_qty - gr.received_qty) <= 0.10 * gr.received_qty AS invoice_qty_ok,
       abs(ir.invoiced_amount - ir.invoiced_qty * po_price) <= 0.05 * ir.invoiced_qty * po_price AS price_ok
FROM items LEFT JOIN gr USING (ebeln, ebelp) LEFT JOIN ir USING (ebeln, ebelp)"""

GRIR_BALANCE_SQL = """
WITH gr AS (SELECT ebeln, ebelp, coalesce(sum(CASE WHEN bwart = '101' THEN dmbtr ELSE -dmbtr END), 0) AS gr_value
            FROM mseg WHERE bwart IN ('101', '102', '122') AND ebeln IS NOT NULL AND ebelp IS NOT NULL
            GROUP BY ebeln, ebelp),
ir AS (SELECT s.ebeln, s.ebelp, coalesce(sum(s.dmbtr), 0) AS ir_value FROM rseg s
       WHERE s.ebeln IS NOT NULL AND s.ebelp IS NOT NULL AND EXISTS (
         SELECT 1 FROM rbkp k WHERE k.belnr = s.belnr AND k.gjahr = s.gjahr AND k.rbstat IS DISTINCT FROM 'R')
       GROUP BY s.ebeln, s.ebelp)
SELECT ebeln, ebelp, coalesce(gr_value, 0) AS gr_value, coalesce(ir_value, 0) AS ir_value,
       coalesce(gr_value, 0) - coalesce(ir_value, 0) AS balance
FROM gr FULL OUTER JOIN ir USING (ebeln, ebelp)"""

DUPLICATE_INVOICE_HEADERS_SQL = """
WITH o AS (
  SELECT *, lag(bldat) OVER w AS prev_bldat, lag(belnr) OVER w AS prev_belnr, lag(gjahr) OVER w AS prev_gjahr
  FROM rbkp WHERE lifnr IS NOT NULL AND dmbtr IS NOT NULL AND bldat IS NOT NULL
  WINDOW w AS (PARTITION BY lifnr, dmbtr ORDER BY bldat, belnr, gjahr))
SELECT belnr, gjahr, lifnr, bldat, dmbtr, rbstat, prev_belnr, prev_gjahr,
       datediff('day', prev_bldat, bldat) AS days_since_last
FROM o WHERE prev_bldat IS NOT NULL AND datediff('day', prev_bldat, bldat) BETWEEN 0 AND 30"""

OPEN_REQUISITIONS_SQL = f"""
SELECT banfn, bnfpo, matnr, menge, badat, lfdat, werks, ekgrp, afnam, datediff('day', badat, {AS_OF}) AS days_open
FROM eban WHERE loekz IS NOT NULL AND loekz <> 'X' AND (ebeln IS NULL OR ebeln = '')"""

BLOCKED_VENDOR_ORDERS_SQL = """
SELECT h.ebeln, h.lifnr, v.name1, v.sperr, v.loevm, h.bedat,
       coalesce((SELECT sum(netwr) FROM ekpo i WHERE i.ebeln = h.ebeln), 0) AS po_value
FROM ekko h JOIN lfa1 v ON v.lifnr = h.lifnr
WHERE h.loekz IS NOT NULL AND h.loekz <> 'X' AND (v.sperr = 'X' OR v.loevm = 'X')"""

SPLIT_ORDERS_SQL = """
WITH o AS (
  SELECT h.ebeln, h.lifnr, h.bedat, coalesce((SELECT sum(netwr) FROM ekpo i WHERE i.ebeln = h.ebeln), 0) AS po_value
  FROM ekko h WHERE h.loekz IS NOT NULL AND h.loekz <> 'X' AND h.lifnr IS NOT NULL AND h.bedat IS NOT NULL),
s AS (SELECT * FROM o WHERE po_value < 50000),
w AS (SELECT a.ebeln, a.lifnr, a.bedat, a.po_value, count(*) AS window_po_count, sum(b.po_value) AS window_value
      FROM s a JOIN s b ON b.lifnr = a.lifnr AND b.bedat BETWEEN a.bedat - INTERVAL 7 DAY AND a.bedat
      GROUP BY a.ebeln, a.lifnr, a.bedat, a.po_value)
SELECT * FROM w WHERE window_po_count >= 3 AND window_value >= 50000"""

SPEND_ROLLUP_SQL = """
WITH j AS (
  SELECT strftime(h.bedat, '%Y-%m') AS year_month, i.matkl, h.lifnr, i.netwr, i.ebeln
  FROM ekpo i JOIN ekko h ON h.ebeln = i.ebeln
  WHERE h.loekz IS NOT NULL AND h.loekz <> 'X' AND i.loekz IS NOT NULL AND i.loekz <> 'X')
SELECT CASE grouping(year_month, matkl, lifnr) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS grouping_level,
       year_month, matkl, lifnr, sum(netwr) AS spend, count(*) AS item_count, count(DISTINCT ebeln) AS po_count
FROM j GROUP BY ROLLUP (year_month, matkl, lifnr)"""

_PK = {"lfa1": ["lifnr"], "mara": ["matnr"], "eban": ["banfn", "bnfpo"], "ekko": ["ebeln"],
       "ekpo": ["ebeln", "ebelp"], "mseg": ["mblnr", "mjahr", "zeile"], "rbkp": ["belnr", "gjahr"],
       "rseg": ["belnr", "gjahr", "buzei"]}


def _key_text(cols: list[str], alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return " || '|' || ".join(f"coalesce(CAST({p}{c} AS VARCHAR), '')" for c in cols)


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {_key_text(k)} AS key_value,
       CASE WHEN {' OR '.join(f'{c} IS NULL' for c in k)} THEN 'null key' ELSE 'repeated' END AS issue,
       count(*) AS row_count, count(DISTINCT {t}) = 1 AS identical
FROM {t} GROUP BY {', '.join(k)}
HAVING {' OR '.join(f'{c} IS NULL' for c in k)} OR count(*) > 1""" for t, k in _PK.items())

_FK = [("ekko", ["lifnr"], "lfa1", ["lifnr"]), ("ekpo", ["ebeln"], "ekko", ["ebeln"]),
       ("ekpo", ["matnr"], "mara", ["matnr"]), ("mseg", ["ebeln", "ebelp"], "ekpo", ["ebeln", "ebelp"]),
       ("rbkp", ["lifnr"], "lfa1", ["lifnr"]), ("rseg", ["belnr", "gjahr"], "rbkp", ["belnr", "gjahr"]),
       ("rseg", ["ebeln", "ebelp"], "ekpo", ["ebeln", "ebelp"])]

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{','.join(cc)}' AS foreign_key, {_key_text(_PK[c], 'x')} AS child_key,
       {_key_text(cc, 'x')} AS missing_value
FROM {c} x WHERE {' AND '.join(f'x.{k} IS NOT NULL' for k in cc)}
  AND NOT EXISTS (SELECT 1 FROM {p} y WHERE {' AND '.join(f'y.{pk} = x.{k}' for k, pk in zip(cc, pc))})"""
    for c, cc, p, pc in _FK)

RECEIPT_DELIVERY_STATS_SQL = """
WITH due AS (SELECT ebeln, ebelp, min(eindt) AS due FROM ekpo GROUP BY ebeln, ebelp HAVING min(eindt) IS NOT NULL)
SELECT m.lifnr, strftime(m.budat, '%Y-%m') AS year_month, count(*) AS receipt_lines,
       count(*) FILTER (WHERE m.budat <= d.due) AS on_time_lines, count(*) FILTER (WHERE m.budat > d.due) AS late_lines,
       coalesce(sum(datediff('day', d.due, m.budat)) FILTER (WHERE m.budat > d.due), 0) AS late_days
FROM mseg m JOIN due d ON d.ebeln = m.ebeln AND d.ebelp = m.ebelp
WHERE m.bwart = '101' AND m.lifnr IS NOT NULL AND m.budat IS NOT NULL GROUP BY 1, 2"""

INVOICE_BLOCK_MONITOR_SQL = """
SELECT lifnr, budat, count(*) AS invoice_count, sum(dmbtr) AS invoice_amount,
       count(*) FILTER (WHERE rbstat = 'B') AS blocked_count,
       coalesce(sum(dmbtr) FILTER (WHERE rbstat = 'B'), 0) AS blocked_amount
FROM rbkp WHERE budat IS NOT NULL GROUP BY lifnr, budat"""

STREAM_MONTHLY_SPEND_SQL = """
SELECT strftime(h.bedat, '%Y-%m') AS year_month, count(DISTINCT h.ebeln) AS po_count, sum(i.netwr) AS total_spend,
       count(DISTINCT h.lifnr) AS unique_vendors
FROM ekpo i JOIN ekko h ON h.ebeln = i.ebeln WHERE h.loekz IS NOT NULL AND h.loekz <> 'X' GROUP BY 1"""

HEAVY_HITTER_MATERIALS_SQL = """
WITH c AS (SELECT matnr, count(*) AS n FROM ekpo WHERE matnr IS NOT NULL GROUP BY matnr),
t AS (SELECT sum(n) AS total FROM c)
SELECT matnr, n AS item_count_est, n / total AS share_est FROM c, t WHERE n >= 0.01 * total"""


def _load_audit_part(t: str) -> str:
    keys = _PK[t]
    complete = " AND ".join(f"x.{k} IS NOT NULL" for k in keys)
    any_null = " OR ".join(f"x.{k} IS NULL" for k in keys)
    same_key = " AND ".join(f"y.{k} = x.{k}" for k in keys)
    broken = [f"({' AND '.join(f'x.{c} IS NOT NULL' for c in cc)} AND NOT EXISTS (SELECT 1 FROM {p} z WHERE "
              f"{' AND '.join(f'z.{pk} = x.{c}' for c, pk in zip(cc, pc))}))"
              for child, cc, p, pc in _FK if child == t]
    orphan = " OR ".join(broken) if broken else "false"
    return f"""SELECT '{t}' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE {complete} AND (SELECT count(*) FROM {t} y WHERE {same_key}) > 1) AS repeated_key_rows,
       count(*) FILTER (WHERE {any_null}) AS null_key_rows,
       count(*) FILTER (WHERE {orphan}) AS orphan_rows
FROM {t} x"""


RELATIONAL_LOAD_AUDIT_SQL = "\nUNION ALL\n".join(_load_audit_part(t) for t in _PK)
