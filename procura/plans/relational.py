"""The relational path end to end: load and audit the typed tables, then refresh the reports.

``relational_load_audit`` conforms every table to its declared schema (absent
columns take their defaults, every row is kept), publishes the conformed
tables, registers them and the reporting views for SQL, and returns the
integrity audit.  ``relational_reporting_run`` builds the purchase fact view
once, publishes it, and derives the vendor, monthly and spend views and the
seven reports from the published copy as of one date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.operators import controls, history, payables, quality, reports, views
from procura.plans.publish import commit, publish, read_layer, read_published, write_tables
from procura.session import new_run_id
from procura.sources.schemas import table_schema
from procura.sources.tables import conform_table, read_tables, table_path

RELATIONAL = ("lfa1", "mara", "eban", "ekko", "ekpo", "mseg", "rbkp", "rseg")


def load_conformed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: conform_table(spark.read.parquet(table_path(tables_dir, n)), n) for n in RELATIONAL}


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make the tables and the reporting views available to ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    view = views.purchase_fact_view(*[tables[n] for n in
                                      ("ekko", "ekpo", "lfa1", "mara", "eban", "mseg", "rbkp", "rseg")])
    view.createOrReplaceTempView("vw_p2p_fact")
    views.vendor_kpis(view).createOrReplaceTempView("vw_vendor_kpi")
    views.monthly_kpis(view).createOrReplaceTempView("vw_monthly_kpi")
    views.spend_analysis(view).createOrReplaceTempView("vw_spend_analysis")


def relational_load_audit(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Conform, publish and register the eight tables; return the key and reference audit."""
    conformed = load_conformed(spark, tables_dir)
    publish(spark, out_root, "conformed", conformed)
    stored = {n: read_published(spark, out_root, "conformed", n, table_schema(n)) for n in RELATIONAL}
    register_views(spark, stored)
    return quality.load_audit(stored)


def relational_reporting_run(spark: SparkSession, tables_dir: str, out_root: str, as_of) -> DataFrame:
    """Publish the fact view, its three KPI views and the seven reports as of ``as_of``."""
    t = load_conformed(spark, tables_dir)
    fact_view = views.purchase_fact_view(t["ekko"], t["ekpo"], t["lfa1"], t["mara"], t["eban"], t["mseg"],
                                         t["rbkp"], t["rseg"])
    run = new_run_id()
    write_tables(out_root, run, {"purchase_fact_view": fact_view})
    stored = spark.read.parquet(f"{out_root}/runs/{run}/purchase_fact_view")
    outputs = {
        "vendor_kpis": views.vendor_kpis(stored),
        "monthly_kpis": views.monthly_kpis(stored),
        "spend_analysis": views.spend_analysis(stored),
        "top_vendor_spend": reports.top_vendor_spend(t["ekko"], t["ekpo"], t["lfa1"]),
        "cycle_times": reports.cycle_times(t["ekko"], t["ekpo"], t["eban"], t["mseg"], t["rseg"], t["rbkp"]),
        "vendor_on_time": reports.vendor_on_time(t["ekko"], t["ekpo"], t["lfa1"], t["mseg"]),
        "open_po_aging": reports.open_po_aging(t["ekko"], t["ekpo"], t["lfa1"], t["mseg"], as_of=as_of),
        "blocked_invoices": reports.blocked_invoices(t["rbkp"], t["lfa1"], t["rseg"], t["ekpo"], as_of=as_of),
        "monthly_spend": reports.monthly_spend(t["ekko"], t["ekpo"], as_of=as_of),
        "clearing_backlog": reports.clearing_backlog(t["mseg"], t["ekko"], t["lfa1"], t["rseg"], t["rbkp"],
                                                     as_of=as_of),
    }
    write_tables(out_root, run, outputs)
    commit(spark, out_root, run, {"fact_view": ["purchase_fact_view"], "reports": list(outputs)})
    return stored


def process_mining_run(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Publish the event log of all orders and the paths that they take; return the paths."""
    log = history.event_log(*read_tables(spark, tables_dir, "ekko", "eban", "mseg", "rbkp", "rseg", "payment").values())
    run = new_run_id()
    write_tables(out_root, run, {"event_log": log})
    paths = history.order_paths(read_layer(spark, out_root, run, "event_log", log.schema))
    write_tables(out_root, run, {"order_paths": paths})
    commit(spark, out_root, run, {"process": ["event_log", "order_paths"]})
    return read_layer(spark, out_root, run, "order_paths", paths.schema)


def publish_result(spark: SparkSession, out_root: str, name: str, result: DataFrame) -> DataFrame:
    """Publish one table, which replaces that of the run before, and return it as stored."""
    return read_layer(spark, out_root, publish(spark, out_root, name, {name: result}), name, result.schema)


def payment_proposal_run(spark: SparkSession, tables_dir: str, out_root: str, as_of=None, next_run=None) -> DataFrame:
    """Publish the next payment run and the amount to pay per vendor; return the proposal."""
    proposal = payables.payment_proposal(
        *read_tables(spark, tables_dir, "rbkp", "payment", "payment_term", "lfa1").values(), as_of, next_run)
    run = new_run_id()
    write_tables(out_root, run, {"payment_proposal": proposal})
    stored = read_layer(spark, out_root, run, "payment_proposal", proposal.schema)
    write_tables(out_root, run, {"amounts_to_pay": payables.amounts_to_pay(stored)})
    commit(spark, out_root, run, {"payment_proposal": ["payment_proposal", "amounts_to_pay"]})
    return stored


def payment_control_run(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Publish what is wrong with supplier payments, and payments and amounts per finding; return the findings."""
    findings = controls.payment_findings(*read_tables(spark, tables_dir, "payment", "rbkp", "lfa1").values())
    run = new_run_id()
    write_tables(out_root, run, {"payment_findings": findings})
    stored = read_layer(spark, out_root, run, "payment_findings", findings.schema)
    write_tables(out_root, run, {"findings_summary": controls.findings_summary(stored)})
    commit(spark, out_root, run, {"payment_control": ["payment_findings", "findings_summary"]})
    return stored
