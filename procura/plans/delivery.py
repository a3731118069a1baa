"""Taking in extracts as they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.plans.publish import commit, read_layer, write_tables
from procura.session import new_run_id
from procura.sources.deliveries import take_in, unreadable_values


def csv_delivery_run(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Publish the staged tables of the CSV extracts in ``folder``, and the values that could not be read; return the latter.

    A rerun replaces both for readers.  Records with unreadable values stay in the staged tables, with null there and
    the delivered text in a further column ``unreadable``, so that every record is read, typed and written once.
    """
    staged = take_in(spark, folder)
    run = new_run_id()
    write_tables(out_root, run, staged)
    unreadable = unreadable_values({name: read_layer(spark, out_root, run, name, df.schema) for name, df in staged.items()})
    write_tables(out_root, run, {"unreadable_values": unreadable})
    commit(spark, out_root, run, {"staged": list(staged), "quarantine": ["unreadable_values"]})
    return read_layer(spark, out_root, run, "unreadable_values", unreadable.schema)
