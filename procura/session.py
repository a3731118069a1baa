"""Spark session settings and the shared working folder.

Jobs that persist intermediate layers, stream state or published outputs
write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
Only a local-mode session without that setting gets a fresh folder of its
own, as in tests and single-machine runs; a cluster session without it is an
error, because an executor-local folder would not survive losing the machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "procura",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local-mode session tuned for small inputs (tests, laptops)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up locally only where it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="procura-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().removeprefix("file:")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint folder (not created here)."""
    return os.path.join(checkpoint_dir(spark), "procura", *parts)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, for results that several steps read.

    Unlike a cached table it holds no memory, survives lost executors, and is never mistaken for the
    result of a later call on changed inputs.
    """
    path = shared_dir(df.sparkSession, "steps", new_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    """A sortable, unique identifier for one run of a job."""
    import time

    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]
