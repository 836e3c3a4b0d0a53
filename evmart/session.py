"""Session helpers: a tuned local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew-join splitting), UTC timestamps, and Arrow for the few pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "evmart") -> SparkSession:
    """Build (or reuse) a local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_work_dir(spark)
    return spark


def default_session(app_name: str = "evmart") -> SparkSession:
    """The session ``spark-submit`` started (its master and settings win), else a local one."""
    if os.environ.get("PYSPARK_GATEWAY_PORT") or SparkSession.getActiveSession() is not None:
        spark = SparkSession.builder.appName(app_name).getOrCreate()
        for key, value in RECOMMENDED_CONF.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        ensure_work_dir(spark)
        return spark
    return local_session(app_name=app_name)


def ensure_work_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (a shared
    file system every executor can reach); a machine-local temporary folder
    would not survive the loss of that machine, so it is refused there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running evmart jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="evmart-checkpoints-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder (the checkpoint folder's parent area)."""
    base = ensure_work_dir(spark).rstrip("/")
    return "/".join([base, "evmart", *parts])


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new table in the shared work folder and read it back.

    What follows no longer depends on how the rows were made: a lost executor
    costs the tasks it ran, not the stages before them.
    """
    path = work_path(rows.sparkSession, "tables", uuid.uuid4().hex)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
