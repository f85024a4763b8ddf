"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Settings every chartlens session wants; a cluster may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "chartlens",
                shuffle_partitions: int | None = None, driver_memory: str | None = None,
                extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the chartlens defaults.

    ``driver_memory`` only takes effect when this call starts the JVM (local runs); on a
    cluster it comes from the submit configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` as configured by the operator; it must be
    a path every executor can reach. Only when nothing is configured (local runs and tests)
    does this pick a fresh local folder and register it with the session.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="chartlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for a job's own intermediate output."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")


def job_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A path for what a job keeps between runs: the same for every session with the same shared folder."""
    checkpoint_dir(spark)
    source = hashlib.sha256(os.fspath(tables_dir).encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/{name}-{source}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used before iterative work (repeated model fits): the lineage is cut, so a lost executor
    re-reads the checkpoint instead of replaying the whole preparation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and continue from the written copy.

    The plan runs once, and a lost executor re-reads the copy.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
