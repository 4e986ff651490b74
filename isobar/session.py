"""Session helpers.

Jobs read every setting from the active session. ``local_session`` exists for
tests and local benchmarking; on a cluster the session comes from the
platform and is passed in unchanged.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("isobar")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored intermediates and streaming checkpoints.

    Read from ``spark.checkpoint.dir``. When the setting is absent in a local run (a
    test, a notebook) a fresh temporary folder is made and recorded in the session
    so later calls agree. On a cluster executors don't see each other's local
    folders, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if conf:
        if not current:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    path = tempfile.mkdtemp(prefix="isobar-ckpt-")
    sc.setCheckpointDir(path)
    return path


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path, for code that writes with Python I/O."""
    if uri.startswith("file://"):
        return uri[len("file://") :]
    if uri.startswith("file:"):
        return uri[len("file:") :]
    return uri


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{os.urandom(6).hex()}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` to the shared checkpoint folder and read it back.

    Used where a long plan feeds several consumers, so the plan runs once and a
    lost executor re-reads the stored rows instead of recomputing. Later joins see
    the real size and shuffle both sides, so adaptive execution can split a busy
    key. The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stored")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
