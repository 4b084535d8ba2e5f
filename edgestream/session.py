"""Session helpers: a tuned local session for tests and a work-folder lookup."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event times and adaptive execution, which
# coalesces small shuffles and splits skewed join partitions at run time.  The JVM
# never compiles methods over 8000 bytes, and one that decodes records can be twice as
# long; with that limit Spark generates shorter ones instead.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "edgestream", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the library expects."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    On a cluster this must name shared storage; the library never falls back to
    a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def source_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the work folder where ``name`` keeps what it built from ``source`` between runs."""
    return f"{work_dir(spark)}/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def ensure_work_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's ``spark.checkpoint.dir``; set ``fallback`` only when none is set.

    Meant for tests and local runs, where ``fallback`` is a fresh scratch folder.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(conf or fallback)
    return work_dir(spark)
