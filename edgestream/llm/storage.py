"""Tables and run folders that the operators of this package share."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from edgestream.session import ensure_work_dir, new_run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run, below ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster
    session must name a folder that all machines share.
    """
    if re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        if not spark.sparkContext.getCheckpointDir():
            ensure_work_dir(spark, tempfile.mkdtemp(prefix="run-"))
    return new_run_dir(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read again, so that later steps do not repeat its work."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
