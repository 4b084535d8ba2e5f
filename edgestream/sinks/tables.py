"""Versioned table publication under the shared work folder.

A job never rewrites or deletes an earlier output.  Each run writes a new
version folder, and only after that write has committed does it append one
row to the table's ``_versions`` log.  Readers take the newest logged
version, so a rerun replaces what they see, and a run that stops half-way
leaves an unlisted folder that no reader touches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.session import new_run_dir, work_dir


def table_root(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/tables/{name}"


def _commit(spark: SparkSession, base: str, version: str, path: str) -> None:
    log = spark.createDataFrame([(version, path)], "version STRING, path STRING")
    log.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        f"{base}/_versions")


def _new_version() -> str:
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def publish_table(spark: SparkSession, df: DataFrame, name: str,
                  partition_by: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Write ``df`` as the new current version of table ``name``; return it read back."""
    base, version = root or table_root(spark, name), _new_version()
    path = f"{base}/{version}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _commit(spark, base, version, path)
    return spark.read.parquet(path)


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table of this run alone, for plans that branch over them.

    It takes a fraction of a checkpoint's space, and each branch reads only its columns.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_together(spark: SparkSession, parts: dict[str, DataFrame], base: str) -> dict[str, DataFrame]:
    """Write several tables as one version in the folder ``base``, so that readers never see them out of step."""
    version = _new_version()
    for part, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{base}/{version}/{part}")
    _commit(spark, base, version, f"{base}/{version}")
    return {part: spark.read.parquet(f"{base}/{version}/{part}") for part in parts}


def current_path(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    base = root or table_root(spark, name)
    try:
        row = (spark.read.parquet(f"{base}/_versions")
               .agg(F.max_by("path", F.struct("committed_at", "version")).alias("p")).first())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row.p if row else None


def current_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    path = current_path(spark, name, root)
    return spark.read.parquet(path) if path else None
