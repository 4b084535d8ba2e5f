"""Jobs that keep results between runs: registries and published documents."""

import shutil
import tempfile

from pyspark.sql import functions as F

from edgestream.plans import ingest, ingest_sql
from tests.sqlcheck import bag, duck_rows


def test_registry_grows_with_its_log_and_ignores_merged_records(spark, tiny):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(f"{tiny}/social_log.parquet")
    log.where(F.col("log_partition") < 3).write.parquet(f"{root}/social_log.parquet")
    first = ingest.edge_registry_merge_job(spark, root).count()
    log.write.mode("append").parquet(f"{root}/social_log.parquet")
    both = ingest.edge_registry_merge_job(spark, root).collect()
    assert 0 < first < len(both)
    assert bag(both) == bag(duck_rows(tiny, ingest_sql.EDGE_REGISTRY_MERGE))
