"""Session helpers: the shared work folder and recommended settings.

Jobs that write intermediate or staged tables put them under the folder the
cluster names in `spark.checkpoint.dir`, which every executor can reach.
Where that setting is absent they use the warehouse folder, which is shared
for the same reason.  The rule is the same in every deployment mode.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a deployment should start from: adaptive execution re-plans joins
# by measured size (broadcasting only what it has measured as small), splits
# skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: spark.checkpoint.dir, or a folder in the warehouse where it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_dir(spark)}/spokewise/{purpose}-{uuid.uuid4().hex[:12]}"
