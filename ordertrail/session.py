"""Session helpers: where jobs keep checkpoints and intermediate tables.

Jobs that cut lineage, keep streaming state or write tables between runs use the folder that
the cluster names in ``spark.checkpoint.dir`` (a shared file system). Only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution re-plans at each shuffle, coalesces small partitions and splits
    # skewed join partitions (the master order holds a tenth of all order lines).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; a local session may get its own."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="ordertrail-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
