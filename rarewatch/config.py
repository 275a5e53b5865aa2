"""Session-level helpers shared by operators that materialise data.

Operators that must pin intermediate results (range-partitioned slices, model
folds, stream state) write them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster; the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running rarewatch jobs"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one materialised table."""
    return f"{checkpoint_root(spark)}/rarewatch/{name}-{uuid.uuid4().hex}"


def state_path(spark: SparkSession, name: str) -> str:
    """A folder for state that outlives the session.

    It lies under the configured ``spark.checkpoint.dir`` itself: the folder that Spark makes
    below it for checkpoints has another name in every session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/rarewatch-state/{name}"


def num_slices(spark: SparkSession) -> int:
    """Number of range slices used by distributed ranks and running totals."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a fresh folder under the checkpoint root
    and read it back: a stored intermediate that cuts lineage and survives the
    loss of any executor."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
