"""Versioned Parquet tables with an append-only commit log.

A version is a set of tables written to ``<root>/<table>/v=<n>``; only after
all of them are complete is ``n`` appended to ``<root>/_log``. Readers take the
greatest logged version, so a job stopped mid-write leaves the previous
version readable and a rerun simply writes the unfinished version again.
Streaming jobs use the micro-batch id as the version, which makes a replayed
batch a no-op.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("committed_ts", T.TimestampType())]
)


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/_log")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str) -> int | None:
    log = _log(spark, root)
    if log is None:
        return None
    row = log.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    log = _log(spark, root)
    return log is not None and log.filter(F.col("version") == version).limit(1).count() > 0


def read_version(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame | None:
    version = latest_version(spark, root) if version is None else version
    if version is None:
        return None
    return spark.read.parquet(f"{root}/{table}/v={version}")


def write_table(root: str, table: str, df: DataFrame, version: int) -> DataFrame:
    """Write one table of a version (not yet visible) and return it read back."""
    path = f"{root}/{table}/v={version}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_once(spark: SparkSession, root: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table kept under ``root``; ``build()`` makes it if there is none yet.

    Its path is entered in ``<root>/_paths`` after the table is complete, so readers never see a
    part of it, and sessions that build it at the same time don't write over each other."""
    try:
        path = spark.read.schema("path string").parquet(f"{root}/_paths").agg(F.min("path")).first()[0]
    except AnalysisException:
        path = None
    if path is None:
        path = f"{root}/{uuid.uuid4().hex}"
        build().write.parquet(path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(f"{root}/_paths")
    return spark.read.parquet(path)


def commit(spark: SparkSession, root: str, version: int) -> None:
    """Make every table written for ``version`` visible at once."""
    entry = spark.createDataFrame([(int(version), datetime.now(timezone.utc))], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/_log")
