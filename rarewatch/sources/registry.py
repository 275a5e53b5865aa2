"""Model registry: fitted workflows stored under a name with numbered versions.

Each save writes the ``PipelineModel`` (recipe stages and model stages) to
``<root>/<name>/v<version>`` and appends a row to the Parquet index
``<root>/_index``. Versions never overwrite; loading a name without a version
returns its greatest version. Names compare exactly, case included.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("saved_ts", T.TimestampType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)


def listing(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/_index")
    except AnalysisException:
        return spark.createDataFrame([], INDEX_SCHEMA)


def latest(spark: SparkSession, root: str, name: str):
    rows = listing(spark, root).filter(F.col("model_name") == name).orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0] if rows else None


def save(spark: SparkSession, root: str, name: str, model: PipelineModel, n_features: int, threshold: float = 0.5) -> int:
    """Store a fitted workflow as the next version of ``name``; returns the version."""
    previous = latest(spark, root, name)
    version = 1 if previous is None else int(previous["version"]) + 1
    path = f"{root}/{name}/v{version}"
    model.write().overwrite().save(path)
    entry = spark.createDataFrame(
        [(name, version, datetime.now(timezone.utc), int(n_features), path, float(threshold))], INDEX_SCHEMA
    )
    entry.coalesce(1).write.mode("append").parquet(f"{root}/_index")
    return version


def load(spark: SparkSession, root: str, name: str, version: int | None = None):
    """(PipelineModel, version, threshold) of a saved workflow, latest by default."""
    if version is None:
        row = latest(spark, root, name)
    else:
        found = listing(spark, root).filter((F.col("model_name") == name) & (F.col("version") == version)).collect()
        row = found[0] if found else None
    if row is None:
        raise KeyError(f"no saved model named {name!r} under {root}")
    return PipelineModel.load(row["path"]), int(row["version"]), float(row["threshold"])
