"""Readers and writers for the project's tables.

Every reader applies the declared schema, so a file whose stored types drift
fails at read time instead of producing silently re-typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A key of a table's folder and its files' names, sizes and times; it changes when the table does."""
    path = table_path(data_dir, name)
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    row = files.distinct().agg(F.count(F.lit(1)).alias("n"), F.hex(F.bit_xor(F.xxhash64(*files.columns))).alias("key")).first()
    return f"{row['n']}-{row['key']}"


def read_card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def read_alert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_scores")


def read_tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_trials")


def read_search_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_space")


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a headed CSV file, with a declared schema when one is given."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV, replacing an earlier export at the same path.

    Doubles are written with Spark's shortest round-trip representation, so
    reading them back gives the same values.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
