"""Tables and splits that are kept or computed once."""

from pyspark.sql import functions as F

from rarewatch.operators import splitting
from rarewatch.plans import queries
from rarewatch.sources import tables


def test_clean_table_is_stored_until_the_feed_changes(spark, sf001, tmp_path):
    feed = tables.read_card_txns(spark, sf001)
    path = tables.table_path(str(tmp_path), "card_txns")
    feed.filter("txn_id % 2 = 0").write.parquet(path)
    first = queries.clean_table(spark, str(tmp_path))
    assert queries.clean_table(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    n = first.count()
    feed.filter("txn_id % 2 = 1").write.mode("append").parquet(path)
    assert queries.clean_table(spark, str(tmp_path)).count() > n


def test_training_rows_equal_the_split(spark):
    rows = spark.range(1000).select(F.col("id").alias("txn_id"), (F.col("id") % 9 == 0).cast("int").alias("class"))
    for prop in (0.8, 0.75, 0.001):
        split = splitting.stratified_split(rows, prop, "split:1").collect()
        flagged = rows.withColumn("is_train", splitting.training_rows(rows, prop, "split:1")).collect()
        assert sorted(split) == sorted(flagged)
