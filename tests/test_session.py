from pyspark.sql import functions as F


def test_shuffled_rows_get_more_tasks_as_they_grow(spark):
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    keys = spark.range(12_000_000).select(F.xxhash64("id").alias("key"))
    per_task = [r[1] for r in keys.repartition("key").groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 8 and max(per_task) < 1_500_000


def test_a_scan_task_reads_a_bounded_piece(spark):
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
