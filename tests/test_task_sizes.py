"""What one task holds must not grow with the log."""

from __future__ import annotations

from rivulet.operators.records import with_stream_time
from rivulet.session import size_tasks


def test_large_shuffles_get_more_tasks(spark):
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"]
    before = {n: spark.conf.get(n, None) for n in names}
    try:
        spark.conf.set(names[0], 2)
        size_tasks(spark)
        assert spark.range(5_000_000).repartition("id").rdd.getNumPartitions() > 2
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_stream_time_keeps_no_table_of_rows(spark, capsys):
    log = spark.createDataFrame([(0, None, "a")], "seq long, ts timestamp, page string")
    with_stream_time(log).explain()
    plan = capsys.readouterr().out.splitlines()
    assert plan and not [line for line in plan if "Aggregate" in line and "page" in line]


def test_a_reading_task_takes_a_small_piece_of_a_large_file(spark, tmp_path):
    names = ["spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
             "spark.sql.files.maxPartitionBytes", "spark.sql.files.minPartitionNum"]
    before = {n: spark.conf.get(n, None) for n in names}
    try:
        spark.range(0, 1_500_000, 1, 1).selectExpr("xxhash64(id) AS seq").write.option("parquet.block.size", 1 << 20).parquet(f"{tmp_path}/log")
        spark.conf.set(names[3], 1)  # as on a cluster whose cores all have enough to read
        size_tasks(spark)
        assert spark.read.parquet(f"{tmp_path}/log").rdd.getNumPartitions() >= 3
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
