"""A keyed table kept as numbered versions, updated by merging changelog batches.

Each merge reads the current version, takes per key the row with the largest
``seq`` among the table and the batch and writes the result as the next version in one Spark job (the file
committer makes it appear whole or not at all). Deletes are kept as rows that
readers do not see, so applying any earlier batch again changes nothing, and batches applied in ``seq`` order give the snapshot of
the whole log. A table format with MERGE (Delta Lake, Apache Iceberg) does
the same in place where it is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "version"


def latest_version(spark: SparkSession, table: str) -> int | None:
    try:
        row = spark.read.parquet(table).agg(F.max(VERSION)).first()
    except AnalysisException:
        return None
    return None if row is None or row[0] is None else int(row[0])


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    v = latest_version(spark, table)
    if v is None:
        return None
    return spark.read.parquet(table).where((F.col(VERSION) == v) & ~F.col("deleted")).drop(VERSION, "deleted")


def merge_changes(spark: SparkSession, table: str, changes: DataFrame, key: str, fields: list[str],
                  seq: str = "seq") -> int:
    """Merge ``changes`` (``key``, ``seq``, ``deleted``, fields) into ``table``; returns the new version."""
    current_version = latest_version(spark, table)
    batch = changes.where(F.col(key).isNotNull()).select(key, seq, "deleted", *fields)
    if current_version is not None:
        current = (spark.read.parquet(table).where(F.col(VERSION) == current_version)
                   .select(key, seq, "deleted", *fields))
        batch = current.unionByName(batch)
    latest = batch.groupBy(key).agg(F.max_by(F.struct("deleted", seq, *fields), F.col(seq)).alias("_l"))
    nxt = 0 if current_version is None else current_version + 1
    out = latest.select(
        key, F.col("_l.deleted").alias("deleted"), F.col(f"_l.{seq}").alias(seq), *[F.col(f"_l.{f}").alias(f) for f in fields])
    (out.withColumn(VERSION, F.lit(nxt)).write.mode("append").partitionBy(VERSION).parquet(table))
    return nxt
