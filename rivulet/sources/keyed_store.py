"""A keyed store on plain files: batches are written to their own folders and
reads keep, per key, the row from the latest batch.

Writing a batch again (a retry or a restart that replays it) replaces that
batch's folder, so writes are idempotent per key. A table format with MERGE
(Delta Lake, Apache Iceberg) is the production choice where available; this
store needs nothing beyond Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")


def read_store(spark: SparkSession, store: str, key: str) -> DataFrame:
    raw = spark.read.parquet(store)
    cols = [c for c in raw.columns if c != "batch"]
    latest = raw.groupBy(key).agg(F.max_by(F.struct(*[c for c in cols if c != key]), F.col("batch")).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != key]).select(*cols)
