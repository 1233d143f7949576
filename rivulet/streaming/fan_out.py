"""One read, several consumers: each micro-batch is persisted once and written
to every output, then released.

Each output of batch ``e`` goes to its own ``epoch=e`` folder, written in
overwrite mode: a retried batch replaces its own files and a restart from the
checkpoint resumes after the last committed batch, so no row is lost or
written twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_outputs(batch: DataFrame, epoch_id: int, outputs: dict[str, Callable[[DataFrame], DataFrame]],
                  out_root: str) -> None:
    batch.persist()
    try:
        for name, build in outputs.items():
            build(batch).write.mode("overwrite").parquet(f"{out_root}/{name}/epoch={epoch_id}")
    finally:
        batch.unpersist()


def start_fan_out(source: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]], out_root: str,
                  checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a query that feeds every micro-batch of ``source`` to all ``outputs``."""
    writer = (source.writeStream
              .foreachBatch(lambda df, epoch: write_outputs(df, epoch, outputs, out_root))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_output(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """All rows written to one output, over every batch."""
    return spark.read.parquet(f"{out_root}/{name}").drop("epoch")


def output_counts(spark: SparkSession, out_root: str, names: list[str]) -> DataFrame:
    """One row per output, empty ones too: its name and row count, read back from what was written."""
    counts = [read_output(spark, out_root, n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("output"), "rows")
              for n in names]
    return reduce(DataFrame.unionByName, counts)
