"""Names, keys and batch sizes that hold for any input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a null document id inside a job, so that it joins and compares as the smallest id.
NO_ID = -(2**63)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def known_id(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def plain_id(column: str) -> Column:
    return F.when(F.col(column) != NO_ID, F.col(column))


def small_batches(spark: SparkSession) -> None:
    """Hand Python workers 1,000 rows at a time: both sides hold a whole batch, and texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
