"""Record-level helpers for logs: copies, stream time, table maxima."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import SEQ_BUCKET_WIDTH, TOTALS_FANOUT, Agg, prefix_aggregate, seq_bucket


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record. Rows with equal ``seq`` are copies of one
    record (replayed delivery), equal in every column, so a whole-row
    ``distinct`` removes them. It runs as a hash aggregate keyed on the row,
    with copies removed inside each task before the shuffle; keeping the
    first row per ``seq`` instead would carry string columns in the
    aggregation buffer and force a sort-based aggregate."""
    return df.distinct()


def with_stream_time(df: DataFrame, seq: str = "seq", ts: str = "ts", out: str = "stream_time",
                     width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """De-duplicate by ``seq`` and add the stream time of every record.

    The stream time of a record is the largest ``ts`` among records of smaller
    ``seq`` (null for the first). It decides lateness: a record is late for a
    window whose end plus grace is at or before its stream time. The log is
    cut into ``seq`` ranges, each sorted once: copies then follow each other
    and are dropped, and running maxima need no table of the rows in memory.
    Range maxima are read from the log apart, since copies don't change them,
    and carried forward.
    """
    bucket, before, copy = "_st_bucket", "_st_before", "_st_copy"
    d = df.withColumn(bucket, seq_bucket(seq, width))
    in_range = Window.partitionBy(bucket).orderBy(seq, *[c for c in df.columns if c != seq])
    row = F.struct(*[F.col(c) for c in df.columns])
    own = d.select("*", F.max(ts).over(in_range.rowsBetween(Window.unboundedPreceding, -1)).alias(out),
                   row.eqNullSafe(F.lag(row).over(in_range)).alias(copy)).where(~F.col(copy))
    tops = d.groupBy(bucket).agg(F.max(ts).alias("_st_top"))
    earlier = prefix_aggregate(tops, [], [F.col(bucket)], [Agg(before, "max", F.col("_st_top"))],
                               F.floor(F.col(bucket) / TOTALS_FANOUT).cast("long"), inclusive=False, coarse=False)
    return own.join(earlier.select(bucket, before), bucket, "left").select(
        *df.columns, F.greatest(out, before).alias(out))


def table_max(df: DataFrame, col: str = "ts") -> Column:
    """The largest value of ``col`` in ``df`` as a scalar subquery column."""
    return df.select(F.max(col)).scalar()
