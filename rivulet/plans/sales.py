"""Sales: per-seller and per-department aggregates, running totals, champions.

``sales_log`` rows are sales (``userName`` seller, ``department``,
``salesAmount``; refunds are negative). ``totalSalesAmount`` is a stale field
set by the sender and is never trusted. One seller (the web store) makes a
large share of rows, so running values per seller use the bucketed prefix
scan and per-key aggregates combine partial results before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.scan import Agg, prefix_aggregate, seq_bucket
from rivulet.operators.state import ordered_fold
from rivulet.session import new_work_dir
from rivulet.sources.logs import log_glob, open_log_stream, read_log


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "sales_log")


def _by_seller(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("userName").isNotNull())


def running_sale_count(sales: DataFrame) -> DataFrame:
    """Each sale numbered within its seller's history (running count by seq)."""
    r = prefix_aggregate(_by_seller(sales).select("seq", "userName"), ["userName"], [F.col("seq")],
                         [Agg("count", "count", F.lit(1))], seq_bucket("seq"))
    return r.select("seq", "userName", F.col("count").cast("long"))


def seller_totals(sales: DataFrame) -> DataFrame:
    return _by_seller(sales).groupBy("userName").agg(F.sum("salesAmount").alias("total"))


def latest_with_total(sales: DataFrame) -> DataFrame:
    """Each seller's latest sale, its total field replaced by the seller's true total."""
    g = _by_seller(sales).groupBy("userName").agg(
        F.max_by(F.struct("seq", "department", "salesAmount"), F.col("seq")).alias("last"),
        F.sum("salesAmount").alias("totalSalesAmount"))
    return g.select("userName", "last.seq", "last.department", "last.salesAmount", "totalSalesAmount")


def largest_sale(sales: DataFrame) -> DataFrame:
    """The largest sale per department; the smaller seq wins a tie."""
    g = sales.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.max_by(F.struct("seq", "userName", "salesAmount"),
                 F.struct(F.col("salesAmount"), -F.col("seq"))).alias("best"))
    return g.select("department", "best.seq", "best.userName", "best.salesAmount")


def seller_stats(sales: DataFrame) -> DataFrame:
    g = _by_seller(sales).groupBy("userName").agg(F.count(F.lit(1)).alias("count"),
                                                 F.sum("salesAmount").alias("total"))
    return g.withColumn("mean", F.col("total") / F.col("count"))


def running_seller_total(sales: DataFrame) -> DataFrame:
    """Every sale with its seller's running total of amounts up to and including it."""
    r = prefix_aggregate(_by_seller(sales).select("seq", "userName", "salesAmount"), ["userName"],
                         [F.col("seq")], [Agg("running_total", "sum", F.col("salesAmount"))], seq_bucket("seq"))
    return r.select("seq", "userName", "salesAmount", "running_total")


def department_stats(sales: DataFrame) -> DataFrame:
    g = sales.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).alias("count"), F.sum("salesAmount").alias("totalAmount"))
    return g.withColumn("averageAmount", F.col("totalAmount") / F.col("count"))


def champions(sales: DataFrame) -> DataFrame:
    """Per department, the highest running seller total reached on a sale there.

    The running total spans all of the seller's departments; each sale
    competes in its own department. A high-water mark: later refunds never
    unseat a champion. Ties go to the smaller seq.
    """
    r = prefix_aggregate(_by_seller(sales).select("seq", "userName", "department", "salesAmount"),
                         ["userName"], [F.col("seq")], [Agg("total", "sum", F.col("salesAmount"))],
                         seq_bucket("seq"))
    g = r.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.max_by(F.struct("userName", "seq", "total"), F.struct(F.col("total"), -F.col("seq"))).alias("c"))
    return g.select("department", "c.userName", "c.seq", F.col("c.total").alias("totalSalesAmount"))


DEPARTMENT_CHANGES_SCHEMA = T.StructType([T.StructField("userName", T.StringType()),
                                          T.StructField("last_department", T.StringType()),
                                          T.StructField("changes", T.LongType())])


def department_change_step(state, row):
    """A user fold step: count moves to a department other than the last one seen."""
    last, changes = state
    d = row["department"]
    if d is not None:
        if last is not None and d != last:
            changes += 1
        last = d
    return last, changes


def department_changes(sales: DataFrame) -> DataFrame:
    """Per seller, fold its sales in seq order with ``department_change_step``."""
    return ordered_fold(_by_seller(sales), ["userName"], ["seq"], ["department"],
                        init=lambda: (None, 0), step=department_change_step,
                        finish=lambda s: {"last_department": s[0], "changes": s[1]},
                        out_schema=DEPARTMENT_CHANGES_SCHEMA)


# ---- (spark, base_dir) entries -------------------------------------------------------

def running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_sale_count(_sales(spark, base_dir))


def reduce_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_totals(_sales(spark, base_dir))


def reduce_latest_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_with_total(_sales(spark, base_dir))


def reduce_argmax(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_sale(_sales(spark, base_dir))


def aggregate_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_stats(_sales(spark, base_dir))


def state_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_seller_total(_sales(spark, base_dir))


def sales_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_stats(_sales(spark, base_dir))


def sales_champion(spark: SparkSession, base_dir: str) -> DataFrame:
    return champions(_sales(spark, base_dir))


def udf_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_changes(_sales(spark, base_dir))


def sink_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every sale to a file sink with a checkpoint, run the write again, read back."""
    from rivulet.streaming.jobs import start_log_copy

    w = new_work_dir(spark, "sink_roundtrip")
    for _ in range(2):
        src = open_log_stream(spark, log_glob(base_dir, "sales_log"), "sales_log")
        start_log_copy(spark, src, w + "/sink", w + "/checkpoint").awaitTermination()
    return spark.read.parquet(w + "/sink")


# ---- reference SQL (DuckDB) ----------------------------------------------------------

RUNNING_COUNT_SQL = """
SELECT seq, userName, count(*) OVER (PARTITION BY userName ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count
FROM sales_log WHERE userName IS NOT NULL
"""

REDUCE_SUM_SQL = """
SELECT userName, sum(salesAmount) AS total FROM sales_log WHERE userName IS NOT NULL GROUP BY userName
"""

REDUCE_LATEST_TOTAL_SQL = """
SELECT userName, seq, department, salesAmount, _t AS totalSalesAmount
FROM (SELECT *, row_number() OVER (PARTITION BY userName ORDER BY seq DESC) AS rn,
             sum(salesAmount) OVER (PARTITION BY userName) AS _t
      FROM sales_log WHERE userName IS NOT NULL)
WHERE rn = 1
"""

REDUCE_ARGMAX_SQL = """
SELECT department, seq, userName, salesAmount FROM (
  SELECT *, row_number() OVER (PARTITION BY department ORDER BY salesAmount DESC, seq) AS rn
  FROM sales_log WHERE department IS NOT NULL) WHERE rn = 1
"""

AGGREGATE_STATS_SQL = """
SELECT userName, count(*) AS count, sum(salesAmount) AS total, sum(salesAmount) / count(*) AS mean
FROM sales_log WHERE userName IS NOT NULL GROUP BY userName
"""

STATE_RUNNING_TOTAL_SQL = """
SELECT seq, userName, salesAmount,
       sum(salesAmount) OVER (PARTITION BY userName ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_total
FROM sales_log WHERE userName IS NOT NULL
"""

SALES_STATS_SQL = """
SELECT department, count(*) AS count, sum(salesAmount) AS totalAmount, sum(salesAmount) / count(*) AS averageAmount
FROM sales_log WHERE department IS NOT NULL GROUP BY department
"""

SALES_CHAMPION_SQL = """
WITH r AS (SELECT seq, userName, department,
                  sum(salesAmount) OVER (PARTITION BY userName ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total
           FROM sales_log WHERE userName IS NOT NULL)
SELECT department, userName, seq, total AS totalSalesAmount FROM (
  SELECT *, row_number() OVER (PARTITION BY department ORDER BY total DESC, seq) AS rn
  FROM r WHERE department IS NOT NULL) WHERE rn = 1
"""

UDF_FOLD_SQL = """
WITH d AS (SELECT userName, seq, department,
                  lag(department) OVER (PARTITION BY userName ORDER BY seq) AS prev
           FROM sales_log WHERE userName IS NOT NULL AND department IS NOT NULL)
SELECT u.userName, arg_max(d.department, d.seq) AS last_department,
       coalesce(sum(CASE WHEN d.prev IS NOT NULL AND d.prev <> d.department THEN 1 ELSE 0 END), 0) AS changes
FROM (SELECT DISTINCT userName FROM sales_log WHERE userName IS NOT NULL) u
LEFT JOIN d ON d.userName = u.userName GROUP BY u.userName
"""

SINK_ROUNDTRIP_SQL = """
SELECT seq, timezone('UTC', ts) AS ts, userName, department, salesAmount, totalSalesAmount FROM sales_log
"""

SOURCE_STREAM_SQL = SINK_ROUNDTRIP_SQL
