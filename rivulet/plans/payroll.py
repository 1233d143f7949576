"""Payroll: the employee changelog as a table.

``employee_changes`` is keyed by ``emp_no``: hires, raises, moves between
departments, birthdays, exits (null value) and rehires. ``title`` and
``totalSalary`` in the input are stale sender fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.days import local_day, local_day_bounds
from rivulet.operators.changelog import (change_rows, filter_table, map_table_values, regroup_deltas,
                                         snapshot)
from rivulet.operators.scan import TIME_BUCKET_MS, Agg, prefix_aggregate, seq_bucket, time_bucket
from rivulet.session import new_work_dir
from rivulet.sources.logs import read_log
from rivulet.sources.versioned_table import merge_changes, read_table

FIELDS = ["empNo", "name", "department", "age", "salary", "title", "totalSalary"]
CHANGE_FIELDS = ["department", "age", "salary", "title"]
DATA_AND_CLOUD = "Data&Cloud"
MAX_AGE = 65
ZONE = "+02:00"


def title_of(salary):
    """Salary band: 'HIGH' from 10000, 'MEDIUM' from 5000, else 'LOW' (null counts 0)."""
    s = F.coalesce(salary, F.lit(0.0))
    return F.when(s >= 10000, "HIGH").when(s >= 5000, "MEDIUM").otherwise("LOW")


def is_data_and_cloud(department):
    return F.lower(department) == F.lower(F.lit(DATA_AND_CLOUD))


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_rows(read_log(spark, base_dir, "employee_changes"), "emp_no", FIELDS)


def employee_snapshot(changes: DataFrame) -> DataFrame:
    return snapshot(changes, "emp_no", FIELDS).select("emp_no", *FIELDS)


def _change_view(c: DataFrame) -> DataFrame:
    return c.select("seq", "emp_no", "deleted", *CHANGE_FIELDS)


def titled_data_and_cloud(changes: DataFrame) -> DataFrame:
    """Live Data&Cloud employees aged at most 65, titled from salary, totalSalary reset.

    Expressed as table operators: filter (department), filter-not (age), map
    (title); a change that stops passing deletes the key's earlier row.
    """
    f = filter_table(changes, is_data_and_cloud(F.col("department")) &
                     (F.coalesce(F.col("age"), F.lit(0)) <= MAX_AGE), FIELDS)
    m = map_table_values(f, {"title": title_of(F.col("salary")), "totalSalary": F.lit(0.0)})
    return employee_snapshot(m)


def departments_named(changes: DataFrame) -> DataFrame:
    return changes.where(~F.col("deleted") & F.col("department").isNotNull()).select("department").distinct()


def department_totals(changes: DataFrame) -> DataFrame:
    """Salary total and headcount of live employees per department; emptied ones stay at 0."""
    live = employee_snapshot(changes).where(F.col("department").isNotNull()).groupBy("department").agg(
        F.sum(F.coalesce(F.col("salary"), F.lit(0.0))).alias("totalSalary"),
        F.count(F.lit(1)).alias("headcount"))
    return departments_named(changes).join(live, "department", "left").select(
        "department", F.coalesce("totalSalary", F.lit(0.0)).alias("totalSalary"),
        F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"))


def department_deltas(changes: DataFrame) -> DataFrame:
    return regroup_deltas(changes, "emp_no", "department", ["department", "salary"]).select(
        "seq", "sign", "emp_no", "department", "salary")


def department_history(changes: DataFrame) -> DataFrame:
    """Per-department salary total and headcount after every signed change, in order.

    Running sums over ``(seq, sign)`` per department; departments are few and
    busy, so the scan is split into ``seq`` ranges.
    """
    d = department_deltas(changes)
    r = prefix_aggregate(
        d, ["department"], [F.col("seq"), F.col("sign")],
        [Agg("totalSalary", "sum", F.col("sign") * F.coalesce(F.col("salary"), F.lit(0.0))),
         Agg("headcount", "sum", F.col("sign").cast("long"))], seq_bucket("seq"))
    return r.select("seq", "sign", "department", "totalSalary", "headcount")


def materialize(spark: SparkSession, changes: DataFrame, table: str, batches: int = 3) -> DataFrame:
    """Apply the changelog to the keyed table ``table`` in ``batches`` seq ranges, in order.

    The split points are the seq range's bounds (two numbers fetched from the
    log); each range is merged as one batch.
    """
    lo, hi = changes.agg(F.min("seq"), F.max("seq")).first()
    if lo is not None:
        step = (hi - lo) // batches + 1
        for i in range(batches):
            part = changes.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
            merge_changes(spark, table, part, "emp_no", FIELDS)
    return read_table(spark, table)


def employee_versions(log: DataFrame) -> DataFrame:
    """What held when: each employee's values from ``valid_from`` until before ``valid_to`` (null: to this day), deletes included.

    At any time the row with the largest ``seq`` of those logged up to then counts. So a late row holds
    from its own time on, unless a newer row was there already. Versions equal to the one before are
    merged with it. All neighbours are found by prefix scans over time.
    """
    row = F.struct(F.col("value").isNull().alias("deleted"), *[F.col(f"value.{f}").alias(f) for f in FIELDS])
    order, bucket = [F.col("ts"), F.col("seq")], time_bucket("ts", TIME_BUCKET_MS)
    changes = log.where(F.col("emp_no").isNotNull()).select("emp_no", "seq", "ts", row.alias("row"))
    newest = prefix_aggregate(changes, ["emp_no"], order, [Agg("newest", "max", F.col("seq"))], bucket, inclusive=False)
    held = newest.where(F.col("newest").isNull() | (F.col("seq") > F.col("newest"))).groupBy("emp_no", "ts").agg(
        F.max("seq").alias("seq"), F.max_by("row", "seq").alias("row"))
    before = prefix_aggregate(held, ["emp_no"], order, [Agg("before", "max", F.struct("ts", "seq", "row"))], bucket, inclusive=False)
    starts = before.where(F.col("before").isNull() | ~F.col("row").eqNullSafe(F.col("before.row"))).select("emp_no", "ts", "seq", "row")
    ended = prefix_aggregate(starts, ["emp_no"], [c.desc() for c in order], [Agg("valid_to", "min", F.col("ts"))], -bucket, inclusive=False)
    return ended.select("emp_no", F.col("ts").alias("valid_from"), "valid_to", "row.*")


def payroll_days(log: DataFrame, zone: str = ZONE) -> DataFrame:
    """Salary total and headcount of each department at the end of every local day, days without changes included.

    A version counts from the day it begins in to the day before the one it ends in. Departments are
    listed from the day that first names them. Salaries are summed as decimals, so that what an
    employee brought leaves with them to the last digit.
    """
    rows = log.where(F.col("emp_no").isNotNull())
    versions = employee_versions(log).where(~F.col("deleted") & F.col("department").isNotNull())
    salary = F.coalesce(F.col("salary").try_cast("decimal(38,9)"), F.lit(0).cast("decimal(38,9)"))
    moves = versions.select("department", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), local_day(F.col("valid_from"), zone).alias("local_day"), salary.alias("salary")),
        F.struct(F.lit(-1).alias("sign"), local_day(F.col("valid_to"), zone).alias("local_day"), (-salary).alias("salary")))).alias("m")).select(
        "department", "m.*").where("local_day IS NOT NULL").groupBy("department", "local_day").agg(F.sum("salary").alias("salary"), F.sum("sign").alias("heads"))
    last = rows.agg(local_day(F.max("ts"), zone).alias("day")).scalar()
    named = rows.where(F.col("value.department").isNotNull()).groupBy(F.col("value.department").alias("department")).agg(
        local_day(F.min("ts"), zone).alias("first"))
    days = named.select("department", F.explode(F.sequence("first", last)).alias("local_day"))
    so_far = Window.partitionBy("department").orderBy("local_day").rowsBetween(Window.unboundedPreceding, 0)  # a row for each day
    return days.join(moves, ["department", "local_day"], "left").select(
        "local_day", local_day_bounds(F.col("local_day"), zone)[1].alias("day_end"), "department",
        F.coalesce(F.sum("salary").over(so_far).cast("double"), F.lit(0.0)).alias("totalSalary"),
        F.coalesce(F.sum("heads").over(so_far), F.lit(0)).cast("long").alias("headcount"))


# ---- (spark, base_dir) entries -------------------------------------------------------

def employee_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table: all periods in which an employee's values held, written as Parquet."""
    path = new_work_dir(spark, "employee_history") + "/history"
    versions = employee_versions(read_log(spark, base_dir, "employee_changes"))
    versions.where(~F.col("deleted")).drop("deleted").write.parquet(path)
    return spark.read.parquet(path)


def payroll_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return payroll_days(read_log(spark, base_dir, "employee_changes"))


def table_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return employee_snapshot(_changes(spark, base_dir))


def table_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _change_view(_changes(spark, base_dir))


def table_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return _change_view(filter_table(_changes(spark, base_dir), is_data_and_cloud(F.col("department")), FIELDS))


def table_filter_not(spark: SparkSession, base_dir: str) -> DataFrame:
    too_old = F.coalesce(F.col("age"), F.lit(0)) > MAX_AGE
    return _change_view(filter_table(_changes(spark, base_dir), ~too_old, FIELDS))


def table_map_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return _change_view(map_table_values(_changes(spark, base_dir), {"title": title_of(F.col("salary"))}))


def table_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_deltas(_changes(spark, base_dir))


def table_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_totals(_changes(spark, base_dir)).select("department", "headcount")


def table_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_totals(_changes(spark, base_dir)).where(F.col("headcount") > 0).select(
        "department", "totalSalary")


def table_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_totals(_changes(spark, base_dir))


def table_aggregate_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_history(_changes(spark, base_dir))


def employee_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return titled_data_and_cloud(_changes(spark, base_dir))


def table_materialize(spark: SparkSession, base_dir: str) -> DataFrame:
    table = new_work_dir(spark, "table_materialize") + "/employees"
    changes = _changes(spark, base_dir)
    materialize(spark, changes, table)
    merge_changes(spark, table, changes, "emp_no", FIELDS)  # a re-run of the whole log changes nothing
    return read_table(spark, table).select("emp_no", *FIELDS)


def department_payroll(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_totals(_changes(spark, base_dir)).select("department", "totalSalary")


# ---- reference SQL (DuckDB) ----------------------------------------------------------

_CHANGES_SQL = """
WITH c AS (SELECT seq, emp_no, value IS NULL AS deleted, value.empNo AS empNo, value.name AS name,
                  value.department AS department, value.age AS age, value.salary AS salary,
                  value.title AS title, value.totalSalary AS totalSalary
           FROM employee_changes WHERE emp_no IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY seq DESC) AS rn FROM c)
         WHERE rn = 1 AND NOT deleted)
"""

TABLE_SNAPSHOT_SQL = _CHANGES_SQL + """
SELECT emp_no, empNo, name, department, age, salary, title, totalSalary FROM last
"""

TABLE_MATERIALIZE_SQL = TABLE_SNAPSHOT_SQL

TABLE_CHANGES_SQL = _CHANGES_SQL + """
SELECT seq, emp_no, deleted, department, age, salary, title FROM c
"""

TABLE_FILTER_SQL = _CHANGES_SQL + """
SELECT seq, emp_no, d AS deleted, CASE WHEN NOT d THEN department END AS department,
       CASE WHEN NOT d THEN age END AS age, CASE WHEN NOT d THEN salary END AS salary,
       CASE WHEN NOT d THEN title END AS title
FROM (SELECT *, deleted OR coalesce(lower(department) = 'data&cloud', false) = false AS d FROM c)
"""

TABLE_FILTER_NOT_SQL = _CHANGES_SQL + """
SELECT seq, emp_no, d AS deleted, CASE WHEN NOT d THEN department END AS department,
       CASE WHEN NOT d THEN age END AS age, CASE WHEN NOT d THEN salary END AS salary,
       CASE WHEN NOT d THEN title END AS title
FROM (SELECT *, deleted OR coalesce(age, 0) > 65 AS d FROM c)
"""

TABLE_MAP_VALUES_SQL = _CHANGES_SQL + """
SELECT seq, emp_no, deleted, department, age, salary,
       CASE WHEN deleted THEN NULL WHEN coalesce(salary, 0) >= 10000 THEN 'HIGH'
            WHEN coalesce(salary, 0) >= 5000 THEN 'MEDIUM' ELSE 'LOW' END AS title
FROM c
"""

TABLE_DELTAS_SQL = _CHANGES_SQL + """
, p AS (SELECT *, lag(deleted) OVER w AS pdel, lag(department) OVER w AS pdep, lag(salary) OVER w AS psal
        FROM c WINDOW w AS (PARTITION BY emp_no ORDER BY seq))
SELECT seq, -1 AS sign, emp_no, pdep AS department, psal AS salary FROM p WHERE pdel = false AND pdep IS NOT NULL
UNION ALL
SELECT seq, 1 AS sign, emp_no, department, salary FROM p WHERE NOT deleted AND department IS NOT NULL
"""

_TOTALS_SQL = _CHANGES_SQL + """
, named AS (SELECT DISTINCT department FROM c WHERE NOT deleted AND department IS NOT NULL),
tot AS (SELECT n.department, coalesce(sum(coalesce(l.salary, 0)), 0) AS totalSalary, count(l.emp_no) AS headcount
        FROM named n LEFT JOIN last l ON l.department = n.department GROUP BY n.department)
"""

TABLE_COUNT_SQL = _TOTALS_SQL + "SELECT department, headcount FROM tot"
TABLE_REDUCE_SQL = _TOTALS_SQL + "SELECT department, totalSalary FROM tot WHERE headcount > 0"
TABLE_AGGREGATE_SQL = _TOTALS_SQL + "SELECT department, totalSalary, headcount FROM tot"
DEPARTMENT_PAYROLL_SQL = _TOTALS_SQL + "SELECT department, totalSalary FROM tot"

TABLE_AGGREGATE_CHANGES_SQL = "WITH d AS (" + TABLE_DELTAS_SQL.replace("\nWITH c AS", "\nWITH c0 AS", 0) + """)
SELECT seq, sign, department,
       sum(sign * coalesce(salary, 0)) OVER w AS totalSalary, sum(sign) OVER w AS headcount
FROM d WINDOW w AS (PARTITION BY department ORDER BY seq, sign ROWS UNBOUNDED PRECEDING)
"""

EMPLOYEE_TITLES_SQL = _CHANGES_SQL + """
SELECT emp_no, empNo, name, department, age, salary,
       CASE WHEN coalesce(salary, 0) >= 10000 THEN 'HIGH' WHEN coalesce(salary, 0) >= 5000 THEN 'MEDIUM'
            ELSE 'LOW' END AS title, 0.0::DOUBLE AS totalSalary
FROM last WHERE lower(department) = 'data&cloud' AND coalesce(age, 0) <= 65
"""

# At each time when an employee has a row, the value that then counts; equal neighbours are merged.
EMPLOYEE_HISTORY_SQL = """
WITH c AS (SELECT seq, ts, emp_no, value FROM employee_changes WHERE emp_no IS NOT NULL),
t AS (SELECT DISTINCT emp_no, ts FROM c),
s AS (SELECT t.emp_no, t.ts, arg_max(struct_pack(v := c.value), c.seq).v AS value
      FROM t JOIN c ON c.emp_no = t.emp_no AND c.ts <= t.ts GROUP BY t.emp_no, t.ts),
b AS (SELECT *, lag(value) OVER w AS last, row_number() OVER w AS n FROM s WINDOW w AS (PARTITION BY emp_no ORDER BY ts)),
k AS (SELECT *, lead(ts) OVER (PARTITION BY emp_no ORDER BY ts) AS valid_to FROM b WHERE n = 1 OR value IS DISTINCT FROM last)
SELECT emp_no, ts AS valid_from, valid_to, value.empNo, value.name, value.department, value.age, value.salary, value.title, value.totalSalary
FROM k WHERE value IS NOT NULL
"""

# The state of every employee at the end of every day.
PAYROLL_BY_DAY_SQL = """
WITH c AS (SELECT seq, ts::TIMESTAMP AS ts, emp_no, value FROM employee_changes WHERE emp_no IS NOT NULL),
d AS (SELECT unnest(generate_series((SELECT (min(ts) + INTERVAL 2 HOUR)::DATE FROM c), (SELECT (max(ts) + INTERVAL 2 HOUR)::DATE FROM c), INTERVAL 1 DAY))::DATE AS local_day),
e AS (SELECT local_day, local_day::TIMESTAMP + INTERVAL 22 HOUR AS day_end FROM d),
s AS (SELECT e.day_end, c.emp_no, arg_max(struct_pack(v := c.value), c.seq).v AS value FROM e JOIN c ON c.ts < e.day_end GROUP BY ALL),
n AS (SELECT DISTINCT e.local_day, e.day_end, c.value.department AS department FROM e JOIN c ON c.ts < e.day_end WHERE c.value.department IS NOT NULL)
SELECT n.local_day, n.day_end, n.department, coalesce(sum(s.value.salary), 0) AS totalSalary, count(s.emp_no) AS headcount
FROM n LEFT JOIN s ON s.day_end = n.day_end AND s.value.department = n.department GROUP BY ALL
"""

DEPARTMENT_TOP_SALARY_SQL = _CHANGES_SQL + """
, named AS (SELECT DISTINCT department FROM c WHERE NOT deleted AND department IS NOT NULL),
r AS (SELECT department, salary, emp_no, row_number() OVER (PARTITION BY department ORDER BY salary DESC, emp_no) AS place
      FROM last WHERE salary IS NOT NULL AND NOT isnan(salary))
SELECT n.department, r.salary AS topSalary, r.emp_no FROM named n LEFT JOIN r ON r.department = n.department AND r.place = 1
"""
