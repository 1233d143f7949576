"""The top salary per department when its earner leaves, moves or takes a cut. All employees are made up for the test."""

from __future__ import annotations

from datetime import datetime

from rivulet.sources.logs import SCHEMAS
from rivulet.streaming.jobs import start_top_salaries
from rivulet.streaming.stateful import latest_per_key
from tests.conftest import spark


def test_the_next_highest_takes_over(spark, tmp_path):
    def staff(department, salary):
        return {"department": department, "salary": salary}

    steps = [
        ([("ann", staff("a", 9.0)), ("bob", staff("a", 7.0)), ("cy", staff("a", 7.0)), ("dee", staff("b", float("nan")))],
         {"a": (9.0, "ann"), "b": (None, None)}),
        ([("ann", staff("b", 8.0)), ("ann", staff("b", 8.0)), (None, staff("a", 99.0))], {"a": (7.0, "bob"), "b": (8.0, "ann")}),
        ([("bob", staff("a", 6.0)), ("ann", None), ("eve", staff("c", 1.0)), ("eve", None)],
         {"a": (7.0, "cy"), "b": (None, None), "c": (None, None)})]
    seq = 0
    for number, (changes, tops) in enumerate(steps):
        rows = [(seq + i, datetime(2024, 1, 1), emp, value) for i, (emp, value) in enumerate(changes)]
        seq += len(rows)
        log = spark.createDataFrame([dict(zip(("seq", "ts", "emp_no", "value"), r)) for r in rows], SCHEMAS["employee_changes"])
        log.write.parquet(f"{tmp_path}/log/part-{number}")
        source = spark.readStream.schema(SCHEMAS["employee_changes"]).parquet(f"{tmp_path}/log/*")
        start_top_salaries(spark, source, f"{tmp_path}/state", f"{tmp_path}/sink", f"{tmp_path}/checkpoint").awaitTermination()
        found = latest_per_key(spark, f"{tmp_path}/sink", ["department"]).collect()
        assert {r.department: (r.topSalary, r.emp_no) for r in found} == tops
