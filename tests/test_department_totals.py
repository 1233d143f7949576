"""Department totals kept from batches of employee changes."""

from __future__ import annotations

from rivulet.sources.logs import SCHEMAS
from rivulet.streaming.stateful import latest_per_key, merge_staff


def _change(seq: int, emp_no: str | None, department: str | None = None, salary: float | None = None, live: bool = True):
    value = (emp_no, None, department, None, salary, None, None) if live else None
    return seq, None, emp_no, value


def test_batches_take_back_what_employees_had_before(spark, tmp_path):
    batches = [
        [_change(0, "a", "X", 10.0), _change(1, "b", "X", 5.0), _change(2, "c", "Y", 1.0), _change(3, None, "X", 99.0)],
        [_change(4, "a", "Z", 20.0), _change(5, "a", "Y", 30.0), _change(6, "b", live=False)],
        [_change(7, "b", "Y", None), _change(8, "a", None, 3.0)],
    ]
    state, sink = f"{tmp_path}/state", f"{tmp_path}/sink"
    for epoch, rows in enumerate(batches):
        for _ in range(2):  # a batch that is tried again counts once
            merge_staff(spark.createDataFrame(rows, SCHEMAS["employee_changes"]), epoch, state, sink)
    got = {tuple(r) for r in latest_per_key(spark, sink, ["department"]).collect()}
    assert got == {("X", 0.0, 0), ("Y", 1.0, 2), ("Z", 0.0, 0)}
    assert {r[0] for r in spark.read.parquet(f"{sink}/epoch=2").collect()} == {"Y"}
    # employees are kept as a table, which all tasks share, not one by one
    assert {r["emp_no"] for r in spark.read.parquet(f"{state}/staff/epoch=2").collect()} == {"b", "c"}


def test_a_batch_is_read_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    rows = [_change(0, "a", "X", 10.0), _change(1, "b", "X", 5.0), _change(2, "a", "Y", 1.0)]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(read), SCHEMAS["employee_changes"])
    merge_staff(batch, 0, f"{tmp_path}/state", f"{tmp_path}/sink")
    assert reads.value == len(rows)
