"""The highest current salary per department, kept from a stream of employee changes.

A maximum can't be corrected by subtracting: when the top earner leaves, moves or takes a cut, the
next highest takes over, however old that salary is. So all current salaries stay in the state store,
in slots by a hash of the employee. A slot writes its own top earner of a department when that
changes, and looks through its employees only when the earner is gone. The departments' tops follow
from those of the slots, so a large department is never held by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.streaming import epoch_state

SLOTS = 64
_COLUMNS = ["slot", "department", "topSalary", "emp_no"]


def _text(v) -> str | None:
    return v if isinstance(v, str) else None


class SlotTops(StatefulProcessor):
    """Keeps a slot's employees and its top earner per department; emits the tops that changed.

    Null and NaN salaries don't compete. Among equal salaries the smallest employee number wins.
    A department that was ever named keeps a row, with nulls if nobody competes.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        key = lambda name: T.StructType([T.StructField(name, T.StringType())])
        self.staff = handle.getMapState("staff", key("emp_no"), T.StructType([
            T.StructField("department", T.StringType()), T.StructField("salary", T.DoubleType())]))
        self.tops = handle.getMapState("tops", key("department"), T.StructType([
            T.StructField("salary", T.DoubleType()), T.StructField("emp_no", T.StringType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        latest: dict[str, tuple] = {}
        named: set[str] = set()
        for pdf in rows:
            named.update(d for d in pdf["department"].unique() if _text(d) is not None)
            last = pdf.loc[pdf.groupby("emp_no")["seq"].idxmax()]
            for emp, seq, department, salary in zip(last["emp_no"], last["seq"], last["department"], last["salary"]):
                if emp not in latest or latest[emp][0] < seq:
                    latest[emp] = (seq, _text(department), None if pd.isna(salary) else float(salary))

        before = {d: tuple(self.tops.getValue((d,))) if self.tops.containsKey((d,)) else None for d in named}
        gone: set[str] = set()  # departments whose top earner left or earns less
        joined: list[tuple] = []
        for emp, (_, department, salary) in latest.items():
            old = tuple(self.staff.getValue((emp,))) if self.staff.containsKey((emp,)) else None
            if old is not None:
                if old[0] not in before:
                    before[old[0]] = tuple(self.tops.getValue((old[0],)))
                if before[old[0]][1] == emp and (department != old[0] or salary is None or salary < old[1]):
                    gone.add(old[0])
            if department is not None and salary is not None:
                self.staff.updateValue((emp,), (department, salary))
                joined.append((department, salary, emp))
            elif old is not None:
                self.staff.removeKey((emp,))

        after = {d: (None, None) if d in gone or top is None else top for d, top in before.items()}
        rivals = ((s[0], s[1], e[0]) for e, s in self.staff.iterator() if s[0] in gone) if gone else ()
        for source in (joined, rivals):
            for department, salary, emp in source:
                top = after[department]
                if top[1] is None or (-salary, emp) < (-top[0], top[1]):
                    after[department] = (salary, emp)
        changed = [(key[0], d, *after[d]) for d in after if after[d] != before[d]]
        for _, department, salary, emp in changed:
            self.tops.updateValue((department,), (salary, emp))
        yield pd.DataFrame(changed, columns=_COLUMNS).astype({"topSalary": "float64"})

    def close(self) -> None:
        pass


def slot_tops(changes: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Changed tops per slot and department, from an employee changelog stream. ``slots`` must stay the same for a checkpoint."""
    staff = changes.where(F.col("emp_no").isNotNull()).select(
        F.pmod(F.xxhash64("emp_no"), F.lit(slots)).cast("int").alias("slot"), "seq", "emp_no",
        F.col("value.department").alias("department"), F.col("value.salary").alias("salary"))
    return staff.groupBy("slot").transformWithStateInPandas(
        SlotTops(), "slot int, department string, topSalary double, emp_no string", "Append", "None")


def merge_slot_tops(batch: DataFrame, epoch: int, state_root: str, sink_root: str) -> None:
    """Put one batch of changed tops in place and write the departments that they belong to."""
    spark = batch.sparkSession
    tops, last = batch.withColumn("at", F.lit(epoch)), epoch_state.previous(spark, state_root, epoch)
    if last is not None:
        tops = tops.unionByName(last)
    newest = F.max_by(F.struct("topSalary", "emp_no", "at"), "at").alias("top")
    epoch_state.write(tops.groupBy("department", "slot").agg(newest).select("department", "slot", "top.*"), state_root, epoch)
    tops = epoch_state.at(spark, state_root, epoch)
    best = F.min(F.when(F.col("emp_no").isNotNull(), F.struct((-F.col("topSalary")).alias("less"), "topSalary", "emp_no"))).alias("best")
    departments = tops.groupBy("department").agg(best, F.max("at").alias("at")).where(F.col("at") == epoch)
    epoch_state.write(departments.select("department", "best.topSalary", "best.emp_no"), sink_root, epoch)
