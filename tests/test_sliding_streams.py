"""Continuous sliding windows against a plain version, with late records, copies and a repeated batch."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from rivulet.streaming.sliding import SlidingCounter
from tests.conftest import spark

SIZE, GRACE = 60_000, 10_000
START = datetime(2024, 1, 1)


def plain_windows(records: list[tuple[int, int, str | None]]) -> dict[tuple[str, int], int]:
    """Counts by patient and window end; records are ``(seq, ms, patient)``."""
    lines, top = [], None
    for _, t, _ in records:
        lines.append(None if top is None else top - GRACE)
        top = t if top is None else max(top, t)
    timely = lambda i, end: lines[i] is None or end > lines[i]
    ends = {(p, e) for i, (_, t, p) in enumerate(records) if p for e in (t, t + SIZE + 1) if timely(i, e) and e + GRACE <= top}
    counts = {(p, e): sum(q == p and t <= e <= t + SIZE and timely(i, e) for i, (_, t, q) in enumerate(records)) for p, e in ends}
    return {w: n for w, n in counts.items() if n}


def test_each_window_is_written_once_however_late_its_records(spark, tmp_path):
    draw = random.Random(5)
    records = [(i, i * 4000 - draw.choice([0, 0, 1, 3000, 15_000, 65_000, 90_000]) + 100_000, draw.choice(["a", "a", "b", None])) for i in range(90)]
    counter = SlidingCounter("patient_id", SIZE, GRACE, "beats", f"{tmp_path}/state", f"{tmp_path}/sink")
    for epoch, (lo, hi) in enumerate([(0, 40), (38, 41), (41, 41), (41, 90)]):  # a copy, an empty batch
        rows = [(i, START + timedelta(milliseconds=t), p) for i, t, p in records[lo:hi]]
        batch = spark.createDataFrame(rows + rows[:2], "seq long, ts timestamp, patient_id string")
        for _ in range(2 if epoch == 1 else 1):  # a batch that is tried again
            counter(batch, epoch)
    got = spark.read.parquet(f"{tmp_path}/sink").collect()
    found = {(r.patient_id, round((r.window_end - START).total_seconds() * 1000)): r.beats for r in got}
    assert len(found) == len(got) and found == plain_windows(records)
