"""Ward monitoring: heart-beat windows per patient and doctor alerts.

``heartbeats`` holds one row per beat (``patient_id`` says whose); copies of a
record share ``seq``. ``patient_changes`` and ``room_changes`` are changelogs
of patients (with their room) and rooms (with their doctor).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import asof_lookup
from rivulet.operators.records import distinct_records, table_max, with_stream_time
from rivulet.operators.scan import TIME_BUCKET_MS, Agg, prefix_aggregate, time_bucket
from rivulet.operators.windows import (closed, hopping_windows, session_counts, sliding_counts,
                                       windowed_counts)
from rivulet.session import size_tasks
from rivulet.sources.logs import read_log

MINUTE_MS = 60_000


def _beats(spark: SparkSession, base_dir: str) -> DataFrame:
    size_tasks(spark)
    return read_log(spark, base_dir, "heartbeats").select("seq", "ts", "patient_id")


def beat_windows_tumbling(beats: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Beats per patient and tumbling window; every beat counts, all windows reported."""
    w = hopping_windows(beats.where(F.col("patient_id").isNotNull()), "ts", size_ms, size_ms)
    # count_distinct on seq removes copies inside the one shuffle on (patient, window)
    return w.groupBy("patient_id", "window_start", "window_end").agg(
        F.count_distinct("seq").alias("beats"))


def beat_windows_hopping(beats: DataFrame, size_ms: int = MINUTE_MS, slide_ms: int = 10_000) -> DataFrame:
    """Beats per patient and hopping window (each beat lies in size/slide windows)."""
    b = distinct_records(beats).where(F.col("patient_id").isNotNull())
    return windowed_counts(b, ["patient_id"], "ts", size_ms, slide_ms, out="beats")


def beat_windows_sliding(beats: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Beats per patient in record-aligned sliding windows, both ends inclusive."""
    b = distinct_records(beats).where(F.col("patient_id").isNotNull())
    return sliding_counts(b, ["patient_id"], "ts", size_ms, out="beats")


def beat_sessions(beats: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Sessions of beats per patient separated by more than ``gap`` of silence."""
    b = distinct_records(beats).where(F.col("patient_id").isNotNull())
    s = session_counts(b, ["patient_id"], "ts", gap_ms, out="beats")
    return s.select("patient_id", F.col("session_start").alias("window_start"),
                    F.col("session_end").alias("window_end"), "beats")


def closed_beat_windows(beats: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int = 1_000) -> DataFrame:
    """Beats per patient and tumbling window, late beats not counted, closed windows only.

    A beat is late when its window's end + grace is at or before the stream
    time (largest beat time of smaller seq). A window is reported once
    end + grace is at or before the largest beat time of the whole log.
    """
    b = with_stream_time(beats)
    counts = windowed_counts(b.where(F.col("patient_id").isNotNull()), ["patient_id"], "ts",
                             size_ms, size_ms, grace_ms, out="beats")
    return counts.where(closed(F.col("window_end"), table_max(beats, "ts"), grace_ms))


def alerts(beats: DataFrame, patients: DataFrame, rooms: DataFrame, size_ms: int = MINUTE_MS,
           grace_ms: int = 1_000, min_beats: int = 80, urgent_beats: int = 100,
           min_age: int = 25) -> DataFrame:
    """Doctor alerts from closed windows of beats.

    Windows with more than ``min_beats`` counted beats are looked up, at the
    instant the window closes (end + grace), in the patient table and then in
    the room table named by the patient's room; both must be live. An alert
    fires when the count reaches ``urgent_beats`` or the patient is older than
    ``min_age``.
    """
    return alert_rows(closed_beat_windows(beats, size_ms, grace_ms), patients, rooms, grace_ms, min_beats,
                      urgent_beats, min_age)


def alert_rows(windows: DataFrame, patients: DataFrame, rooms: DataFrame, grace_ms: int = 1_000,
               min_beats: int = 80, urgent_beats: int = 100, min_age: int = 25) -> DataFrame:
    """Alerts from closed windows (``patient_id``, bounds, ``beats``), with patient
    and room versions looked up at each window's close instant."""
    w = windows.where(F.col("beats") > min_beats)
    w = w.withColumn("_at", F.col("window_end") + F.expr(f"make_dt_interval(0, 0, 0, {grace_ms / 1000.0})"))
    with_patient = asof_lookup(
        w, F.col("patient_id"), F.col("_at"),
        patients.where(F.col("patient_id").isNotNull()), F.col("patient_id"), F.col("ts"), F.col("seq"),
        {"patientName": F.col("value.patientName"), "patientAge": F.col("value.patientAge"),
         "sickRoomID": F.col("value.sickRoomID")},
        F.col("value").isNotNull())
    with_patient = with_patient.where(F.col("_asof_found")).drop("_asof_found")
    with_room = asof_lookup(
        with_patient, F.col("sickRoomID"), F.col("_at"),
        rooms.where(F.col("room_id").isNotNull()), F.col("room_id"), F.col("ts"), F.col("seq"),
        {"doctorName": F.col("value.doctorName")}, F.col("value").isNotNull())
    return (with_room.where(F.col("_asof_found"))
            .where((F.col("beats") >= urgent_beats) | (F.col("patientAge") > min_age))
            .select("patient_id", "window_start", "window_end", F.col("beats").alias("heartBeat"),
                    "patientName", "patientAge", "sickRoomID", "doctorName"))


PATIENT_FIELDS = ["patientName", "patientAge", "sickRoomID"]
DAY_MS = 86_400_000
#: 2^20 days are longer than any log.
MOST_LEVELS = 20


def _patient_rows(patients: DataFrame) -> DataFrame:
    return patients.where(F.col("patient_id").isNotNull()).select(
        "seq", "ts", "patient_id", F.col("value").isNotNull().alias("live"),
        *[F.col(f"value.{f}").alias(f) for f in PATIENT_FIELDS])


def _room_rows(rooms: DataFrame) -> DataFrame:
    return rooms.where(F.col("room_id").isNotNull()).select(
        "seq", "ts", "room_id", F.col("value").isNotNull().alias("live"), F.col("value.doctorName").alias("doctorName"))


def _latest(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    g = rows.groupBy(key).agg(F.max_by(F.struct("live", *fields), F.col("seq")).alias("_l"))
    return g.where(F.col("_l.live")).select(key, *[F.col(f"_l.{f}").alias(f) for f in fields])


def patients_in_rooms(patients: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every live patient joined to the live room its ``sickRoomID`` names (latest rows by seq)."""
    p = _latest(_patient_rows(patients), "patient_id", PATIENT_FIELDS)
    r = _latest(_room_rows(rooms), "room_id", ["doctorName"])
    return p.join(r, p["sickRoomID"] == r["room_id"], "inner").select("patient_id", *PATIENT_FIELDS, "doctorName")


def patient_room_changes(patients: DataFrame, rooms: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Every change of the patient-room join as patients move and rooms change.

    Rows of both logs are applied in order of time, then patients before
    rooms, then seq. A patient row affects its patient: the result is emitted
    when the patient and its room are live just after the row, or a delete when
    they were live just before. A room row affects every patient whose current
    version then points to it. Patients' previous versions and rooms' current
    versions are found with prefix scans and as-of lookups; the patients a room
    change affects are found with a range join of the change time against each
    patient version's validity interval. Versions are kept in blocks of 1, 2, 4 ... days,
    as long as they live, so that a busy room meets only versions alive around the change.
    """
    p = _patient_rows(patients)
    r = _room_rows(rooms)
    pstruct = F.struct(F.col("ts"), F.col("seq"), F.col("live"), *[F.col(f) for f in PATIENT_FIELDS])
    p = prefix_aggregate(p, ["patient_id"], [F.col("ts"), F.col("seq")], [Agg("prev", "max", pstruct)],
                         time_bucket("ts", TIME_BUCKET_MS), inclusive=False)
    p = prefix_aggregate(p, ["patient_id"], [F.col("ts").desc(), F.col("seq").desc()],
                         [Agg("next", "min", F.struct(F.col("ts"), F.col("seq")))],
                         -time_bucket("ts", TIME_BUCKET_MS), inclusive=False)
    room_values = {"doctorName": F.col("doctorName")}
    # patient events: the room current just before the patient row, for its new and its old room
    pe = asof_lookup(p, F.when(F.col("live"), F.col("sickRoomID")), F.col("ts"), r, F.col("room_id"), F.col("ts"),
                     F.col("seq"), room_values, F.col("live"), table_first=False)
    pe = pe.withColumnRenamed("_asof_found", "now_ok").withColumnRenamed("doctorName", "now_doctor")
    pe = asof_lookup(pe, F.when(F.col("prev.live"), F.col("prev.sickRoomID")), F.col("ts"), r, F.col("room_id"),
                     F.col("ts"), F.col("seq"), room_values, F.col("live"), table_first=False)
    pe = pe.withColumnRenamed("_asof_found", "before_ok")
    now = F.col("live") & F.col("now_ok")
    before = F.coalesce(F.col("prev.live"), F.lit(False)) & F.col("before_ok")
    patient_events = pe.where(now | before).select(
        F.lit("patient_changes").alias("source"), "seq", "patient_id", (~now).alias("deleted"),
        *[F.when(now, F.col(f)).alias(f) for f in PATIENT_FIELDS], F.when(now, F.col("now_doctor")).alias("doctorName"))

    # room events: previous version of the room, then the patients pointing to it at that moment
    rr = prefix_aggregate(r, ["room_id"], [F.col("ts"), F.col("seq")], [Agg("prev_live", "max", F.struct(
        F.col("ts"), F.col("seq"), F.col("live")))], time_bucket("ts", TIME_BUCKET_MS), inclusive=False)
    last_day = F.floor(F.unix_millis(table_max(rooms, "ts")) / F.lit(bucket_ms)).cast("long")
    versions = p.where(F.col("live") & F.col("sickRoomID").isNotNull()).select(
        F.col("patient_id"), F.col("ts").alias("v_from"), F.col("next.ts").alias("v_until"),
        *[F.col(f) for f in PATIENT_FIELDS])
    first_b = F.floor(F.unix_millis(F.col("v_from")) / F.lit(bucket_ms)).cast("long")
    last_b = F.coalesce(F.floor(F.unix_millis(F.col("v_until")) / F.lit(bucket_ms)).cast("long"), last_day)
    # a version lies in one or two blocks of 2^level days, whatever its lifetime; a room change looks in its block of each level
    level = F.ceil(F.log2(F.greatest(last_b - first_b, F.lit(0)) + 1)).cast("int")
    versions = versions.withColumn("_level", level).withColumn("_b", F.explode(F.array_distinct(F.array(
        *[F.floor(F.greatest(b, first_b) / F.pow(F.lit(2), F.col("_level"))).cast("long") for b in (first_b, last_b)]))))
    events = rr.select(F.col("seq"), F.col("ts").alias("r_ts"), F.col("room_id"), F.col("live").alias("r_live"),
                       F.col("doctorName"), F.coalesce(F.col("prev_live.live"), F.lit(False)).alias("r_before"),
                       F.explode(F.sequence(F.lit(0), F.lit(MOST_LEVELS))).alias("_level")).withColumn(
        "_b", F.floor(F.floor(F.unix_millis("r_ts") / F.lit(bucket_ms)) / F.pow(F.lit(2), F.col("_level"))).cast("long"))
    hits = events.join(versions, (events["room_id"] == versions["sickRoomID"]) & (events["_b"] == versions["_b"]) & (events["_level"] == versions["_level"])
                       & (versions["v_from"] <= events["r_ts"])
                       & (versions["v_until"].isNull() | (events["r_ts"] < versions["v_until"])), "inner")
    room_events = hits.where(F.col("r_live") | F.col("r_before")).select(
        F.lit("room_changes").alias("source"), "seq", "patient_id", (~F.col("r_live")).alias("deleted"),
        *[F.when(F.col("r_live"), F.col(f)).alias(f) for f in PATIENT_FIELDS],
        F.when(F.col("r_live"), F.col("doctorName")).alias("doctorName"))
    return patient_events.unionByName(room_events)


# ---- (spark, base_dir) entries -------------------------------------------------------

def heartbeat_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts(_beats(spark, base_dir), read_log(spark, base_dir, "patient_changes"),
                  read_log(spark, base_dir, "room_changes"))


def join_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return patients_in_rooms(read_log(spark, base_dir, "patient_changes"), read_log(spark, base_dir, "room_changes"))


def join_foreign_key_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_room_changes(read_log(spark, base_dir, "patient_changes"),
                                read_log(spark, base_dir, "room_changes"))


def window_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    return beat_windows_tumbling(_beats(spark, base_dir))


def window_hopping(spark: SparkSession, base_dir: str) -> DataFrame:
    return beat_windows_hopping(_beats(spark, base_dir))


def window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    return beat_windows_sliding(_beats(spark, base_dir))


def window_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return beat_sessions(_beats(spark, base_dir))


def window_closed_only(spark: SparkSession, base_dir: str) -> DataFrame:
    return closed_beat_windows(_beats(spark, base_dir))


# ---- reference SQL (DuckDB) ----------------------------------------------------------

_BEATS_SQL = """
WITH b AS (SELECT DISTINCT seq, epoch_ms(ts) AS t, patient_id FROM heartbeats)
"""

WINDOW_TUMBLING_SQL = _BEATS_SQL + """
SELECT patient_id, make_timestamp((t // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((t // 60000) * 60000 + 60000) * 1000) AS window_end, count(*) AS beats
FROM b WHERE patient_id IS NOT NULL GROUP BY ALL
"""

WINDOW_HOPPING_SQL = _BEATS_SQL + """
, w AS (SELECT patient_id, (t // 10000) * 10000 - k * 10000 AS ws
        FROM b, range(6) r(k) WHERE patient_id IS NOT NULL)
SELECT patient_id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 60000) * 1000) AS window_end, count(*) AS beats
FROM w GROUP BY ALL
"""

WINDOW_SLIDING_SQL = _BEATS_SQL + """
, p AS (SELECT * FROM b WHERE patient_id IS NOT NULL),
ends AS (SELECT DISTINCT patient_id, t AS e FROM p UNION SELECT DISTINCT patient_id, t + 60001 FROM p)
SELECT ends.patient_id, make_timestamp((e - 60000) * 1000) AS window_start,
       make_timestamp(e * 1000) AS window_end, count(*) AS beats
FROM ends JOIN p ON p.patient_id = ends.patient_id AND p.t BETWEEN e - 60000 AND e
GROUP BY ALL
"""

WINDOW_SLIDING_CLOSED_SQL = _BEATS_SQL + """
, st AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s FROM b),
p AS (SELECT patient_id, t, coalesce(s, t) - 10000 AS line FROM st WHERE patient_id IS NOT NULL),
ends AS (SELECT patient_id, t AS e FROM p WHERE t > line UNION SELECT patient_id, t + 60001 FROM p WHERE t + 60001 > line)
SELECT ends.patient_id, make_timestamp((e - 60000) * 1000) AS window_start,
       make_timestamp(e * 1000) AS window_end, count(*) AS beats
FROM ends JOIN p ON p.patient_id = ends.patient_id AND p.t BETWEEN e - 60000 AND e AND e > p.line
WHERE e + 10000 <= (SELECT max(t) FROM b) GROUP BY ALL
"""

WINDOW_SESSION_SQL = _BEATS_SQL + """
, p AS (SELECT patient_id, t, seq, CASE WHEN t - lag(t) OVER (PARTITION BY patient_id ORDER BY t, seq) <= 60000
                                  THEN 0 ELSE 1 END AS brk
        FROM b WHERE patient_id IS NOT NULL),
s AS (SELECT *, sum(brk) OVER (PARTITION BY patient_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT patient_id, make_timestamp(min(t) * 1000) AS window_start, make_timestamp(max(t) * 1000) AS window_end,
       count(*) AS beats
FROM s GROUP BY patient_id, sid
"""

_CLOSED_SQL = _BEATS_SQL + """
, st AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s FROM b),
w AS (SELECT patient_id, (t // 60000) * 60000 AS ws, count(*) AS n FROM st
      WHERE patient_id IS NOT NULL AND (s IS NULL OR (t // 60000) * 60000 + 61000 > s) GROUP BY ALL),
c AS (SELECT * FROM w WHERE ws + 61000 <= (SELECT max(t) FROM b))
"""

WINDOW_CLOSED_ONLY_SQL = _CLOSED_SQL + """
SELECT patient_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       n AS beats FROM c
"""

HEARTBEAT_ALERTS_SQL = _CLOSED_SQL + """
, pv AS (SELECT c.patient_id, c.ws, c.n, pc.value AS v,
                row_number() OVER (PARTITION BY c.patient_id, c.ws ORDER BY pc.ts DESC, pc.seq DESC) AS rn
         FROM c JOIN patient_changes pc ON pc.patient_id = c.patient_id AND epoch_ms(pc.ts) <= c.ws + 61000
         WHERE c.n > 80),
p AS (SELECT * FROM pv WHERE rn = 1 AND v IS NOT NULL),
rv AS (SELECT p.*, rc.value AS r,
              row_number() OVER (PARTITION BY p.patient_id, p.ws ORDER BY rc.ts DESC, rc.seq DESC) AS rn2
       FROM p JOIN room_changes rc ON rc.room_id = p.v.sickRoomID AND epoch_ms(rc.ts) <= p.ws + 61000)
SELECT patient_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       n AS heartBeat, v.patientName AS patientName, v.patientAge AS patientAge, v.sickRoomID AS sickRoomID,
       r.doctorName AS doctorName
FROM rv WHERE rn2 = 1 AND r IS NOT NULL AND (n >= 100 OR v.patientAge > 25)
"""

JOIN_FOREIGN_KEY_SQL = """
WITH p AS (SELECT patient_id, value AS v FROM (
             SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY seq DESC) AS rn FROM patient_changes
             WHERE patient_id IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL),
r AS (SELECT room_id, value AS v FROM (
        SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY seq DESC) AS rn FROM room_changes
        WHERE room_id IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL)
SELECT p.patient_id, p.v.patientName AS patientName, p.v.patientAge AS patientAge, p.v.sickRoomID AS sickRoomID,
       r.v.doctorName AS doctorName
FROM p JOIN r ON r.room_id = p.v.sickRoomID
"""

JOIN_FOREIGN_KEY_CHANGES_SQL = """
WITH u AS (SELECT 'patient_changes' AS source, 0 AS rank, seq, ts, patient_id AS k, value AS pv,
                  NULL::STRUCT(sickRoomID VARCHAR, doctorName VARCHAR) AS rv
           FROM patient_changes WHERE patient_id IS NOT NULL
           UNION ALL
           SELECT 'room_changes', 1, seq, ts, room_id, NULL, value FROM room_changes WHERE room_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY ts, rank, seq) AS pos FROM u),
pver AS (SELECT k AS patient_id, pos, pv, lead(pos) OVER (PARTITION BY k ORDER BY pos) AS npos FROM o WHERE rank = 0),
rver AS (SELECT k AS room_id, pos, rv, lead(pos) OVER (PARTITION BY k ORDER BY pos) AS npos FROM o WHERE rank = 1),
pe AS (SELECT o.source, o.seq, o.pos, o.k AS patient_id, o.pv AS nowv,
              (SELECT p2.pv FROM pver p2 WHERE p2.patient_id = o.k AND p2.npos = o.pos) AS prevv
       FROM o WHERE rank = 0),
pe2 AS (SELECT pe.*,
          (SELECT r.rv FROM rver r WHERE r.room_id = pe.nowv.sickRoomID AND r.pos < pe.pos
             AND (r.npos IS NULL OR r.npos > pe.pos)) AS nowr,
          (SELECT r.rv FROM rver r WHERE r.room_id = pe.prevv.sickRoomID AND r.pos < pe.pos
             AND (r.npos IS NULL OR r.npos > pe.pos)) AS prevr
        FROM pe),
re AS (SELECT o.source, o.seq, p.patient_id, p.pv AS v, o.rv AS nowr,
              (SELECT r.rv FROM rver r WHERE r.room_id = o.k AND r.npos = o.pos) AS prevr
       FROM o JOIN pver p ON p.pv.sickRoomID = o.k AND p.pos < o.pos AND (p.npos IS NULL OR p.npos > o.pos)
       WHERE o.rank = 1 AND p.pv IS NOT NULL)
SELECT source, seq, patient_id, false AS deleted, nowv.patientName AS patientName, nowv.patientAge AS patientAge,
       nowv.sickRoomID AS sickRoomID, nowr.doctorName AS doctorName
FROM pe2 WHERE nowv IS NOT NULL AND nowr IS NOT NULL
UNION ALL
SELECT source, seq, patient_id, true, NULL, NULL, NULL, NULL FROM pe2
WHERE NOT (nowv IS NOT NULL AND nowr IS NOT NULL) AND prevv IS NOT NULL AND prevr IS NOT NULL
UNION ALL
SELECT source, seq, patient_id, false, v.patientName, v.patientAge, v.sickRoomID, nowr.doctorName FROM re
WHERE nowr IS NOT NULL
UNION ALL
SELECT source, seq, patient_id, true, NULL, NULL, NULL, NULL FROM re WHERE nowr IS NULL AND prevr IS NOT NULL
"""
