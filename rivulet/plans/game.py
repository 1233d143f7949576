"""Shooting game: each player's progress over their first ten shots.

``shot_changes`` is keyed by ``player``; a value holds ``playerName`` and
``score``; a null value is a delete. The per-player state machine:

* the first shot sets count 1, best and last score, status ``PROGRESS`` and
  the player name;
* each later shot adds one to count, sets last and raises best, until count is
  10; the eleventh shot sets ``FINISHED`` unscored, and later shots change
  nothing;
* a delete leaves the state alone (the raw machine emits a ``-1`` marker row).

The state after shot ``n`` (deletes not counted) depends only on ``n`` and
the first ten shots, so it is computed with prefix scans rather than by
stepping through a player's shots one at a time: ``n`` is a running count,
and best, tenth and first values are running maxima over the first ten shots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.scan import Agg, prefix_aggregate, seq_bucket
from rivulet.sources.logs import read_log

MAX_SHOTS = 10
PROGRESS, FINISHED = "PROGRESS", "FINISHED"


def _shots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "shot_changes")


def shot_states(shots: DataFrame, max_shots: int = MAX_SHOTS) -> DataFrame:
    """The machine's state after every change of a non-null player, deletes included."""
    s = shots.where(F.col("player").isNotNull()).select(
        "seq", "player", F.col("value").isNull().alias("deleted"),
        F.col("value.playerName").alias("name"), F.coalesce(F.col("value.score"), F.lit(0)).alias("score"))
    n = prefix_aggregate(s, ["player"], [F.col("seq")],
                         [Agg("n", "sum", F.when(~F.col("deleted"), F.lit(1)).otherwise(F.lit(0)))],
                         seq_bucket("seq"))
    scored = ~F.col("deleted") & (F.col("n") <= max_shots)
    k = prefix_aggregate(
        n, ["player"], [F.col("seq")],
        [Agg("best", "max", F.when(scored, F.col("score"))),
         Agg("tenth", "max", F.when(scored, F.struct(F.col("n"), F.col("score")))),
         Agg("first", "min", F.when(scored, F.struct(F.col("n"), F.col("name"))))],
        seq_bucket("seq"))
    marker = F.lit(-1)
    return k.select(
        "seq", "player",
        F.when(F.col("deleted"), F.col("player")).otherwise(F.col("first.name")).alias("playerName"),
        F.when(F.col("deleted"), marker).otherwise(F.least(F.col("n"), F.lit(max_shots))).cast("long").alias("count"),
        F.when(F.col("deleted"), marker).otherwise(F.col("best")).cast("int").alias("bestScore"),
        F.when(F.col("deleted"), marker).otherwise(F.col("tenth.score")).cast("int").alias("lastScore"),
        F.when(F.col("deleted") | (F.col("n") > max_shots), F.lit(FINISHED)).otherwise(F.lit(PROGRESS))
        .alias("status"),
        "deleted")


def progress_rows(shots: DataFrame, min_best: int = 8) -> DataFrame:
    """Non-delete shots after which the player is in progress with best >= ``min_best``."""
    s = shot_states(shots)
    return s.where(~F.col("deleted") & (F.col("status") == PROGRESS) & (F.col("bestScore") >= min_best)).drop(
        "deleted")


# ---- (spark, base_dir) entries -------------------------------------------------------

def game_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress_rows(_shots(spark, base_dir))


def state_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    return shot_states(_shots(spark, base_dir)).drop("deleted")


# ---- reference SQL (DuckDB) ----------------------------------------------------------

_STATES_SQL = """
WITH s AS (SELECT seq, player, value IS NULL AS del, value.playerName AS pn, coalesce(value.score, 0) AS sc
           FROM shot_changes WHERE player IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN del THEN 0 ELSE 1 END)
                  OVER (PARTITION BY player ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n FROM s),
f AS (SELECT * FROM n WHERE NOT del AND n <= 10),
st AS (SELECT r.seq, r.player, fn.pn AS playerName, least(r.n, 10)::BIGINT AS count,
              (SELECT max(f2.sc) FROM f f2 WHERE f2.player = r.player AND f2.n <= least(r.n, 10)) AS bestScore,
              fl.sc AS lastScore, CASE WHEN r.n <= 10 THEN 'PROGRESS' ELSE 'FINISHED' END AS status
       FROM n r JOIN f fn ON fn.player = r.player AND fn.n = 1
                JOIN f fl ON fl.player = r.player AND fl.n = least(r.n, 10)
       WHERE NOT r.del)
"""

GAME_PROGRESS_SQL = _STATES_SQL + """
SELECT * FROM st WHERE status = 'PROGRESS' AND bestScore >= 8
"""

STATE_MACHINE_SQL = _STATES_SQL + """
SELECT * FROM st
UNION ALL
SELECT seq, player, player AS playerName, -1::BIGINT, -1, -1, 'FINISHED' FROM n WHERE del
"""
