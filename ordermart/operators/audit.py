"""The ETL audit log: one row per run, built from start and finish events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINISHED = ("SUCCESS", "FAILED")


def run_log_aggregates() -> list:
    """Aggregates of one run's events; exact repeats of an event change nothing.

    StartedAt is the earliest STARTED event.  The finish is the SUCCESS or
    FAILED event with the latest time, FAILED winning a tie; between finish
    events equal in time and status, one with a message wins over one
    without, then the greater message, so the result never depends on order.
    """
    is_finish = F.col("Status").isin(*FINISHED)
    finish_order = F.when(
        is_finish,
        F.struct(
            F.col("EventTime"),
            (F.col("Status") == "FAILED").alias("f"),
            F.col("Message").isNotNull().alias("m"),
            F.col("Message"),
        ),
    )
    return [
        F.min(F.when(F.col("Status") == "STARTED", F.col("EventTime"))).alias("StartedAt"),
        F.max_by(
            F.struct(F.col("EventTime").alias("at"), F.col("Status").alias("status"), F.col("Message").alias("msg")),
            finish_order,
        ).alias("_finish"),
    ]


def finish_columns(df: DataFrame) -> DataFrame:
    f = F.col("_finish")
    return df.select(
        "RunID",
        "StartedAt",
        f["at"].alias("FinishedAt"),
        F.coalesce(f["status"], F.lit("STARTED")).alias("Status"),
        f["msg"].alias("Message"),
    )


def run_audit(events: DataFrame) -> DataFrame:
    """``(RunID, StartedAt, FinishedAt, Status, Message)`` per run.

    A run without a finish event is ``STARTED`` with NULL FinishedAt and
    Message.  Event order in the input does not matter.
    """
    return finish_columns(events.groupBy("RunID").agg(*run_log_aggregates()))


# Reference SQL for DuckDB over the run events registered as etl_run_events.
ETL_RUN_LOG_SQL = """
WITH e AS (SELECT DISTINCT * FROM etl_run_events),
starts AS (SELECT RunID, MIN(EventTime) AS StartedAt FROM e WHERE Status = 'STARTED' GROUP BY RunID),
finishes AS (
  SELECT RunID, EventTime, Status, Message,
         ROW_NUMBER() OVER (PARTITION BY RunID ORDER BY EventTime DESC, CASE WHEN Status = 'FAILED' THEN 0 ELSE 1 END,
                                                  Message IS NULL, Message DESC) AS rn
  FROM e WHERE Status IN ('SUCCESS', 'FAILED')
),
runs AS (SELECT DISTINCT RunID FROM e)
SELECT r.RunID, s.StartedAt, f.EventTime AS FinishedAt, COALESCE(f.Status, 'STARTED') AS Status, f.Message
FROM runs r
LEFT JOIN starts s ON s.RunID = r.RunID
LEFT JOIN finishes f ON f.RunID = r.RunID AND f.rn = 1
"""
