"""Run log: fold start and finish events into fetch outcomes, iteration health, failure streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

ITERATION_KEY = ["job_type", "scheduled_for"]


def fetch_states(events: DataFrame) -> DataFrame:
    """One row per fetch (``run_id``): the latest event decides status and finish time.

    ``output_path`` is the latest non-null one across the fetch's events; a
    fetch with only a start stays ``running``.  Repeated events are copies and
    count once, which aggregation by ``run_id`` gives for free.
    """
    latest = F.max_by(F.struct("status", "finished_at", "job_type", "scheduled_for"), "event_seq")
    path = F.max_by("output_path", F.when(F.col("output_path").isNotNull(), F.col("event_seq")))
    return (events.groupBy("run_id").agg(latest.alias("e"), path.alias("output_path"))
            .select("run_id", "e.job_type", "e.scheduled_for", "e.status", "e.finished_at", "output_path"))


def iteration_outcomes(states: DataFrame) -> DataFrame:
    """Per job iteration: fetches by state; successful = no failure and at least one success."""
    return (states.groupBy(*ITERATION_KEY)
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count(F.when(F.col("status") == "success", 1)).alias("succeeded"),
                 F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
                 F.count(F.when(F.col("status") == "running", 1)).alias("running"))
            .withColumn("successful", (F.col("failed") == 0) & (F.col("succeeded") >= 1)))


def failure_streaks(iterations: DataFrame, threshold: int = 3) -> DataFrame:
    """Consecutive degraded iterations per job ending at each one; success resets to 0.

    The number of successes so far splits a job's iterations into runs that
    start at a success; the streak is the running count of degraded
    iterations within a run.  The windows span one job's iteration history,
    which is one row per scheduled time, not per fetch.
    """
    by_job = Window.partitionBy("job_type").orderBy("scheduled_for")
    rows_so_far = by_job.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grouped = iterations.withColumn("_resets", F.sum(F.col("successful").cast("int")).over(rows_so_far))
    by_run = (Window.partitionBy("job_type", "_resets").orderBy("scheduled_for")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    streak = F.sum((~F.col("successful")).cast("int")).over(by_run)
    return (grouped.withColumn("streak", streak.cast("int"))
            .withColumn("alert", F.col("streak") >= threshold)
            .select("job_type", "scheduled_for", "successful", "streak", "alert"))
