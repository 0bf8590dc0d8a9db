"""Collection health jobs over the ``fetch_runs`` event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import runs
from marketframe.session import use_job_settings
from marketframe.sources.tables import read_table

ITERATIONS_CTE = """states AS (
  SELECT run_id, arg_max(status, event_seq) AS status, arg_max(job_type, event_seq) AS job_type,
         arg_max(scheduled_for, event_seq) AS scheduled_for
  FROM fetch_runs GROUP BY run_id),
it AS (
  SELECT job_type, scheduled_for, count(*) AS fetches, count(*) FILTER (WHERE status = 'success') AS succeeded,
         count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'running') AS running
  FROM states GROUP BY ALL)"""

INGEST_RUN_OUTCOMES_SQL = f"""
WITH {ITERATIONS_CTE}
SELECT *, failed = 0 AND succeeded >= 1 AS successful FROM it
"""


def _events(spark: SparkSession, tables_dir: str):
    use_job_settings(spark)
    return read_table(spark, tables_dir, "fetch_runs")


def ingest_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-log events folded per fetch, then outcomes counted per job iteration."""
    out = runs.iteration_outcomes(runs.fetch_states(_events(spark, tables_dir)))
    return out.select("job_type", "scheduled_for", "fetches", "succeeded", "failed", "running", "successful")


INGEST_FAILURE_STREAKS_SQL = f"""
WITH {ITERATIONS_CTE},
s AS (SELECT job_type, scheduled_for, failed = 0 AND succeeded >= 1 AS successful FROM it),
g AS (SELECT *, sum(CAST(successful AS INTEGER)) OVER (PARTITION BY job_type ORDER BY scheduled_for
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM s)
SELECT job_type, scheduled_for, successful,
       CAST(sum(CAST(NOT successful AS INTEGER)) OVER (PARTITION BY job_type, grp ORDER BY scheduled_for
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS streak,
       sum(CAST(NOT successful AS INTEGER)) OVER (PARTITION BY job_type, grp ORDER BY scheduled_for
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) >= 3 AS alert
FROM g
"""


def ingest_failure_streaks(spark: SparkSession, tables_dir: str, threshold: int = 3) -> DataFrame:
    """Consecutive degraded iterations per job, flagged when they reach the threshold."""
    iterations = runs.iteration_outcomes(runs.fetch_states(_events(spark, tables_dir)))
    return runs.failure_streaks(iterations, threshold)
