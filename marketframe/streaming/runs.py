"""Alerts from the run log as it streams in: fetches that fail, and fetches that don't finish in time.

The log's own clock is the latest time in any event so far.  A fetch is overdue once
that clock passes its limit, without waiting for the end of the log.
Events and alerts live in the store, keyed by run, so late, repeated and
reordered events lead to the same alerts, and an alert raised before a
delayed finish event arrived is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators.store import RUN_EVENTS_SCHEMA, as_run_events, record_run_events, run_events_path
from marketframe.sources.tables import read_or_empty, read_touched, write_partitions

# Seconds until a fetch must have finished: three attempts with their timeouts and the pauses between them.
LIMIT_SECONDS = {"options": 94}
OTHER_LIMIT_SECONDS = 184
START, FINISH = 1, 2
STARTED = ["job_type", "dataset_type", "provider_name", "symbol", "started_at"]
CHECKED_COLUMNS = ["run_id", "problem", *STARTED, "due_at", "error_message", "start_date"]
CHECKED_SCHEMA = ("run_id long, problem string, job_type string, dataset_type string, provider_name string, symbol string, started_at timestamp, "
                  "due_at timestamp, error_message string, start_date date")


def check_runs(events: DataFrame, clock: F.Column) -> DataFrame:
    """Every started run with its ``problem``: ``overdue``, ``failed`` or null (fine, or still within its limit)."""
    runs = events.groupBy("run_id").agg(
        F.min(F.when(F.col("event_seq") == START, F.struct(*STARTED))).alias("start"),
        F.min(F.when(F.col("event_seq") == FINISH, F.struct(F.col("finished_at").isNull(), "finished_at", "status", "error_message"))).alias("finish"))
    limit = F.lit(OTHER_LIMIT_SECONDS)
    for kind, seconds in LIMIT_SECONDS.items():
        limit = F.when(F.col("start.dataset_type") == kind, seconds).otherwise(limit)
    due = F.timestamp_add("SECOND", limit, F.col("start.started_at"))
    in_time = F.coalesce(F.col("finish.finished_at") <= due, F.lit(False))
    problem = F.when(in_time & (F.col("finish.status") == "failed"), "failed").when(~in_time & (due < clock), "overdue")
    return runs.filter("start is not null").select(
        "run_id", problem.alias("problem"), "start.*", due.alias("due_at"),
        F.when(problem == "failed", F.col("finish.error_message")).alias("error_message"), F.to_date("start.started_at").alias("start_date"))


def checked_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/checked_runs"


def update_alerts(spark: SparkSession, store_dir: str, start_days: DataFrame, clock: F.Column) -> None:
    """Check all runs started on the given days (``start_date``) again; a run may finish on the day after."""
    days = start_days.select(F.explode(F.array("start_date", F.date_add("start_date", 1))).alias("event_date"))
    events = read_touched(spark, run_events_path(store_dir), RUN_EVENTS_SCHEMA, ["event_date"], days)
    checked = check_runs(events, clock).join(start_days.distinct(), "start_date", "left_semi")
    write_partitions(checked.select(*CHECKED_COLUMNS).repartition("start_date"), checked_path(store_dir), ["start_date"])


def read_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per run that failed or is overdue."""
    return read_or_empty(spark, checked_path(store_dir), CHECKED_SCHEMA).filter("problem is not null").drop("start_date")


def raise_due_alerts(spark: SparkSession, store_dir: str, as_of=None) -> None:
    """Check the open runs when the log is silent: all limits before ``as_of`` (default: all) have passed."""
    last = read_or_empty(spark, run_events_path(store_dir), RUN_EVENTS_SCHEMA).agg(F.max("event_date").alias("day"))
    days = last.filter("day is not null").select(F.explode(F.array("day", F.date_sub("day", 1))).alias("start_date"))
    update_alerts(spark, store_dir, days, F.lit(as_of or "9999-12-31").cast("timestamp"))


def start_fetch_alerts(events: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                       name: str | None = None) -> StreamingQuery:
    """Start watching a stream of run-log events; read the alerts with ``read_alerts``."""
    spark = events.sparkSession
    clock_path = f"{store_dir.rstrip('/')}/log_clock"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = as_run_events(batch.dropDuplicates(["run_id", "event_seq"])).persist()
        try:
            seen = batch.agg(F.max(F.greatest("started_at", "finished_at")).alias("clock"))
            if seen.first()["clock"] is None:
                return
            before = read_or_empty(spark, clock_path, "clock timestamp").agg(F.max("clock")).first()[0]
            record_run_events(spark, store_dir, batch)
            seen.write.mode("append").parquet(clock_path)
            clock = spark.read.parquet(clock_path).agg(F.max("clock")).first()[0]
            touched = batch.select(F.to_date(F.coalesce("finished_at", "started_at")).alias("day")).union(batch.select(F.to_date("started_at"))).distinct()
            # the clock also passes limits of runs that this batch doesn't mention
            passed = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(before or clock)), F.to_date(F.lit(clock)))).alias("day"))
            days = touched.union(passed).filter("day is not null").select(F.explode(F.array("day", F.date_sub("day", 1))).alias("start_date"))
            update_alerts(spark, store_dir, days.distinct(), F.lit(clock))
        finally:
            batch.unpersist()

    writer = (events.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
              .trigger(**(trigger or {"availableNow": True})))
    return (writer.queryName(name) if name else writer).start()
