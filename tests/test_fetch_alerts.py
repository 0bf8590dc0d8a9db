"""Alerts of the run log while it streams in, on events made up for the test."""

import datetime as dt

from marketframe.schemas import RUN_EVENT_SCHEMA
from marketframe.streaming.runs import raise_due_alerts, read_alerts, start_fetch_alerts

T0 = dt.datetime(2026, 3, 2, 23, 59)


def _event(run_id, seq, started, finished=None, status="running", message=None):
    at = T0 + dt.timedelta(seconds=started)
    done = None if finished is None else T0 + dt.timedelta(seconds=finished)
    return (run_id, seq, "job", "options", "p", "SPX", None, None, None, None, at, at, done, status, None, message)


def test_alerts_follow_the_log(spark, tmp_path):
    store, landing, checkpoint = (str(tmp_path / n) for n in ("store", "landing", "checkpoint"))

    def consume(i, *events):
        spark.createDataFrame(events, RUN_EVENT_SCHEMA).coalesce(1).write.parquet(f"{landing}/{i}")
        stream = spark.readStream.schema(RUN_EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        query = start_fetch_alerts(stream, store, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
        return {r.run_id: (r.problem, r.error_message) for r in read_alerts(spark, store).collect()}

    start = [_event(i, 1, 0) for i in (1, 2, 3, 4)]
    assert consume(0, *start, start[0], _event(9, 2, 0, 5, "failed", "no start")) == {}
    # the log reaches the next day: runs 2 to 4 are overdue now, run 1 failed in time
    failed = _event(1, 2, 0, 94, "failed", "two\nlines")
    assert consume(1, failed, failed, _event(5, 1, 200)) == {1: ("failed", "two\nlines"), 2: ("overdue", None), 3: ("overdue", None), 4: ("overdue", None)}
    # late events: run 2 had finished in time, run 3 too late, run 4 without a time
    late = consume(2, _event(2, 2, 0, 90, "success"), _event(3, 2, 0, 95, "failed", "late"), _event(4, 2, 0, None, "success"))
    assert late == {1: ("failed", "two\nlines"), 3: ("overdue", None), 4: ("overdue", None)}
    raise_due_alerts(spark, store)
    assert {r.run_id: r.problem for r in read_alerts(spark, store).collect()} == {1: "failed", 3: "overdue", 4: "overdue", 5: "overdue"}
