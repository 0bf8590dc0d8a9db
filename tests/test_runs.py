"""Run-log folding and failure streaks on built events, with repeated and out-of-order rows."""

import datetime as dt

from marketframe.operators.runs import failure_streaks, fetch_states, iteration_outcomes

EVENTS = ("run_id long, event_seq int, job_type string, scheduled_for timestamp, status string, "
          "finished_at timestamp, output_path string")


def _t(minute):
    return dt.datetime(2026, 3, 2, 15, minute)


def test_fetch_states_fold_events_and_keep_the_earlier_output_path(spark):
    rows = [(2, 2, "options", _t(0), "failed", _t(1), None), (1, 1, "options", _t(0), "running", None, "out/a.csv"),
            (1, 2, "options", _t(0), "success", _t(1), None), (1, 2, "options", _t(0), "success", _t(1), None),
            (2, 1, "options", _t(0), "running", None, None), (3, 1, "options", _t(0), "running", None, None)]
    states = {r["run_id"]: r for r in fetch_states(spark.createDataFrame(rows, EVENTS)).collect()}
    assert states[1]["status"] == "success" and states[1]["output_path"] == "out/a.csv"
    assert states[2]["status"] == "failed" and states[3]["status"] == "running"
    it = iteration_outcomes(fetch_states(spark.createDataFrame(rows, EVENTS))).first()
    assert (it["fetches"], it["succeeded"], it["failed"], it["running"], it["successful"]) == (3, 1, 1, 1, False)


def test_success_resets_the_streak_and_three_degraded_iterations_alert(spark):
    pattern = [True, False, False, False, True, False]
    rows = [("options", _t(5 * i), ok) for i, ok in enumerate(pattern)]
    its = spark.createDataFrame(rows, "job_type string, scheduled_for timestamp, successful boolean")
    out = [(r["streak"], r["alert"]) for r in failure_streaks(its).orderBy("scheduled_for").collect()]
    assert out == [(0, False), (1, False), (2, False), (3, True), (0, False), (1, False)]
