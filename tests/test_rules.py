"""Rules that a SQL statement cannot state: errors, cycles, zone edges and minute bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe.functions.symbols import frequency_label
from marketframe.functions.times import wall_clock_to_utc
from marketframe.operators import membership as mem
from marketframe.operators import options as opt
from marketframe.operators.candles import filter_market_sessions

STATUS = "line_no long, ticker string, first_start date, last_end date, status string, new_ticker string"
D = dt.date(2020, 1, 1)


def _resolved(spark, rows):
    status = spark.createDataFrame(rows, STATUS)
    return {r["ticker"]: (r["final_ticker"], r["hops"]) for r in mem.resolve_ticker_renames(status).collect()}


def test_renames_follow_chains_and_skip_punctuation_only_changes(spark):
    rows = [(1, "aaa", D, D, "renamed", "BBB"), (2, "BBB", D, D, "renamed", "ccc "), (3, "CCC", D, None, "active", None),
            (4, "BF.B", D, None, "renamed", "BF-B"), (5, "X", D, D, "renamed", "Y"),
            # a later line restates X as active: the last line per ticker wins
            (6, " x ", D, None, "active", None)]
    out = _resolved(spark, rows)
    assert out["AAA"] == ("CCC", 2) and out["BBB"] == ("CCC", 1) and out["CCC"] == ("CCC", 0)
    assert out["BF-B"] == ("BF-B", 0) and out["X"] == ("X", 0)


def test_rename_cycle_fails(spark):
    rows = [(1, "A", D, D, "renamed", "B"), (2, "B", D, D, "renamed", "C"), (3, "C", D, D, "renamed", "A")]
    with pytest.raises(mem.RenameCycleError):
        _resolved(spark, rows)


def test_unknown_frequency_fails_and_blank_is_null(spark):
    df = spark.createDataFrame([(" 1M ",), ("daily",), ("  ",)], "f string")
    assert [r[0] for r in df.select(frequency_label("f")).collect()] == ["1min", "day", None]
    with pytest.raises(Exception, match="Unsupported candle frequency"):
        spark.createDataFrame([("fortnight",)], "f string").select(frequency_label("f")).collect()


def test_chains_cannot_be_downsampled_by_week_or_month():
    for label in ("week", "month"):
        with pytest.raises(ValueError):
            opt.bucket_width(label)


def test_session_bounds_are_inclusive_by_minute(spark):
    # Chicago is UTC-5 on 2026-03-09 (daylight time began 2026-03-08)
    times = [dt.datetime(2026, 3, 9, 13, 29, 59), dt.datetime(2026, 3, 9, 13, 30), dt.datetime(2026, 3, 9, 20, 0, 59),
             dt.datetime(2026, 3, 9, 20, 1), dt.datetime(2026, 3, 14, 15, 0)]
    df = spark.createDataFrame([(t,) for t in times], "datetime_utc timestamp")
    kept = sorted(r["datetime_utc"] for r in filter_market_sessions(df).collect())
    assert kept == [dt.datetime(2026, 3, 9, 13, 30), dt.datetime(2026, 3, 9, 20, 0, 59)]


def test_ambiguous_local_time_takes_daylight_time(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 1, 1, 30),), (dt.datetime(2026, 3, 8, 2, 30),)],
                               "wall timestamp_ntz")
    out = [r[0] for r in df.select(wall_clock_to_utc(F.col("wall"), "America/Chicago")).collect()]
    assert out == [dt.datetime(2026, 11, 1, 6, 30), dt.datetime(2026, 3, 8, 8, 30)]
