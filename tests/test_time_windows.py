"""Local calendar days across daylight-saving changes, and whole-snapshot bucketing."""

import datetime as dt

from marketframe.operators import options as opt
from marketframe.operators.candles import load_candles

BARS = ("provider_name string, ticker string, frequency string, datetime_utc timestamp, open double, high double, "
        "low double, close double, volume long")


def _hourly(spark, first_utc, hours):
    # one bar an hour, stored as a single series so every instant of the day is covered
    rows = [("schwab", "SPX", "day", first_utc + dt.timedelta(hours=h), 1.0, 1.0, 1.0, 1.0, 1) for h in range(hours)]
    return spark.createDataFrame(rows, BARS)


def test_local_days_of_23_and_25_hours(spark):
    spring = _hourly(spark, dt.datetime(2026, 3, 7, 0), 96)
    got = load_candles(spring, "schwab", "$spx", "daily", "2026-03-08", "2026-03-08", "America/Chicago").collect()
    assert len(got) == 23
    assert min(r["datetime_utc"] for r in got) == dt.datetime(2026, 3, 8, 6)
    assert min(r["datetime_tz"] for r in got) == dt.datetime(2026, 3, 8, 0)
    fall = _hourly(spark, dt.datetime(2026, 10, 31, 0), 96)
    got = load_candles(fall, "schwab", "SPX", "day", "2026-11-01", "2026-11-01", "America/Chicago").collect()
    assert len(got) == 25
    utc_day = load_candles(fall, "schwab", "SPX", "day", "2026-11-01", "2026-11-01").collect()
    assert len(utc_day) == 24


QUOTES = ("provider_name string, option_root string, expiration_date date, sampled_at_utc timestamp, "
          "fetched_at timestamp, contract_type string, symbol string, strike double, mark double")


def test_buckets_keep_whole_snapshots_of_the_stored_write(spark):
    e = dt.date(2026, 3, 20)
    s1, s2, s3 = dt.datetime(2026, 3, 2, 15, 0, 10), dt.datetime(2026, 3, 2, 15, 3), dt.datetime(2026, 3, 2, 15, 12)
    late = dt.datetime(2026, 3, 9)
    rows = [("schwab", "SPXW", e, s1, s1, "CALL", "A", 1.0, 1.0), ("schwab", "SPXW", e, s1, s1, "PUT", "B", 1.0, 1.0),
            ("schwab", "SPXW", e, s2, s2, "CALL", "C", 1.0, 1.0), ("schwab", "SPXW", e, s2, s2, "PUT", "D", 1.0, 1.0),
            # the 15:03 snapshot written again later: only the later write is stored
            ("schwab", "SPXW", e, s2, late, "CALL", "E", 1.0, 2.0),
            ("schwab", "SPXW", e, s3, s3, "CALL", "F", 1.0, 1.0)]
    quotes = spark.createDataFrame(rows, QUOTES)
    last = sorted(r["symbol"] for r in opt.downsample_option_chains(quotes, "5min", "last").collect())
    first = sorted(r["symbol"] for r in opt.downsample_option_chains(quotes, "5min", "first").collect())
    assert last == ["E", "F"] and first == ["A", "B", "F"]
    hourly = sorted(r["symbol"] for r in opt.downsample_option_chains(quotes, "30min", "last").collect())
    assert hourly == ["F"]
