"""Candle gaps, volatility, prices without look-ahead, archive decisions and empty snapshots on hand-built rows."""

import datetime as dt
import json
from marketframe.operators.candle_gaps import missing_candle_ranges
from marketframe.operators.collection import collect_option_chains
from marketframe.operators.option_reports import snapshot_quality, volatility_term_structure
from marketframe.operators.store import read_catalog
from marketframe.schemas import CATALOG_SCHEMA

BARS = ("provider_name string, ticker string, frequency string, datetime_utc timestamp, open double, high double, "
        "low double, close double, volume long, fetched_at timestamp, arrival_seq long")
T0 = dt.datetime(2026, 3, 6, 12)


def _bar(at, close=1.0, provider="p", ticker="$spx", frequency="30m", seq=1):
    return (provider, ticker, frequency, at, close, close, close, close, 1, T0, seq)


def test_gap_spans_a_weekend_and_the_clock_change(spark):
    # Friday 14:00 in Chicago (UTC-6) and Monday 09:30 (UTC-5), with a Saturday bar between them
    rows = [_bar(dt.datetime(2026, 3, 6, 20)), _bar(dt.datetime(2026, 3, 7, 20)), _bar(dt.datetime(2026, 3, 9, 14, 30))]
    got = missing_candle_ranges(spark.createDataFrame(rows, BARS)).collect()
    assert [tuple(r) for r in got] == [("p", "SPX", "30min", dt.datetime(2026, 3, 6, 20, 30),
                                        dt.datetime(2026, 3, 9, 14), 3)]


def test_gap_bounds_are_the_first_and_last_bar_of_any_time(spark):
    # 09:10 and 10:10 local are no session bars of 30 minutes: 09:30 and 10:00 are missing between them
    rows = [_bar(dt.datetime(2026, 3, 4, 15, 10)), _bar(dt.datetime(2026, 3, 4, 16, 10))]
    got = missing_candle_ranges(spark.createDataFrame(rows, BARS)).collect()
    assert [(r["first_missing"], r["last_missing"], r["missing_bars"]) for r in got] == [
        (dt.datetime(2026, 3, 4, 15, 30), dt.datetime(2026, 3, 4, 16), 2)]
    assert missing_candle_ranges(spark.createDataFrame([], BARS)).count() == 0


QUOTES = ("provider_name string, option_root string, expiration_date date, sampled_at_utc timestamp, fetched_at timestamp, "
          "contract_type string, strike double, volatility double, underlying_price double, bid double, ask double, "
          "delta double, gamma double, theta double, vega double, rho double, contract_expiration_date date")
EXP = dt.date(2026, 3, 20)


def _quote(at, fetched, kind, strike, vol, under=100.0, bid=None, ask=None, delta=None, gamma=None, exp=None):
    return ("p", "SPXW", EXP, at, fetched, kind, strike, vol, under, bid, ask, delta, gamma, None, None, None, exp)


def test_volatility_uses_the_last_usable_stored_snapshot(spark):
    t1, t2 = dt.datetime(2026, 3, 4, 15), dt.datetime(2026, 3, 4, 16)
    rows = [_quote(t1, t1, "CALL", 95.0, 20.0), _quote(t1, t1, "CALL", 105.0, 30.0), _quote(t1, t1, "PUT", 95.0, 24.0),
            _quote(t2, t2, "CALL", 100.0, 50.0), _quote(t2, T0, "CALL", 100.0, None)]  # rewritten without volatility
    got = volatility_term_structure(spark.createDataFrame(rows, QUOTES)).collect()
    assert [tuple(r) for r in got] == [("p", "SPXW", dt.date(2026, 3, 4), EXP, 16, t1, 95.0, 20.0, 24.0, 22.0)]


def test_snapshot_quality_counts_the_stored_write_only(spark):
    t = dt.datetime(2026, 3, 4, 15)
    rows = [_quote(t, t, "CALL", 1.0, 1.0, bid=3.0, ask=1.0)]
    rows += [_quote(t, T0, "CALL", 1.0, 1.0, bid=2.0, ask=1.0, delta=1.0, exp=dt.date(2026, 3, 21))] * 2
    rows += [_quote(t, T0, "PUT", 1.0, 1.0, bid=1.0, ask=1.0, exp=EXP)]
    got = snapshot_quality(spark.createDataFrame(rows, QUOTES)).first()
    assert tuple(got)[4:] == (3, 2, 1, 2, 2)


def _file(path, kind, size, location="local"):
    row = {f.name: None for f in CATALOG_SCHEMA.fields}
    row |= {"path": path, "dataset_type": f"options_compacted_{kind}", "provider_name": "p", "ticker": "SPXW",
            "file_size": size, "storage_location": location, "artifact_status": "ready_local", "updated_at": T0}
    return tuple(row.values())


def test_reply_without_contracts_gets_a_catalog_row(spark, tmp_path):
    store = str(tmp_path / "store")
    # made-up broker reply for the test
    reply = (1, "schwab", "$SPX", "SPXW", EXP, T0, json.dumps({"status": "SUCCESS", "callExpDateMap": {}}))
    replies = spark.createDataFrame([reply], "payload_id long, provider_name string, symbol string, option_root string, "
                                             "expiration_date date, fetched_at timestamp, payload string")
    collect_option_chains(spark, store, replies)
    assert [(r["path"], r["row_count"]) for r in read_catalog(spark, store).collect()] == [
        ("options/schwab/2026/03/06/SPXW_exp2026-03-20_2026-03-06_12-00-00.csv", 0)]
