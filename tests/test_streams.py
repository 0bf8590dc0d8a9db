"""Streams equal their batch forms whatever the batching, and survive a restart from the checkpoint."""

import datetime as dt
import json

import pytest
from marketframe.operators import options as opt
from marketframe.operators.store import read_catalog, read_run_events, read_snapshots
from marketframe.streaming import options as stream_options, start_option_snapshots, start_sampled_chains
from marketframe.streaming.options import read_sampled

PAYLOAD_SCHEMA = ("payload_id long, provider_name string, adapter string, symbol string, frequency string, "
                  "fetched_at timestamp, payload string")


def _bar(ms, close):
    return {"datetime": ms, "open": close, "high": close, "low": close, "close": close, "volume": 1}


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def _consume(spark, schema, landing, start):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    query = start(stream)
    query.awaitTermination()
    assert query.exception() is None


QUOTE_SCHEMA = ("provider_name string, option_root string, expiration_date date, sampled_at_utc timestamp, "
                "fetched_at timestamp, contract_type string, symbol string, strike double, mark double")


def test_sampled_chain_stream_takes_late_and_rewritten_snapshots(spark, tmp_path):
    store, landing, ckpt = str(tmp_path / "store"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    exp = dt.date(2026, 3, 20)
    s1, s2 = dt.datetime(2026, 3, 2, 15, 0, 10), dt.datetime(2026, 3, 2, 15, 3, 0)
    first = [("schwab", "SPXW", exp, s1, s1, "CALL", "A", 1.0, 1.0),
             ("schwab", "SPXW", exp, s2, s2, "CALL", "A", 1.0, 2.0), ("schwab", "SPXW", exp, s2, s2, "CALL", "A", 1.0, 2.0)]
    # weeks later: the later snapshot is rewritten with new marks, and an older one arrives late
    late = dt.datetime(2026, 3, 30)
    second = [("schwab", "SPXW", exp, s2, late, "PUT", "B", 1.0, 3.0),
              ("schwab", "SPXW", exp, dt.datetime(2026, 3, 2, 15, 5, 30), late, "CALL", "C", 1.0, None)]
    _land(spark, first, QUOTE_SCHEMA, f"{landing}/000")

    def start(stream):
        return start_sampled_chains(stream, store, ckpt, "5min")

    _consume(spark, QUOTE_SCHEMA, landing, start)
    _land(spark, second, QUOTE_SCHEMA, f"{landing}/001")
    _consume(spark, QUOTE_SCHEMA, landing, start)
    streamed = sorted((r["sampled_at_utc"], r["symbol"]) for r in read_sampled(spark, store).collect())
    batch = sorted((r["sampled_at_utc"], r["symbol"]) for r in opt.downsample_option_chains(
        spark.createDataFrame(first + second, QUOTE_SCHEMA), "5min").collect())
    assert streamed == batch == [(s2, "B"), (dt.datetime(2026, 3, 2, 15, 5, 30), "C")]


def test_sampled_chain_stream_joins_a_write_split_over_batches(spark, tmp_path):
    store, landing, ckpt = str(tmp_path / "store"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    s = dt.datetime(2026, 3, 2, 15, 0, 10)
    halves = [[("schwab", "SPXW", dt.date(2026, 3, 20), s, s, "CALL", symbol, 1.0, 1.0)] for symbol in ("A", "B")]
    for i, half in enumerate(halves):
        _land(spark, half, QUOTE_SCHEMA, f"{landing}/{i:03d}")
        _consume(spark, QUOTE_SCHEMA, landing, lambda stream: start_sampled_chains(stream, store, ckpt, "5min"))
    assert sorted(r["symbol"] for r in read_sampled(spark, store).collect()) == ["A", "B"]


def test_sampled_chain_stream_read_again_from_a_new_checkpoint_adds_nothing(spark, tmp_path):
    store, landing = str(tmp_path / "store"), str(tmp_path / "landing")
    s = dt.datetime(2026, 3, 2, 15, 0, 10)
    _land(spark, [("schwab", "SPXW", dt.date(2026, 3, 20), s, s, "CALL", symbol, 1.0, 1.0) for symbol in "AAB"], QUOTE_SCHEMA, f"{landing}/000")
    for checkpoint in ("one", "two"):
        _consume(spark, QUOTE_SCHEMA, landing, lambda stream: start_sampled_chains(stream, store, str(tmp_path / checkpoint), "5min"))
        assert sorted(r["symbol"] for r in read_sampled(spark, store).collect()) == ["A", "A", "B"]


def test_samples_of_a_single_stream_are_written_without_ranking_their_rows(spark, tmp_path, monkeypatch):
    plans, write = [], stream_options.write_partitions
    monkeypatch.setattr(stream_options, "write_partitions", lambda rows, *more: plans.append(rows._jdf.queryExecution().toString()) or write(rows, *more))
    s = dt.datetime(2026, 3, 2, 15, 0, 10)
    rows = spark.createDataFrame([("schwab", "SPXW", dt.date(2026, 3, 20), s, s, "CALL", symbol, 1.0, 1.0) for symbol in "AAB"], QUOTE_SCHEMA)
    for stream, batch in (("one", 0), ("one", 1), ("two", 0)):
        stream_options.merge_samples(spark, str(tmp_path), rows, stream, batch)
    assert ["row_number" in plan for plan in plans] == [False, False, True]
    assert sorted(r["symbol"] for r in read_sampled(spark, str(tmp_path)).collect()) == ["A", "A", "A", "A", "B", "B"]


CHAIN_SCHEMA = ("payload_id long, provider_name string, symbol string, option_root string, expiration_date date, fetched_at timestamp, payload string")


def _chain(payload_id, micros, *symbols, status="SUCCESS"):
    """A made-up chain reply fetched within the second 15:00:10."""
    contracts = [{"putCall": "CALL", "symbol": s, "optionRoot": "SPXW", "strikePrice": 1.0} for s in symbols]
    chain = {"status": status, "underlyingPrice": 5.0, "callExpDateMap": {"2026-03-20:18": {"1.0": contracts}} if symbols else {}}
    return (payload_id, "schwab", "$SPX", "SPXW", dt.date(2026, 3, 20), dt.datetime(2026, 3, 2, 15, 0, 10, micros), json.dumps(chain))


@pytest.mark.parametrize("batches, later", [
    ([[0, 1]], _chain(1, 500, "NEW")), ([[0], [1]], _chain(1, 500, "NEW")), ([[1], [0]], _chain(9, 100, "NEW")), ([[0], [1]], _chain(1, 500))])
def test_chain_stream_keeps_the_latest_reply_of_a_snapshot(spark, tmp_path, batches, later):
    store, landing, ckpt = (str(tmp_path / n) for n in ("store", "landing", "ckpt"))
    replies = [_chain(5, 100, "OLD", "OLD2"), later]
    for i, batch in enumerate(batches):
        _land(spark, [*[replies[k] for k in batch], _chain(20 + i, 900, "BAD", status="FAILED")], CHAIN_SCHEMA, f"{landing}/{i:03d}")
        _consume(spark, CHAIN_SCHEMA, landing, lambda stream: start_option_snapshots(stream, store, ckpt))
    expected = ["NEW"] if "NEW" in later[-1] else []
    assert [r.symbol for r in read_snapshots(spark, store).collect()] == expected
    assert [(r.path, r.row_count) for r in read_catalog(spark, store).collect()] == [
        ("options/schwab/2026/03/02/SPXW_exp2026-03-20_2026-03-02_15-00-10.csv", len(expected))]
    assert read_run_events(spark, store).where("status = 'failed'").count() == len(batches)
