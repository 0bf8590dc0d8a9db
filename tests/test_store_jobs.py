"""Snapshot writes, catalog merges, compaction checks and index-data imports on small built inputs."""

import datetime as dt

import pytest
from marketframe.operators.index_store import DuplicateKeyError, import_index_data, read_index_table
from marketframe.operators.store import SnapshotCollisionError, read_catalog, read_snapshots, write_snapshots
from marketframe.schemas import CATALOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 15, 0, 0)
T1 = dt.datetime(2026, 3, 2, 15, 5, 0)


def _quotes(spark, rows):
    return spark.createDataFrame(
        rows, "provider_name string, option_root string, expiration_date date, sampled_at_utc timestamp, "
              "fetched_at timestamp, contract_type string, symbol string, strike double, mark double")


def _snap(sampled, fetched, symbol, mark, root="SPXW"):
    return ("schwab", root, dt.date(2026, 3, 20), sampled, fetched, "CALL", symbol, 5000.0, mark)


def test_collision_without_force_publishes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    write_snapshots(spark, store, _quotes(spark, [_snap(T0, T0, "A", 1.0), _snap(T1, T1, "B", 2.0)]), mode="error")
    before = sorted(tuple(r) for r in read_snapshots(spark, store).select("symbol", "mark").collect())
    incoming = _quotes(spark, [_snap(T0, T1, "A", 9.0), _snap(dt.datetime(2026, 3, 3, 15), T1, "C", 3.0)])
    with pytest.raises(SnapshotCollisionError):
        write_snapshots(spark, store, incoming, mode="error")
    after = sorted(tuple(r) for r in read_snapshots(spark, store).select("symbol", "mark").collect())
    assert after == before
    assert read_catalog(spark, store).count() == 2


def test_force_replaces_whole_snapshot_and_reports(spark, tmp_path):
    store = str(tmp_path / "store")
    # a snapshot of three rows, one of them repeated exactly, and an untouched one
    write_snapshots(spark, store, _quotes(spark, [_snap(T0, T0, "A", 1.0), _snap(T0, T0, "A", 1.0),
                                                  _snap(T0, T0, "B", None), _snap(T1, T1, "Z", 5.0)]), mode="replace")
    report = write_snapshots(spark, store, _quotes(spark, [_snap(T0, T1, "C", 7.0),
                                                           _snap(dt.datetime(2026, 3, 4, 15), T1, "D", None)]),
                             mode="force")
    outcomes = {(r["sampled_at_utc"], r["outcome"], r["rows_written"]) for r in report.collect()}
    assert outcomes == {(T0, "replaced", 1), (dt.datetime(2026, 3, 4, 15), "added", 1)}
    stored = sorted((r["sampled_at_utc"], r["symbol"]) for r in read_snapshots(spark, store).collect())
    assert stored == [(T0, "C"), (T1, "Z"), (dt.datetime(2026, 3, 4, 15), "D")]
    # writing the same batch again changes nothing
    write_snapshots(spark, store, _quotes(spark, [_snap(T0, T1, "C", 7.0)]), mode="force")
    assert read_snapshots(spark, store).count() == 3


def _catalog(spark, rows):
    full = [(p, "candles", "schwab", "SPX", "1min", None, "csv", "local", "ready_local", uri, 1, n, None, None, 0,
             size, at) for p, uri, n, size, at in rows]
    return spark.createDataFrame(full, CATALOG_SCHEMA)


def _raw_day(spark, rows):
    df = spark.createDataFrame(rows, "provider_name string, option_root string, sample_date date, "
                                     "sampled_at_utc timestamp, symbol string, mark double")
    return df


def _members(spark, rows):
    return spark.createDataFrame(rows, "index_code string, ticker string, start_date date, end_date date")


def test_index_import_replaces_only_given_indexes_and_is_idempotent(spark, tmp_path):
    store = str(tmp_path / "index")
    d = dt.date
    import_index_data(spark, store, _members(spark, [("AAA", "X", d(2020, 1, 1), None),
                                                     ("OLD", "Y", d(2001, 1, 2), d(2002, 1, 1))]),
                      run_at=dt.datetime(2026, 1, 1))
    given = _members(spark, [("AAA", "X", d(2020, 1, 1), d(2024, 1, 1)), ("AAA", "NEW", d(2021, 1, 1), None)])
    first = sorted(tuple(r) for r in import_index_data(spark, store, given, run_at=dt.datetime(2026, 2, 1)).collect())
    again = sorted(tuple(r) for r in import_index_data(spark, store, given, run_at=dt.datetime(2026, 3, 1)).collect())
    assert first == again == sorted([("AAA", "X", d(2020, 1, 1), d(2024, 1, 1)), ("AAA", "NEW", d(2021, 1, 1), None),
                                     ("OLD", "Y", d(2001, 1, 2), d(2002, 1, 1))])
    tickers = {r["ticker"]: r for r in read_index_table(spark, store, "tickers").collect()}
    assert set(tickers) == {"X", "Y", "NEW"}
    indexes = {r["index_code"]: r for r in read_index_table(spark, store, "market_indexes").collect()}
    assert indexes["AAA"]["created_at"] == dt.datetime(2026, 1, 1)
    assert indexes["AAA"]["updated_at"] == dt.datetime(2026, 3, 1)


def test_index_import_duplicate_key_writes_nothing(spark, tmp_path):
    store = str(tmp_path / "index")
    d = dt.date
    import_index_data(spark, store, _members(spark, [("AAA", "X", d(2020, 1, 1), None)]))
    bad = _members(spark, [("AAA", "X", d(2020, 1, 1), None), ("AAA", "X", d(2020, 1, 1), d(2021, 1, 1)),
                           ("BBB", "Z", d(2020, 1, 1), None)])
    with pytest.raises(DuplicateKeyError):
        import_index_data(spark, store, bad)
    assert [tuple(r) for r in read_index_table(spark, store, "memberships").collect()] == [("AAA", "X", d(2020, 1, 1), None)]


def test_chains_load_from_compacted_days_when_raw_is_gone(spark):
    from marketframe.operators.options import load_option_chains

    universe = spark.createDataFrame([(1, "schwab", "$SPX", "SPXW", ["day"], [0])],
                                     "ordinal int, provider_name string, symbol string, option_root string, "
                                     "frequencies array<string>, dte_buckets array<int>")
    raw = _quotes(spark, [_snap(T0, T0, "A", 1.0)])
    compacted = spark.createDataFrame(
        [("schwab", "SPXW", dt.date(2026, 3, 2), T0, dt.date(2026, 3, 20), "CALL", "A", 5000.0, 9.0),
         ("schwab", "SPXW", dt.date(2026, 3, 2), T1, dt.date(2026, 3, 20), "CALL", "B", 5000.0, 2.0),
         ("schwab", "SPXW", dt.date(2026, 3, 2), T1, dt.date(2026, 3, 20), "CALL", "B", 5000.0, 2.0)],
        "provider_name string, option_root string, sample_date date, sampled_at timestamp, expiration_date date, "
        "contract_type string, symbol string, strike double, mark double")
    rows = load_option_chains(raw, universe, "schwab", "$SPX", "2026-03-02", "2026-03-02", compacted=compacted)
    assert sorted((r["sampled_at_utc"], r["symbol"], r["mark"]) for r in rows.collect()) == [
        (T0, "A", 1.0), (T1, "B", 2.0), (T1, "B", 2.0)]


def test_catalog_keeps_the_latest_row_of_each_path(spark, tmp_path):
    from marketframe.operators.store import publish_catalog

    store = str(tmp_path / "store")
    at = dt.datetime(2026, 4, 1)
    publish_catalog(spark, store, _catalog(spark, [("a", None, 1, 10, at), ("b", None, 2, 20, at)]))
    publish_catalog(spark, store, _catalog(spark, [("b", "s3://x/b", None, 21, at), ("c", None, 3, 30, at)]),
                    deletes=spark.createDataFrame([("a",), ("c",)], "path string"))
    expected = {"b": (None, 21, "s3://x/b")}
    got = {r["path"]: (r["row_count"], r["file_size"], r["remote_uri"]) for r in read_catalog(spark, store).collect()}
    assert got == expected
    # a deleted path can come back
    publish_catalog(spark, store, _catalog(spark, [("a", None, 5, 50, at)]))
    got = {r["path"]: (r["row_count"], r["file_size"], r["remote_uri"]) for r in read_catalog(spark, store).collect()}
    assert got == {**expected, "a": (5, 50, None)}


def test_catalog_delete_of_an_earlier_row(spark, tmp_path):
    from marketframe.operators.store import publish_catalog

    store = str(tmp_path / "store")
    at = dt.datetime(2026, 4, 1)
    publish_catalog(spark, store, _catalog(spark, [("a", None, 1, 10, at), ("b", None, 2, 20, at)]))
    publish_catalog(spark, store, _catalog(spark, []), deletes=spark.createDataFrame([("b",)], "path string"))
    assert sorted(r["path"] for r in read_catalog(spark, store).collect()) == ["a"]
