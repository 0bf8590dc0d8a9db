"""Partitioned upserts: new keys are appended, only partitions with replaced keys are rewritten."""

import datetime as dt
import os

from pyspark.sql import types as T

from marketframe.sources.tables import read_or_empty, upsert_partitions

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                       T.StructField("day", T.DateType())])
D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def _files(path, day):
    folder = os.path.join(path, f"day={day.isoformat()}")
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _rows(spark, path):
    return sorted(tuple(r) for r in read_or_empty(spark, path, SCHEMA).collect())


def test_appends_new_keys_and_rewrites_only_replaced_partitions(spark, tmp_path):
    path = str(tmp_path / "t")

    def upsert(rows):
        upsert_partitions(spark.createDataFrame(rows, SCHEMA), path, ["day"], ["k", "day"], SCHEMA)

    upsert([("a", 1, D1), ("b", 2, D1)])
    day1 = _files(path, D1)
    upsert([("c", 3, D2)])
    assert _files(path, D1) == day1
    upsert([("a", 10, D1), ("a", 11, D1)])
    assert _files(path, D1) != day1
    expected = [("a", 10, D1), ("a", 11, D1), ("b", 2, D1), ("c", 3, D2)]
    assert _rows(spark, path) == expected
    day2 = _files(path, D2)
    upsert([("a", 10, D1), ("a", 11, D1)])
    assert _rows(spark, path) == expected and _files(path, D2) == day2


def test_rows_at_hand_are_not_kept_twice(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("a", 1, D1), ("b", 2, D2)], SCHEMA).persist()
    kept, persist = [], type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    upsert_partitions(rows, str(tmp_path / "t"), ["day"], ["k", "day"], SCHEMA)
    assert not kept and rows.is_cached
    assert _rows(spark, str(tmp_path / "t")) == [("a", 1, D1), ("b", 2, D2)]
    rows.unpersist()
