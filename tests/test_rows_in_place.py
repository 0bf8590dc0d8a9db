"""Jobs over large tables pick rows by a few keys without shuffling the rows."""

import pytest
from pyspark.sql import functions as F

from marketframe.operators.options import rows_of_write, stored_snapshots
from marketframe.operators.store import as_run_events, record_run_events, read_run_events
from marketframe.sources.tables import touched_rows


@pytest.fixture
def no_automatic_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUOTES = """select * from values
  ('p', 'A', date '2026-02-01', timestamp '2026-01-05 15:00:00', timestamp '2026-01-05 15:01:00', 'old'),
  ('p', 'A', date '2026-02-01', timestamp '2026-01-05 15:00:00', timestamp '2026-01-05 15:02:00', 'new'),
  ('p', 'A', date '2026-02-01', timestamp '2026-01-05 15:00:00', timestamp '2026-01-05 15:02:00', 'new'),
  ('p', 'A', date '2026-02-01', timestamp '2026-01-05 15:00:00', null, 'no time'),
  ('p', 'B', null, timestamp '2026-01-05 15:00:00', timestamp '2026-01-05 15:01:00', 'no expiration'),
  ('p', 'B', date '2026-02-01', timestamp '2026-01-05 15:00:00', timestamp '2026-01-05 15:01:00', 'only')
  as t(provider_name, option_root, expiration_date, sampled_at_utc, fetched_at, symbol)"""


def test_rows_of_a_write_stay_where_they_are(spark, no_automatic_broadcast):
    quotes = spark.sql(QUOTES)
    latest = rows_of_write(quotes)
    assert sorted(latest.collect()) == sorted(stored_snapshots(quotes).collect())
    assert sorted(r.symbol for r in latest.collect()) == ["new", "new", "only"]
    assert sorted(r.symbol for r in rows_of_write(quotes, "first").collect()) == ["old", "only"]
    assert "SortMergeJoin" not in plan_of(latest)


def test_rows_of_touched_partitions_stay_where_they_are(spark, no_automatic_broadcast):
    stored = spark.range(100).select("id", F.nullif(F.col("id") % 5, F.lit(0)).alias("part"))
    found = touched_rows(stored, spark.sql("select * from values (2L), (null) as t(part)"), ["part"])
    assert {r.part for r in found.collect()} == {2, None} and found.count() == 40
    assert "SortMergeJoin" not in plan_of(found)


def test_persisted_run_events_are_not_persisted_again(spark, tmp_path):
    event = spark.sql("select 1L as run_id, 1 as event_seq, timestamp '2026-01-05 15:00:00' as started_at, cast(null as timestamp) as finished_at")
    from marketframe.schemas import RUN_EVENT_SCHEMA
    whole = event.select(*[F.col(f.name) if f.name in event.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RUN_EVENT_SCHEMA.fields])
    rows = as_run_events(whole).persist()
    record_run_events(spark, str(tmp_path), rows)
    assert rows.is_cached and read_run_events(spark, str(tmp_path)).count() == 1
    rows.unpersist()
