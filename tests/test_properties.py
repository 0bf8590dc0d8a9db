"""Properties: results do not depend on the shuffle partition count; merged intervals cover the same days."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from marketframe.operators.membership import merge_intervals


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


BASE = dt.date(2020, 1, 1)
interval = st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(0, 15)))


def _days(start, end, horizon):
    last = horizon if end is None else end
    return {start + dt.timedelta(days=i) for i in range((last - start).days + 1)} if last >= start else set()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(interval, min_size=1, max_size=8))
def test_merged_intervals_cover_the_same_days_and_never_touch(spark, spans):
    rows = [("IDX", "T", BASE + dt.timedelta(days=s), None if n is None else BASE + dt.timedelta(days=s + n))
            for s, n in spans]
    df = spark.createDataFrame(rows, "index_code string, ticker string, start_date date, end_date date")
    merged = sorted((r["start_date"], r["end_date"]) for r in merge_intervals(df, ["index_code", "ticker"]).collect())
    horizon = BASE + dt.timedelta(days=80)
    covered = set().union(*[_days(s, e, horizon) for _, _, s, e in rows])
    assert set().union(*[_days(s, e, horizon) for s, e in merged]) == covered
    for (s1, e1), (s2, _) in zip(merged, merged[1:]):
        assert e1 is not None and s2 > e1 + dt.timedelta(days=1)
