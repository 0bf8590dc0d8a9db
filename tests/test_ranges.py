"""Members on many dates, index changes and request planning against plain computations."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketframe.operators import membership
from marketframe.operators.candle_gaps import pack_requests
from marketframe.plans.membership import build_ticker_dimension

DAY0 = dt.date(2020, 1, 1)
SCHEMA = "index_code string, ticker string, start_date date, end_date date"


def _memberships(spark, rng, n=300):
    """Made-up merged intervals: a ticker's later interval starts at least two days after the one before."""
    rows = []
    for i in range(n):
        at = rng.randrange(-200, 400)
        while at < 900:
            end = at + rng.choice([0, 1, 30, 400])
            is_open = rng.random() < 0.2
            rows.append((f"I{i % 3}", f"T{i}", DAY0 + dt.timedelta(at), None if is_open else DAY0 + dt.timedelta(end)))
            if is_open:
                break
            at = end + rng.randrange(2, 300)
    return rows, spark.createDataFrame(rows, SCHEMA)


def _on(rows, day):
    return {(code, t) for code, t, start, end in rows if start <= day and (end is None or end >= day)}


def test_members_on_many_dates_equal_single_dates(spark):
    rng = random.Random(1)
    rows, memberships = _memberships(spark, rng)
    days = [DAY0 + dt.timedelta(rng.randrange(1000)) for _ in range(200)]
    dates = spark.createDataFrame([(d,) for d in [*days, days[0], None]], "as_of date")
    found = membership.members_on_dates(memberships, dates)
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()
    got = {}
    for r in found.collect():
        got.setdefault(r.as_of, []).append((r.index_code, r.ticker, r.member_count))
    for day in set(days):
        members = _on(rows, day)
        size = {code: sum(c == code for c, _ in members) for code, _ in members}
        assert sorted(got.get(day, [])) == sorted((code, t, size[code]) for code, t in members)
    assert membership.members_on_dates(memberships, dates.where("as_of is null")).count() == 0
    one = membership.members_on_dates(memberships, dates.where(F.col("as_of") == days[0])).drop("as_of").collect()
    assert sorted(one) == sorted(membership.members_as_of(memberships, days[0]).collect())


def test_replaying_changes_gives_the_members(spark):
    rows, memberships = _memberships(spark, random.Random(2), 60)
    members = {}
    for r in membership.index_change_history(memberships).orderBy("index_code", "change_date").collect():
        own = members.setdefault(r.index_code, set())
        own -= set(r.departed)
        own |= set(r.joined)
        assert own == {t for code, t in _on(rows, r.change_date) if code == r.index_code} and r.member_count == len(own)


def test_no_smaller_set_of_requests_covers_the_days(spark):
    rng = random.Random(3)
    cases = [(i, sorted(rng.sample(range(40), rng.randrange(1, 15))), rng.choice([1, 3, 6, 20, None])) for i in range(80)]
    rows = spark.createDataFrame([(i, [(d, 2) for d in days], span) for i, days, span in cases],
                                 "i int, days array<struct<day:bigint,missing:bigint>>, span int")
    for r in rows.select("i", pack_requests(F.col("days"), F.col("span")).alias("requests")).collect():
        _, days, span = cases[r.i]
        fewest = [0]  # fewest requests for the first k days, by trying every last request
        for k in range(1, len(days) + 1):
            fewest.append(min(1 + fewest[j] for j in range(k) if span is None or days[k - 1] - days[j] < span))
        assert len(r.requests) == fewest[-1]
        covered = [d for q in r.requests for d in days if q.start_day <= d <= q.end_day]
        assert covered == days and sum(q.missing_bars for q in r.requests) == 2 * len(days)


def test_a_ticker_without_status_fails_the_dimension(spark, tmp_path):
    spark.createDataFrame([("AA", "Made-up Inc", None, None, None, None, None, None)], "symbol string, security string, gics_sector string, gics_sub_industry string, "
                          "headquarters_location string, date_added string, cik string, founded string").write.parquet(str(tmp_path / "constituents.parquet"))
    spark.createDataFrame([(1, "BB", DAY0, None, "active", None)], "line_no long, ticker string, first_start date, last_end date, status string, "
                          "new_ticker string").write.parquet(str(tmp_path / "ticker_status.parquet"))
    with pytest.raises(membership.MissingStatusError, match="AA"):
        build_ticker_dimension(spark, str(tmp_path))
    assert build_ticker_dimension(spark, str(tmp_path), missing_status="keep").first().status is None
