"""Gaps in stored intraday series: which session bars are missing, as ranges to fetch again.

Session bars are numbered: the bars of one frequency that start inside the
sessions get consecutive numbers across nights and weekends.  A gap is then
a jump between the numbers of two neighbouring stored bars, so no table of
expected bars is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import Window

from marketframe.functions.symbols import FREQUENCY_SECONDS, INTRADAY_FREQUENCIES
from marketframe.operators.candles import conform_bars
from marketframe.operators.catalog import IBKR_CHUNK_DAYS
from marketframe.schemas import SERIES_KEY

SECOND = 1_000_000
DAY = 86_400 * SECOND
FIRST_MONDAY = 4  # days from 1970-01-01 to the first Monday


def _whole(x: Column, y: Column) -> Column:
    """Whole quotient of two whole numbers, rounded down."""
    return ((x - F.pmod(x, y)) / y).cast("long")


def _session_seconds(opens: str, closes: str) -> tuple[int, int]:
    return tuple(int(t[:2]) * 3600 + int(t[3:]) * 60 for t in (opens, closes))


def _calendar_day(session_day: Column) -> Column:
    """Days from 1970-01-01 to a session day, which are numbered without weekends."""
    return _whole(session_day, F.lit(5)) * 7 + F.pmod(session_day, F.lit(5)) + FIRST_MONDAY


def missing_bar_numbers(bars: DataFrame, timezone: str = "America/Chicago", opens: str = "08:30", closes: str = "15:00") -> DataFrame:
    """Runs of missing session bars per intraday series, by the numbers of their ``first`` and ``last`` bar.

    Bars are expected Monday to Friday, every frequency step from ``opens``
    until before ``closes`` local time, between the first and the last bar of
    the series (whatever their time of day).  A stored bar counts even when
    its prices are null.  Bars of one series and day meet in one row of at most a day's
    session bars; only those rows are ordered by series.
    """
    open_s, close_s = _session_seconds(opens, closes)
    seconds = F.create_map(*[F.lit(x) for f in INTRADAY_FREQUENCIES for x in (f, FREQUENCY_SECONDS[f])])
    step = F.try_element_at(seconds, F.col("frequency")) * F.lit(SECOND)
    per_day = F.ceil(F.lit((close_s - open_s) * SECOND) / step)
    local = F.unix_micros(F.from_utc_timestamp("datetime_utc", timezone))
    bars = (conform_bars(bars.filter(F.col("datetime_utc").isNotNull()), strict=False)
            .filter(F.col("frequency").isin(*INTRADAY_FREQUENCIES))
            .select(*SERIES_KEY, step.alias("step"), per_day.alias("per_day"), local.alias("local"))
            .withColumn("day", _whole(F.col("local"), F.lit(DAY)) - FIRST_MONDAY)
            .withColumn("weekday", F.pmod("day", F.lit(7)))
            .withColumn("since_open", F.pmod("local", F.lit(DAY)) - F.lit(open_s * SECOND)))

    # Number of the day's first session bar; a weekend day has none and takes the next Monday's.
    base = (_whole(F.col("day"), F.lit(7)) * 5 + F.least("weekday", F.lit(5))) * F.col("per_day")
    in_week = F.col("weekday") < 5

    def started(rounded: Column) -> Column:
        return base + F.when(in_week, F.greatest(F.lit(0), F.least(rounded, F.col("per_day")))).otherwise(0)

    up_to = started(_whole(F.col("since_open"), F.col("step")) + 1)      # session bars starting at or before it
    before = started(-_whole(-F.col("since_open"), F.col("step")))       # session bars starting before it
    days = bars.groupBy(*SERIES_KEY, "step", "per_day", "day").agg(
        F.min(up_to).alias("first_after"), F.max(before).alias("last_before"),
        F.sort_array(F.collect_set(F.when(up_to > before, before))).alias("stored"))

    series = Window.partitionBy(*SERIES_KEY)
    in_order = series.orderBy("day")
    is_last = F.lead("day").over(in_order).isNull()
    previous = F.coalesce(F.max(F.array_max("stored")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                          F.min("first_after").over(series) - 1)
    points = F.concat(F.array(previous), F.col("stored"),
                      F.when(is_last, F.array("last_before")).otherwise(F.array().cast("array<bigint>")))
    pairs = F.arrays_zip(F.col("points").alias("a"), F.slice("points", F.lit(2), F.size("points")).alias("b"))
    return (days.withColumn("points", points)
            .select(*SERIES_KEY, "step", "per_day",
                    F.explode(F.filter(pairs, lambda p: p["b"] - p["a"] > 1)).alias("gap"))
            .select(*SERIES_KEY, "step", "per_day", (F.col("gap.a") + 1).alias("first"),
                    (F.col("gap.b") - 1).alias("last")))


def missing_candle_ranges(bars: DataFrame, timezone: str = "America/Chicago", opens: str = "08:30",
                          closes: str = "15:00") -> DataFrame:
    """Longest runs of missing session bars per intraday series: first and last start, and their number."""
    gaps = missing_bar_numbers(bars, timezone, opens, closes)
    open_s, _ = _session_seconds(opens, closes)

    def start_of(number: Column) -> Column:
        local_start = (_calendar_day(_whole(number, F.col("per_day"))) * F.lit(DAY) + F.lit(open_s * SECOND)
                       + F.pmod(number, F.col("per_day")) * F.col("step"))
        return F.to_utc_timestamp(F.timestamp_micros(local_start), timezone)

    return gaps.select(*SERIES_KEY, start_of(F.col("first")).alias("first_missing"),
                       start_of(F.col("last")).alias("last_missing"),
                       (F.col("last") - F.col("first") + 1).alias("missing_bars"))


# Longest span of one request in calendar days, by broker and frequency; others take any span.
REQUEST_DAYS = {"ibkr": IBKR_CHUNK_DAYS}


def pack_requests(days: Column, span: Column) -> Column:
    """The fewest requests that cover all ``days`` (sorted ``day``, ``missing``), each at most ``span`` days long (null: any).

    Each request starts on the first day still uncovered, so no smaller number of requests can cover them.
    """
    request = "struct<start_day:bigint,end_day:bigint,missing_bars:bigint>"

    def add(done: Column, day: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        fits = (F.size(done) > 0) & (span.isNull() | (day["day"] < last["start_day"] + span))
        longer = F.struct(last["start_day"].alias("start_day"), day["day"].alias("end_day"), (last["missing_bars"] + day["missing"]).alias("missing_bars"))
        new = F.struct(day["day"].alias("start_day"), day["day"].alias("end_day"), day["missing"].alias("missing_bars"))
        return F.when(fits, F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(new)))

    return F.aggregate(days, F.array().cast(f"array<{request}>"), add)


def plan_gap_requests(bars: DataFrame, request_days: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """The fewest broker requests that fetch every missing session bar, with the missing bars each covers.

    A request covers whole local dates of one series, within its broker's
    longest span.  A series' days with missing bars meet in one row.
    """
    gaps = missing_bar_numbers(bars)
    per_day = F.col("per_day")
    day = F.explode(F.sequence(_whole(F.col("first"), per_day), _whole(F.col("last"), per_day)))
    missing = F.least("last", (F.col("session_day") + 1) * per_day - 1) - F.greatest("first", F.col("session_day") * per_day) + 1
    days = (gaps.select("*", day.alias("session_day")).groupBy(*SERIES_KEY, "session_day").agg(F.sum(missing).alias("missing"))
            .groupBy(*SERIES_KEY).agg(F.sort_array(F.collect_list(F.struct(_calendar_day(F.col("session_day")).alias("day"), "missing"))).alias("days")))
    spans = [(p, f, n) for p, by_frequency in (request_days or REQUEST_DAYS).items() for f, n in by_frequency.items()]
    span = F.lit(None).cast("int")
    for provider, frequency, n in spans:
        span = F.when((F.col("provider_name") == provider) & (F.col("frequency") == frequency), n).otherwise(span)
    requests = days.withColumn("span", span).select(*SERIES_KEY, F.explode(pack_requests(F.col("days"), F.col("span"))).alias("r"))
    return requests.select(*SERIES_KEY, F.date_from_unix_date(F.col("r.start_day").cast("int")).alias("start_date"),
                           F.date_from_unix_date(F.col("r.end_day").cast("int")).alias("end_date"), "r.missing_bars")
