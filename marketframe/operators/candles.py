"""Candle bars: identity, last-write-wins merge, loading by local dates, summaries.

A series is ``(provider_name, ticker, frequency)`` in canonical form and a bar
is one UTC second of a series.  Merges are aggregations keyed by the bar,
with a precedence struct deciding the winner, so they combine map-side, do
not depend on arrival order or batching, and re-applying them changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketframe.functions.symbols import canonical_ticker, frequency_label, storage_token_of_canonical
from marketframe.functions.times import local_day_bounds, utc_date, wall_clock
from marketframe.schemas import BAR_KEY, CANDLE_VALUE_COLUMNS, SERIES_KEY

# Precedence of a stored bar against an incoming one: incoming always wins.
STORED, INCOMING = 0, 1


def conform_bars(bars: DataFrame, strict: bool = True) -> DataFrame:
    """Canonical series identity on landed or stored bars (ticker and frequency)."""
    return (bars.withColumn("ticker", canonical_ticker("ticker"))
            .withColumn("frequency", frequency_label("frequency", strict)))


def with_precedence(bars: DataFrame, origin: int, order_cols: list[str]) -> DataFrame:
    """Attach ``_prec = (origin, *order_cols)``; the greatest precedence wins a bar."""
    return bars.withColumn("_prec", F.struct(F.lit(origin).alias("origin"),
                                             *[F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)]))


def merge_bars(*bars_with_prec: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Union bars and keep, per bar key, the whole row with the greatest ``_prec``.

    A later bar with null prices still replaces an earlier one.  The result
    keeps ``_prec`` so that it can be merged again (the store's own form).
    """
    carry = carry or CANDLE_VALUE_COLUMNS
    cols = BAR_KEY + carry + ["_prec"]
    union = bars_with_prec[0].select(*cols)
    for b in bars_with_prec[1:]:
        union = union.unionByName(b.select(*cols))
    won = union.groupBy(*BAR_KEY).agg(F.max_by(F.struct(*carry, "_prec"), "_prec").alias("w"))
    return won.select(*BAR_KEY, *[F.col(f"w.{c}").alias(c) for c in carry], F.col("w._prec").alias("_prec"))


def stored_bars(candle_bars: DataFrame) -> DataFrame:
    """One bar per series and second from landed bars: greatest fetched_at, then arrival_seq."""
    conformed = with_precedence(conform_bars(candle_bars), STORED, ["fetched_at", "arrival_seq"])
    return merge_bars(conformed, carry=CANDLE_VALUE_COLUMNS + ["fetched_at", "arrival_seq"])


def reconcile_candles(candle_bars: DataFrame) -> DataFrame:
    """Merged bars in canonical identity, the winning row whole."""
    return stored_bars(candle_bars).select(*BAR_KEY, *CANDLE_VALUE_COLUMNS, "fetched_at")


def refresh_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming bars into stored ones: any incoming bar beats any stored bar.

    ``stored`` carries ``fetched_at`` and ``arrival_seq``; ``incoming`` carries
    ``fetched_at`` and ``pos`` (its position in the reply).  Identity of both
    is conformed here.
    """
    s = with_precedence(conform_bars(stored), STORED, ["fetched_at", "arrival_seq"])
    i = with_precedence(conform_bars(incoming), INCOMING, ["fetched_at", "pos"])
    return merge_bars(s, i)


def load_candles(bars: DataFrame, provider: str, ticker: str, frequency: str, start_date, end_date,
                 timezone: str = "UTC", include_metadata: bool = False, order: str | None = None) -> DataFrame:
    """Stored bars of one series with ``datetime_utc`` in local ``[start 00:00, end+1 00:00)``.

    ``bars`` are stored bars in canonical identity.  The bounds are constant
    instants, so the filter reaches the scan; frequency selects a series and
    never resamples.
    """
    lo, hi = local_day_bounds(start_date, end_date, timezone)
    canon = bars.sparkSession.range(1).select(canonical_ticker(F.lit(ticker)), frequency_label(F.lit(frequency))).first()
    out = (bars.filter((F.col("provider_name") == provider) & (F.col("ticker") == canon[0])
                       & (F.col("frequency") == canon[1])
                       & (F.col("datetime_utc") >= lo) & (F.col("datetime_utc") < hi))
           .withColumn("datetime_tz", wall_clock("datetime_utc", timezone)))
    if include_metadata:
        out = out.withColumn("metadata", F.struct(F.lit("candles").alias("dataset_type"), F.col("provider_name"),
                                                  F.col("ticker"), F.col("frequency")))
    if order == "sample_time_asc":
        out = out.orderBy("datetime_utc")
    return out


def load_candles_for_requests(bars: DataFrame, requests: DataFrame, start_date, end_date,
                              timezone: str = "UTC") -> DataFrame:
    """Bars for a table of requests ``(ordinal, provider_name, ticker, frequency)`` over local days.

    Each request keeps its own ordinal, so repeated requests each return rows.
    The join is an equi-join on the series; Spark broadcasts the request
    table when its measured size allows and shuffles otherwise.
    """
    lo, hi = local_day_bounds(start_date, end_date, timezone)
    scoped = bars.filter((F.col("datetime_utc") >= lo) & (F.col("datetime_utc") < hi))
    req = requests.select("ordinal", "provider_name", "ticker", "frequency")
    return (req.join(scoped, SERIES_KEY, "inner")
            .withColumn("datetime_tz", wall_clock("datetime_utc", timezone)))


def session_filter(ts_col: str, timezone: str, windows) -> F.Column:
    """True when an instant's local weekday and minute fall in any session window.

    ``windows`` holds ``(weekdays, "HH:MM", "HH:MM")`` with weekdays 0=Monday;
    both ends are inclusive by minute, so 15:00:59 is inside a window ending 15:00.
    """
    local = wall_clock(ts_col, timezone)
    minute = F.hour(local) * 60 + F.minute(local)
    cond = F.lit(False)
    for days, start, end in windows:
        sh, sm = (int(x) for x in start.split(":"))
        eh, em = (int(x) for x in end.split(":"))
        cond = cond | (F.weekday(local).isin(*days) & minute.between(sh * 60 + sm, eh * 60 + em))
    return cond


WEEKDAY_SESSION = [((0, 1, 2, 3, 4), "08:30", "15:00")]


def filter_market_sessions(rows: DataFrame, ts_col: str = "datetime_utc", timezone: str = "America/Chicago",
                           windows=WEEKDAY_SESSION) -> DataFrame:
    """Rows whose instant falls in a session window, with the local time added."""
    return (rows.filter(session_filter(ts_col, timezone, windows))
            .withColumn("local_time", wall_clock(ts_col, timezone)))


def summarize_candle_series(bars: DataFrame) -> DataFrame:
    """Per series: stored bars, complete bars, first and last observation, storage token."""
    complete = F.lit(True)
    for c in CANDLE_VALUE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return (bars.groupBy(*SERIES_KEY)
            .agg(F.count(F.lit(1)).alias("row_count"), F.count(F.when(complete, 1)).alias("complete_rows"),
                 F.min("datetime_utc").alias("first_observed_at"), F.max("datetime_utc").alias("last_observed_at"))
            .withColumn("storage_token", storage_token_of_canonical(F.col("ticker"))))


def coverage_label(first_at, last_at, start_date, end_date) -> F.Column:
    """``full``, ``partial`` or null (disjoint) by comparing UTC dates with a request.

    A missing bound takes the series' own date on that side.
    """
    first_d, last_d = utc_date(first_at), utc_date(last_at)
    start = F.lit(start_date).cast("date") if start_date is not None else first_d
    end = F.lit(end_date).cast("date") if end_date is not None else last_d
    disjoint = first_d.isNull() | (last_d < start) | (first_d > end)
    return (F.when(disjoint, F.lit(None).cast("string"))
            .when((first_d <= start) & (last_d >= end), F.lit("full")).otherwise(F.lit("partial")))


def search_candle_coverage(summary: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Label each series ``full`` or ``partial``; ``all`` without bounds; disjoint series dropped."""
    if start_date is None and end_date is None:
        return summary.withColumn("coverage", F.when(F.col("row_count") > 0, F.lit("all")))\
            .filter(F.col("coverage").isNotNull())
    label = coverage_label(F.col("first_observed_at"), F.col("last_observed_at"), start_date, end_date)
    return summary.withColumn("coverage", label).filter(F.col("coverage").isNotNull())


def candles_availability(summary: DataFrame, requests: DataFrame, start_date, end_date) -> DataFrame:
    """Per distinct request: whether a series overlaps the days, its size and span, coverage.

    Counts and times cover the whole series, not only the requested days.
    """
    label = coverage_label(F.col("first_observed_at"), F.col("last_observed_at"), start_date, end_date)
    matched = summary.withColumn("_cov", label).filter(F.col("_cov").isNotNull())
    req = requests.select(*SERIES_KEY).distinct()
    joined = req.join(matched, SERIES_KEY, "left")
    return (joined.groupBy(*SERIES_KEY)
            .agg(F.count("_cov").alias("_n"), F.sum("row_count").alias("_rows"),
                 F.min("first_observed_at").alias("earliest"), F.max("last_observed_at").alias("latest"),
                 F.bool_and(F.col("_cov") == "full").alias("_all_full"))
            .select(*SERIES_KEY, (F.col("_n") > 0).alias("available"),
                    F.coalesce("_rows", F.lit(0)).cast("long").alias("sample_count"), "earliest", "latest",
                    F.when(F.col("_n") > 0, F.when(F.col("_all_full"), "full").otherwise("partial"))
                    .alias("coverage")))


def normalize_instruments(bars: DataFrame, ticker_col: str = "ticker", frequency_col: str = "frequency",
                          provider_col: str = "provider_name") -> DataFrame:
    """Canonical ticker, storage token and frequency per distinct raw identity."""
    raw = (bars.select(F.col(provider_col).alias("provider_name"), F.col(ticker_col).alias("raw_ticker"),
                       F.col(frequency_col).alias("raw_frequency")).distinct())
    canon = canonical_ticker("raw_ticker")
    return raw.select("provider_name", "raw_ticker", "raw_frequency", canon.alias("canonical_ticker"),
                      storage_token_of_canonical(canon).alias("storage_token"),
                      frequency_label("raw_frequency").alias("frequency"))


def universe_requests(universe: DataFrame) -> DataFrame:
    """Universe entries exploded by frequency, in canonical identity, with their ordinal."""
    return (universe.select("ordinal", "provider_name", "symbol", F.explode("frequencies").alias("frequency"))
            .select("ordinal", "provider_name", "symbol", canonical_ticker("symbol").alias("ticker"),
                    frequency_label("frequency").alias("frequency")))


ROLLED_FREQUENCIES = {"5min": 5, "10min": 10, "15min": 15, "30min": 30}


def roll_up_candles(bars: DataFrame, timezone: str = "America/Chicago") -> DataFrame:
    """Candles of 5, 10, 15 and 30 minutes and of local days from the stored 1-minute bars.

    Minute bars are added up to 5 minutes first; all longer periods start from
    those.  ``open`` and ``close`` come from the first and last bar that have one, and ``bars`` counts the minute bars.
    """
    series = ["provider_name", "ticker"]
    minutes = stored_bars(bars.filter(frequency_label("frequency", strict=False) == "1min"))

    def start_of(width: int) -> F.Column:
        micros = F.unix_micros("datetime_utc")
        return F.timestamp_micros(micros - F.pmod(micros, F.lit(width * 60_000_000)))

    def timed(c: str) -> F.Column:
        return F.when(F.col(c).isNotNull(), F.struct(F.col("datetime_utc").alias("at"), F.col(c).alias("price")))

    fives = minutes.groupBy(*series, start_of(5).alias("datetime_utc")).agg(
        F.min(timed("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max(timed("close")).alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))
    # A UTC offset is a whole number of 5 minutes, so no 5-minute period spans two local days.
    midnight = F.to_utc_timestamp(F.date_trunc("day", F.from_utc_timestamp("datetime_utc", timezone)), timezone)
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("frequency"), start_of(width).alias("start")) for name, width in ROLLED_FREQUENCIES.items()],
                                F.struct(F.lit("day").alias("frequency"), midnight.alias("start"))))
    rolled = fives.select("*", periods.alias("period")).groupBy(*series, "period").agg(
        F.min("open").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("close").alias("close"),
        F.sum("volume").alias("volume"), F.sum("bars").alias("bars"))
    return rolled.select(*series, "period.frequency", F.col("period.start").alias("datetime_utc"), F.col("open.price").alias("open"), "high", "low",
                         F.col("close.price").alias("close"), "volume", "bars")
