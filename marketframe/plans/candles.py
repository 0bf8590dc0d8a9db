"""Candle jobs over landed ``candle_bars`` and the ``universe`` lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketframe.operators import candle_gaps
from marketframe.operators import candles as cdl
from marketframe.schemas import CANDLE_VALUE_COLUMNS, SERIES_KEY
from marketframe.session import use_job_settings
from marketframe.sources.tables import read_table

# Canonical identity and the stored (winning) bar per key, shared by the SQL below.
CONFORMED_BARS_CTE = r"""conformed AS (
  SELECT * REPLACE (
    regexp_replace(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), '^\$', '') AS ticker,
    CASE lower(regexp_replace(frequency, '^\s+|\s+$', '', 'g'))
      WHEN 'minute' THEN '1min' WHEN '1m' THEN '1min' WHEN '5m' THEN '5min' WHEN '10m' THEN '10min'
      WHEN '15m' THEN '15min' WHEN '30m' THEN '30min' WHEN 'daily' THEN 'day' WHEN 'weekly' THEN 'week'
      WHEN 'monthly' THEN 'month' ELSE lower(regexp_replace(frequency, '^\s+|\s+$', '', 'g')) END AS frequency)
  FROM candle_bars),
stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider_name, ticker, frequency, datetime_utc
                                              ORDER BY fetched_at DESC, arrival_seq DESC) AS rn FROM conformed)
  WHERE rn = 1)"""


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_job_settings(spark)
    return read_table(spark, tables_dir, "candle_bars")


RECONCILE_CANDLES_SQL = f"""
WITH {CONFORMED_BARS_CTE}
SELECT provider_name, ticker, frequency, datetime_utc, open, high, low, close, volume, fetched_at FROM stored
"""


def reconcile_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per series and second, later fetches replacing earlier ones whole."""
    return cdl.reconcile_candles(_bars(spark, tables_dir))


LOAD_CANDLES_SQL = f"""
WITH {CONFORMED_BARS_CTE}
SELECT datetime_utc, timezone('America/New_York', datetime_utc) AS datetime_tz, open, high, low, close, volume,
       {{'dataset_type': 'candles', 'provider_name': provider_name, 'ticker': ticker, 'frequency': frequency}} AS metadata
FROM stored
WHERE provider_name = 'schwab' AND ticker = 'SPX' AND frequency = '1min'
  AND datetime_utc >= timezone('America/New_York', TIMESTAMP '2026-03-06 00:00:00')
  AND datetime_utc < timezone('America/New_York', TIMESTAMP '2026-03-10 00:00:00')
"""


def load_candles(spark: SparkSession, tables_dir: str, provider: str = "schwab", ticker: str = "$SPX",
                 frequency: str = "1min", start_date: str = "2026-03-06", end_date: str = "2026-03-09",
                 timezone: str = "America/New_York") -> DataFrame:
    """One stored series between two local calendar dates, with UTC and local times."""
    bars = cdl.stored_bars(_bars(spark, tables_dir))
    out = cdl.load_candles(bars, provider, ticker, frequency, start_date, end_date, timezone,
                           include_metadata=True, order="sample_time_asc")
    return out.select("datetime_utc", "datetime_tz", *CANDLE_VALUE_COLUMNS, "metadata")


LOAD_CANDLES_FOR_REQUESTS_SQL = f"""
WITH {CONFORMED_BARS_CTE},
req AS (
  SELECT ordinal, provider_name, regexp_replace(upper(trim(symbol)), '^\\$', '') AS ticker, unnest(frequencies) AS frequency
  FROM universe)
SELECT r.ordinal, r.provider_name, r.ticker, r.frequency, s.datetime_utc,
       timezone('America/Chicago', s.datetime_utc) AS datetime_tz, s.close, s.volume
FROM req r JOIN stored s USING (provider_name, ticker, frequency)
WHERE s.datetime_utc >= timezone('America/Chicago', TIMESTAMP '2026-03-06 00:00:00')
  AND s.datetime_utc < timezone('America/Chicago', TIMESTAMP '2026-03-10 00:00:00')
"""


def load_candles_for_requests(spark: SparkSession, tables_dir: str, start_date: str = "2026-03-06",
                              end_date: str = "2026-03-09", timezone: str = "America/Chicago") -> DataFrame:
    """Stored bars for every universe entry and frequency over local dates, in one request table."""
    bars = cdl.stored_bars(_bars(spark, tables_dir))
    requests = cdl.universe_requests(read_table(spark, tables_dir, "universe"))
    out = cdl.load_candles_for_requests(bars, requests, start_date, end_date, timezone)
    return out.select("ordinal", "provider_name", "ticker", "frequency", "datetime_utc", "datetime_tz", "close",
                      "volume")


FILTER_MARKET_SESSIONS_SQL = """
SELECT arrival_seq, datetime_utc, timezone('America/Chicago', datetime_utc) AS local_time
FROM candle_bars
WHERE isodow(timezone('America/Chicago', datetime_utc)) BETWEEN 1 AND 5
  AND hour(timezone('America/Chicago', datetime_utc)) * 60 + minute(timezone('America/Chicago', datetime_utc))
      BETWEEN 510 AND 900
"""


def filter_market_sessions(spark: SparkSession, tables_dir: str, timezone: str = "America/Chicago") -> DataFrame:
    """Landed bars inside the weekday session in local time, both ends inclusive by minute."""
    rows = cdl.filter_market_sessions(_bars(spark, tables_dir), "datetime_utc", timezone)
    return rows.select("arrival_seq", "datetime_utc", "local_time")


SUMMARIZE_CANDLE_SERIES_SQL = f"""
WITH {CONFORMED_BARS_CTE}
SELECT provider_name, ticker, frequency,
       coalesce(nullif(regexp_replace(regexp_replace(ticker, '[^A-Z0-9^]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'SYMBOL') AS storage_token,
       count(*) AS row_count,
       count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL) AS complete_rows,
       min(datetime_utc) AS first_observed_at, max(datetime_utc) AS last_observed_at
FROM stored GROUP BY provider_name, ticker, frequency
"""


def summarize_candle_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored series: bars, complete bars, first and last observation."""
    summary = cdl.summarize_candle_series(cdl.stored_bars(_bars(spark, tables_dir)))
    return summary.select(*SERIES_KEY, "storage_token", "row_count", "complete_rows", "first_observed_at",
                          "last_observed_at")


SEARCH_CANDLE_COVERAGE_SQL = f"""
WITH {CONFORMED_BARS_CTE},
s AS (SELECT provider_name, ticker, frequency, count(*) AS row_count, min(datetime_utc) AS first_at,
             max(datetime_utc) AS last_at FROM stored GROUP BY ALL)
SELECT *, CASE WHEN CAST(first_at AS DATE) <= DATE '2026-02-01' AND CAST(last_at AS DATE) >= DATE '2026-02-28'
               THEN 'full' ELSE 'partial' END AS coverage
FROM s WHERE NOT (CAST(last_at AS DATE) < DATE '2026-02-01' OR CAST(first_at AS DATE) > DATE '2026-02-28')
"""


def search_candle_coverage(spark: SparkSession, tables_dir: str, start_date: str = "2026-02-01",
                           end_date: str = "2026-02-28") -> DataFrame:
    """Each stored series labeled full or partial coverage of a UTC date range; disjoint ones dropped."""
    summary = cdl.summarize_candle_series(cdl.stored_bars(_bars(spark, tables_dir)))
    out = cdl.search_candle_coverage(summary, start_date, end_date)
    return out.select(*SERIES_KEY, "row_count", F.col("first_observed_at").alias("first_at"),
                      F.col("last_observed_at").alias("last_at"), "coverage")


CANDLES_AVAILABILITY_SQL = f"""
WITH {CONFORMED_BARS_CTE},
s AS (SELECT provider_name, ticker, frequency, count(*) AS n, min(datetime_utc) AS first_at,
             max(datetime_utc) AS last_at FROM stored GROUP BY ALL),
req AS (SELECT DISTINCT provider_name, regexp_replace(upper(trim(symbol)), '^\\$', '') AS ticker,
               unnest(frequencies) AS frequency FROM universe),
m AS (SELECT * FROM s WHERE NOT (CAST(last_at AS DATE) < DATE '2026-03-01' OR CAST(first_at AS DATE) > DATE '2026-03-31'))
SELECT r.provider_name, r.ticker, r.frequency, m.n IS NOT NULL AS available, coalesce(m.n, 0) AS sample_count,
       m.first_at AS earliest, m.last_at AS latest,
       CASE WHEN m.n IS NULL THEN NULL
            WHEN CAST(m.first_at AS DATE) <= DATE '2026-03-01' AND CAST(m.last_at AS DATE) >= DATE '2026-03-31' THEN 'full'
            ELSE 'partial' END AS coverage
FROM (SELECT DISTINCT * FROM req) r LEFT JOIN m USING (provider_name, ticker, frequency)
"""


def candles_availability(spark: SparkSession, tables_dir: str, start_date: str = "2026-03-01",
                         end_date: str = "2026-03-31") -> DataFrame:
    """For each universe entry and frequency: whether stored candles cover the dates, and the series size."""
    summary = cdl.summarize_candle_series(cdl.stored_bars(_bars(spark, tables_dir)))
    requests = cdl.universe_requests(read_table(spark, tables_dir, "universe"))
    return cdl.candles_availability(summary, requests, start_date, end_date)


NORMALIZE_INSTRUMENTS_SQL = r"""
SELECT DISTINCT provider_name, ticker AS raw_ticker, frequency AS raw_frequency,
  regexp_replace(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), '^\$', '') AS canonical_ticker,
  coalesce(nullif(regexp_replace(regexp_replace(regexp_replace(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), '^\$', ''),
           '[^A-Z0-9^]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'SYMBOL') AS storage_token,
  CASE lower(regexp_replace(frequency, '^\s+|\s+$', '', 'g'))
    WHEN '' THEN NULL
    WHEN 'minute' THEN '1min' WHEN '1m' THEN '1min' WHEN '5m' THEN '5min' WHEN '10m' THEN '10min'
    WHEN '15m' THEN '15min' WHEN '30m' THEN '30min' WHEN 'daily' THEN 'day' WHEN 'weekly' THEN 'week'
    WHEN 'monthly' THEN 'month' ELSE lower(regexp_replace(frequency, '^\s+|\s+$', '', 'g')) END AS frequency
FROM candle_bars
"""


def normalize_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical ticker, storage token and frequency per distinct raw identity of landed bars."""
    return cdl.normalize_instruments(_bars(spark, tables_dir))


REFRESH_CANDLE_STORE_SQL = rf"""
WITH {CONFORMED_BARS_CTE.replace("FROM candle_bars)", "FROM candle_bars)", 1)},
good AS (
  SELECT * FROM bar_payloads
  WHERE json_valid(payload) AND json_extract(payload, '$.error') IS NULL
    AND json_type(payload, CASE adapter WHEN 'schwab' THEN '$.candles' ELSE '$.bars' END) = 'ARRAY'),
arrs AS (
  SELECT *, CASE adapter WHEN 'schwab' THEN json_extract(payload, '$.candles[*]')
                         ELSE json_extract(payload, '$.bars[*]') END AS arr FROM good),
el AS (SELECT adapter, provider_name, symbol, frequency, fetched_at, unnest(arr) AS e,
              unnest(range(len(arr))) AS pos FROM arrs),
incoming AS (
  SELECT provider_name,
         regexp_replace(upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '^\$', '') AS ticker,
         CASE lower(regexp_replace(frequency, '^\s+|\s+$', '', 'g'))
           WHEN 'minute' THEN '1min' WHEN '1m' THEN '1min' WHEN '5m' THEN '5min' WHEN '10m' THEN '10min'
           WHEN '15m' THEN '15min' WHEN '30m' THEN '30min' WHEN 'daily' THEN 'day' WHEN 'weekly' THEN 'week'
           WHEN 'monthly' THEN 'month' ELSE lower(regexp_replace(frequency, '^\s+|\s+$', '', 'g')) END AS frequency,
         CASE adapter WHEN 'schwab' THEN epoch_ms(CAST(e->>'$.datetime' AS BIGINT))
              ELSE coalesce(try_strptime(e->>'$.time', '%Y%m%d %H:%M:%S'),
                            try_strptime(e->>'$.time', '%Y-%m-%dT%H:%M:%SZ')) END AS datetime_utc,
         CAST(e->>'$.open' AS DOUBLE) AS open, CAST(e->>'$.high' AS DOUBLE) AS high,
         CAST(e->>'$.low' AS DOUBLE) AS low, CAST(e->>'$.close' AS DOUBLE) AS close,
         CAST(e->>'$.volume' AS BIGINT) AS volume, 1 AS origin, fetched_at, pos AS seq
  FROM el),
allbars AS (
  SELECT provider_name, ticker, frequency, datetime_utc, open, high, low, close, volume, 0 AS origin, fetched_at,
         arrival_seq AS seq FROM conformed
  UNION ALL SELECT * FROM incoming)
SELECT provider_name, ticker, frequency, datetime_utc, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY provider_name, ticker, frequency, datetime_utc
                                   ORDER BY origin DESC, fetched_at DESC, seq DESC) AS rn FROM allbars)
WHERE rn = 1
"""


def refresh_candle_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Landed bars loaded into a candle store, then broker bar replies merged over them.

    Incoming bars beat stored ones; touched series are rewritten in time
    order and their catalog rows refreshed.  Returns the store's bars.
    """
    from marketframe.operators import candle_store as cs
    from marketframe.operators.store import publish_catalog
    from marketframe.session import new_work_dir
    from marketframe.sources.payloads import ingest_bar_payloads

    store = store_dir or new_work_dir(spark, "candle-store")
    publish_catalog(spark, store, cs.refresh_candle_store(spark, store, cs.landed_bars(_bars(spark, tables_dir))))
    replies = cs.reply_bars(ingest_bar_payloads(read_table(spark, tables_dir, "bar_payloads")))
    publish_catalog(spark, store, cs.refresh_candle_store(spark, store, replies))
    return cs.stored_bar_rows(cs.read_candle_store(spark, store))


MISSING_CANDLE_RANGES_SQL = f"""
WITH {CONFORMED_BARS_CTE},
steps AS (SELECT * FROM (VALUES ('1min', 1), ('5min', 5), ('10min', 10), ('15min', 15), ('30min', 30)) t(frequency, mins)),
found AS (SELECT DISTINCT provider_name, ticker, frequency, datetime_utc, mins FROM conformed JOIN steps USING (frequency)),
series AS (SELECT provider_name, ticker, frequency, mins, min(datetime_utc) AS lo, max(datetime_utc) AS hi FROM found GROUP BY ALL),
days AS (SELECT *, unnest(generate_series(CAST(lo AS DATE) - INTERVAL 1 DAY, CAST(hi AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
         FROM series),
expected AS (SELECT * EXCLUDE (d), timezone('America/Chicago', CAST(d AS TIMESTAMP) + INTERVAL 510 MINUTE
                                            + to_minutes(CAST(unnest(range(0, 390, mins)) AS INTEGER))) AS datetime_utc
             FROM days WHERE isodow(d) <= 5),
marked AS (SELECT e.*, f.datetime_utc IS NOT NULL AS present,
                  count(f.datetime_utc) OVER (PARTITION BY e.provider_name, e.ticker, e.frequency ORDER BY e.datetime_utc) AS run
           FROM expected e LEFT JOIN found f USING (provider_name, ticker, frequency, datetime_utc)
           WHERE e.datetime_utc BETWEEN e.lo AND e.hi)
SELECT provider_name, ticker, frequency, min(datetime_utc) AS first_missing, max(datetime_utc) AS last_missing, count(*) AS missing_bars
FROM marked WHERE NOT present GROUP BY provider_name, ticker, frequency, run
"""


def missing_candle_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session bars missing inside every intraday series, as ranges to fetch again."""
    return candle_gaps.missing_candle_ranges(_bars(spark, tables_dir))


PLAN_GAP_REQUESTS_SQL = MISSING_CANDLE_RANGES_SQL.replace("WITH ", "WITH RECURSIVE ", 1).rsplit("SELECT provider_name, ticker, frequency, min", 1)[0].rstrip() + """,
missing_days AS (SELECT provider_name, ticker, frequency, CAST(timezone('America/Chicago', datetime_utc) AS DATE) AS d, count(*) AS n,
                CASE WHEN provider_name <> 'ibkr' THEN 1000000 WHEN mins <= 10 THEN 6 WHEN mins = 15 THEN 20 ELSE 34 END AS span
         FROM marked WHERE NOT present GROUP BY ALL),
requests(provider_name, ticker, frequency, span, s) AS (
  SELECT provider_name, ticker, frequency, span, min(d) FROM missing_days GROUP BY ALL
  UNION ALL
  SELECT r.provider_name, r.ticker, r.frequency, r.span, min(d.d)
  FROM requests r JOIN missing_days d USING (provider_name, ticker, frequency) WHERE d.d - r.s >= r.span GROUP BY ALL)
SELECT provider_name, ticker, frequency, s AS start_date, max(d) AS end_date, CAST(sum(n) AS BIGINT) AS missing_bars
FROM requests r JOIN missing_days USING (provider_name, ticker, frequency) WHERE d >= s AND d - s < r.span GROUP BY ALL
"""


def plan_gap_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest broker requests that fetch every missing session bar, within each broker's longest span."""
    return candle_gaps.plan_gap_requests(_bars(spark, tables_dir))


ROLL_UP_CANDLES_SQL = f"""
WITH {CONFORMED_BARS_CTE},
minutes AS (SELECT * FROM stored WHERE frequency = '1min'),
periods AS (
  SELECT m.*, f.frequency AS period, time_bucket(to_minutes(CAST(f.mins AS INTEGER)), datetime_utc) AS start
  FROM minutes m, (VALUES ('5min', 5), ('10min', 10), ('15min', 15), ('30min', 30)) f(frequency, mins)
  UNION ALL
  SELECT *, 'day', timezone('America/Chicago', date_trunc('day', timezone('America/Chicago', datetime_utc))) FROM minutes)
SELECT provider_name, ticker, period AS frequency, start AS datetime_utc, arg_min(open, datetime_utc) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, datetime_utc) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM periods GROUP BY ALL
"""


def roll_up_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longer candles built from the stored 1-minute bars, for series only collected by the minute."""
    return cdl.roll_up_candles(_bars(spark, tables_dir))
