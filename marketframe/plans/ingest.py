"""Ingest jobs over landed broker replies (``bar_payloads``, ``chain_payloads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.session import use_job_settings
from marketframe.sources import payloads as pl
from marketframe.sources.tables import read_table

INGEST_BAR_PAYLOADS_SQL = """
WITH good AS (
  SELECT * FROM bar_payloads
  WHERE json_valid(payload) AND json_extract(payload, '$.error') IS NULL),
arrs AS (
  SELECT *, CASE adapter WHEN 'schwab' THEN json_extract(payload, '$.candles[*]')
                         ELSE json_extract(payload, '$.bars[*]') END AS arr
  FROM good
  WHERE json_type(payload, CASE adapter WHEN 'schwab' THEN '$.candles' ELSE '$.bars' END) = 'ARRAY'),
el AS (SELECT payload_id, adapter, provider_name, symbol, frequency, fetched_at,
              unnest(arr) AS e, unnest(range(len(arr))) AS pos FROM arrs)
SELECT payload_id, CAST(pos AS INTEGER) AS pos, provider_name, symbol, frequency, fetched_at,
       CASE adapter WHEN 'schwab' THEN epoch_ms(CAST(e->>'$.datetime' AS BIGINT))
            ELSE coalesce(try_strptime(e->>'$.time', '%Y%m%d %H:%M:%S'), try_strptime(e->>'$.time', '%Y-%m-%dT%H:%M:%SZ')) END AS datetime_utc,
       CAST(e->>'$.open' AS DOUBLE) AS open, CAST(e->>'$.high' AS DOUBLE) AS high,
       CAST(e->>'$.low' AS DOUBLE) AS low, CAST(e->>'$.close' AS DOUBLE) AS close,
       CAST(e->>'$.volume' AS BIGINT) AS volume
FROM el
"""


def ingest_bar_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars from landed bar replies of both adapters, tagged with their request."""
    use_job_settings(spark)
    out = pl.ingest_bar_payloads(read_table(spark, tables_dir, "bar_payloads"))
    return out.select("payload_id", "pos", "provider_name", "symbol", "frequency", "fetched_at", "datetime_utc",
                      "open", "high", "low", "close", "volume")


# Contracts of successful chain replies, shared by the SQL below.
CHAIN_CONTRACTS_CTE = r"""p AS (SELECT DISTINCT ON (payload_id) * FROM chain_payloads),
ok AS (SELECT * FROM p WHERE json_valid(payload) AND (payload->>'$.status') = 'SUCCESS'),
contracts AS (
  SELECT payload_id, provider_name, symbol AS requested_symbol, option_root AS requested_root, expiration_date,
         fetched_at, CAST(payload->>'$.underlyingPrice' AS DOUBLE) AS underlying_price,
         unnest(list_concat(coalesce(json_extract(payload, '$.callExpDateMap.*.*[*]'), []),
                            coalesce(json_extract(payload, '$.putExpDateMap.*.*[*]'), []))) AS c
  FROM ok),
rows AS (
  SELECT *, coalesce(requested_root, regexp_replace(upper(trim(requested_symbol)), '^\$', '')) AS root
  FROM contracts
  WHERE requested_root IS NULL OR upper(c->>'$.optionRoot') = upper(requested_root))"""

INGEST_CHAIN_PAYLOADS_SQL = f"""
WITH {CHAIN_CONTRACTS_CTE}
SELECT payload_id, root AS option_root, c->>'$.putCall' AS contract_type, c->>'$.symbol' AS symbol,
       c->>'$.description' AS description, CAST(c->>'$.strikePrice' AS DOUBLE) AS strike,
       c->>'$.optionRoot' AS contract_root, try_cast(substr(c->>'$.expirationDate', 1, 10) AS DATE) AS contract_expiration_date,
       CAST(c->>'$.bid' AS DOUBLE) AS bid, CAST(c->>'$.ask' AS DOUBLE) AS ask, CAST(c->>'$.mark' AS DOUBLE) AS mark,
       CAST(c->>'$.totalVolume' AS BIGINT) AS total_volume, CAST(c->>'$.openInterest' AS BIGINT) AS open_interest,
       CAST(c->>'$.delta' AS DOUBLE) AS delta, underlying_price
FROM rows
"""


def ingest_chain_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per contract of each successful chain reply, with the chain's underlying price."""
    use_job_settings(spark)
    out = pl.ingest_chain_payloads(read_table(spark, tables_dir, "chain_payloads"))
    return out.select("payload_id", "option_root", "contract_type", out["contract_symbol"].alias("symbol"),
                      "description", "strike", "contract_root", "contract_expiration_date", "bid", "ask", "mark",
                      "total_volume", "open_interest", "delta", "underlying_price")


PAYLOAD_FAILURES_SQL = """
WITH b AS (
  SELECT 'bar' AS kind, provider_name, CAST(fetched_at AS DATE) AS fetch_date,
         NOT json_valid(payload) OR json_extract(payload, '$.error') IS NOT NULL
           OR coalesce(json_type(payload, CASE adapter WHEN 'schwab' THEN '$.candles' ELSE '$.bars' END), '') <> 'ARRAY' AS failed,
         json_valid(payload) AND json_extract(payload, '$.error') IS NULL
           AND json_type(payload, CASE adapter WHEN 'schwab' THEN '$.candles' ELSE '$.bars' END) = 'ARRAY'
           AND json_array_length(payload, CASE adapter WHEN 'schwab' THEN '$.candles' ELSE '$.bars' END) = 0 AS empty
  FROM (SELECT DISTINCT ON (payload_id) * FROM bar_payloads)),
c AS (
  SELECT 'chain' AS kind, provider_name, CAST(fetched_at AS DATE) AS fetch_date,
         NOT json_valid(payload) OR coalesce(payload->>'$.status', '') <> 'SUCCESS' AS failed, false AS empty
  FROM (SELECT DISTINCT ON (payload_id) * FROM chain_payloads))
SELECT kind, provider_name, fetch_date, count(*) AS payloads, count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE empty) AS empty
FROM (SELECT * FROM b UNION ALL SELECT * FROM c) GROUP BY ALL
"""


def payload_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection health: replies that yield no data, by kind, provider and UTC day."""
    use_job_settings(spark)
    return pl.payload_failures(read_table(spark, tables_dir, "bar_payloads"),
                               read_table(spark, tables_dir, "chain_payloads"))


REFETCH_BAR_REQUESTS_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.error') IS NULL AND coalesce(json_array_length(payload,
              CASE adapter WHEN 'schwab' THEN '$.candles' WHEN 'ibkr' THEN '$.bars' ELSE '$.none' END), 0) > 0
            ELSE false END AS brings,
         row_number() OVER (PARTITION BY provider_name, adapter, symbol, frequency ORDER BY fetched_at DESC, payload_id DESC) AS n,
         trim(symbol) AS s, replace(upper(regexp_replace(symbol, '^\$', '')), '.', ' ') AS i
  FROM bar_payloads)
SELECT provider_name, adapter, symbol, frequency, fetched_at AS last_tried,
       CASE WHEN adapter = 'ibkr' THEN i
            WHEN upper(s) IN ('COMPX', 'DJX', 'MID', 'NDX', 'OEX', 'RUT', 'SPX', 'VIX', 'VIX9D', 'VIX1D', 'XSP') THEN '$' || s
            ELSE s END AS broker_symbol,
       CASE WHEN adapter = 'ibkr' THEN CASE WHEN i IN ('SPX', 'VIX', 'VIX9D', 'VIX1D', 'XSP', 'COR1M') THEN 'CBOE'
            WHEN i = 'NDX' THEN 'NASDAQ' WHEN i = 'RUT' THEN 'RUSSELL' ELSE 'SMART' END END AS exchange
FROM r WHERE n = 1 AND NOT brings
"""


def refetch_bar_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar requests to send again because their latest reply brought no bars, in their broker's own symbol."""
    use_job_settings(spark)
    return pl.refetch_bar_requests(read_table(spark, tables_dir, "bar_payloads"))
