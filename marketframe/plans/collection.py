"""Collection jobs: landed chain replies and vendor aggregates written into a snapshot store.

Each job writes into ``store_dir`` (a new folder in the shared folder when
not given) and returns the stored snapshot rows as read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketframe.operators import collection as col
from marketframe.operators.store import read_snapshots
from marketframe.plans.ingest import CHAIN_CONTRACTS_CTE
from marketframe.plans.vendor import PARSED_TICKERS_CTE
from marketframe.session import new_work_dir, use_job_settings
from marketframe.sources.tables import read_table

COLLECT_OPTION_CHAINS_SQL = f"""
WITH {CHAIN_CONTRACTS_CTE}
SELECT provider_name, root AS option_root, expiration_date, date_trunc('second', fetched_at) AS sampled_at_utc,
       c->>'$.putCall' AS contract_type, c->>'$.symbol' AS symbol, c->>'$.description' AS description,
       CAST(c->>'$.strikePrice' AS DOUBLE) AS strike,
       try_cast(substr(c->>'$.expirationDate', 1, 10) AS DATE) AS contract_expiration_date,
       CAST(c->>'$.mark' AS DOUBLE) AS mark, CAST(c->>'$.bid' AS DOUBLE) AS bid,
       CAST(c->>'$.bidSize' AS BIGINT) AS bid_size, CAST(c->>'$.ask' AS DOUBLE) AS ask,
       CAST(c->>'$.askSize' AS BIGINT) AS ask_size, CAST(c->>'$.last' AS DOUBLE) AS last,
       CAST(c->>'$.lastSize' AS BIGINT) AS last_size, CAST(c->>'$.openInterest' AS BIGINT) AS open_interest,
       CAST(c->>'$.totalVolume' AS BIGINT) AS total_volume, CAST(c->>'$.delta' AS DOUBLE) AS delta,
       CAST(c->>'$.gamma' AS DOUBLE) AS gamma, CAST(c->>'$.theta' AS DOUBLE) AS theta,
       CAST(c->>'$.vega' AS DOUBLE) AS vega, CAST(c->>'$.rho' AS DOUBLE) AS rho,
       CAST(c->>'$.volatility' AS DOUBLE) AS volatility, underlying_price
FROM rows
"""

COLLECTED_COLUMNS = ["provider_name", "option_root", "expiration_date", "sampled_at_utc", "contract_type", "symbol",
                     "description", "strike", "contract_expiration_date", "mark", "bid", "bid_size", "ask",
                     "ask_size", "last", "last_size", "open_interest", "total_volume", "delta", "gamma", "theta",
                     "vega", "rho", "volatility", "underlying_price"]


def collect_option_chains(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Landed chain replies stored as snapshots (same key replaced), with catalog and run-log entries."""
    use_job_settings(spark)
    store = store_dir or new_work_dir(spark, "option-store")
    col.collect_option_chains(spark, store, read_table(spark, tables_dir, "chain_payloads"))
    return read_snapshots(spark, store).select(*COLLECTED_COLUMNS)


IMPORT_VENDOR_OPTIONS_SQL = f"""
WITH {PARSED_TICKERS_CTE}
SELECT 'massive' AS provider_name, root AS option_root, exp AS expiration_date,
       make_timestamp(CAST(window_start // 1000000000 AS BIGINT) * 1000000) AS sampled_at_utc,
       ctype AS contract_type, nt AS symbol,
       root || ' ' || strftime(exp, '%Y-%m-%d') || ' ' || ctype || ' ' ||
       CASE WHEN k = floor(k) THEN CAST(CAST(k AS BIGINT) AS VARCHAR)
            ELSE rtrim(CAST(CAST(k AS DECIMAL(11,3)) AS VARCHAR), '0') END AS description,
       k AS strike, open, high, low, close, volume AS total_volume, transactions
FROM p WHERE valid AND root = 'SPXW'
"""

IMPORTED_COLUMNS = ["provider_name", "option_root", "expiration_date", "sampled_at_utc", "contract_type", "symbol",
                    "description", "strike", "open", "high", "low", "close", "total_volume", "transactions"]


def import_vendor_options(spark: SparkSession, tables_dir: str, option_root: str = "SPXW",
                          underlying: str = "$SPX", provider: str = "massive", force: bool = False,
                          store_dir: str | None = None) -> DataFrame:
    """Vendor minute aggregates of one root stored as snapshots; malformed tickers quarantined."""
    from marketframe.sources.vendor import check_root_underlying

    use_job_settings(spark)
    check_root_underlying(read_table(spark, tables_dir, "universe"), option_root, underlying)
    store = store_dir or new_work_dir(spark, "option-store")
    col.import_vendor_options(spark, store, read_table(spark, tables_dir, "minute_aggs"), option_root,
                              provider=provider, force=force)
    return read_snapshots(spark, store).select(*IMPORTED_COLUMNS)


CATALOG_CHAIN_REPLIES_SQL = r"""
WITH ok AS (SELECT DISTINCT ON (payload_id) *, regexp_replace(upper(trim(symbol)), '^\$', '') AS canon FROM chain_payloads
            WHERE json_valid(payload) AND (payload->>'$.status') = 'SUCCESS'),
u AS (SELECT provider_name, regexp_replace(upper(trim(symbol)), '^\$', '') AS canon, ordinal, option_root AS entry_root FROM universe),
served AS (SELECT ok.*, u.ordinal, CASE WHEN u.ordinal IS NULL THEN ok.option_root ELSE u.entry_root END AS root
           FROM ok LEFT JOIN u USING (provider_name, canon)),
counted AS (SELECT *, date_trunc('second', fetched_at) AS observed_at,
              regexp_replace(regexp_replace(regexp_replace(upper(trim(coalesce(nullif(trim(root), ''), symbol))), '^\$', ''),
                             '[^A-Z0-9^]+', '_', 'g'), '^_+|_+$', '', 'g') AS token,
              len(list_filter(list_concat(coalesce(json_extract_string(payload, '$.callExpDateMap.*.*[*].optionRoot'), []),
                                          coalesce(json_extract_string(payload, '$.putExpDateMap.*.*[*].optionRoot'), [])),
                              lambda r: coalesce(trim(root), '') = '' OR upper(r) = upper(root))) AS row_count
            FROM served),
named AS (SELECT *, coalesce(nullif(token, ''), 'SYMBOL') AS ticker FROM counted)
SELECT 'options/' || provider_name || '/' || strftime(timezone('UTC', observed_at), '%Y/%m/%d') || '/' || ticker || '_exp' || expiration_date
         || '_' || strftime(timezone('UTC', observed_at), '%Y-%m-%d_%H-%M-%S') || '.csv' AS path,
       provider_name, ticker, expiration_date, observed_at, row_count
FROM named
QUALIFY row_number() OVER (PARTITION BY provider_name, ticker, expiration_date, observed_at
                           ORDER BY fetched_at DESC, payload_id DESC, ordinal DESC NULLS LAST) = 1
"""


def catalog_chain_replies(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store and catalog every snapshot that landed chain replies give the configured universe, empty ones too."""
    use_job_settings(spark)
    rows = col.collect_universe_chains(spark, store_dir or new_work_dir(spark, "option-store"), read_table(spark, tables_dir, "chain_payloads"),
                                       read_table(spark, tables_dir, "universe"))
    return rows.select("path", "provider_name", "ticker", "expiration_date", F.col("first_observed_at").alias("observed_at"), "row_count")
