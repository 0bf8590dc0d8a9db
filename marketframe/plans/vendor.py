"""Vendor import jobs over ``minute_aggs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.session import use_job_settings
from marketframe.sources import vendor as vnd
from marketframe.sources.tables import read_table

# Parsed vendor tickers, shared by the SQL below (DuckDB regexes are RE2).
PARSED_TICKERS_CTE = r"""t AS (
  SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS nt FROM minute_aggs),
p AS (
  SELECT *, regexp_full_match(nt, 'O:[A-Z0-9]+[0-9]{6}[CP][0-9]{8}') AND
            try_strptime('20' || regexp_extract(nt, '([0-9]{6})[CP][0-9]{8}$', 1), '%Y%m%d') IS NOT NULL AS valid,
            regexp_extract(nt, '^O:([A-Z0-9]+)[0-9]{6}[CP][0-9]{8}$', 1) AS root,
            CAST(try_strptime('20' || regexp_extract(nt, '([0-9]{6})[CP][0-9]{8}$', 1), '%Y%m%d') AS DATE) AS exp,
            CASE regexp_extract(nt, '([CP])[0-9]{8}$', 1) WHEN 'C' THEN 'CALL' ELSE 'PUT' END AS ctype,
            try_cast(regexp_extract(nt, '([0-9]{8})$', 1) AS BIGINT) / 1000.0 AS k
  FROM t)"""

BUILD_OPTION_CONTRACTS_SQL = f"""
WITH {PARSED_TICKERS_CTE}
SELECT DISTINCT nt AS ticker, valid, CASE WHEN valid THEN root END AS option_root,
       CASE WHEN valid THEN exp END AS expiration_date, CASE WHEN valid THEN ctype END AS contract_type,
       CASE WHEN valid THEN k END AS strike,
       CASE WHEN valid THEN root || ' ' || strftime(exp, '%Y-%m-%d') || ' ' || ctype || ' ' ||
            CASE WHEN k = floor(k) THEN CAST(CAST(k AS BIGINT) AS VARCHAR)
                 ELSE rtrim(CAST(CAST(k AS DECIMAL(11,3)) AS VARCHAR), '0') END END AS description
FROM p
"""


def build_option_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vendor tickers parsed into root, expiration, type and strike, plus rejects."""
    use_job_settings(spark)
    return vnd.build_option_contracts(read_table(spark, tables_dir, "minute_aggs"))


VENDOR_IMPORT_REJECTS_SQL = f"""
WITH {PARSED_TICKERS_CTE}
SELECT source_file, nt AS ticker, count(*) AS bad_rows FROM p WHERE NOT valid GROUP BY ALL
"""


def vendor_import_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report: malformed vendor tickers per source file."""
    use_job_settings(spark)
    return vnd.vendor_import_rejects(read_table(spark, tables_dir, "minute_aggs"))


IMPORT_OPTION_FLATFILES_SQL = f"""
WITH {PARSED_TICKERS_CTE}
SELECT root AS option_root, exp AS expiration_date, make_timestamp(CAST(window_start // 1000000000 AS BIGINT) * 1000000) AS sampled_at_utc,
       count(*) AS row_count, sum(volume) AS total_volume
FROM p WHERE valid AND root = 'SPX' GROUP BY ALL
"""


def import_option_flatfiles(spark: SparkSession, tables_dir: str, option_root: str = "SPX",
                            underlying: str = "$SPX") -> DataFrame:
    """Rows and volume per vendor snapshot of one exact root."""
    use_job_settings(spark)
    vnd.check_root_underlying(read_table(spark, tables_dir, "universe"), option_root, underlying)
    return vnd.count_vendor_snapshots(read_table(spark, tables_dir, "minute_aggs"), option_root)
