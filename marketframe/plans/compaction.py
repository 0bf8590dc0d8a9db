"""Compaction jobs over ``option_quotes``: concatenated days, day summaries, written days, typed export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketframe.operators import compaction as cmp
from marketframe.operators.day_files import read_day_files
from marketframe.plans.options import STORED_SNAPSHOTS_CTE
from marketframe.operators.store import publish_catalog
from marketframe.session import new_work_dir, use_job_settings
from marketframe.sources.tables import read_table


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_job_settings(spark)
    return read_table(spark, tables_dir, "option_quotes")


COMPACT_OPTION_SNAPSHOTS_SQL = f"""
WITH {STORED_SNAPSHOTS_CTE}
SELECT CAST(sampled_at_utc AS DATE) AS sample_date,
       row_number() OVER (PARTITION BY CAST(sampled_at_utc AS DATE)
                          ORDER BY sampled_at_utc, expiration_date, contract_type, strike, symbol,
                                   mark NULLS FIRST, bid NULLS FIRST, ask NULLS FIRST) AS ord,
       sampled_at_utc AS sampled_at, expiration_date, contract_type, symbol, strike, mark, bid, ask
FROM stored
WHERE provider_name = 'schwab' AND option_root = 'SPXW'
  AND sampled_at_utc >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND sampled_at_utc < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""


def compact_option_snapshots(spark: SparkSession, tables_dir: str, provider: str = "schwab",
                             option_root: str = "SPXW", start_date: str = "2026-03-02",
                             end_date: str = "2026-03-31") -> DataFrame:
    """One root's stored snapshots concatenated per UTC day in sample-time order, numbered per day."""
    rows = cmp.day_rows(cmp.scope(_quotes(spark, tables_dir), provider, option_root, start_date, end_date))
    return (cmp.number_rows(rows, tie_break=["contract_type", "strike", "symbol", "mark", "bid", "ask"])
            .select("sample_date", "ord", "sampled_at", "expiration_date", "contract_type", "symbol", "strike",
                    "mark", "bid", "ask"))


SUMMARIZE_COMPACTED_DAYS_SQL = f"""
WITH {STORED_SNAPSHOTS_CTE},
d AS (SELECT provider_name, option_root, CAST(sampled_at_utc AS DATE) AS sample_date, count(*) AS row_count,
             count(DISTINCT (expiration_date, sampled_at_utc)) AS source_file_count,
             min(sampled_at_utc) AS first_sampled_at, max(sampled_at_utc) AS last_sampled_at
      FROM stored GROUP BY ALL)
SELECT provider_name, option_root, sample_date, f.storage_format, row_count, source_file_count, first_sampled_at,
       last_sampled_at, 'ready_local' AS artifact_status
FROM d, (VALUES ('csv'), ('parquet')) f(storage_format)
"""


def summarize_compacted_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider, root, UTC day and output format: rows, snapshots, sample span, status."""
    return cmp.summarize_compacted_days(_quotes(spark, tables_dir))


COMPACT_OPTION_DAYS_SQL = f"""
WITH {STORED_SNAPSHOTS_CTE}
SELECT provider_name, option_root, CAST(sampled_at_utc AS DATE) AS sample_date, sampled_at_utc AS sampled_at,
       expiration_date, contract_type, symbol, strike, contract_expiration_date, mark, bid, ask, total_volume,
       underlying_price
FROM stored
"""

COMPACTED_DAY_COLUMNS = ["provider_name", "option_root", "sample_date", "sampled_at", "expiration_date",
                         "contract_type", "symbol", "strike", "contract_expiration_date", "mark", "bid", "ask",
                         "total_volume", "underlying_price"]


def compact_option_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        mixed_layouts: str = "allow") -> DataFrame:
    """Every provider, root and UTC day of stored snapshots written as CSV and Parquet, with catalog rows.

    The catalog rows go to the catalog of the store ``out_dir``; the compacted
    rows are returned as read back from the Parquet copy.  Days that mix
    snapshot layouts are compacted like all others unless ``mixed_layouts``
    says ``fail`` or ``skip``.
    """
    out = out_dir or new_work_dir(spark, "compacted")
    catalog = cmp.compact_option_days(spark, _quotes(spark, tables_dir), out, mixed_layouts=mixed_layouts)
    publish_catalog(spark, out, catalog)
    written = catalog.select(F.concat(F.lit(f"{out}/"), "path").alias("absolute_path")).where("absolute_path like '%.parquet'")
    return read_day_files(written, cmp.COMPACTED_SCHEMA).select(*COMPACTED_DAY_COLUMNS)


EXPORT_COMPACTED_OPTIONS_SQL = rf"""
WITH {STORED_SNAPSHOTS_CTE}
SELECT provider_name, option_root, CAST(sampled_at_utc AS DATE) AS sample_date, sampled_at_utc AS sampled_at,
       expiration_date, nullif(regexp_replace(contract_type, '^\s+|\s+$', '', 'g'), '') AS contract_type,
       nullif(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '') AS symbol,
       nullif(regexp_replace(description, '^\s+|\s+$', '', 'g'), '') AS description, strike,
       contract_expiration_date, mark, bid, bid_size, ask, ask_size, open_interest, total_volume, transactions,
       delta, volatility, underlying_price
FROM stored
"""

EXPORTED_COLUMNS = ["provider_name", "option_root", "sample_date", "sampled_at", "expiration_date", "contract_type",
                    "symbol", "description", "strike", "contract_expiration_date", "mark", "bid", "bid_size", "ask",
                    "ask_size", "open_interest", "total_volume", "transactions", "delta", "volatility",
                    "underlying_price"]


def export_compacted_options(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compacted days exported as CSV text, then typed into Parquet from that text.

    Returns the typed Parquet copy as read back; it must equal the stored
    rows with text trimmed and blanks null.
    """
    out = out_dir or new_work_dir(spark, "export")
    rows = cmp.day_rows(_quotes(spark, tables_dir)).select(*cmp.DAY_KEY, *cmp.compacted_columns())
    cmp.export_compacted_days(spark, rows, out)
    return spark.read.parquet(f"{out}/parquet").select(*EXPORTED_COLUMNS)
