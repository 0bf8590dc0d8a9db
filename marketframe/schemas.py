"""Table layouts, as explicit Spark types."""

from __future__ import annotations

from pyspark.sql import types as T

# Snapshot key: one option-chain snapshot holds many contract rows.
SNAPSHOT_KEY = ["provider_name", "option_root", "expiration_date", "sampled_at_utc"]

# Contract columns of a stored snapshot, in stored order (30 columns).
OPTION_CONTRACT_FIELDS = [
    ("contract_type", T.StringType()), ("symbol", T.StringType()), ("description", T.StringType()),
    ("strike", T.DoubleType()), ("contract_expiration_date", T.DateType()),
    ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()), ("close", T.DoubleType()),
    ("mark", T.DoubleType()), ("bid", T.DoubleType()), ("bid_size", T.LongType()), ("ask", T.DoubleType()),
    ("ask_size", T.LongType()), ("last", T.DoubleType()), ("last_size", T.LongType()),
    ("open_interest", T.LongType()), ("total_volume", T.LongType()), ("transactions", T.LongType()),
    ("delta", T.DoubleType()), ("gamma", T.DoubleType()), ("theta", T.DoubleType()), ("vega", T.DoubleType()),
    ("rho", T.DoubleType()), ("volatility", T.DoubleType()), ("theoretical_volatility", T.DoubleType()),
    ("theoretical_option_value", T.DoubleType()), ("intrinsic_value", T.DoubleType()),
    ("extrinsic_value", T.DoubleType()), ("underlying_price", T.DoubleType()),
]
OPTION_CONTRACT_COLUMNS = [name for name, _ in OPTION_CONTRACT_FIELDS]

# Columns the older 25-column snapshot layout lacks.
LEGACY_MISSING_COLUMNS = ["open", "high", "low", "close", "transactions"]

# In files, the contract's expiration cell is named ``expiration_date``.
FILE_COLUMN_NAMES = {"contract_expiration_date": "expiration_date"}

OPTION_QUOTES_SCHEMA = T.StructType(
    [T.StructField("provider_name", T.StringType()), T.StructField("option_root", T.StringType()),
     T.StructField("expiration_date", T.DateType()), T.StructField("sampled_at_utc", T.TimestampType()),
     T.StructField("fetched_at", T.TimestampType())]
    + [T.StructField(n, t) for n, t in OPTION_CONTRACT_FIELDS])

CANDLE_VALUE_FIELDS = [("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
                       ("close", T.DoubleType()), ("volume", T.LongType())]
CANDLE_VALUE_COLUMNS = [n for n, _ in CANDLE_VALUE_FIELDS]
SERIES_KEY = ["provider_name", "ticker", "frequency"]
BAR_KEY = SERIES_KEY + ["datetime_utc"]

CANDLE_STORE_SCHEMA = T.StructType(
    [T.StructField("provider_name", T.StringType()), T.StructField("ticker", T.StringType()),
     T.StructField("frequency", T.StringType()), T.StructField("datetime_utc", T.TimestampType())]
    + [T.StructField(n, t) for n, t in CANDLE_VALUE_FIELDS])

CATALOG_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("dataset_type", T.StringType()),
    T.StructField("provider_name", T.StringType()), T.StructField("ticker", T.StringType()),
    T.StructField("frequency", T.StringType()), T.StructField("expiration_date", T.DateType()),
    T.StructField("storage_format", T.StringType()), T.StructField("storage_location", T.StringType()),
    T.StructField("artifact_status", T.StringType()), T.StructField("remote_uri", T.StringType()),
    T.StructField("source_file_count", T.LongType()), T.StructField("row_count", T.LongType()),
    T.StructField("first_observed_at", T.TimestampType()), T.StructField("last_observed_at", T.TimestampType()),
    T.StructField("file_mtime", T.LongType()), T.StructField("file_size", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])
CATALOG_COLUMNS = CATALOG_SCHEMA.fieldNames()

RUN_EVENT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("event_seq", T.IntegerType()),
    T.StructField("job_type", T.StringType()), T.StructField("dataset_type", T.StringType()),
    T.StructField("provider_name", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("option_root", T.StringType()), T.StructField("frequency", T.StringType()),
    T.StructField("requested_buckets", T.ArrayType(T.IntegerType())),
    T.StructField("resolved_expiration", T.DateType()), T.StructField("scheduled_for", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("output_path", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

MEMBERSHIP_COLUMNS = ["index_code", "ticker", "start_date", "end_date"]
TICKER_COLUMNS = ["ticker", "security_name", "gics_sector", "gics_sub_industry", "headquarters_location",
                  "cik", "founded", "status"]
ALIAS_COLUMNS = ["ticker", "alias_ticker", "start_date", "end_date"]


def contract_columns_present(columns) -> list[str]:
    return [c for c in OPTION_CONTRACT_COLUMNS if c in set(columns)]
