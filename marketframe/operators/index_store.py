"""The index-data store: tickers, indexes, ticker aliases and index memberships.

Each table is published as a whole new version (``write_version``), so a
reader never sees a half-written table.  An import is idempotent:

* memberships are replaced only for the indexes present in the input, and
  aliases only for the tickers present in the alias input;
* tickers and indexes are upserted, keeping the ``created_at`` of rows that
  already exist;
* a ticker named by a membership or an alias but known nowhere gets a bare
  row, so every membership points at a ticker row.

Every uniqueness rule is checked on the input before anything is written,
so a violation leaves the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from marketframe.schemas import MEMBERSHIP_COLUMNS, TICKER_COLUMNS
from marketframe.sources.tables import path_exists, read_current, write_version

MEMBERSHIP_KEY = ["index_code", "ticker", "start_date"]
ALIAS_KEY = ["alias_ticker"]

MEMBERSHIPS_SCHEMA = T.StructType([
    T.StructField("index_code", T.StringType()), T.StructField("ticker", T.StringType()),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())])
ALIASES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("alias_ticker", T.StringType()),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())])
TICKERS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TICKER_COLUMNS]
    + [T.StructField("created_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType())])
INDEXES_SCHEMA = T.StructType([
    T.StructField("index_code", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType())])

TABLES = {"memberships": MEMBERSHIPS_SCHEMA, "ticker_aliases": ALIASES_SCHEMA, "tickers": TICKERS_SCHEMA,
          "market_indexes": INDEXES_SCHEMA}


class DuplicateKeyError(ValueError):
    """An input holds the same key twice; nothing was written."""


def table_root(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}"


def read_index_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """The current version of one store table, or an empty table before the first import."""
    root = table_root(store_dir, name)
    if path_exists(spark, f"{root}/_CURRENT"):
        return read_current(spark, root)
    return spark.createDataFrame([], TABLES[name])


def check_unique(rows: DataFrame, key: list[str], what: str) -> None:
    """Fail when a key occurs twice in ``rows``; the check runs before any write."""
    repeated = rows.groupBy(*key).count().filter(F.col("count") > 1).limit(5).collect()
    if repeated:
        shown = "; ".join(", ".join(str(r[k]) for k in key) for r in repeated)
        raise DuplicateKeyError(f"{what} repeat the key ({', '.join(key)}): {shown}")


def _typed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    present = set(rows.columns)
    return rows.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


def _upsert_keep_created(existing: DataFrame, incoming: DataFrame, key: str, run_at) -> DataFrame:
    """Incoming rows replace existing ones by ``key``; ``created_at`` survives from the existing row."""
    cols = existing.columns
    created = existing.select(key, F.col("created_at").alias("_created"))
    fresh = (incoming.join(created, key, "left")
             .withColumn("created_at", F.coalesce("_created", run_at))
             .withColumn("updated_at", run_at).select(*cols))
    return existing.join(incoming.select(key), key, "left_anti").unionByName(fresh)


def import_index_data(spark: SparkSession, store_dir: str, memberships: DataFrame,
                      tickers: DataFrame | None = None, aliases: DataFrame | None = None,
                      index_names: DataFrame | None = None, run_at=None) -> DataFrame:
    """Load memberships (and optional tickers, aliases and index names) into the store.

    ``memberships`` has ``index_code, ticker, start_date, end_date``;
    ``tickers`` the ticker attributes; ``aliases`` ``ticker, alias_ticker,
    start_date, end_date``; ``index_names`` ``index_code, name``.  Tickers
    are taken as given.  Returns the memberships table as published.
    """
    now = F.current_timestamp() if run_at is None else F.lit(run_at).cast("timestamp")
    members_in = _typed(memberships, MEMBERSHIPS_SCHEMA)
    aliases_in = _typed(aliases, ALIASES_SCHEMA) if aliases is not None else None
    tickers_in = _typed(tickers, TICKERS_SCHEMA).drop("created_at", "updated_at") if tickers is not None else None
    check_unique(members_in, MEMBERSHIP_KEY, "memberships")
    if aliases_in is not None:
        check_unique(aliases_in, ALIAS_KEY, "ticker aliases")
    if tickers_in is not None:
        check_unique(tickers_in, ["ticker"], "tickers")

    cur = {name: read_index_table(spark, store_dir, name) for name in TABLES}

    # Memberships and aliases: replace by scope (index code, alias owner).
    codes = members_in.select("index_code").distinct()
    members = (cur["memberships"].join(codes, "index_code", "left_anti").unionByName(members_in))
    new_aliases = cur["ticker_aliases"]
    if aliases_in is not None:
        owners = aliases_in.select("ticker").distinct()
        new_aliases = new_aliases.join(owners, "ticker", "left_anti").unionByName(aliases_in)

    # Tickers: upsert the given ones, then add bare rows for names known nowhere.
    ticker_rows = cur["tickers"]
    if tickers_in is not None:
        ticker_rows = _upsert_keep_created(ticker_rows, tickers_in, "ticker", now)
    named = members_in.select("ticker")
    if aliases_in is not None:
        named = named.unionByName(aliases_in.select("ticker"))
    bare = (named.filter(F.col("ticker").isNotNull()).distinct().join(ticker_rows.select("ticker"), "ticker", "left_anti")
            .select(*[F.col("ticker") if c == "ticker" else (now if c in ("created_at", "updated_at")
                                                             else F.lit(None).cast("string")).alias(c)
                      for c in TICKERS_SCHEMA.fieldNames()]))
    ticker_rows = ticker_rows.unionByName(bare)

    # Indexes: every code of the input, upserted with its name when one is given.
    index_in = codes
    if index_names is not None:
        index_in = codes.join(index_names.select("index_code", "name"), "index_code", "left")
    else:
        index_in = index_in.join(cur["market_indexes"].select("index_code", "name"), "index_code", "left")
    index_in = index_in.select("index_code", "name", F.lit(None).cast("timestamp").alias("created_at"),
                               F.lit(None).cast("timestamp").alias("updated_at"))
    indexes = _upsert_keep_created(cur["market_indexes"], index_in, "index_code", now)

    version = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyyMMddHHmmssSSSSSS")).first()[0]
    outputs = {"memberships": members.repartition("index_code", "ticker").sortWithinPartitions(*MEMBERSHIP_KEY),
               "ticker_aliases": new_aliases, "tickers": ticker_rows, "market_indexes": indexes}
    for name, rows in outputs.items():
        write_version(rows.select(*TABLES[name].fieldNames()), table_root(store_dir, name), version)
    return read_index_table(spark, store_dir, "memberships").select(*MEMBERSHIP_COLUMNS)
