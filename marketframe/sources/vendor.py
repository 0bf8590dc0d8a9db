"""Vendor minute aggregates: option ticker parsing, rejects and snapshot import.

Vendor tickers look like ``O:SPXW241202C04300000``: ``O:``, an alphanumeric
root, ``YYMMDD``, ``C`` or ``P`` and the strike in thousandths (eight digits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketframe.functions.symbols import strip_ws
from marketframe.functions.times import epoch_nanos_to_second

TICKER_PATTERN = r"^O:([A-Z0-9]+)(\d{6})([CP])(\d{8})$"


def normalized_ticker(c="ticker") -> Column:
    return F.upper(strip_ws(F.col(c) if isinstance(c, str) else c))


def parse_option_ticker(ticker: Column) -> Column:
    """Struct of the parsed parts of a normalized vendor ticker; ``valid`` false when malformed."""
    shaped = ticker.rlike(TICKER_PATTERN)
    root = F.regexp_extract(ticker, TICKER_PATTERN, 1)
    expiration = F.try_to_date(F.concat(F.lit("20"), F.regexp_extract(ticker, TICKER_PATTERN, 2)), "yyyyMMdd")
    valid = shaped & expiration.isNotNull()
    kind = F.when(F.regexp_extract(ticker, TICKER_PATTERN, 3) == "C", "CALL").otherwise("PUT")
    thousandths = F.regexp_extract(ticker, TICKER_PATTERN, 4).cast("decimal(11,0)")
    strike_dec = (thousandths / F.lit(1000)).cast("decimal(11,3)")
    strike_text = F.regexp_replace(F.regexp_replace(strike_dec.cast("string"), r"0+$", ""), r"\.$", "")
    description = F.concat_ws(" ", root, F.date_format(expiration, "yyyy-MM-dd"), kind, strike_text)
    return F.struct(
        valid.alias("valid"),
        F.when(valid, root).alias("option_root"),
        F.when(valid, expiration).alias("expiration_date"),
        F.when(valid, kind).alias("contract_type"),
        F.when(valid, strike_dec.cast("double")).alias("strike"),
        F.when(valid, description).alias("description"))


def build_option_contracts(aggs: DataFrame) -> DataFrame:
    """The distinct contract table of vendor tickers, malformed ones flagged ``valid = false``."""
    distinct = aggs.select(normalized_ticker().alias("ticker")).distinct()
    return distinct.select("ticker", parse_option_ticker(F.col("ticker")).alias("p")).select("ticker", "p.*")


def vendor_import_rejects(aggs: DataFrame) -> DataFrame:
    """Malformed tickers per source file, with the number of rows each one has."""
    t = normalized_ticker()
    return (aggs.select("source_file", t.alias("ticker"))
            .filter(~parse_option_ticker(F.col("ticker"))["valid"])
            .groupBy("source_file", "ticker").agg(F.count(F.lit(1)).alias("bad_rows")))


def vendor_snapshot_rows(aggs: DataFrame, option_root: str, provider: str = "massive") -> DataFrame:
    """Rows of one exact root as snapshot rows (``SPX`` is not ``SPXW``); duplicates stay.

    The sample time is the whole second of the nanosecond ``window_start``;
    ``volume`` becomes ``total_volume``; quotes and greeks stay null.
    """
    t = normalized_ticker()
    parsed = aggs.withColumn("symbol", t).withColumn("p", parse_option_ticker(F.col("symbol")))
    rows = parsed.filter(F.col("p.valid") & (F.col("p.option_root") == option_root))
    return rows.select(F.lit(provider).alias("provider_name"), F.col("p.option_root").alias("option_root"),
                       F.col("p.expiration_date").alias("expiration_date"),
                       epoch_nanos_to_second(F.col("window_start")).alias("sampled_at_utc"),
                       F.col("p.contract_type").alias("contract_type"), "symbol",
                       F.col("p.description").alias("description"), F.col("p.strike").alias("strike"),
                       F.col("p.expiration_date").alias("contract_expiration_date"),
                       "open", "high", "low", "close", F.col("volume").alias("total_volume"), "transactions",
                       "source_file")


def count_vendor_snapshots(aggs: DataFrame, option_root: str) -> DataFrame:
    """Rows and summed volume per vendor snapshot (expiration, whole second) of one root."""
    rows = vendor_snapshot_rows(aggs, option_root)
    return (rows.groupBy("option_root", "expiration_date", "sampled_at_utc")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_volume").cast("long").alias("total_volume")))


def check_root_underlying(universe: DataFrame, option_root: str, underlying: str) -> None:
    """Fail unless ``option_root`` belongs to ``underlying``.

    A root belongs to the symbol of the first universe entry (by ordinal)
    carrying it, and otherwise to itself.
    """
    from marketframe.functions.symbols import canonical_ticker

    entry = (universe.filter(canonical_ticker("option_root") == option_root.strip().upper())
             .orderBy("ordinal").select(canonical_ticker("symbol").alias("u")).limit(1).collect())
    owner = entry[0]["u"] if entry else option_root.strip().upper()
    wanted = universe.sparkSession.range(1).select(canonical_ticker(F.lit(underlying))).first()[0]
    if owner != wanted:
        raise ValueError(f"Option root `{option_root}` belongs to `{owner}`, not `{underlying}`")
