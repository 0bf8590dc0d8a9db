"""Instrument identity rules as Column expressions.

All of them stay inside Spark's generated code; none needs a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Every spelling of a candle frequency that the collectors accept, mapped to
# the eight canonical labels (keys are compared after trim and lower-case).
FREQUENCY_ALIASES = {
    "minute": "1min", "1m": "1min", "1min": "1min",
    "5m": "5min", "5min": "5min",
    "10m": "10min", "10min": "10min",
    "15m": "15min", "15min": "15min",
    "30m": "30min", "30min": "30min",
    "day": "day", "daily": "day",
    "week": "week", "weekly": "week",
    "month": "month", "monthly": "month",
}

CANONICAL_FREQUENCIES = ("1min", "5min", "10min", "15min", "30min", "day", "week", "month")
INTRADAY_FREQUENCIES = ("1min", "5min", "10min", "15min", "30min")

# Bucket widths, in seconds, for downsampling option snapshots by frequency.
FREQUENCY_SECONDS = {"1min": 60, "5min": 300, "10min": 600, "15min": 900,
                     "30min": 1800, "day": 86400}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """Trimmed text, or null when nothing is left."""
    s = strip_ws(c)
    return F.when(s != "", s)


def canonical_ticker(c) -> Column:
    """Trim, upper-case and drop one leading ``$`` (``$spx`` -> ``SPX``)."""
    s = F.upper(strip_ws(c))
    return F.when(s.startswith("^"), s).otherwise(F.regexp_replace(s, r"^\$", ""))


def storage_token_of_canonical(c) -> Column:
    """File-system token of a canonical ticker: runs outside A-Z, 0-9, ^ become _."""
    t = F.regexp_replace(F.regexp_replace(_col(c), r"[^A-Z0-9^]+", "_"), r"^_+|_+$", "")
    return F.when(t == "", F.lit("SYMBOL")).otherwise(t)


def storage_token(c) -> Column:
    """Storage token of a raw symbol (``/es`` -> ``ES``, ``BRX.B`` -> ``BRX_B``)."""
    return storage_token_of_canonical(canonical_ticker(c))


def index_ticker(c) -> Column:
    """Index-data ticker: trim, upper-case, ``.`` to ``-``, empty to null."""
    s = F.translate(F.upper(strip_ws(c)), ".", "-")
    return F.when(s != "", s)


def frequency_label(c, strict: bool = True) -> Column:
    """Canonical frequency label; blank is null and an unknown label fails the job.

    With ``strict=False`` an unknown label is null instead of an error.
    """
    raw = _col(c)
    key = F.lower(strip_ws(raw))
    mapping = F.create_map(*[F.lit(x) for kv in FREQUENCY_ALIASES.items() for x in kv])
    mapped = F.try_element_at(mapping, key)
    unknown = (F.raise_error(F.concat(F.lit("Unsupported candle frequency: "), raw))
               if strict else F.lit(None))
    return (F.when(key.isNull() | (key == ""), F.lit(None).cast("string"))
            .when(mapped.isNotNull(), mapped)
            .otherwise(unknown.cast("string")))


# Index tickers the schwab adapter requests with a leading "$".
SCHWAB_INDEX_SYMBOLS = ("COMPX", "DJX", "MID", "NDX", "OEX", "RUT", "SPX", "VIX", "VIX9D", "VIX1D", "XSP")

# Index tickers the ibkr adapter requests as index contracts, with their exchange;
# every other ticker is a stock routed to SMART.
IBKR_INDEX_EXCHANGES = {
    "SPX": "CBOE", "VIX": "CBOE", "VIX9D": "CBOE", "VIX1D": "CBOE", "XSP": "CBOE",
    "NDX": "NASDAQ", "RUT": "RUSSELL", "COR1M": "CBOE",
}


def broker_symbol(adapter, symbol) -> Column:
    """The symbol a broker adapter is asked for, from a configured symbol."""
    raw = strip_ws(symbol)
    adapter = _col(adapter)
    schwab = (F.when(raw.startswith("$") | raw.startswith("/"), raw)
              .when(F.upper(raw).isin(*SCHWAB_INDEX_SYMBOLS), F.concat(F.lit("$"), raw))
              .otherwise(raw))
    ibkr = F.translate(F.upper(F.regexp_replace(_col(symbol), r"^\$", "")), ".", " ")
    return F.when(adapter == "ibkr", ibkr).otherwise(schwab)


def broker_exchange(adapter, symbol) -> Column:
    """Exchange of the contract an ibkr request names; null for other adapters."""
    key = F.translate(F.upper(F.regexp_replace(_col(symbol), r"^\$", "")), ".", " ")
    mapping = F.create_map(*[F.lit(x) for kv in IBKR_INDEX_EXCHANGES.items() for x in kv])
    return F.when(_col(adapter) == "ibkr", F.coalesce(F.try_element_at(mapping, key), F.lit("SMART")))
