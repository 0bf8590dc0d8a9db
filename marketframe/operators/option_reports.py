"""Reports on stored option snapshots: collection quality and at-the-money volatility.

Both aggregate per write first and pick the stored write (greatest
``fetched_at``) from the small results, so contract rows are shuffled at most
once, as partial counts, and never joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketframe.operators.options import CHAIN_KEY, KEY, WRITE_KEY

GREEKS = ("delta", "gamma", "theta", "vega", "rho")


def snapshot_quality(quotes: DataFrame) -> DataFrame:
    """Per stored snapshot: contracts, crossed quotes, absent greeks and contracts of another expiration.

    Repeated rows count each time.  A quote with a missing side isn't crossed,
    and a contract without an expiration of its own isn't a foreign one.
    """
    absent = sum((F.col(g).isNull().cast("int") for g in GREEKS), F.lit(0))
    counts = {
        "contracts": F.count(F.lit(1)),
        "crossed_quotes": F.count_if(F.col("bid") > F.col("ask")),
        "without_greeks": F.count_if(absent == len(GREEKS)),
        "partial_greeks": F.count_if((absent > 0) & (absent < len(GREEKS))),
        "other_expiration": F.count_if(F.col("contract_expiration_date") != F.col("expiration_date")),
    }
    writes = quotes.groupBy(*WRITE_KEY).agg(*[c.alias(name) for name, c in counts.items()])
    stored = writes.groupBy(*KEY).agg(F.max(F.struct("fetched_at", *counts)).alias("w"))
    return stored.select(*KEY, *[F.col(f"w.{name}").alias(name) for name in counts])


def volatility_term_structure(quotes: DataFrame) -> DataFrame:
    """At-the-money volatility per root, UTC day and expiration, from the day's last usable snapshot.

    A row is usable when it has a volatility and an underlying price.  The
    at-the-money strike is the one nearest its row's underlying price, the
    lower one on ties; where rows of a strike differ, the smallest volatility
    counts.  Writes without usable rows still replace earlier ones.
    """
    usable = F.col("volatility").isNotNull() & F.col("underlying_price").isNotNull()

    def lowest(kind: str) -> Column:
        return F.min(F.when(usable & (F.col("contract_type") == kind), F.col("volatility")))

    strikes = quotes.groupBy(*WRITE_KEY, "strike").agg(
        F.min(F.when(usable, F.abs(F.col("strike") - F.col("underlying_price")))).alias("distance"),
        lowest("CALL").alias("call_volatility"), lowest("PUT").alias("put_volatility"))
    nearest = F.min(F.when(F.col("distance").isNotNull(),
                           F.struct("distance", "strike", "call_volatility", "put_volatility")))
    writes = strikes.groupBy(*WRITE_KEY).agg(nearest.alias("atm"))
    stored = writes.groupBy(*KEY).agg(F.max_by("atm", "fetched_at").alias("atm")).filter(F.col("atm").isNotNull())
    days = (stored.groupBy(*CHAIN_KEY, F.to_date("sampled_at_utc").alias("sample_date"))
            .agg(F.max(F.struct("sampled_at_utc", "atm")).alias("last")))
    call, put = F.col("last.atm.call_volatility"), F.col("last.atm.put_volatility")
    return days.select(
        "provider_name", "option_root", "sample_date", "expiration_date",
        F.date_diff("expiration_date", "sample_date").alias("days_to_expiration"),
        F.col("last.sampled_at_utc").alias("sampled_at_utc"), F.col("last.atm.strike").alias("atm_strike"),
        call.alias("call_volatility"), put.alias("put_volatility"),
        ((F.coalesce(call, put) + F.coalesce(put, call)) / 2).alias("atm_volatility"))


CONTRACT_SIZE = 100


def gamma_exposure(quotes: DataFrame) -> DataFrame:
    """Dollars to hedge per 1% move of the underlying, per root, UTC day and strike, calls and puts apart.

    Each expiration counts with the day's last snapshot that has usable rows:
    those with gamma, open interest, underlying price and a known contract type.
    That snapshot is found from counts per write; only its rows are then read
    whole, and repeated rows count once.
    """
    usable = (F.col("gamma").isNotNull() & F.col("open_interest").isNotNull() & F.col("underlying_price").isNotNull()
              & F.col("contract_type").isin("CALL", "PUT"))
    writes = quotes.groupBy(*WRITE_KEY).agg(F.count_if(usable).alias("usable"))
    stored = writes.groupBy(*KEY).agg(F.max(F.struct("fetched_at", "usable")).alias("w")).filter("w.usable > 0")
    last = (stored.groupBy(*CHAIN_KEY, F.to_date("sampled_at_utc").alias("sample_date"))
            .agg(F.max(F.struct("sampled_at_utc", "w.fetched_at")).alias("last")).select(*CHAIN_KEY, "sample_date", "last.*"))
    rows = quotes.filter(usable).join(last.select(*WRITE_KEY), WRITE_KEY, "left_semi").distinct()
    exposure = F.col("gamma") * F.col("open_interest") * CONTRACT_SIZE * F.col("underlying_price") * F.col("underlying_price") * 0.01

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("contract_type") == kind, exposure).otherwise(0.0)).alias(f"{kind.lower()}_exposure")

    return rows.groupBy("provider_name", "option_root", F.to_date("sampled_at_utc").alias("sample_date"), "strike").agg(
        total("CALL"), total("PUT"), F.count_distinct("expiration_date").alias("expirations"))
