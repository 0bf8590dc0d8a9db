"""Choosing which expiration each collection entry fetches, by days to expiration.

A collection entry asks for a list of days-to-expiration buckets.  For each
bucket it takes the first listed expiration of its underlying whose DTE is
exactly the bucket and whose roots include the entry's option root (an
entry without a root accepts any).  Unmatched buckets are dropped.  Both
inputs are small lookup-sized tables (entries times buckets, and one row per
listed expiration), so the match is one equi-join on underlying and DTE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketframe.functions.times import as_date


def underlying_of(symbol) -> F.Column:
    """The underlying a symbol names: upper-cased, one leading ``$`` dropped."""
    c = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.regexp_replace(F.upper(c), r"^\$", "")


def dte_requests(entries: DataFrame) -> DataFrame:
    """``ordinal, symbol, option_root, underlying, bucket``: one row per entry and distinct bucket."""
    return entries.select("ordinal", "symbol", "option_root", underlying_of("symbol").alias("underlying"),
                          F.explode(F.array_distinct("dte_buckets")).alias("bucket"))


def match_dte_expirations(entries: DataFrame, expirations: DataFrame, base_date,
                          fallback_without_listing: bool = False) -> DataFrame:
    """Per entry and bucket, the first listed expiration with exactly that DTE carrying the entry's root.

    ``entries``: ``ordinal, symbol, option_root, dte_buckets`` and optionally
    ``expiration_date``; an entry naming an expiration skips matching and
    gets one row with bucket = expiration minus base date.
    ``expirations``: ``underlying, expiration_date, roots`` (roots as an
    array), one row per listed expiration.  The root test is case-sensitive.
    With ``fallback_without_listing``, an underlying with no listed
    expiration at all gets base date plus bucket for each bucket.
    """
    base = F.lit(as_date(base_date))
    explicit = None
    if "expiration_date" in entries.columns:
        explicit = (entries.filter(F.col("expiration_date").isNotNull())
                    .select("ordinal", "symbol", "option_root",
                            F.datediff("expiration_date", base).alias("bucket"), "expiration_date"))
        entries = entries.filter(F.col("expiration_date").isNull()).drop("expiration_date")
    listed = expirations.withColumn("dte", F.datediff("expiration_date", base))
    requests = dte_requests(entries)
    cond = ((requests["underlying"] == listed["underlying"]) & (requests["bucket"] == listed["dte"])
            & (requests["option_root"].isNull() | F.array_contains(listed["roots"], requests["option_root"])))
    matched = requests.join(listed, cond).select(requests["ordinal"], requests["symbol"], requests["option_root"],
                                                 requests["bucket"], listed["expiration_date"])
    if fallback_without_listing:
        unlisted = requests.join(expirations.select("underlying").distinct(), "underlying", "left_anti")
        matched = matched.unionByName(unlisted.select("ordinal", "symbol", "option_root", "bucket",
                                                      F.date_add(base, F.col("bucket")).alias("expiration_date")))
    out = matched.groupBy("ordinal", "symbol", "option_root", "bucket").agg(
        F.min("expiration_date").alias("expiration_date"))
    if explicit is not None:
        out = out.unionByName(explicit)
    return out.select(F.col("ordinal").cast("int"), "symbol", "option_root", F.col("bucket").cast("int"),
                      "expiration_date")
