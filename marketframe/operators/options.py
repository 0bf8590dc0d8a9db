"""Option-chain snapshots: the stored write per key, downsampling, replay, summaries.

A snapshot is the set of contract rows sharing ``SNAPSHOT_KEY``.  The same
key can be written more than once; the store keeps the rows of the write
with the greatest ``fetched_at``.  Every operator here first works on the
*snapshot index* (one row per key, built with partial aggregation, so a hot
key cannot overload a task) and only then touches contract rows, through a
semi join that Spark broadcasts when the chosen keys are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketframe.functions.symbols import FREQUENCY_SECONDS, canonical_ticker, storage_token
from marketframe.functions.times import local_day_bounds, time_bucket, wall_clock
from marketframe.schemas import SNAPSHOT_KEY
from marketframe.session import shared_dir

KEY = SNAPSHOT_KEY
WRITE_KEY = KEY + ["fetched_at"]
# so many snapshot keys take some 20 MB
BROADCAST_SNAPSHOTS = 200_000
CHAIN_KEY = ["provider_name", "option_root", "expiration_date"]


def snapshot_writes(quotes: DataFrame) -> DataFrame:
    """One row per write: ``KEY, fetched_at, rows`` (exact repeats counted)."""
    return quotes.groupBy(*WRITE_KEY).agg(F.count(F.lit(1)).alias("rows"))


def snapshot_index(quotes: DataFrame) -> DataFrame:
    """One row per snapshot key: the stored write's ``fetched_at`` and ``row_count``."""
    latest = F.max(F.struct("fetched_at", "rows")).alias("w")
    return (snapshot_writes(quotes).groupBy(*KEY).agg(latest)
            .select(*KEY, F.col("w.fetched_at").alias("fetched_at"), F.col("w.rows").alias("row_count")))


def rows_of(quotes: DataFrame, chosen: DataFrame) -> DataFrame:
    """Contract rows of the chosen writes (``chosen`` holds ``KEY`` and ``fetched_at``)."""
    return quotes.join(chosen.select(*WRITE_KEY), WRITE_KEY, "left_semi")


def stored_snapshots(quotes: DataFrame) -> DataFrame:
    """Rows of the stored write of every snapshot key; repeated rows stay."""
    return rows_of(quotes, snapshot_index(quotes))


def rows_of_write(quotes: DataFrame, which: str = "latest") -> DataFrame:
    """Rows of the ``latest`` or ``first`` write of every snapshot, for jobs that go on to write them all.

    The latest ones are those of ``stored_snapshots``.  Here the snapshots with several writes are found
    first.  They are few, so the other rows are kept where they are instead of being shuffled to meet their key.
    """
    shared_dir(quotes.sparkSession)
    times = quotes.groupBy(*KEY).agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_latest"))
    again = times.where("_first < _latest").checkpoint()
    if again.count() <= BROADCAST_SNAPSHOTS:
        again = F.broadcast(again)
    other = F.col("fetched_at") < F.col("_latest") if which == "latest" else F.col("fetched_at") > F.col("_first")
    same = [F.col(c) == F.col(f"_again_{c}") for c in KEY]
    return quotes.dropna(subset=WRITE_KEY).join(again.withColumnsRenamed({c: f"_again_{c}" for c in KEY}), [*same, other], "left_anti")


def bucket_width(frequency) -> int:
    if isinstance(frequency, int):
        return frequency
    if frequency in FREQUENCY_SECONDS:
        return FREQUENCY_SECONDS[frequency]
    raise ValueError(f"Option chains cannot be downsampled to `{frequency}`")


def select_snapshots(index: DataFrame, frequency, selector: str = "last",
                     group_cols: list[str] | None = None) -> DataFrame:
    """Per group and UTC-aligned bucket, the index row of the last (or first) snapshot.

    Runs on the snapshot index, one row per snapshot, as an aggregation with
    map-side combine; contract rows are never ranked.
    """
    if selector not in ("last", "first"):
        raise ValueError("selector must be `last` or `first`")
    group_cols = group_cols or CHAIN_KEY
    pick = F.max if selector == "last" else F.min
    bucketed = index.withColumn("_bucket", time_bucket("sampled_at_utc", bucket_width(frequency)))
    carried = [c for c in index.columns if c not in group_cols and c != "sampled_at_utc"]
    won = bucketed.groupBy(*group_cols, "_bucket").agg(pick(F.struct("sampled_at_utc", *carried)).alias("w"))
    return won.select(*group_cols, "w.*")


def downsample_option_chains(quotes: DataFrame, frequency="5min", selector: str = "last",
                             group_cols: list[str] | None = None) -> DataFrame:
    """Whole stored snapshots, the last (or first) per group and time bucket.

    Rows keep their true sample time; empty buckets are not filled.
    """
    chosen = select_snapshots(snapshot_index(quotes), frequency, selector, group_cols)
    return rows_of(quotes, chosen)


def matching_universe_entry(universe: DataFrame, ticker: str):
    """The first universe entry (by ordinal) whose symbol or root names ``ticker``.

    Returns one Row or None.  The universe is a fixed lookup, so fetching one
    entry of it is bounded.
    """
    canon = canonical_ticker(F.lit(ticker))
    hit = universe.filter((canonical_ticker("symbol") == canon)
                          | (F.col("option_root").isNotNull() & (canonical_ticker("option_root") == canon)))
    rows = hit.orderBy("ordinal").select(storage_token("symbol").alias("symbol_token"),
                                         F.when(F.col("option_root").isNotNull(), storage_token("option_root"))
                                         .alias("root_token")).limit(1).collect()
    return rows[0] if rows else None


def requested_tokens(universe: DataFrame, ticker: str, option_root: str | None = None) -> list[str]:
    """Stored root tokens a request for ``ticker`` covers (``$SPX`` -> SPX, SPXW).

    With ``option_root`` only that root, and only if it belongs to the ticker.
    """
    spark = universe.sparkSession
    own = spark.range(1).select(storage_token(F.lit(ticker))).first()[0]
    tokens = [own]
    entry = matching_universe_entry(universe, ticker)
    if entry is not None:
        tokens += [t for t in (entry["symbol_token"], entry["root_token"]) if t]
    tokens = list(dict.fromkeys(tokens))
    if option_root is None:
        return tokens
    root = spark.range(1).select(storage_token(F.lit(option_root))).first()[0]
    return [root] if root in tokens else []


def root_lookup(universe: DataFrame) -> DataFrame:
    """Token -> (canonical ticker, root) of the first universe entry naming it."""
    by_symbol = universe.select("ordinal", storage_token("symbol").alias("token"), "symbol", "option_root")
    by_root = (universe.filter(F.col("option_root").isNotNull())
               .select("ordinal", storage_token("option_root").alias("token"), "symbol", "option_root"))
    entries = by_symbol.unionByName(by_root)
    first = entries.groupBy("token").agg(F.min_by(F.struct("symbol", "option_root"), "ordinal").alias("e"))
    return first.select("token", canonical_ticker("e.symbol").alias("entry_ticker"),
                        F.when(F.col("e.option_root").isNotNull(), canonical_ticker("e.option_root"))
                        .alias("entry_root"))


def resolve_option_roots(tokens: DataFrame, universe: DataFrame, token_col: str = "token") -> DataFrame:
    """Map stored root tokens to (canonical ticker, root); unknown tokens map to themselves."""
    lookup = root_lookup(universe).withColumnRenamed("token", "_entry_token")
    t = F.col(token_col)
    return (tokens.join(lookup, t == F.col("_entry_token"), "left")
            .select(t.alias("token"), F.coalesce("entry_ticker", t).alias("canonical_ticker"),
                    F.coalesce("entry_root", t).alias("root_symbol")))


def quotes_with_compacted(quotes: DataFrame, compacted: DataFrame) -> DataFrame:
    """Snapshot rows from raw storage and from compacted days, one source per snapshot key.

    ``compacted`` has the compacted-day layout (contract columns plus
    ``sampled_at``, partitioned by provider, root and ``sample_date``).  A
    key stored raw is read raw; a key found only in a compacted day (its raw
    files retired) is read from there, as one write with no fetch time.
    Filters on key columns above this reach both scans.
    """
    comp = compacted.withColumnRenamed("sampled_at", "sampled_at_utc").drop("sample_date")
    comp = comp.join(quotes.select(*KEY).distinct(), KEY, "left_anti")
    comp = comp.withColumn("fetched_at", F.timestamp_seconds(F.lit(0)))
    return quotes.unionByName(comp.select(*[c for c in quotes.columns if c in comp.columns]),
                              allowMissingColumns=True)


def load_option_chains(quotes: DataFrame, universe: DataFrame, provider: str, ticker: str,
                       start_date, end_date, option_root: str | None = None, expiration_date=None,
                       frequency=None, selector: str = "last", timezone: str = "UTC",
                       include_metadata: bool = False, order: str | None = None,
                       local_bounds: bool = False, compacted: DataFrame | None = None) -> DataFrame:
    """Stored snapshot rows for an underlying and its roots over a range of days.

    Day bounds are UTC unless ``local_bounds`` reads them in ``timezone``;
    ``timezone`` always sets ``sampled_at_tz``.  ``frequency`` keeps one whole
    snapshot per bucket.  ``order='sample_time_asc'`` sorts the result.
    With ``compacted``, days whose raw snapshots were retired are read from
    their compacted copy (``quotes_with_compacted``).  All filters are on
    key columns, so they reach the Parquet scans.
    """
    if compacted is not None:
        quotes = quotes_with_compacted(quotes, compacted)
    tokens = requested_tokens(universe, ticker, option_root)
    lo, hi = local_day_bounds(start_date, end_date, timezone if local_bounds else "UTC")
    cond = ((F.col("provider_name") == provider) & F.col("option_root").isin(tokens)
            & (F.col("sampled_at_utc") >= lo) & (F.col("sampled_at_utc") < hi))
    if expiration_date is not None:
        cond = cond & (F.col("expiration_date") == F.lit(expiration_date).cast("date"))
    scoped = quotes.filter(cond)
    rows = (downsample_option_chains(scoped, frequency, selector) if frequency
            else stored_snapshots(scoped))
    out = rows.withColumn("sampled_at_tz", wall_clock("sampled_at_utc", timezone))
    if include_metadata:
        out = out.withColumn("metadata", F.struct(
            F.lit("options").alias("dataset_type"), F.col("provider_name"),
            canonical_ticker(F.lit(ticker)).alias("ticker"), F.col("option_root"),
            F.col("expiration_date"), F.col("sampled_at_utc"), F.col("sampled_at_tz")))
    if order == "sample_time_asc":
        out = out.orderBy("sampled_at_utc", "option_root", "expiration_date", "contract_type", "strike", "symbol")
    elif order is not None:
        raise ValueError("order must be None or `sample_time_asc`")
    return out


def summarize_option_snapshots(quotes: DataFrame) -> DataFrame:
    """One catalog summary per stored snapshot: row count, sample time as both observations."""
    idx = snapshot_index(quotes)
    return idx.select(*KEY, F.lit("options").alias("dataset_type"), F.col("option_root").alias("ticker"),
                      "row_count", F.col("sampled_at_utc").alias("first_observed_at"),
                      F.col("sampled_at_utc").alias("last_observed_at"), "fetched_at")


def snapshot_rewrites(quotes: DataFrame) -> DataFrame:
    """Keys written more than once: each write's rows, its number and whether the store keeps it."""
    from pyspark.sql import Window

    writes = snapshot_writes(quotes)
    w_key = Window.partitionBy(*KEY)
    numbered = (writes.withColumn("_writes", F.count(F.lit(1)).over(w_key))
                .withColumn("write_no", F.row_number().over(w_key.orderBy("fetched_at")))
                .withColumn("kept", F.col("fetched_at") == F.max("fetched_at").over(w_key)))
    return (numbered.filter(F.col("_writes") >= 2)
            .select(*KEY, "fetched_at", F.col("write_no").cast("int"), F.col("rows").cast("long"), "kept"))


def options_availability(index: DataFrame, requests: DataFrame, start_date, end_date) -> DataFrame:
    """Per requested (provider, root): snapshots in a UTC day range, their span and expirations."""
    lo, hi = local_day_bounds(start_date, end_date, "UTC")
    found = (index.filter((F.col("sampled_at_utc") >= lo) & (F.col("sampled_at_utc") < hi))
             .groupBy("provider_name", "option_root")
             .agg(F.count(F.lit(1)).alias("snapshot_count"), F.min("sampled_at_utc").alias("earliest"),
                  F.max("sampled_at_utc").alias("latest"),
                  F.sort_array(F.collect_set("expiration_date")).alias("expirations")))
    req = requests.select("provider_name", "option_root").distinct()
    return (req.join(found, ["provider_name", "option_root"], "left")
            .select("provider_name", "option_root", F.col("snapshot_count").isNotNull().alias("available"),
                    F.coalesce("snapshot_count", F.lit(0)).cast("long").alias("snapshot_count"),
                    "earliest", "latest",
                    F.coalesce("expirations", F.array().cast("array<date>")).alias("expirations")))


def snapshot_layout(quotes: DataFrame) -> Column:
    """Per-row flag feeding the layout test: true when a legacy column is set."""
    return F.greatest(*[F.col(c).isNotNull() for c in ("open", "high", "low", "close", "transactions")])
