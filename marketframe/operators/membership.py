"""Index membership: ticker renames, merged validity intervals, members as of a date.

Renames form a graph with at most one successor per ticker.  Final tickers
are found by pointer doubling: each round joins the pointer table with
itself, so a chain of ``h`` hops resolves in ``ceil(log2 h)`` rounds and the
work per round is one shuffle of the edge table.  Rounds are checkpointed to
the shared folder, which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window, functions as F

from marketframe.functions.symbols import index_ticker

OPEN_END = dt.date(9999, 12, 31)


class RenameCycleError(ValueError):
    """Ticker renames loop back on themselves."""


def latest_status(status: DataFrame) -> DataFrame:
    """One status row per normalized ticker: the one with the greatest ``line_no``."""
    norm = status.withColumn("ticker", index_ticker("ticker")).filter(F.col("ticker").isNotNull())
    fields = F.struct("first_start", "last_end", "status", index_ticker("new_ticker").alias("new_ticker"))
    return (norm.groupBy("ticker").agg(F.max_by(fields, "line_no").alias("s"))
            .select("ticker", "s.first_start", "s.last_end", "s.status", "s.new_ticker"))


def rename_edges(latest: DataFrame) -> DataFrame:
    """``ticker -> next``: renamed status and a successor that differs after normalization."""
    return (latest.filter((F.col("status") == "renamed") & F.col("new_ticker").isNotNull()
                          & (F.col("new_ticker") != F.col("ticker")))
            .select("ticker", F.col("new_ticker").alias("next")))


def resolve_edges(edges: DataFrame) -> DataFrame:
    """``ticker, final_ticker, hops`` for every edge source; raises ``RenameCycleError`` on a cycle."""
    from marketframe.session import shared_dir

    spark = edges.sparkSession
    shared_dir(spark)
    n_edges = edges.count()
    ptr = edges.select("ticker", F.col("next").alias("target"), F.lit(1).alias("hops"))
    if n_edges == 0:
        return ptr.select("ticker", F.col("target").alias("final_ticker"), F.col("hops").cast("int"))
    sources = edges.select(F.col("ticker").alias("target"))
    max_rounds = math.ceil(math.log2(n_edges)) + 2
    for _ in range(max_rounds + 1):
        pending = ptr.join(sources, "target", "left_semi")
        if pending.isEmpty():
            return ptr.select("ticker", F.col("target").alias("final_ticker"), F.col("hops").cast("int"))
        step = ptr.alias("b").select(F.col("ticker").alias("_t"), F.col("target").alias("_next"),
                                     F.col("hops").alias("_h"))
        ptr = (ptr.join(step, F.col("target") == F.col("_t"), "left")
               .select("ticker", F.coalesce("_next", "target").alias("target"),
                       (F.col("hops") + F.coalesce("_h", F.lit(0))).alias("hops"))
               .checkpoint())
    looping = [r["ticker"] for r in ptr.join(sources, "target", "left_semi").limit(5).collect()]
    raise RenameCycleError(f"Ticker renames form a cycle through {', '.join(sorted(looping))}")


def resolve_ticker_renames(status: DataFrame) -> DataFrame:
    """Every listed ticker and rename target with its final ticker and the hops to reach it."""
    latest = latest_status(status)
    edges = rename_edges(latest)
    resolved = resolve_edges(edges)
    names = latest.select("ticker").unionByName(edges.select(F.col("next").alias("ticker"))).distinct()
    return (names.join(resolved, "ticker", "left")
            .select("ticker", F.coalesce("final_ticker", "ticker").alias("final_ticker"),
                    F.coalesce("hops", F.lit(0)).cast("int").alias("hops")))


def resolve_column(df: DataFrame, resolved: DataFrame, col: str = "ticker") -> DataFrame:
    """Replace normalized tickers in ``col`` by their final ticker; unknown ones stay."""
    r = resolved.select(F.col("ticker").alias("_from"), F.col("final_ticker").alias("_to"))
    return (df.join(r, F.col(col) == F.col("_from"), "left")
            .withColumn(col, F.coalesce("_to", F.col(col))).drop("_from", "_to"))


def build_ticker_aliases(status: DataFrame, latest: DataFrame | None = None,
                         resolved: DataFrame | None = None) -> DataFrame:
    """One alias per rename edge: final ticker, former symbol and its dates."""
    latest = latest if latest is not None else latest_status(status)
    resolved = resolved if resolved is not None else resolve_edges(rename_edges(latest))
    return (resolved.join(latest, "ticker")
            .select(F.col("final_ticker").alias("ticker"), F.col("ticker").alias("alias_ticker"),
                    F.col("first_start").alias("start_date"), F.col("last_end").alias("end_date")))


def ticker_alias_history(constituents: DataFrame, aliases: DataFrame) -> DataFrame:
    """Former symbols of each current constituent, with the dates each was used."""
    requested = constituents.select(index_ticker("symbol").alias("ticker")).distinct()
    return requested.join(aliases, "ticker").select("ticker", "alias_ticker", "start_date", "end_date")


class MissingStatusError(ValueError):
    """A final ticker of the constituents has no status row."""


def build_ticker_dimension(constituents: DataFrame, status: DataFrame, latest: DataFrame | None = None,
                           resolved: DataFrame | None = None, missing_status: str = "fail") -> DataFrame:
    """Current tickers from constituents, resolved through renames, with the final ticker's status.

    When two constituents resolve to one ticker the larger symbol's row
    wins.  A final ticker without a status row fails the job, or with
    ``missing_status="keep"`` stays in the table with a null status.
    """
    latest = latest if latest is not None else latest_status(status)
    resolved = resolved if resolved is not None else resolve_edges(rename_edges(latest))
    rows = constituents.withColumn("_symbol", index_ticker("symbol")).filter(F.col("_symbol").isNotNull())
    rows = resolve_column(rows.withColumn("ticker", F.col("_symbol")), resolved, "ticker")
    attrs = F.struct(F.col("security").alias("security_name"), "gics_sector", "gics_sub_industry",
                     "headquarters_location", "cik", "founded")
    one = rows.groupBy("ticker").agg(F.max_by(attrs, F.struct("_symbol", "symbol")).alias("a")).select("ticker", "a.*")
    dim = one.join(latest.select("ticker", "status"), "ticker", "left")
    if missing_status not in ("fail", "keep"):
        raise ValueError("missing_status must be `fail` or `keep`")
    missing = [] if missing_status == "keep" else dim.filter(F.col("status").isNull()).select("ticker").limit(5).collect()
    if missing:
        raise MissingStatusError("No status row for " + ", ".join(r["ticker"] for r in missing))
    return dim.select("ticker", "security_name", "gics_sector", "gics_sub_industry", "headquarters_location",
                      "cik", "founded", "status")


def merge_intervals(intervals: DataFrame, keys: list[str], start: str = "start_date",
                    end: str = "end_date") -> DataFrame:
    """Merge overlapping or adjacent closed intervals per key; a null end is open.

    An interval joins the current group when it starts no later than the
    day after the greatest end seen so far, so nested intervals merge and an
    open end absorbs everything after it.  The window holds one key's
    intervals, sorted by start.
    """
    # Exact repeats collapse first, with their multiplicity, so that the sort
    # below is total and both window passes see the same order.
    distinct = (intervals.withColumn("_e", F.coalesce(F.col(end), F.lit(OPEN_END)))
                .groupBy(*keys, start, "_e").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy(F.col(start), F.col("_e"))
    prior_max = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_group = prior_max.isNull() | (F.col(start) > F.date_add(prior_max, 1))
    grouped = (distinct.withColumn("_new", starts_group.cast("int"))
               .withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    merged = grouped.groupBy(*keys, "_grp").agg(F.min(start).alias(start), F.max("_e").alias("_e"),
                                                F.sum("_n").alias("interval_count"))
    return merged.select(*keys, start, F.when(F.col("_e") != F.lit(OPEN_END), F.col("_e")).alias(end),
                         "interval_count")


def build_memberships(intervals: DataFrame, resolved: DataFrame) -> DataFrame:
    """Canonical memberships: tickers normalized and renamed, intervals merged per index and ticker."""
    rows = intervals.withColumn("ticker", index_ticker("ticker")).filter(F.col("ticker").isNotNull())
    rows = resolve_column(rows, resolved, "ticker")
    return merge_intervals(rows, ["index_code", "ticker"]).select("index_code", "ticker", "start_date", "end_date")


def members_as_of(memberships: DataFrame, as_of) -> DataFrame:
    """Members of every index on a date (an end equal to the date counts), with member counts."""
    d = F.lit(as_of).cast("date")
    on = memberships.filter((F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") >= d)))
    members = on.select("index_code", "ticker").distinct()
    counts = members.groupBy("index_code").agg(F.count(F.lit(1)).alias("member_count"))
    return members.join(counts, "index_code").select("index_code", "ticker", "member_count")


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def membership_timeline(memberships: DataFrame, first_month: str = "2015-01", last_month: str = "2026-04",
                        indexes: DataFrame | None = None) -> DataFrame:
    """Member count of every index on every month end in a range, zero when none.

    A sweep: each merged interval adds +1 at the first month end it covers
    and -1 after the last, and a running sum over the months gives the
    count.  Work is linear in intervals plus output rows; no interval is
    paired with every date.
    """
    lo = int(first_month[:4]) * 12 + int(first_month[5:7]) - 1
    hi = int(last_month[:4]) * 12 + int(last_month[5:7]) - 1
    last_full = F.when(F.last_day("end_date") == F.col("end_date"), _month_index("end_date")).otherwise(
        _month_index("end_date") - 1)
    spans = (memberships.select("index_code", "ticker", F.greatest(_month_index("start_date"), F.lit(lo)).alias("m0"),
                                F.least(F.coalesce(last_full, F.lit(hi)), F.lit(hi)).alias("m1"))
             .filter(F.col("m0") <= F.col("m1")))
    deltas = (spans.select("index_code", F.explode(F.array(
        F.struct(F.col("m0").alias("m"), F.lit(1).alias("d")),
        F.struct((F.col("m1") + 1).alias("m"), F.lit(-1).alias("d")))).alias("x"))
        .select("index_code", "x.m", "x.d").filter(F.col("m") <= hi)
        .groupBy("index_code", "m").agg(F.sum("d").alias("d")))
    codes = indexes if indexes is not None else memberships
    grid = (codes.select("index_code").distinct()
            .select("index_code", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("m")))
    w = Window.partitionBy("index_code").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = grid.join(deltas, ["index_code", "m"], "left").withColumn(
        "member_count", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long"))
    as_of = F.last_day(F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)))
    return counted.select("index_code", as_of.alias("as_of"), "member_count")


def members_on_dates(memberships: DataFrame, dates: DataFrame) -> DataFrame:
    """Members of every index on each of many dates (``as_of``), as ``members_as_of`` gives them for one.

    Days form a binary tree of blocks.  An interval is cut into the few largest
    blocks that fill it, and a date lies in one block of each size, so exactly
    one block brings each interval and each date in it together: the range
    condition becomes an equality join.
    """
    dates = dates.select(F.col("as_of").cast("date").alias("as_of")).where("as_of is not null").distinct()
    first, last = dates.agg(F.min("as_of"), F.max("as_of")).first()
    schema = memberships.select(F.lit(None).cast("date").alias("as_of"), "index_code", "ticker", F.lit(0).cast("long").alias("member_count"))
    if first is None:
        return schema.where("false")
    levels = (last - first).days.bit_length() + 1
    start = F.greatest(F.date_diff("start_date", F.lit(first)), F.lit(0))
    after = F.date_diff(F.least(F.coalesce("end_date", F.lit(last)), F.lit(last)), F.lit(first)) + 1

    def blocks(level: int) -> list[F.Column]:
        size = 1 << level
        low, high = F.ceil(F.col("from") / size), F.floor(F.col("to") / size)
        return [F.when((low < high) & (low % 2 == 1), F.struct(F.lit(level).alias("level"), low.alias("block"))),
                F.when((low < high) & (high % 2 == 1), F.struct(F.lit(level).alias("level"), (high - 1).alias("block")))]

    spans = memberships.select("index_code", "ticker", start.alias("from"), after.alias("to")).where("`from` < `to`")
    cut = spans.select("index_code", "ticker", F.explode(F.array_distinct(F.array_compact(F.array(*[b for level in range(levels) for b in blocks(level)])))).alias("b"))
    day = F.date_diff("as_of", F.lit(first))
    asked = dates.select("as_of", F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.floor(day / (1 << level)).alias("block"))
                                                      for level in range(levels)])).alias("b"))
    members = asked.join(cut, "b").select("as_of", "index_code", "ticker").distinct()
    counts = members.groupBy("as_of", "index_code").agg(F.count(F.lit(1)).alias("member_count"))
    return members.join(counts, ["as_of", "index_code"]).select("as_of", "index_code", "ticker", "member_count")


def index_change_history(memberships: DataFrame) -> DataFrame:
    """Every date on which tickers join or leave an index, who they are, and the members it then has.

    A ticker leaves on the day after its interval's end.
    """
    spans = memberships.filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    joins = spans.select("index_code", F.col("start_date").alias("change_date"), F.col("ticker").alias("joins"), F.lit(None).cast("string").alias("leaves"))
    leaves = spans.filter(F.col("end_date").isNotNull()).select(
        "index_code", F.date_add("end_date", 1).alias("change_date"), F.lit(None).cast("string").alias("joins"), F.col("ticker").alias("leaves"))
    changes = joins.unionByName(leaves).groupBy("index_code", "change_date").agg(
        F.sort_array(F.collect_set("joins")).alias("joined"), F.sort_array(F.collect_set("leaves")).alias("departed"))
    so_far = Window.partitionBy("index_code").orderBy("change_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("member_count", F.sum(F.size("joined") - F.size("departed")).over(so_far).cast("long"))
