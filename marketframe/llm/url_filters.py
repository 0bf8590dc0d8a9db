"""URL lists as they stood when a page was fetched.

Lists change: an entry is added on one day and taken off on another.  The
dated changes of each list entry become validity intervals, and every capture
is judged by the entries that were active at its fetch time.

An entry is a domain (``example.org``, also covering its subdomains) or a
domain with a path prefix of any depth (``example.org/ads``, whole path
segments).  Domains ignore case, paths do not.  A capture is looked up under
every domain and path prefix, down to the deepest entry of the lists, so
the match is an equality join on key and month; an interval appears once for
each month it touches.  Everything is a DataFrame expression.

Changes at the same time are folded: an addition wins over a removal.  A
removal without an addition, an entry without a key and a change without a
time have no effect.  A capture without a URL or a fetch time matches nothing
and is kept in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOREVER = "9999-12-31 00:00:00"


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port, a leading ``www.`` or a closing dot."""
    host = F.lower(F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.regexp_replace(host, r"^www\.|\.$", ""), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL without query, fragment and slashes at its ends."""
    path = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    return F.regexp_replace(path, r"^/+|/+$", "")


def list_entry(entry: Column) -> Column:
    """A list entry as it is looked up: its domain in lower case without ``www.``, its path without needless slashes."""
    parts = F.regexp_replace(F.trim(entry), "/+", "/")
    domain = F.regexp_replace(F.lower(F.regexp_extract(parts, "^[^/]*", 0)), r"^www\.", "")
    return F.regexp_replace(F.concat(domain, F.regexp_extract(parts, "/.*$", 0)), "/$", "")


def lookup_keys(url: Column, depth: int) -> Column:
    """All list entries that would cover the URL: its domain and parent domains, and its domain with up to ``depth`` path segments."""
    labels = F.split(url_host(url), r"\.")
    n = F.size(labels)
    domains = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, n), "."))
    segments = F.filter(F.split(url_path(url), "/+"), lambda s: s != "")
    prefixes = F.transform(F.slice(segments, F.lit(1), F.lit(depth)),
                           lambda s, i: F.concat(url_host(url), F.lit("/"), F.array_join(F.slice(segments, F.lit(1), i + 1), "/")))
    return F.array_distinct(F.concat(domains, prefixes))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn ``list_name, entry, action ('add' or 'remove'), changed_at`` into ``list_name, entry, valid_from, valid_to``.

    Repeated additions of an active entry do not cut its interval.  An interval includes its start, not its end.
    """
    folded = (changes.where("changed_at is not null and action in ('add', 'remove')").withColumn("entry", list_entry(F.col("entry"))).where("entry != ''")
              .groupBy("list_name", "entry", "changed_at").agg(F.max((F.col("action") == "add").cast("int")).alias("active")))
    order = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    turns = folded.withColumn("before", F.coalesce(F.lag("active").over(order), F.lit(0))).where("active != before")
    ended = turns.withColumn("valid_to", F.coalesce(F.lead("changed_at").over(order), F.lit(FOREVER).cast("timestamp")))
    return ended.where("active = 1").select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to")


def match_url_lists(captures: DataFrame, changes: DataFrame, page_id: str = "page_id", url: str = "url",
                    fetched_at: str = "fetched_at") -> DataFrame:
    """One row per capture id, URL and fetch time: the lists and entries active for it then, and whether it is ``listed``."""
    pages = captures.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at"))
    intervals = validity_intervals(changes)
    # The months up to the latest fetch are enough, so open intervals stay short.
    last = pages.agg(F.max("fetched_at")).first()[0]
    until = F.least(F.col("valid_to"), F.lit(last).cast("timestamp"))
    monthly = intervals.where(F.col("valid_from") <= F.lit(last).cast("timestamp")).withColumn("month", F.explode(F.sequence(
        F.trunc("valid_from", "month"), F.trunc(until, "month"), F.expr("interval 1 month"))))
    depth = changes.agg(F.max(F.size(F.split(list_entry(F.col("entry")), "/")) - 1)).first()[0] or 0
    keys = pages.where("url is not null and fetched_at is not null").distinct().withColumn("entry", F.explode(lookup_keys(F.col("url"), max(depth, 0))))
    keys = keys.withColumn("month", F.trunc("fetched_at", "month"))
    hits = keys.join(monthly, ["entry", "month"]).where("fetched_at >= valid_from and fetched_at < valid_to")
    found = hits.groupBy(*[F.col(c).alias(f"found_{c}") for c in pages.columns]).agg(
        F.sort_array(F.collect_set("list_name")).alias("lists"), F.sort_array(F.collect_set("entry")).alias("entries"))
    same = " and ".join(f"{c} <=> found_{c}" for c in pages.columns)
    none = F.array().cast("array<string>")
    return pages.join(found, F.expr(same), "left").select(
        *pages.columns, F.coalesce("lists", none).alias("lists"), F.coalesce("entries", none).alias("entries"),
        F.col("lists").isNotNull().alias("listed"))
