"""Index-data jobs over ``ticker_status``, ``index_intervals`` and ``constituents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketframe.operators import membership as mem
from marketframe.session import new_work_dir, use_job_settings
from marketframe.sources.tables import read_current, read_table, write_version

# Latest status per normalized ticker, rename edges and their final tickers.
RENAMES_CTE = r"""norm AS (
  SELECT nullif(replace(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), '.', '-'), '') AS t, line_no,
         first_start, last_end, status,
         nullif(replace(upper(regexp_replace(new_ticker, '^\s+|\s+$', '', 'g')), '.', '-'), '') AS nt
  FROM ticker_status),
latest AS (
  SELECT t, arg_max({'status': status, 'nt': nt, 'fs': first_start, 'le': last_end}, line_no) AS s
  FROM norm WHERE t IS NOT NULL GROUP BY t),
edges AS (SELECT t, s.nt AS nt FROM latest WHERE s.status = 'renamed' AND s.nt IS NOT NULL AND s.nt <> t),
walk(t, cur, hops) AS (
  SELECT t, nt, 1 FROM edges
  UNION ALL SELECT w.t, e.nt, w.hops + 1 FROM walk w JOIN edges e ON w.cur = e.t WHERE w.hops < 1000),
final AS (SELECT t, arg_max(cur, hops) AS final, max(hops) AS hops FROM walk GROUP BY t)"""

# Canonical memberships: intervals renamed and merged per index and ticker.
MEMBERSHIPS_CTE = RENAMES_CTE + r""",
iv AS (
  SELECT i.index_code, coalesce(f.final, i.t) AS ticker, i.start_date, coalesce(i.end_date, DATE '9999-12-31') AS e
  FROM (SELECT *, nullif(replace(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), '.', '-'), '') AS t
        FROM index_intervals) i
  LEFT JOIN final f ON i.t = f.t WHERE i.t IS NOT NULL),
ivd AS (SELECT DISTINCT index_code, ticker, start_date, e FROM iv),
g AS (
  SELECT *, sum(CASE WHEN pm IS NULL OR start_date > pm + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY index_code, ticker ORDER BY start_date, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM (SELECT *, max(e) OVER (PARTITION BY index_code, ticker ORDER BY start_date, e
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM ivd)),
memberships AS (
  SELECT index_code, ticker, min(start_date) AS start_date, nullif(max(e), DATE '9999-12-31') AS end_date
  FROM g GROUP BY index_code, ticker, grp)"""


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_job_settings(spark)
    return read_table(spark, tables_dir, "ticker_status")


RESOLVE_TICKER_RENAMES_SQL = f"""
WITH RECURSIVE {RENAMES_CTE},
names AS (SELECT t FROM latest UNION SELECT nt FROM edges)
SELECT n.t AS ticker, coalesce(f.final, n.t) AS final_ticker, CAST(coalesce(f.hops, 0) AS INTEGER) AS hops
FROM names n LEFT JOIN final f USING (t)
"""


def resolve_ticker_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed ticker resolved to its final symbol through rename chains of any length."""
    return mem.resolve_ticker_renames(_status(spark, tables_dir))


BUILD_TICKER_ALIASES_SQL = f"""
WITH RECURSIVE {RENAMES_CTE}
SELECT f.final AS ticker, f.t AS alias_ticker, l.s.fs AS start_date, l.s.le AS end_date
FROM final f JOIN latest l USING (t)
"""


def build_ticker_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alias table: for every rename edge, the final ticker, the old symbol and its dates."""
    return mem.build_ticker_aliases(_status(spark, tables_dir))


TICKER_ALIAS_HISTORY_SQL = f"""
WITH RECURSIVE {RENAMES_CTE},
req AS (SELECT DISTINCT nullif(replace(upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), '.', '-'), '') AS ticker FROM constituents)
SELECT r.ticker, f.t AS alias_ticker, l.s.fs AS start_date, l.s.le AS end_date
FROM req r JOIN final f ON f.final = r.ticker JOIN latest l ON l.t = f.t
"""


def ticker_alias_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Former symbols of each current constituent and the dates each was used."""
    aliases = mem.build_ticker_aliases(_status(spark, tables_dir))
    return mem.ticker_alias_history(read_table(spark, tables_dir, "constituents"), aliases)


BUILD_TICKER_DIMENSION_SQL = f"""
WITH RECURSIVE {RENAMES_CTE},
c AS (SELECT *, nullif(replace(upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), '.', '-'), '') AS ns FROM constituents),
r AS (SELECT c.*, coalesce(f.final, c.ns) AS ticker FROM c LEFT JOIN final f ON f.t = c.ns WHERE c.ns IS NOT NULL),
one AS (
  SELECT ticker, arg_max({{'security_name': security, 'gics_sector': gics_sector, 'gics_sub_industry': gics_sub_industry,
                          'headquarters_location': headquarters_location, 'cik': cik, 'founded': founded}}, {{'a': ns, 'b': symbol}}) AS a
  FROM r GROUP BY ticker)
SELECT one.ticker, a.security_name, a.gics_sector, a.gics_sub_industry, a.headquarters_location, a.cik, a.founded,
       l.s.status AS status
FROM one LEFT JOIN latest l ON l.t = one.ticker
"""


def build_ticker_dimension(spark: SparkSession, tables_dir: str, missing_status: str = "fail") -> DataFrame:
    """The current ticker table from constituents, resolved through renames, with status.

    A final ticker without a status row fails the job; with
    ``missing_status="keep"`` it stays with a null status.
    """
    return mem.build_ticker_dimension(read_table(spark, tables_dir, "constituents"), _status(spark, tables_dir),
                                      missing_status=missing_status)


MERGE_MEMBERSHIP_INTERVALS_SQL = """
WITH iv AS (SELECT index_code, ticker, start_date, coalesce(end_date, DATE '9999-12-31') AS e, count(*) AS n
            FROM index_intervals GROUP BY ALL),
g AS (
  SELECT *, sum(CASE WHEN pm IS NULL OR start_date > pm + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY index_code, ticker ORDER BY start_date, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM (SELECT *, max(e) OVER (PARTITION BY index_code, ticker ORDER BY start_date, e
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM iv))
SELECT index_code, ticker, min(start_date) AS start_date, nullif(max(e), DATE '9999-12-31') AS end_date,
       sum(n) AS interval_count
FROM g GROUP BY index_code, ticker, grp
"""


def merge_membership_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping or adjacent intervals per index and ticker merged into maximal intervals."""
    use_job_settings(spark)
    return mem.merge_intervals(read_table(spark, tables_dir, "index_intervals"), ["index_code", "ticker"])


def canonical_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership intervals with tickers renamed to their final symbols and merged per index and ticker."""
    status = _status(spark, tables_dir)
    resolved = mem.resolve_edges(mem.rename_edges(mem.latest_status(status)))
    return mem.build_memberships(read_table(spark, tables_dir, "index_intervals"), resolved)


INDEX_MEMBERS_AS_OF_SQL = f"""
WITH RECURSIVE {MEMBERSHIPS_CTE},
m AS (SELECT DISTINCT index_code, ticker FROM memberships
      WHERE start_date <= DATE '2024-06-28' AND (end_date IS NULL OR end_date >= DATE '2024-06-28'))
SELECT index_code, ticker, count(*) OVER (PARTITION BY index_code) AS member_count FROM m
"""


def index_members_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-28") -> DataFrame:
    """Members of every index on a date from canonical memberships, with member counts."""
    return mem.members_as_of(canonical_memberships(spark, tables_dir), as_of)


INDEX_MEMBERSHIP_TIMELINE_SQL = f"""
WITH RECURSIVE {MEMBERSHIPS_CTE},
dates AS (SELECT last_day(make_date(CAST(2015 + i // 12 AS BIGINT), CAST(i % 12 + 1 AS BIGINT), 1)) AS as_of FROM range(0, 136) r(i)),
codes AS (SELECT DISTINCT index_code FROM index_intervals)
SELECT c.index_code, d.as_of,
       (SELECT count(DISTINCT ticker) FROM memberships m WHERE m.index_code = c.index_code AND m.start_date <= d.as_of
          AND (m.end_date IS NULL OR m.end_date >= d.as_of)) AS member_count
FROM codes c, dates d
"""


def index_membership_timeline(spark: SparkSession, tables_dir: str, first_month: str = "2015-01",
                              last_month: str = "2026-04") -> DataFrame:
    """Each index's member count on every month end of a range, through ticker renames."""
    indexes = read_table(spark, tables_dir, "index_intervals").select("index_code")
    return mem.membership_timeline(canonical_memberships(spark, tables_dir), first_month, last_month, indexes)


BUILD_INDEX_DATASET_SQL = f"""
WITH RECURSIVE {MEMBERSHIPS_CTE}
SELECT index_code, ticker, start_date, end_date FROM memberships
"""


def build_index_dataset(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        missing_status: str = "keep") -> DataFrame:
    """Build canonical memberships, the ticker dimension and aliases, and publish them together.

    Everything is computed, and a rename cycle or a missing status fails the
    job, before anything is written.  Each table is written as a new
    complete version under ``output_dir`` (a new folder in the shared folder
    when not given); the memberships are returned as read back.
    """
    status = _status(spark, tables_dir)
    latest = mem.latest_status(status)
    resolved = mem.resolve_edges(mem.rename_edges(latest)).checkpoint()
    memberships = mem.build_memberships(read_table(spark, tables_dir, "index_intervals"), resolved)
    aliases = mem.build_ticker_aliases(status, latest, resolved)
    tickers = mem.build_ticker_dimension(read_table(spark, tables_dir, "constituents"), status, latest, resolved,
                                         missing_status=missing_status)
    out = output_dir or new_work_dir(spark, "index-dataset")
    version = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyyMMddHHmmssSSS")).first()[0]
    write_version(tickers, f"{out}/tickers", version)
    write_version(aliases, f"{out}/ticker_aliases", version)
    write_version(memberships, f"{out}/index_memberships", version)
    return read_current(spark, f"{out}/index_memberships")


INDEX_CHANGE_HISTORY_SQL = f"""
WITH RECURSIVE {MEMBERSHIPS_CTE},
kept AS (SELECT * FROM memberships WHERE end_date IS NULL OR end_date >= start_date),
changes AS (SELECT index_code, start_date AS change_date, ticker AS joins, CAST(NULL AS VARCHAR) AS leaves FROM kept
            UNION ALL SELECT index_code, end_date + 1, CAST(NULL AS VARCHAR), ticker FROM kept WHERE end_date IS NOT NULL)
SELECT index_code, change_date, coalesce(list_sort(list(DISTINCT joins) FILTER (joins IS NOT NULL)), []) AS joined,
       coalesce(list_sort(list(DISTINCT leaves) FILTER (leaves IS NOT NULL)), []) AS departed,
       (SELECT count(DISTINCT ticker) FROM kept k WHERE k.index_code = c.index_code AND k.start_date <= c.change_date
          AND (k.end_date IS NULL OR k.end_date >= c.change_date)) AS member_count
FROM changes c GROUP BY index_code, change_date
"""


def index_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of every index: who joined, who left, and the members it then had."""
    return mem.index_change_history(canonical_memberships(spark, tables_dir))
