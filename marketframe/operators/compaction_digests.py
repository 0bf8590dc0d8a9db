"""Checking compacted days by digests: only snapshots that differ are compared row by row.

Every snapshot gets a digest of its rows on either side, whatever their order.
A day whose snapshots all agree is proven without moving a row; for the others
the rows of the differing snapshots alone are compared, which finds the number
of mismatches and the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketframe.operators.compaction import row_fingerprint, validate_compaction
from marketframe.operators.day_files import DAY_KEY
from marketframe.session import shared_dir

SNAPSHOT = [*DAY_KEY, "expiration_date", "sampled_at_utc"]


def compare_snapshots(raw: DataFrame, compacted: DataFrame) -> DataFrame:
    """Per snapshot ``raw_rows``, ``compacted_rows`` and ``same``: whether both sides hold the same rows equally often.

    A digest adds up 96 bits of hashes per row, in parts that cannot overflow.  One row per snapshot and task is shuffled.
    """
    columns, kinds = raw.columns, dict(raw.dtypes)

    def hashed(rows: DataFrame, side: int) -> DataFrame:
        return rows.select(*SNAPSHOT, *row_fingerprint(columns, kinds), F.lit(side).cast("long").alias("side"))

    side = F.col("side")
    low, high = F.col("_h1").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright("_h1", 32)
    sums = [F.sum(side * part) for part in (low, high, F.col("_h2"))]
    same = (sums[0] == 0) & (sums[1] == 0) & (sums[2] == 0) & (F.sum(side) == 0)
    return hashed(raw, 1).unionByName(hashed(compacted, -1)).groupBy(*SNAPSHOT).agg(
        F.count_if(side > 0).alias("raw_rows"), F.count_if(side < 0).alias("compacted_rows"), same.alias("same"))


def validate_by_digests(raw: DataFrame, compacted: DataFrame) -> DataFrame:
    """The result of ``validate_compaction``, with rows shuffled for differing snapshots only."""
    shared_dir(raw.sparkSession)
    snapshots = compare_snapshots(raw, compacted).checkpoint()
    differing = snapshots.where("not same").select(*[F.col(c).alias(f"_{c}") for c in SNAPSHOT])

    def suspects(rows: DataFrame) -> DataFrame:
        same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SNAPSHOT]
        return rows.join(differing, same_key, "left_semi")

    found = validate_compaction(suspects(raw), suspects(compacted))
    counts = snapshots.select(*DAY_KEY, "raw_rows", "compacted_rows", F.lit(0).cast("long").alias("mismatches"),
                              F.lit(None).cast("string").alias("first_mismatch_key"))
    none = F.lit(0).cast("long")
    both = counts.unionByName(found.select(*DAY_KEY, none.alias("raw_rows"), none.alias("compacted_rows"), "mismatches", "first_mismatch_key"))
    days = both.groupBy(*DAY_KEY).agg(*[F.sum(c).alias(c) for c in ("raw_rows", "compacted_rows", "mismatches")],
                                      F.max("first_mismatch_key").alias("first_mismatch_key"))
    return days.select(*DAY_KEY, "raw_rows", "compacted_rows", "mismatches",
                       ((F.col("mismatches") == 0) & (F.col("raw_rows") == F.col("compacted_rows"))).alias("safe_to_delete"), "first_mismatch_key")
