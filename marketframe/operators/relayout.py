"""Moving flat legacy option snapshots into dated partitions.

Older installations kept every snapshot file directly under
``options/<provider>/``; the current layout files it under the UTC date of
its sample, ``options/<provider>/YYYY/MM/DD/``.  The plan gives every
snapshot file one action: ``skip`` when it is already in its dated folder
(``already_in_place``) or its dated target exists (``target_exists``), else
``move``.  Moving rewrites the snapshots into the store's dated partitions
(``provider / sample_date``) and re-keys their catalog rows from the
old path to the new one.  Files are never deleted here; the plan says which
flat files the store now holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketframe.functions.paths import SNAPSHOT_NAME, dated_folder_date, file_name, parent_folder
from marketframe.operators.store import (KEY, STORE_PARTITIONS, publish_catalog, read_snapshots,
                                         snapshot_catalog_rows, write_snapshots)
from marketframe.sources.files import read_option_snapshots
from marketframe.sources.listing import list_files
from marketframe.sources.tables import touched_rows

PLAN_COLUMNS = ["path", "target_path", "provider_name", "option_root", "expiration_date", "sampled_at_utc",
                "action", "reason"]


def relayout_plan(listing: DataFrame) -> DataFrame:
    """One row per snapshot file of a listing (``path`` relative to the data root) with its action."""
    snaps = listing.filter(file_name("path").rlike(SNAPSHOT_NAME))
    name = file_name("path")
    sample_day = F.try_to_date(F.regexp_extract(name, SNAPSHOT_NAME, 3), "yyyy-MM-dd")
    folder_day = dated_folder_date("path")
    provider = F.when(folder_day.isNotNull(), parent_folder("path", 4)).otherwise(parent_folder("path", 1))
    sampled = F.try_to_timestamp(F.concat_ws(" ", F.regexp_extract(name, SNAPSHOT_NAME, 3),
                                             F.regexp_replace(F.regexp_extract(name, SNAPSHOT_NAME, 4), "-", ":")),
                                 F.lit("yyyy-MM-dd HH:mm:ss"))
    planned = snaps.select(
        "path", "absolute_path", "file_size",
        F.concat_ws("/", F.lit("options"), provider, F.date_format(sample_day, "yyyy/MM/dd"), name).alias("target_path"),
        provider.alias("provider_name"), F.regexp_extract(name, SNAPSHOT_NAME, 1).alias("option_root"),
        F.try_to_date(F.regexp_extract(name, SNAPSHOT_NAME, 2), "yyyy-MM-dd").alias("expiration_date"),
        sampled.alias("sampled_at_utc"), (folder_day == sample_day).alias("_in_place"))
    existing = snaps.select(F.col("path").alias("target_path"), F.lit(True).alias("_target_exists"))
    joined = planned.join(existing, "target_path", "left")
    reason = (F.when(F.col("_in_place"), "already_in_place").when(F.col("_target_exists"), "target_exists")
              .otherwise("relocated"))
    out = joined.withColumn("reason", reason).withColumn(
        "action", F.when(F.col("reason") == "relocated", "move").otherwise("skip"))
    return out.select(*PLAN_COLUMNS, "absolute_path", "file_size")


def relayout_option_snapshots(spark: SparkSession, data_root: str, store_dir: str) -> DataFrame:
    """Plan the relayout of ``<data_root>/options`` and store the moved snapshots; returns the plan.

    A flat snapshot whose key the store already holds is skipped as
    ``target_exists`` too.  Each moved snapshot gets a catalog row at its
    dated path and the row of its old path is removed.
    """
    plan = relayout_plan(list_files(spark, data_root, "options"))
    days = plan.select("provider_name", F.to_date("sampled_at_utc").alias("sample_date"))
    stored = touched_rows(read_snapshots(spark, store_dir), days, STORE_PARTITIONS)
    planned = plan.join(stored.select(*KEY).distinct().withColumn("_stored", F.lit(True)), KEY, "left")
    reason = F.when((F.col("reason") == "relocated") & F.col("_stored").isNotNull(), "target_exists").otherwise(
        F.col("reason"))
    plan = (planned.withColumn("reason", reason)
            .withColumn("action", F.when(F.col("reason") == "relocated", "move").otherwise("skip"))
            .select(*PLAN_COLUMNS, "absolute_path", "file_size").checkpoint())
    moves = plan.filter(F.col("action") == "move")
    rows = read_option_snapshots(spark, f"{data_root.rstrip('/')}/options", only=moves)
    if not moves.isEmpty():
        written = write_snapshots(spark, store_dir, rows, mode="error", fetched_at=F.current_timestamp())
        counts = written.select(*KEY, F.col("rows_written").alias("row_count"))
        # a file without rows keeps a catalog row, with a count of zero
        index = moves.select(*KEY).join(counts, KEY, "left").fillna(0, ["row_count"])
        publish_catalog(spark, store_dir, snapshot_catalog_rows(index), deletes=moves.select("path"))
    return plan.drop("absolute_path", "file_size")
