"""Option files under UTC names: a copy of the tree in which no snapshot is named by local time.

A local time and the UTC time of an earlier sample can read the same, so the
new name of one file is often the present name of another.  Such a chain is
free if the file at its end can move; if that one has to stay, so do all that
wait for it.  The copy goes to a folder of its own: the old tree stays as it
is, renames need no order, and a job that stops half-way or runs again only
copies what is missing.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketframe.functions.paths import SNAPSHOT_NAME, dated_folder_date, file_name, parent_folder
from marketframe.operators.catalog import utc_snapshot_names
from marketframe.operators.file_catalog import sync_snapshot_catalog
from marketframe.session import shared_dir
from marketframe.sources.listing import list_files, open_file_system


def settle_renames(renames: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``free`` to ``path, new_path``: whether the new name will be free once all free renames are done.

    Files that want the same name all stay.  Files that swap names in a circle are free.  Each round looks twice as
    far ahead, so their number follows the logarithm of the longest chain.
    """
    shared_dir(renames.sparkSession)
    wanted = renames.groupBy("new_path").agg(F.count("*").alias("n"))
    present = existing.select(F.col("path").alias("new_path"), F.lit(True).alias("taken"))
    leaving = renames.select(F.col("path").alias("new_path"), F.lit(True).alias("leaves"))
    steps = renames.join(wanted, "new_path").join(present, "new_path", "left").join(leaving, "new_path", "left")
    free = F.when((F.col("n") > 1) | (F.col("taken") & F.col("leaves").isNull()), False).when(F.col("taken").isNull(), True)
    state = steps.select("path", "new_path", F.col("new_path").alias("waits_for"), free.alias("free")).checkpoint()
    before, waiting = None, state.where("free is null").count()
    while waiting and waiting != before:
        ahead = state.select(F.col("path").alias("waits_for"), F.col("waits_for").alias("next"), F.col("free").alias("next_free"))
        state = state.join(ahead, "waits_for", "left").select(
            "path", "new_path", F.when(F.coalesce("free", "next_free").isNull(), F.col("next")).otherwise(F.col("waits_for")).alias("waits_for"),
            F.coalesce("free", "next_free").alias("free")).checkpoint()
        before, waiting = waiting, state.where("free is null").count()
    return state.select("path", "new_path", F.coalesce("free", F.lit(True)).alias("free"))  # only circles are left


def _copy_files(files: DataFrame, target_root: str) -> DataFrame:
    """Copy each ``absolute_path`` to ``new_path`` under the target; a file that is there in full size is left alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, base, _ = open_file_system(target_root)
        for batch in batches:
            copied = []
            for source, path, size in zip(*[batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("absolute_path", "new_path", "file_size")]):
                target = posixpath.join(base, path)
                info = target_fs.get_file_info(target)
                copied.append(info.type == pafs.FileType.NotFound or info.size != size)
                if copied[-1]:
                    source_fs, local, _ = open_file_system(source)
                    folder = posixpath.dirname(target)
                    target_fs.create_dir(folder, recursive=True)
                    work = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
                    pafs.copy_files(local, work, source_fs, target_fs, use_threads=False)
                    target_fs.move(work, target)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(copied, pa.bool_())], names=[*batch.schema.names, "copied"])

    schema = ", ".join(f"{name} {kind}" for name, kind in files.dtypes) + ", copied boolean"
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(run, schema)


def rebase_snapshot_files(spark: SparkSession, data_root: str, target_root: str, store_dir: str, provider: str = "schwab",
                          filename_timezone: str = "America/Chicago", option_root: str | None = None) -> DataFrame:
    """Copy ``<data_root>/options`` to ``target_root`` with the provider's snapshots under UTC names, and catalog the copy.

    Returns ``path, new_path, reason, copied`` per file.  ``reason`` is ``rename_to_utc``, ``target_exists`` (the name is
    taken for good, so the file keeps its local one) or null for files that need no new name.
    """
    if f"{target_root.rstrip('/')}/".startswith(f"{data_root.rstrip('/')}/"):
        raise ValueError("target_root must lie outside data_root")
    shared_dir(spark)
    files = list_files(spark, data_root, "options", ending="").checkpoint()
    snapshots = files.where(file_name("path").rlike(SNAPSHOT_NAME)).select(
        "path", F.lit("options").alias("dataset_type"), F.regexp_extract(file_name("path"), SNAPSHOT_NAME, 1).alias("ticker"),
        F.when(dated_folder_date("path").isNotNull(), parent_folder("path", 4)).otherwise(parent_folder("path", 1)).alias("provider_name"))
    renames = settle_renames(utc_snapshot_names(snapshots, provider, filename_timezone, option_root).select("path", "new_path"), files)
    plan = files.join(renames, "path", "left").select(
        "path", "absolute_path", "file_size", F.when(F.col("free"), F.col("new_path")).otherwise(F.col("path")).alias("new_path"),
        F.when(F.col("free"), "rename_to_utc").when(~F.col("free"), "target_exists").alias("reason"))
    done = _copy_files(plan, target_root).select("path", "new_path", "reason", "copied").checkpoint()
    sync_snapshot_catalog(spark, target_root, store_dir, mode="missing")
    return done
