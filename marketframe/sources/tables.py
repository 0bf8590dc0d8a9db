"""Named tables in a folder of Parquet files, and the writes the jobs make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketframe.session import shared_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table of a folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                     **options) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_by).format(fmt))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)


def write_version(df: DataFrame, table_root: str, version: str) -> str:
    """Write a complete new version of a table and only then mark it current.

    Readers follow ``_CURRENT``; a failed write leaves the previous version in
    force, which gives a whole-table publish without a transaction log.
    """
    target = f"{table_root.rstrip('/')}/v={version}"
    df.write.mode("errorifexists").parquet(target)
    spark = df.sparkSession
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").text(
        f"{table_root.rstrip('/')}/_CURRENT")
    return target


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The version of a table that ``write_version`` last published."""
    version = spark.read.text(f"{table_root.rstrip('/')}/_CURRENT").first()[0]
    return spark.read.parquet(f"{table_root.rstrip('/')}/v={version}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table, or an empty frame of ``schema`` when nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# more combinations of values than this are not sent to every executor
BROADCAST_VALUES = 100_000


def touched_rows(existing: DataFrame, touched: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``existing`` whose values of ``columns`` occur in ``touched``.

    The smallest and largest value of each column become plain filters, so
    partition folders and row groups outside them are never read; a semi join
    then keeps exactly the touched combinations.  Nulls match nulls.
    """
    keys = touched.select(*columns).distinct()
    bounds = keys.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)],
                      *[F.bool_or(F.col(c).isNull()).alias(f"null_{c}") for c in columns], F.count("*").alias("combinations")).first()
    for c in columns:
        inside = F.col(c).between(F.lit(bounds[f"min_{c}"]), F.lit(bounds[f"max_{c}"]))
        existing = existing.filter(inside | F.col(c).isNull() if bounds[f"null_{c}"] else inside)
    keys = keys.toDF(*[f"_touched_{c}" for c in columns])
    if bounds["combinations"] <= BROADCAST_VALUES:
        keys = F.broadcast(keys)  # the stored rows stay where they are
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_touched_{c}"))
    return existing.join(keys, same, "left_semi")


def read_touched(spark: SparkSession, path: str, schema, columns: list[str], touched: DataFrame) -> DataFrame:
    """Rows of a Parquet table whose values of ``columns`` occur in ``touched``."""
    return touched_rows(read_or_empty(spark, path, schema), touched, columns)


def upsert_partitions(incoming: DataFrame, path: str, partition_by: list[str], key: list[str],
                      schema, sort_within: list[str] | None = None) -> None:
    """Replace, in a partitioned Parquet table, every row whose ``key`` occurs in ``incoming``.

    The partition columns must be part of ``key``, so a key never spans
    partitions, and keys hold no nulls.  Only the key columns of the touched
    partitions are read to find which incoming keys are already stored.
    Partitions holding such a key are rewritten (their rows minus the replaced
    keys, plus the incoming rows) by a dynamic partition overwrite; incoming
    rows of all other partitions are appended, so adding new keys never
    rewrites stored data.  Rewriting runs first: a job that stops between the
    two writes and runs again finds its appended keys stored and replaces
    them, so a replay gives the same table.  Rows are rebalanced by the
    partition columns: adaptive execution packs small partitions into one task
    (one file per partition folder) and splits a large one over several tasks,
    so a hot day does not land on one task.
    """
    spark = incoming.sparkSession
    shared_dir(spark)
    # Rows that the caller keeps at hand are not kept a second time.
    at_hand = incoming.is_cached and incoming.columns == schema.fieldNames()
    if not at_hand:
        incoming = incoming.select(*schema.fieldNames()).persist()

    def arranged(rows: DataFrame) -> DataFrame:
        rows = rows.hint("rebalance", *partition_by)
        return rows.sortWithinPartitions(*partition_by, *sort_within) if sort_within else rows

    try:
        in_keys = incoming.select(*key).distinct()
        stored = read_touched(spark, path, schema, partition_by, incoming)
        # The partitions to rewrite, fixed before anything is written.
        replaced = (stored.select(*key).join(in_keys, key, "left_semi").select(*partition_by).distinct()
                    .checkpoint())
        added = incoming
        if not replaced.isEmpty():
            replaced = F.broadcast(replaced)  # a row per partition folder at most; otherwise all rows are shuffled to meet them
            added = incoming.join(replaced, partition_by, "left_anti")
            kept = stored.join(replaced, partition_by, "left_semi").join(in_keys, key, "left_anti")
            fresh = incoming.join(replaced, partition_by, "left_semi")
            write_partitions(arranged(kept.unionByName(fresh)), path, partition_by)
        arranged(added).write.mode("append").partitionBy(*partition_by).parquet(path)
    finally:
        if not at_hand:
            incoming.unpersist()
