"""The option snapshot store, its catalog and the run log, as partitioned Parquet tables.

A store folder holds three tables:

``option_quotes``
    Snapshot rows partitioned by ``provider_name / sample_date`` (the UTC day
    of the sample) and sorted by root inside, so a day is a few large files
    and one root is read by row group.  A snapshot key never spans
    partitions, so replacing a snapshot rewrites only the days it touches.
``catalog``
    One row per stored dataset (snapshot, candle series, compacted day),
    keyed by ``path``.  Changes are appended, partitioned by day: an upserted
    row replaces its path whole, a deleted path gets a row marked so.  Reading
    takes the latest row of each path.
``run_events``
    The append-only fetch log: a start and a finish event per fetch, keyed by
    ``(run_id, event_seq)`` and partitioned by event day, so a replayed batch
    rewrites its own events instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from marketframe.functions.paths import snapshot_path
from marketframe.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA, OPTION_CONTRACT_FIELDS, RUN_EVENT_SCHEMA, SNAPSHOT_KEY
from marketframe.session import shared_dir
from marketframe.sources.tables import read_or_empty, read_touched, upsert_partitions

KEY = SNAPSHOT_KEY
STORE_PARTITIONS = ["provider_name", "sample_date"]
STORE_ORDER = ["option_root", "sampled_at_utc", "expiration_date"]
STORED_SCHEMA = T.StructType(
    [T.StructField("expiration_date", T.DateType()), T.StructField("sampled_at_utc", T.TimestampType()),
     T.StructField("fetched_at", T.TimestampType())]
    + [T.StructField(n, t) for n, t in OPTION_CONTRACT_FIELDS]
    # the reply a snapshot came from, and the mark of the single row that stands for a snapshot without contracts
    + [T.StructField("payload_id", T.LongType()), T.StructField("no_contracts", T.BooleanType())]
    + [T.StructField(c, T.StringType()) for c in ("provider_name", "option_root")]
    + [T.StructField("sample_date", T.DateType())])
STORED_COLUMNS = STORED_SCHEMA.fieldNames()

RUN_EVENTS_SCHEMA = T.StructType(RUN_EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
RUN_KEY = ["run_id", "event_seq", "event_date"]


class SnapshotCollisionError(ValueError):
    """Incoming snapshots already exist in the store and the write was not forced."""


def quotes_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/option_quotes"


def catalog_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/catalog"


def run_events_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/run_events"


def read_snapshots(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored snapshot rows; filters on the partition columns prune folders.  Empty snapshots have none."""
    rows = read_or_empty(spark, quotes_path(store_dir), STORED_SCHEMA)
    return rows.filter(F.col("no_contracts").isNull()).drop("payload_id", "no_contracts")


def as_stored_rows(rows: DataFrame, fetched_at=None) -> DataFrame:
    """Snapshot rows in the store's column order; absent contract columns are null.

    ``fetched_at`` fills the write time when the rows carry none.
    """
    present = set(rows.columns)
    cols = []
    for field in STORED_SCHEMA.fields:
        name = field.name
        if name == "sample_date":
            cols.append(F.to_date("sampled_at_utc").alias(name))
        elif name == "fetched_at" and fetched_at is not None and name not in present:
            cols.append(F.lit(fetched_at).cast(field.dataType).alias(name))
        elif name in present:
            cols.append(F.col(name).cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return rows.select(*cols)


STORED_CATALOG_SCHEMA = T.StructType(CATALOG_SCHEMA.fields + [
    T.StructField("deleted", T.BooleanType()), T.StructField("published_at", T.TimestampType()),
    T.StructField("publish_date", T.DateType())])


def read_catalog(spark: SparkSession, store_dir: str) -> DataFrame:
    """The catalog as of its last change."""
    rows = read_or_empty(spark, catalog_path(store_dir), STORED_CATALOG_SCHEMA)
    last = F.max_by(F.struct(*[c for c in CATALOG_COLUMNS if c != "path"], "deleted"), "published_at").alias("last")
    return rows.groupBy("path").agg(last).select("path", "last.*").filter(~F.col("deleted")).select(*CATALOG_COLUMNS)


def publish_catalog(spark: SparkSession, store_dir: str, upserts: DataFrame,
                    deletes: DataFrame | None = None) -> None:
    """Record catalog changes: upserted rows replace their path whole; deleted paths are removed.

    A path both upserted and deleted in one call is deleted; of several
    upserts of one path the one updated last counts.
    """
    others = ["updated_at", *[c for c in CATALOG_COLUMNS if c not in ("path", "updated_at")]]
    latest = upserts.groupBy("path").agg(F.max(F.struct(*others)).alias("last"))
    rows = latest.select("path", "last.*").select(*CATALOG_COLUMNS).withColumn("deleted", F.lit(False))
    if deletes is not None:
        gone = deletes.select("path").distinct()
        marked = gone.select("path", *[F.lit(None).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields if f.name != "path"],
                             F.lit(True).alias("deleted"))
        rows = rows.join(gone, "path", "left_anti").unionByName(marked)
    stamped = (rows.withColumn("published_at", F.current_timestamp())
               .withColumn("publish_date", F.to_date("published_at")))
    stamped.write.mode("append").partitionBy("publish_date").parquet(catalog_path(store_dir))


def snapshot_catalog_rows(index: DataFrame, updated_at=None, storage_format: str = "parquet",
                          keep: list[str] | None = None) -> DataFrame:
    """Catalog rows of snapshots from an index ``KEY, row_count``: sample time as both observations.

    ``keep`` names catalog columns that ``index`` itself carries, such as ``path`` and ``file_size`` of files.
    """
    now = F.current_timestamp() if updated_at is None else F.lit(updated_at).cast("timestamp")
    rows = index.select(
        snapshot_path("provider_name", "option_root", "expiration_date", "sampled_at_utc").alias("path"),
        F.lit("options").alias("dataset_type"), "provider_name", F.col("option_root").alias("ticker"),
        F.lit(None).cast("string").alias("frequency"), "expiration_date",
        F.lit(storage_format).alias("storage_format"), F.lit("local").alias("storage_location"),
        F.lit("ready_local").alias("artifact_status"), F.lit(None).cast("string").alias("remote_uri"),
        F.lit(1).cast("long").alias("source_file_count"), F.col("row_count").cast("long").alias("row_count"),
        F.col("sampled_at_utc").alias("first_observed_at"), F.col("sampled_at_utc").alias("last_observed_at"),
        F.lit(None).cast("long").alias("file_mtime"), F.lit(None).cast("long").alias("file_size"),
        now.alias("updated_at"), *[F.col(c).alias(f"_{c}") for c in keep or []])
    for c in keep or []:
        rows = rows.withColumn(c, F.col(f"_{c}")).drop(f"_{c}")
    return rows


def write_snapshots(spark: SparkSession, store_dir: str, rows: DataFrame, mode: str = "error",
                    fetched_at=None) -> DataFrame:
    """Store whole snapshots and report, per incoming key, ``added`` or ``replaced``.

    ``mode="error"`` refuses the whole write when any incoming key is already
    stored, before anything is published; ``"force"`` and ``"replace"``
    replace such snapshots whole.  Rows of untouched keys stay.  A row with
    ``no_contracts`` stores its key as an empty snapshot.  Each written
    snapshot gets a catalog row.  The report is computed and saved before
    the store changes, so it describes this write.
    """
    if mode not in ("error", "force", "replace"):
        raise ValueError("mode must be `error`, `force` or `replace`")
    shared_dir(spark)
    incoming = as_stored_rows(rows, fetched_at).persist()
    try:
        index = incoming.groupBy(*KEY).agg(F.count_if(F.col("no_contracts").isNull()).alias("rows_written"))
        stored_keys = (read_touched(spark, quotes_path(store_dir), STORED_SCHEMA, STORE_PARTITIONS, incoming)
                       .select(*KEY).distinct().withColumn("_stored", F.lit(True)))
        report = (index.join(stored_keys, KEY, "left")
                  .select(*KEY, F.when(F.col("_stored"), "replaced").otherwise("added").alias("outcome"),
                          F.col("rows_written").cast("long"))
                  .checkpoint())
        if mode == "error":
            taken = report.filter(F.col("outcome") == "replaced").limit(5).collect()
            if taken:
                names = ", ".join(f"{r.option_root} {r.expiration_date} {r.sampled_at_utc}" for r in taken)
                raise SnapshotCollisionError(f"Snapshots already stored (use force to replace): {names}")
        upsert_partitions(incoming, quotes_path(store_dir), STORE_PARTITIONS, KEY + ["sample_date"], STORED_SCHEMA,
                          STORE_ORDER)
    finally:
        incoming.unpersist()
    publish_catalog(spark, store_dir, snapshot_catalog_rows(report.withColumnRenamed("rows_written", "row_count")))
    return report


def as_run_events(events: DataFrame) -> DataFrame:
    """Run-log events in the store's columns, with the day they are filed under."""
    rows = events.withColumn("event_date", F.to_date(F.coalesce("finished_at", "started_at")))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in RUN_EVENTS_SCHEMA.fields])


def record_run_events(spark: SparkSession, store_dir: str, events: DataFrame) -> None:
    """Write run-log events; a replayed event replaces its earlier copy.

    Persisted rows of ``as_run_events`` are used as they are, not persisted again.
    """
    rows = events if events.columns == RUN_EVENTS_SCHEMA.fieldNames() else as_run_events(events)
    upsert_partitions(rows, run_events_path(store_dir), ["event_date"], RUN_KEY, RUN_EVENTS_SCHEMA)


def read_run_events(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_or_empty(spark, run_events_path(store_dir), RUN_EVENTS_SCHEMA)
