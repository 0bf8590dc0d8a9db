"""Collection jobs: landed chain replies and vendor aggregates into the snapshot store.

Both take a batch of landed input and a store folder.  Chain collection
replaces snapshots with the same key, as a live collector re-fetching a
chain does; a vendor import refuses keys that are already stored unless
forced.  Every reply becomes a start and a finish event in the run log, and
a failed reply is logged as failed without stopping the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketframe.functions.paths import snapshot_path
from marketframe.functions.symbols import blank_to_null, canonical_ticker, storage_token
from marketframe.operators.store import (KEY, STORE_PARTITIONS, STORED_SCHEMA, publish_catalog, quotes_path, read_catalog,
                                         record_run_events, snapshot_catalog_rows, write_snapshots)
from marketframe.sources import payloads as pl
from marketframe.sources import vendor as vnd
from marketframe.sources.tables import read_touched


def chain_run_events(payloads: DataFrame) -> DataFrame:
    """A start and a finish event per distinct chain reply, keyed by ``payload_id``."""
    p = pl.distinct_payloads(payloads).withColumn("_v", pl.parsed())
    failed = pl.chain_reply_failed(F.col("_v"))
    reply_status = F.try_variant_get("_v", "$.status", "string")
    root = pl.requested_root(F.col("option_root"), F.col("symbol"))
    sampled = F.date_trunc("second", "fetched_at")
    base = p.select(
        F.col("payload_id").cast("long").alias("run_id"), F.lit("options").alias("job_type"),
        F.lit("options").alias("dataset_type"), "provider_name", "symbol", root.alias("option_root"),
        F.lit(None).cast("string").alias("frequency"), F.lit(None).cast("array<int>").alias("requested_buckets"),
        F.col("expiration_date").alias("resolved_expiration"), sampled.alias("scheduled_for"),
        F.col("fetched_at").alias("started_at"), failed.alias("_failed"),
        F.when(failed, F.coalesce(F.concat(F.lit("chain reply status "), reply_status),
                                  F.lit("unreadable chain reply"))).alias("_error"),
        snapshot_path("provider_name", root, "expiration_date", sampled).alias("_output"))
    start = base.select("*", F.lit(1).alias("event_seq"), F.lit(None).cast("timestamp").alias("finished_at"),
                        F.lit("running").alias("status"), F.lit(None).cast("string").alias("output_path"),
                        F.lit(None).cast("string").alias("error_message"))
    finish = base.select("*", F.lit(2).alias("event_seq"), F.col("started_at").alias("finished_at"),
                         F.when(F.col("_failed"), "failed").otherwise("success").alias("status"),
                         F.when(~F.col("_failed"), F.col("_output")).alias("output_path"),
                         F.col("_error").alias("error_message"))
    return start.unionByName(finish).drop("_failed", "_error", "_output")


def served_snapshots(payloads: DataFrame, universe: DataFrame | None = None) -> DataFrame:
    """The snapshot every successful chain reply gives, empty ones included: one row per ``path``.

    A reply serves each ``universe`` entry of its provider and symbol, for the
    entry's option root; without such an entry (or a universe), its own root.
    Contracts of other roots aren't counted; without a root all are.  Of
    several snapshots with one path the one fetched last counts, then the
    greater ``payload_id`` and ``ordinal``.  ``payload_id`` and ``root`` tell where its contracts are.
    """
    replies = pl.distinct_payloads(payloads).withColumn("_v", pl.parsed()).filter(~pl.chain_reply_failed(F.col("_v")))
    replies = replies.select("payload_id", "provider_name", "symbol", "option_root", "expiration_date", "fetched_at",
                             pl.contract_roots(F.col("_v")).alias("roots"),
                             canonical_ticker("symbol").alias("canonical"))
    if universe is None:
        served = replies.withColumn("ordinal", F.lit(None).cast("int")).withColumn("root", F.col("option_root"))
    else:
        entries = universe.select("provider_name", canonical_ticker("symbol").alias("canonical"), "ordinal",
                                  F.col("option_root").alias("entry_root"))
        served = (replies.join(entries, ["provider_name", "canonical"], "left")
                  .withColumn("root", F.when(F.col("ordinal").isNotNull(), F.col("entry_root"))
                              .otherwise(F.col("option_root"))))
    root = blank_to_null("root")
    contracts = F.when(root.isNull(), F.size("roots")).otherwise(
        F.size(F.filter("roots", lambda r: r == F.upper("root"))))
    observed = F.date_trunc("second", "fetched_at")
    rows = served.select(F.struct("fetched_at", "payload_id", "ordinal").alias("turn"), "provider_name",
                         storage_token(F.coalesce(root, F.col("symbol"))).alias("ticker"), "expiration_date",
                         observed.alias("observed_at"), contracts.cast("long").alias("row_count"), "payload_id", root.alias("root"))
    rows = rows.withColumn("path", snapshot_path("provider_name", "ticker", "expiration_date", "observed_at"))
    kept = ["provider_name", "ticker", "expiration_date", "observed_at", "row_count", "payload_id", "root"]
    return rows.groupBy("path").agg(F.max_by(F.struct(*kept), "turn").alias("w")).select("path", "w.*")


def reply_snapshots(payloads: DataFrame, universe: DataFrame | None = None) -> DataFrame:
    """The catalog entries of ``served_snapshots``."""
    return served_snapshots(payloads, universe).drop("payload_id", "root")


def collect_universe_chains(spark: SparkSession, store_dir: str, payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Store the snapshot that chain replies give each universe entry, empty ones too, so every cataloged path exists.

    Every reply is logged as success, with the paths it serves one to a line, or
    as failed.  Returns the catalog rows of the snapshots.
    """
    served = served_snapshots(payloads, universe).persist()
    try:
        contracts = pl.chain_snapshot_rows(pl.ingest_chain_payloads(payloads.withColumn("option_root", F.lit(None).cast("string"))))
        key = served.select("payload_id", "root", F.col("ticker").alias("option_root"), F.col("observed_at").alias("sampled_at_utc"),
                            "row_count", "provider_name", "expiration_date")
        own = F.col("root").isNull() | (F.upper("root") == F.upper("contract_root"))
        full = (contracts.drop("provider_name", "option_root", "expiration_date", "sampled_at_utc")
                .join(key.drop("row_count"), "payload_id").filter(own).drop("root", "contract_root"))
        empty = key.filter("row_count = 0").select("payload_id", "provider_name", "option_root", "expiration_date", "sampled_at_utc",
                                                   F.lit(True).alias("no_contracts"))
        fetched = payloads.select("payload_id", "fetched_at").dropDuplicates(["payload_id"])
        write_snapshots(spark, store_dir, full.unionByName(empty.join(fetched, "payload_id"), allowMissingColumns=True), mode="replace")
        paths = served.groupBy(F.col("payload_id").alias("run_id")).agg(F.array_join(F.array_sort(F.collect_set("path")), "\n").alias("_paths"))
        events = chain_run_events(payloads)
        logged = events.join(paths, "run_id", "left").withColumn("output_path", F.when(F.col("status") == "success", F.col("_paths")))
        record_run_events(spark, store_dir, logged.select(*events.columns))
        return read_catalog(spark, store_dir).join(served.select("path").distinct().checkpoint(), "path", "left_semi")
    finally:
        served.unpersist()


def newest_replies(spark: SparkSession, store_dir: str, payloads: DataFrame) -> DataFrame:
    """The successful replies that are the latest of their snapshot key, in ``payloads`` and in the store.

    Latest by fetch time, then ``payload_id``; a stored reply sent again is still the latest.
    """
    replies = pl.distinct_payloads(payloads).withColumn("_v", pl.parsed()).filter(~pl.chain_reply_failed(F.col("_v")))
    keyed = replies.select("provider_name", pl.requested_root(F.col("option_root"), F.col("symbol")).alias("option_root"), "expiration_date",
                           F.date_trunc("second", "fetched_at").alias("sampled_at_utc"), F.struct("fetched_at", "payload_id").alias("turn"))
    newest = keyed.groupBy(*KEY).agg(F.max("turn").alias("turn"))
    days = newest.withColumn("sample_date", F.to_date("sampled_at_utc"))
    stored = (read_touched(spark, quotes_path(store_dir), STORED_SCHEMA, STORE_PARTITIONS, days)
              .groupBy(*KEY).agg(F.max(F.struct("fetched_at", "payload_id")).alias("stored")))
    kept = newest.join(stored, KEY, "left").filter(F.col("stored").isNull() | (F.col("turn") >= F.col("stored")))
    return payloads.join(kept.select("turn.payload_id"), "payload_id", "left_semi").select(*payloads.columns)


def store_newest_replies(spark: SparkSession, store_dir: str, payloads: DataFrame) -> None:
    """Store one reply per snapshot key, whole, even without contracts, and log every reply.

    The result is the same whatever the order and batching of the replies.
    """
    newest = newest_replies(spark, store_dir, payloads).persist()
    # The contracts also tell which replies have none, so the replies' text is taken apart once for both.
    rows = pl.chain_snapshot_rows(pl.ingest_chain_payloads(newest)).drop("contract_root").persist()
    try:
        empty = pl.distinct_payloads(newest).join(rows.select("payload_id").distinct(), "payload_id", "left_anti").select(
            "payload_id", "provider_name", pl.requested_root(F.col("option_root"), F.col("symbol")).alias("option_root"), "expiration_date",
            F.date_trunc("second", "fetched_at").alias("sampled_at_utc"), "fetched_at", F.lit(True).alias("no_contracts"))
        write_snapshots(spark, store_dir, rows.unionByName(empty, allowMissingColumns=True), mode="replace")
        record_run_events(spark, store_dir, chain_run_events(payloads))
    finally:
        rows.unpersist()
        newest.unpersist()


def catalog_empty_snapshots(spark: SparkSession, store_dir: str, payloads: DataFrame) -> None:
    """Give every successful reply without contracts a catalog row of 0 rows, unless its path is known.

    The run log names an output path for each successful reply; this keeps
    those paths in the catalog when there was nothing to store.
    """
    empty = reply_snapshots(payloads).filter(F.col("row_count") == 0)
    unknown = empty.join(read_catalog(spark, store_dir).select("path"), "path", "left_anti")
    publish_catalog(spark, store_dir, snapshot_catalog_rows(
        unknown.select("provider_name", F.col("ticker").alias("option_root"), "expiration_date",
                       F.col("observed_at").alias("sampled_at_utc"), "row_count")))


def collect_option_chains(spark: SparkSession, store_dir: str, payloads: DataFrame) -> DataFrame:
    """Store the contracts of landed chain replies, replacing snapshots with the same key.

    Returns the write report (one row per snapshot key).  Re-running with the
    same replies leaves the store, catalog and run log as they were.
    """
    rows = pl.chain_snapshot_rows(pl.ingest_chain_payloads(payloads))
    report = write_snapshots(spark, store_dir, rows, mode="replace")
    catalog_empty_snapshots(spark, store_dir, payloads)
    record_run_events(spark, store_dir, chain_run_events(payloads))
    return report


def import_vendor_options(spark: SparkSession, store_dir: str, aggs: DataFrame, option_root: str,
                          provider: str = "massive", force: bool = False, fetched_at=None) -> DataFrame:
    """Import one exact root of vendor minute aggregates as snapshots.

    Malformed tickers of any root are written to ``<store>/import_rejects``
    with their source file; an already stored snapshot key fails the import
    before anything is published unless ``force``.  Returns the write report.
    """
    rows = vnd.vendor_snapshot_rows(aggs, option_root, provider).drop("source_file")
    when = fetched_at if fetched_at is not None else F.current_timestamp()
    rows = rows.withColumn("fetched_at", when if not isinstance(when, str) else F.lit(when).cast("timestamp"))
    report = write_snapshots(spark, store_dir, rows, mode="force" if force else "error")
    # only an accepted import replaces rejects, and only those of its own source files
    (vnd.vendor_import_rejects(aggs).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(f"{store_dir.rstrip('/')}/import_rejects"))
    return report
