"""Option-chain streams: storing in-session chain replies, and thinning snapshots to one per bucket.

``start_option_snapshots``
    Keeps chain replies fetched inside the trading session.  Of the replies of
    one snapshot key the latest is stored, whole, also when it has no
    contracts, so order, batching and replays change nothing.  Every reply
    gets a start and a finish event in the run log (a failed reply is
    logged failed; the others go on).
``start_sampled_chains``
    Keeps the last whole snapshot per fixed UTC bucket.  The later snapshot
    always wins its bucket, and its later write wins the snapshot, so each
    bucket's present winner is all the state that is needed: a batch compares
    its rows with the winners of the days it touches and rewrites those days.
    No watermark is needed and no snapshot is lost to lateness.  The rows of one
    write may come in several batches, so each row keeps its stream and batch:
    a batch that runs again replaces its rows, and a stream that is read
    again from a new checkpoint adds none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators import collection as col
from marketframe.operators import options as opt
from marketframe.operators.candles import WEEKDAY_SESSION, session_filter
from marketframe.operators.store import STORE_PARTITIONS, STORED_SCHEMA, as_stored_rows
from marketframe.sources.tables import read_or_empty, read_touched, write_partitions

SAMPLED_SCHEMA = T.StructType([T.StructField("stream", T.StringType()), T.StructField("batch", T.LongType()), *STORED_SCHEMA.fields])


def _start(stream: DataFrame, each_batch, checkpoint_dir: str, trigger: dict | None,
           name: str | None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


# ---------------------------------------------------------------- in-session chain replies

def in_session(replies: DataFrame, timezone: str = "America/Chicago", windows=WEEKDAY_SESSION) -> DataFrame:
    """Replies fetched inside a session window (both ends inclusive by minute)."""
    return replies.filter(session_filter("fetched_at", timezone, windows))


def start_option_snapshots(replies: DataFrame, store_dir: str, checkpoint_dir: str,
                           timezone: str = "America/Chicago", windows=WEEKDAY_SESSION,
                           trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start storing in-session chain replies (``chain_payloads`` layout) from a stream."""
    spark = replies.sparkSession
    kept = in_session(replies, timezone, windows)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                col.store_newest_replies(spark, store_dir, batch)
        finally:
            batch.unpersist()

    return _start(kept, each_batch, checkpoint_dir, trigger, name)


# ---------------------------------------------------------------- sampled chains

def sampled_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/sampled_quotes"


def read_sampled(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_or_empty(spark, sampled_path(store_dir), SAMPLED_SCHEMA).drop("stream", "batch", "payload_id", "no_contracts")


def merge_samples(spark: SparkSession, store_dir: str, rows: DataFrame, stream: str, batch_id: int, frequency="5min",
                  selector: str = "last") -> None:
    """Rewrite the sampled days that ``rows`` touch with the winner of each bucket."""
    incoming = as_stored_rows(rows).withColumns({"stream": F.lit(stream), "batch": F.lit(batch_id).cast("long")})
    kept = (read_touched(spark, sampled_path(store_dir), SAMPLED_SCHEMA, STORE_PARTITIONS, incoming)
            .filter((F.col("stream") != stream) | (F.col("batch") != batch_id)))
    winners = opt.downsample_option_chains(kept.unionByName(incoming), frequency, selector)
    if not kept.where(F.col("stream") != stream).isEmpty():
        # A row counts as often as the stream that brought it most often says.
        same = STORED_SCHEMA.fieldNames()
        copy = F.row_number().over(Window.partitionBy(*same, "stream").orderBy("batch"))
        winners = winners.withColumn("_copy", copy).dropDuplicates([*same, "_copy"])
    write_partitions(winners.select(*SAMPLED_SCHEMA.fieldNames()).hint("rebalance", *STORE_PARTITIONS), sampled_path(store_dir), STORE_PARTITIONS)


def start_sampled_chains(quotes: DataFrame, store_dir: str, checkpoint_dir: str, frequency="5min",
                         selector: str = "last", trigger: dict | None = None,
                         name: str | None = None) -> StreamingQuery:
    """Start thinning a stream of snapshot rows (``option_quotes`` layout) to one snapshot per bucket.

    No bucket spans UTC days.  Streams are told apart by their checkpoint
    folder, so several may feed one store.  Read the result with ``read_sampled``.
    """
    spark = quotes.sparkSession
    opt.bucket_width(frequency)
    stream_id = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex[:12]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                merge_samples(spark, store_dir, batch, stream_id, batch_id, frequency, selector)
        finally:
            batch.unpersist()

    return _start(quotes, each_batch, checkpoint_dir, trigger, name)
