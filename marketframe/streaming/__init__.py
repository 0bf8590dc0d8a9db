"""Structured Streaming jobs that keep the stores current as landed input arrives.

Every stream keeps its state in the store it writes, not in Spark's state
store: each micro-batch is merged into partitioned Parquet tables by
``foreachBatch`` with a rule that gives the same result whatever the order,
batching or repetition of its input.  So a batch replayed after a restart
from the checkpoint changes nothing, and late input is never dropped by a
watermark.
"""
from marketframe.streaming.options import start_option_snapshots, start_sampled_chains

__all__ = ["start_option_snapshots", "start_sampled_chains"]
