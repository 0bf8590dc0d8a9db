"""marketframe: market-data storage and query jobs on Spark.

Candle bars, option-chain snapshots, the dataset catalog, compaction and
index membership, all expressed as DataFrame and Structured Streaming
operators over Parquet.  See README.md for the module map.
"""

__version__ = "0.1.0"
