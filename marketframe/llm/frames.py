"""Small helpers that the corpus operators share: Arrow columns added in tasks, and table access."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


def append_columns(df: DataFrame, types: dict[str, str], compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Add columns worked out per Arrow batch; a column of ``df`` with the name of a new one is replaced."""
    df = df.drop(*types)
    added = [StructField(name, _parse_datatype_string(kind)) for name, kind in types.items()]
    names = df.columns + list(types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], names=names)

    return df.mapInArrow(run, StructType(df.schema.fields + added))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
