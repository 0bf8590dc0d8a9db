"""Near-duplicate texts by SimHash: fingerprints within a few bits of each other, found at the points of a covering code.

A fingerprint has 64 bits, each set if more than half of the text's shingle
hashes have it set.  Texts whose fingerprints differ in at most ``THRESHOLD``
bits are linked, and linked texts form components.

The anchors are the code words of a perfect code: every possible block of 23
bits lies within 3 bits of exactly one of its 4096 words.  A fingerprint is
three such blocks, the last one padded with zeros.  Of two linked fingerprints
take the point halfway between them: it is at most half the threshold away
from both, and its own anchor is within the covering radius.  So a copy of each
fingerprint goes to every anchor within the covering radius plus half the
threshold (14 on average), and linked ones always meet at an anchor.  There
they are compared exactly.  An anchor too crowded to compare all with all
passes its fingerprints on to their halfway points, which hold 65 at most.

Only distinct fingerprints travel, so copies cost nothing extra.  Texts without
words have the fingerprint 0 and are linked like any other; a null text has no
words.  Rows without an id have a fingerprint but no component.  Repeated rows
are returned as often as they occur; rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.frames import append_columns, read_table
from marketframe.llm.near_duplicates import connected_components
from marketframe.session import new_work_dir

SHINGLE_WORDS = 3
SEED = 42
THRESHOLD = 2
CROWDED = 2048
BLOCK_BITS = 23
RADIUS = 3
GENERATOR = 0b110001110101  # of the binary Golay code
_BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_HASHES_AT_ONCE = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text; a text with fewer words than a shingle is one shingle."""
    words = (text or b"").lower().translate(_BLANKS)
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    words = words.strip(b" ")
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(words)]
    starts, ends = starts[:max(1, len(starts) - shingle_words + 1)], ends[min(shingle_words, len(ends)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        part = slice(at, at + _HASHES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(words[s:e], SEED) for s, e in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of each whole text as the long ``simhash``."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in column], np.uint64)
        return [pa.array(found.view(np.int64))]

    return append_columns(texts, {"simhash": "long"}, compute)


def remainders(blocks: np.ndarray) -> np.ndarray:
    """Remainder of each block by the code's generator: 0 for code words, else it tells the flipped bits."""
    out = blocks.astype(np.int64)
    for bit in range(BLOCK_BITS - 1, 10, -1):
        out ^= ((out >> bit) & 1) * (GENERATOR << (bit - 11))
    return out


@lru_cache
def ways_to_anchors(spare: int) -> tuple[np.ndarray, np.ndarray]:
    """For each remainder the bit patterns that lead to a code word (-1: none more), and the bits each has beyond the radius.

    Up to ``spare`` bits beyond the covering radius are flipped.
    """
    level = patterns = np.zeros(1, np.int64)
    for _ in range(RADIUS + spare):
        level = np.unique(np.concatenate([level[(level >> bit) & 1 == 0] | (1 << bit) for bit in range(BLOCK_BITS)]))
        patterns = np.concatenate([patterns, level])
    of = remainders(patterns)
    order = np.argsort(of, kind="stable")
    rank = np.arange(len(of)) - np.searchsorted(of[order], of[order])
    flips = np.full((1 << 11, rank.max() + 1), -1, np.int64)
    flips[of[order], rank] = patterns[order]
    beyond = np.where(flips < 0, spare + 1, np.maximum(np.bitwise_count(np.maximum(flips, 0)).astype(np.int64) - RADIUS, 0))
    return flips, beyond


def anchors(prints: np.ndarray, threshold: int = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """The anchors to which each fingerprint goes: index into ``prints``, and the anchor."""
    spare = (threshold + 1) // 2
    flips, beyond = ways_to_anchors(spare)
    owner, anchor, used = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.zeros(len(prints), np.int64)
    for shift in range(0, 64, BLOCK_BITS):
        block = ((prints[owner] >> np.uint64(shift)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)
        which = remainders(block)
        total = used[:, None] + beyond[which]
        row, column = np.nonzero(total <= spare)
        words = block[row] ^ flips[which[row], column]
        owner, used = owner[row], total[row, column]
        anchor = (anchor[row] << 12) | (words >> 11)  # the upper 12 bits name a code word
    return owner, anchor


def _place(prints: DataFrame, threshold: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            simhash = batch.column(0).to_numpy()
            owner, anchor = anchors(simhash.view(np.uint64), threshold)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(simhash[owner])], names=["anchor", "simhash"])

    return prints.select("simhash").mapInArrow(run, "anchor long, simhash long")


def ties(prints: np.ndarray, threshold: int = THRESHOLD) -> np.ndarray:
    """For each fingerprint the first one that it is connected to within this array."""
    first = np.arange(len(prints))
    for i in range(len(prints) - 1):
        near = first[i:][np.bitwise_count(prints[i:] ^ prints[i]) <= threshold]
        if near.min() != near.max():
            first[np.isin(first, near)] = near.min()
    return prints[first]


def _meet(placed: DataFrame, threshold: int) -> DataFrame:
    """Compare the fingerprints at each anchor: ties ``a``, ``b``; ``b`` is null for the members of a crowded anchor.

    Anchors arrive one after the other, so a task holds a batch and ``CROWDED`` members at most.
    """
    def pairs(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
        other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b[a != b], pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a if b is None else a[a != b], pa.int64()), other], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = np.zeros((2, 0), np.int64), None
        for batch in batches:
            rows = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            if crowded is not None:
                own = int(np.searchsorted(rows[0], crowded, side="right"))
                yield pairs(rows[1, :own])
                rows = rows[:, own:]
            rows = np.concatenate([held, rows], axis=1)
            if not rows.shape[1]:
                continue
            crowded = None
            cuts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1], True])
            several = np.diff(cuts) > 1
            for s, e in zip(cuts[:-1][several], cuts[1:][several]):
                if e - s > CROWDED:
                    yield pairs(rows[1, s:e])
                elif e < rows.shape[1]:
                    yield pairs(rows[1, s:e], ties(rows[1, s:e], threshold))
            held = rows[:, cuts[-2]:]
            if held.shape[1] > CROWDED:
                held, crowded = held[:, :0], int(held[0, 0])
        if held.shape[1] > 1:
            yield pairs(held[1], ties(held[1], threshold))

    return placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "a long, b long")


def _halfway_ties(prints: DataFrame) -> DataFrame:
    """Ties of fingerprints that share a halfway point: each point's members are tied to its smallest."""
    flips = F.array(*[F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)]])
    points = prints.select("simhash", F.explode(F.transform(flips, lambda flip: F.col("simhash").bitwiseXOR(flip))).alias("point"))
    least = F.min("simhash").over(Window.partitionBy("point"))
    return points.select(F.col("simhash").alias("a"), least.alias("b")).where("a != b").distinct()


def simhash_components(texts: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: its id, ``simhash`` (long) and ``component_id``, the smallest id that links of ``THRESHOLD`` bits reach."""
    spark = texts.sparkSession
    signed_path, prints_path, met_path = (new_work_dir(spark, name) for name in ("simhashes", "fingerprints", "simhash-ties"))
    rows = texts.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    fingerprints(rows, shingle_words=shingle_words).drop("text").write.parquet(signed_path)
    signed = spark.read.parquet(signed_path)
    with_id = signed.where("id is not null")
    with_id.groupBy("simhash").agg(F.min("id").alias("least_id")).write.parquet(prints_path)
    prints = spark.read.parquet(prints_path)

    _meet(_place(prints, THRESHOLD), THRESHOLD).write.parquet(met_path)
    met = spark.read.parquet(met_path)
    crowded = met.where("b is null").select(F.col("a").alias("simhash")).distinct()
    several = with_id.groupBy("id").agg(F.min("simhash").alias("b"), F.max("simhash").alias("last")).where("b != last")
    same_id = with_id.join(several, "id").select(F.col("simhash").alias("a"), "b")
    components = connected_components(met.where("b is not null").union(_halfway_ties(crowded)).union(same_id))

    tied = prints.join(components.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "least_id", F.coalesce("component", "simhash").alias("component"))
    named = tied.join(tied.groupBy("component").agg(F.min("least_id").alias("component_id")), "component")
    return signed.join(named.select("simhash", "component_id"), "simhash", "left").select(
        F.col("id").alias(doc_id), "simhash", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_simhashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
