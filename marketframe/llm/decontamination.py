"""Benchmark passages in training texts, found by greedy string tiling.

Texts and benchmark items are compared word by word (ASCII letters and digits
and non-ASCII characters, A-Z as a-z).  Windows of a few words, hashed by a
running Karp-Rabin hash, give the places a text shares with an item.  For each
such pair the longest common run of words is marked again and again, never
marking a word twice, until no run of ``min_match`` words is left.  The share
of the item that got marked is its coverage, so a passage whose parts were
reordered counts as much as a verbatim one.

Only matches within a stretch of text of ``STRETCH`` times the item's length
add up, and at least ``MIN_WORDS`` words must match, or the whole of a shorter
item: common phrases alone do not make a text contaminated.

The benchmark goes to the tasks in blocks of bounded size, each compared with
every text in a pass of its own; a usual benchmark is one block.  Items of
fewer than ``min_match`` words cannot be found.  Null texts hold nothing.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marketframe.llm.frames import append_columns, read_table
from marketframe.llm.words import ALPHANUMERIC, find_words, hash_windows, hash_words, lower_case_values, text_blocks, window_owners

MIN_MATCH = 4
COVERAGE = 0.5
MIN_WORDS = 8
STRETCH = 2
BLOCK_TEXT_BYTES = 8 << 20
_VALUES = lower_case_values()


class BenchmarkIndex(NamedTuple):
    """Seed windows of a block of items: ``seeds[k]`` stands at word ``places[k]`` of item ``owners[k]``; sorted by seed."""

    item_ids: list
    sizes: np.ndarray
    seeds: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    filter: np.ndarray


def index_items(items: list[tuple[int, str]], min_match: int = MIN_MATCH) -> BenchmarkIndex:
    texts = pa.array([text for _, text in items], pa.string())
    seeds, owners, places, sizes = [], [], [], []
    for block in text_blocks(texts):
        words = find_words(block, ALPHANUMERIC)
        sizes.append(np.diff(words.bounds))
        owner, at = window_owners(words.bounds, min_match)
        seeds.append(hash_windows(hash_words(block.data, words, _VALUES), min_match)[at])
        owners.append(owner + block.first)
        places.append(at - words.bounds[owner])
    seeds, owners, places = (np.concatenate(x or [np.zeros(0, np.int64)]) for x in (seeds, owners, places))
    order = np.argsort(seeds, kind="stable")
    known = np.zeros(1 << 20, dtype=bool)
    known[(seeds >> np.uint64(44)).astype(np.int64) if len(seeds) else []] = True
    return BenchmarkIndex([i for i, _ in items], np.concatenate(sizes or [np.zeros(0, np.int64)]),
                          seeds[order], owners[order], places[order], known)


def tile(text_at: np.ndarray, item_at: np.ndarray, window: int) -> int:
    """Words of the item marked by greedy tiling, given all places where ``window`` words agree."""
    diagonal = text_at - item_at
    order = np.lexsort((text_at, diagonal))
    text_at, item_at, diagonal = text_at[order], item_at[order], diagonal[order]
    new = np.flatnonzero(np.r_[True, (np.diff(diagonal) != 0) | (np.diff(text_at) != 1)])
    ends = np.r_[new[1:], len(text_at)]
    runs = [(-int(e - s + window - 1), int(text_at[s]), int(item_at[s])) for s, e in zip(new, ends)]
    heapq.heapify(runs)
    in_text, in_item = set(), set()
    while runs:
        length, t, i = heapq.heappop(runs)
        free = [k for k in range(-length) if t + k not in in_text and i + k not in in_item]
        if len(free) == -length:
            in_text.update(range(t, t - length))
            in_item.update(range(i, i - length))
            continue
        # Parts of this run were marked by longer ones; what is left of it competes again.
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= window:
                    heapq.heappush(runs, (-(k - start), t + free[start], i + free[start]))
                start = k
    return len(in_item)


def most_marked(text_at: np.ndarray, item_at: np.ndarray, window: int, size: int, needed: int) -> int:
    """Most words of an item of ``size`` words marked within one stretch of text; 0 if fewer than ``needed``."""
    order = np.argsort(text_at, kind="stable")
    text_at, item_at = text_at[order], item_at[order]
    ends = np.searchsorted(text_at, text_at + max(STRETCH * size, window) - window, side="right")
    best = 0
    # A stretch that ends where an earlier one ends lies within it.
    for s in np.flatnonzero(np.r_[True, np.diff(ends) > 0]):
        places = np.unique(item_at[s: ends[s]])
        within = int(np.minimum(np.diff(np.r_[places, places[-1] + window]), window).sum())
        if within >= needed and within > best:  # tiling marks no more than the words that the runs cover
            best = max(best, tile(text_at[s: ends[s]], item_at[s: ends[s]], window))
            if best == size:
                break
    return best if best >= needed else 0


def find_in_texts(texts: pa.Array, index: BenchmarkIndex, min_match: int = MIN_MATCH, coverage: float = COVERAGE) -> list[list[dict]]:
    """For each text the items it covers to at least ``coverage``."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    if not len(index.seeds):
        return found
    for block in text_blocks(texts):
        words = find_words(block, ALPHANUMERIC)
        windows = hash_windows(hash_words(block.data, words, _VALUES), min_match)
        at = np.flatnonzero(index.filter[(windows >> np.uint64(44)).astype(np.int64)])
        first = np.searchsorted(index.seeds, windows[at], side="left")
        count = np.searchsorted(index.seeds, windows[at], side="right") - first
        owner = np.searchsorted(words.bounds, at, side="right") - 1
        inside = (count > 0) & (at + min_match <= words.bounds[owner + 1])
        at, first, count, owner = at[inside], first[inside], count[inside], owner[inside]
        if not len(at):
            continue
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        at, owner = np.repeat(at, count), np.repeat(owner, count)
        item, place = index.owners[entry], index.places[entry]
        order = np.lexsort((item, owner))
        at, owner, item, place = at[order], owner[order], item[order], place[order]
        cuts = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(item) != 0)])
        for s, e in zip(cuts, np.r_[cuts[1:], len(at)]):
            size = int(index.sizes[item[s]])
            needed = max(math.ceil(coverage * size), min(size, MIN_WORDS))
            if len(np.unique(place[s:e])) * min_match < needed:
                continue  # even without overlap these seeds cannot cover enough
            marked = most_marked(at[s:e], place[s:e], min_match, size, needed)
            if marked:
                found[block.first + owner[s]].append(
                    {"item_id": index.item_ids[item[s]], "matched_words": marked, "item_words": size})
    return found


def _item_blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int):
    """The benchmark's distinct items in blocks of about ``block_bytes`` of text."""
    items = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).distinct().collect()]


def add_benchmark_hits(texts: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       min_match: int = MIN_MATCH, coverage: float = COVERAGE, block_bytes: int = BLOCK_TEXT_BYTES) -> DataFrame:
    """Add ``benchmark_hits``: the items that each text covers, with marked and total words."""
    kind = dict(benchmark.dtypes)[item_id]
    types = {"benchmark_hits": f"array<struct<item_id:{kind},matched_words:bigint,item_words:bigint>>"}
    out = texts.withColumn("benchmark_hits", F.array().cast(types["benchmark_hits"]))
    names = texts.drop("benchmark_hits").columns
    for i, items in enumerate(_item_blocks(benchmark, item_id, item_text, block_bytes)):
        index = texts.sparkSession.sparkContext.broadcast(index_items(items, min_match))

        def compute(batch: pa.RecordBatch, index=index) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            hits = find_in_texts(column, index.value, min_match, coverage)
            ids = benchmark_id_type
            return [pa.array(hits, pa.list_(pa.struct([("item_id", ids), ("matched_words", pa.int64()), ("item_words", pa.int64())])))]

        benchmark_id_type = to_arrow_type(benchmark.schema[item_id].dataType)
        if i == 0:
            out = append_columns(texts, types, compute)
        else:
            before = out.withColumnRenamed("benchmark_hits", "__earlier_hits")
            out = append_columns(before, types, compute).select(*names, F.concat("__earlier_hits", "benchmark_hits").alias("benchmark_hits"))
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that cover no benchmark item, with their columns unchanged."""
    return add_benchmark_hits(documents, benchmark).where(F.size("benchmark_hits") == 0).select(*documents.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it covers to at least half."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = add_benchmark_hits(documents, read_table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", F.explode("benchmark_hits").alias("hit")).select(
        "doc_id", "hit.*", (F.col("hit.matched_words") / F.col("hit.item_words")).alias("coverage"))
