"""Toxicity of texts from their nearest labelled examples.

Features are lower-case words and their first four, five and six bytes, which
catch inflected forms.  Every feature of the labelled examples counts, of toxic
and of clean ones: its weight is its inverse document frequency in the whole
corpus, lowered smoothly the less the feature tells toxic from clean examples.
Plain frequencies would let the many rare words of a long text drown its one
insult.  Every text is compared with every example by exact TF-IDF cosine.  The
vote of the nearest examples, weighted by cosine and drawn towards a low base
score, is the result; their ids are its evidence.

Null and empty texts and texts without a word of the examples get the base
score.  Labels of texts that are to be held out must not be passed in.  An id with
both labels is toxic, and of several texts of one example the greatest counts,
so the order of rows changes nothing.  Every row of the texts is scored by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.frames import append_columns, read_table
from marketframe.llm.words import ALPHANUMERIC, TextBlock, find_words, hash_words, lower_case_values, mix, text_blocks

TOXIC_EXAMPLES = 4000
CLEAN_EXAMPLES = 4000
# Log-likelihood ratio at which a feature has half of its full weight.
HALF_WEIGHT = 10.0
NEIGHBOURS = 15
BASE_SCORE = 0.05
BASE_WEIGHT = 0.5
THRESHOLD = 0.7
_VALUES = lower_case_values()
_STEMS = (4, 5, 6)
# Features compared by a matrix product, the most common ones; the others go through an inverted index.
_DENSE_FEATURES = 2048
_TEXTS_AT_ONCE = 128


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every feature of a block of texts."""
    words = find_words(block, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    owners, hashes = [owner], [hash_words(block.data, words, _VALUES)]
    for length in _STEMS:
        long = words.ends - words.starts > length
        stems = words._replace(starts=words.starts[long], ends=words.starts[long] + length)
        owners.append(owner[long])
        hashes.append(mix(hash_words(block.data, stems, _VALUES) + np.uint64(length)))
    return np.concatenate(owners), np.concatenate(hashes)


class Vocabulary:
    """The distinct features of some texts; a feature's number is its place among their sorted hashes."""

    def __init__(self, texts: pa.ChunkedArray):
        found = [np.unique(_features(block)[1]) for block in text_blocks(texts)]
        self.size = len(names := np.unique(np.concatenate(found or [np.zeros(0, np.uint64)])))
        self.names = np.r_[names, np.uint64(2**64 - 1)]
        # Where the hashes with the same first 20 bits start, and the most steps from there to any of them.
        self.starts = np.searchsorted(names, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
        self.steps = int(np.diff(np.r_[self.starts, self.size]).max())

    def count(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per block of texts: its number of texts, and the text, number and count of each known feature, in this order."""
        for block in text_blocks(texts):
            owner, hashes = _features(block)
            at = self.starts[(hashes >> np.uint64(44)).astype(np.int64)]
            for _ in range(self.steps):
                at += self.names[at] < hashes
            known = (self.names[at] == hashes) & (at < self.size)
            key = np.sort(owner[known] * self.size + at[known])
            new = np.flatnonzero(np.r_[True, np.diff(key) != 0][: len(key)])
            owner, feature = np.divmod(key[new], max(self.size, 1))
            yield len(block.offsets) - 1, owner.astype(np.int32), feature.astype(np.int32), np.diff(np.r_[new, len(key)]).astype(np.int32)


def _document_frequencies(texts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Number of texts that hold each known feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary.value.size, np.int64)
        for batch in batches:
            for _, _, feature, _ in vocabulary.value.count(batch.column(0)):
                total += np.bincount(feature, minlength=len(total))
        found = np.flatnonzero(total)
        for start in range(0, len(found), 1 << 16):
            part = found[start: start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["feature", "n"])

    counted = texts.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(vocabulary.value.size, np.int64)
    out[counted["feature"].to_numpy()] = counted["n"].to_numpy()
    return out


def distinctness(toxic: np.ndarray, found: np.ndarray, n_toxic: int, n: int) -> np.ndarray:
    """From 0 to 1, how well each feature tells ``n_toxic`` toxic examples from the others, by its log-likelihood ratio.

    ``toxic`` of the ``found`` examples with the feature are toxic.
    """
    rate = n_toxic / n

    def part(x: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1) / expected)

    ratio = np.maximum(2 * (part(toxic, found * rate) + part(found - toxic, found * (1 - rate))), 0)
    return ratio / (ratio + HALF_WEIGHT)


class ExampleIndex:
    """Unit TF-IDF vectors of the examples: common features as a matrix, the others as an inverted index."""

    def __init__(self, ids: list, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], n_features: int):
        self.ids, self.toxic = ids, toxic
        found = np.zeros(n_features, np.int64)
        for features, _ in vectors:
            found[features] += 1
        self.bounds = np.r_[0, np.cumsum(found)]
        self.owner, self.weight = np.zeros(self.bounds[-1], np.int32), np.zeros(self.bounds[-1], np.float32)
        free = self.bounds[:-1].copy()
        for i, (features, weights) in enumerate(vectors):
            self.owner[free[features]], self.weight[free[features]] = i, weights
            free[features] += 1
        self.common = np.argsort(-found, kind="stable")[:_DENSE_FEATURES]
        self.row = np.full(n_features, -1, np.int32)
        self.row[self.common] = np.arange(len(self.common))

    @cached_property
    def matrix(self) -> np.ndarray:
        """Weight of each common feature in each example; built in the tasks, so that it is neither sent nor held by the driver."""
        out = np.zeros((len(self.common), len(self.ids)), np.float32)
        for row, feature in zip(out, self.common):
            span = slice(self.bounds[feature], self.bounds[feature + 1])
            row[self.owner[span]] = self.weight[span]
        return out

    def cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Cosine of each of the unit ``vectors`` with each example."""
        queries = np.zeros((len(vectors), len(self.matrix)), np.float32)
        for query, (features, weights) in zip(queries, vectors):
            row = self.row[features]
            query[row[row >= 0]] = weights[row >= 0]
        out = queries @ self.matrix
        for total, (features, weights) in zip(out, vectors):
            rare = self.row[features] < 0
            first = self.bounds[features[rare]]
            count = self.bounds[features[rare] + 1] - first
            entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            total += np.bincount(self.owner[entry], self.weight[entry] * np.repeat(weights[rare], count), len(total))
        return out

    def nearest(self, features: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the ``k`` largest cosines above 0, and these."""
        return largest(self.cosines([(features, weights)])[0], k)


def largest(cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the ``k`` largest cosines above 0; of equal ones the first."""
    cosines = np.round(cosines, 5)
    bar = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
    best = np.flatnonzero((cosines >= bar) & (cosines > 0))
    best = best[np.argsort(-cosines[best], kind="stable")][:k]
    return best, cosines[best].astype(np.float64)


def _unit_vectors(n_texts: int, owner: np.ndarray, feature: np.ndarray, counts: np.ndarray, weight: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and their weights of each text, scaled to length 1; features without weight are left out."""
    weights = ((1 + np.log(counts)) * weight[feature]).astype(np.float32)
    some = weights > 0
    owner, feature, weights = owner[some], feature[some], weights[some]
    weights /= np.sqrt(np.bincount(owner, weights ** 2, n_texts)).astype(np.float32)[owner]
    cuts = np.searchsorted(owner, np.arange(n_texts + 1))
    return [(feature[s:e], weights[s:e]) for s, e in zip(cuts[:-1], cuts[1:])]


def score_toxicity(texts: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``texts``: its id, ``score`` from 0 to 1 and ``evidence``, the nearest labelled examples.

    ``labelled`` holds the ids and ``toxic`` marks (0 or 1) to learn from; at most ``TOXIC_EXAMPLES`` and
    ``CLEAN_EXAMPLES`` of them are used, chosen by a hash of their ids.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    marks = labelled.select(F.col(doc_id).alias("id"), "toxic").where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    chosen = [marks.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(most)
              for kind, most in ((1, TOXIC_EXAMPLES), (0, CLEAN_EXAMPLES))]
    marked = {r["id"]: r["toxic"] for part in chosen for r in part.collect()}
    sample = spark.createDataFrame(list(marked.items()), f"id {dict(texts.dtypes)['id']}, toxic int")
    rows = texts.join(F.broadcast(sample), "id").groupBy("id", "toxic").agg(F.max("text").alias("text")).toArrow().sort_by("id")
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    n, n_toxic = len(toxic), int(toxic.sum())
    vocabulary = Vocabulary(rows["text"] if 0 < n_toxic < n else rows["text"][:0])
    known = spark.sparkContext.broadcast(vocabulary)
    counted = list(vocabulary.count(rows["text"]))
    found, found_toxic, first = np.zeros(vocabulary.size, np.int64), np.zeros(vocabulary.size), 0
    for n_texts, owner, feature, _ in counted:
        found += np.bincount(feature, minlength=vocabulary.size)
        found_toxic += np.bincount(feature, toxic[first + owner], vocabulary.size)
        first += n_texts
    weight, vectors = np.zeros(vocabulary.size), []
    if vocabulary.size:
        idf = np.log((texts.count() + 1) / (_document_frequencies(texts, known) + 0.5))
        weight = idf * distinctness(found_toxic, found, n_toxic, n)
        while counted:  # each block is let go once it is weighted
            vectors += _unit_vectors(*counted.pop(0), weight)
    examples = ExampleIndex(rows["id"].to_pylist(), toxic, vectors, vocabulary.size)
    del rows, counted, vectors  # large, and the index holds what is needed
    shared = spark.sparkContext.broadcast((weight, examples))
    id_kind = texts.schema["id"].dataType.simpleString()

    def rate(batch: pa.RecordBatch) -> list[pa.Array]:
        weight, examples = shared.value
        scores, evidence = [], []
        for block in known.value.count(batch.column(1)):
            vectors = _unit_vectors(*block, weight)
            for start in range(0, len(vectors), _TEXTS_AT_ONCE):
                for cosines in examples.cosines(vectors[start: start + _TEXTS_AT_ONCE]):
                    best, cosines = largest(cosines, NEIGHBOURS)
                    score = (BASE_SCORE * BASE_WEIGHT + float(cosines @ examples.toxic[best])) / (BASE_WEIGHT + float(cosines.sum()))
                    scores.append(min(max(score, 0.0), 1.0))
                    evidence.append([{"id": examples.ids[b], "cosine": float(c), "toxic": int(examples.toxic[b])} for b, c in zip(best, cosines)])
        kind = pa.list_(pa.struct([("id", batch.column(0).type), ("cosine", pa.float64()), ("toxic", pa.int32())]))
        return [pa.array(scores, pa.float64()), pa.array(evidence, kind)]

    rated = append_columns(texts, {"score": "double", "evidence": f"array<struct<id:{id_kind},cosine:double,toxic:int>>"}, rate)
    return rated.select(F.col("id").alias(doc_id), "score", "evidence")


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks the third of all rows whose labels are kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    rated = score_toxicity(documents, labels)
    return rated.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
