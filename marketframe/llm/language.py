"""Language of texts by nearest centroid.

Texts become unit TF-IDF vectors of hashed byte trigrams, blanks included, so
that short function words and word ends count.  Each language has several
centroids, found by spherical k-means on a bounded sample of its labelled
texts.  The language of the closest centroid by cosine wins; a text too far
from all centroids is marked as not known.  Everything is learned from the
labelled texts, trigram document frequencies included, so no text's own content
changes what is predicted for others.

Null texts and texts without a letter get ``und`` and score 0.  Rows without a
label teach nothing.  Each row is judged by itself, repeated rows and very long
texts too; columns of the results replace input columns of the same names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.frames import append_columns, read_table
from marketframe.llm.toxicity import held_out
from marketframe.llm.words import text_blocks

UNDETERMINED = "und"
DIMENSIONS = 4096
EXAMPLES_PER_LANGUAGE = 800
CENTROIDS_PER_LANGUAGE = 4
MIN_COSINE = 0.2
# How sharply the score prefers the closest language to the next one.
SHARPNESS = 20.0
_TEXTS_AT_ONCE = 256
_LETTER = regex.compile(r"\p{L}")

# Letters without regard to ASCII case; every other ASCII character counts as a blank.
_CLASSES = np.full(256, 0x20, dtype=np.uint32)
_CLASSES[0x61:0x7B] = _CLASSES[0x41:0x5B] = np.arange(0x61, 0x7B)
_CLASSES[0x80:] = np.arange(0x80, 0x100)


def trigram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Position of a first text and the trigram counts of it and the texts after it, a row for each."""
    for block in text_blocks(texts):
        letters = _CLASSES[block.data]
        grams = ((letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA77) ^ letters[2:] * np.uint32(0xC2B2AE3D))
                 >> np.uint32(20)).astype(np.int64) if len(letters) > 2 else np.zeros(0, np.int64)
        n_texts = len(block.offsets) - 1
        for first in range(0, n_texts, _TEXTS_AT_ONCE):
            bounds = block.offsets[first: first + _TEXTS_AT_ONCE + 1]
            sizes = np.maximum(np.diff(bounds) - 2, 0)
            owner = np.repeat(np.arange(len(sizes)), np.diff(bounds))
            inside = np.arange(bounds[0], bounds[-1]) - bounds[:-1][owner] < sizes[owner]
            keys = owner[inside] * DIMENSIONS + grams[bounds[0]: bounds[-1]][inside[: max(len(grams) - bounds[0], 0)]]
            yield block.first + first, np.bincount(keys, minlength=len(sizes) * DIMENSIONS).reshape(len(sizes), DIMENSIONS)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.log1p(counts.astype(np.float32)) * idf
    return out / np.maximum(np.sqrt((out ** 2).sum(axis=1, keepdims=True)), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centroids of spherical k-means, started from texts far from each other."""
    centres = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        centres.append(vectors[np.argmin((vectors @ np.array(centres).T).max(axis=1))])
    centres = np.array(centres)
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        new = np.array([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        new /= np.maximum(np.linalg.norm(new, axis=1, keepdims=True), 1e-12)
        if np.allclose(new, centres, atol=1e-5):
            break
        centres = new
    return centres


def fit_idf(labelled: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of every trigram bucket over all labelled texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            total += batch.num_rows
            for _, counts in trigram_counts(batch.column(0)):
                found += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.r_[total, found])], names=["bucket", "n"])

    rows = labelled.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    found = np.zeros(DIMENSIONS + 1)
    for bucket, n in rows:
        found[bucket] = n
    return np.log((found[-1] + 1) / (found[:-1] + 1)).astype(np.float32) + np.float32(0.1)


def fit_centroids(labelled: DataFrame, idf: np.ndarray, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and centroids, a language for each centroid, from about ``EXAMPLES_PER_LANGUAGE`` texts of each."""
    ids = labelled.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang")).where("id is not null and lang is not null")
    share = ids.groupBy("lang").agg((EXAMPLES_PER_LANGUAGE / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = ids.join(F.broadcast(share), "lang").where(place < F.col("share")).select("id", "lang").distinct()
    examples = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.length("text") > 0).join(chosen, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in trigram_counts(batch.column(0)):
                vectors = unit_vectors(counts, idf).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(vectors)),
                                                  pa.array([v.tobytes() for v in vectors], pa.binary())], names=["lang", "vector"])

    def centroids(rows: pa.Table) -> pa.Table:
        vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
        found = cluster(vectors, CENTROIDS_PER_LANGUAGE)
        return pa.table({"lang": [rows["lang"][0].as_py()] * len(found), "vector": [c.astype(np.float32).tobytes() for c in found]})

    rows = (examples.select("text", "lang").mapInArrow(run, "lang string, vector binary")
            .groupBy("lang").applyInArrow(centroids, "lang string, vector binary").collect())
    rows = sorted((r["lang"], bytes(r["vector"])) for r in rows)
    return [r[0] for r in rows], np.frombuffer(b"".join(r[1] for r in rows), np.float32).reshape(-1, DIMENSIONS)


def identify_languages(texts: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``lang_pred``, ``score`` from 0 to 1, and ``known``: whether the closest centroid is near enough to trust."""
    labelled = labelled.where(F.col(lang).isNotNull())
    idf = fit_idf(labelled, text)
    languages, centroids = fit_centroids(labelled, idf, doc_id, text, lang)
    model = texts.sparkSession.sparkContext.broadcast((languages, centroids, idf))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        languages, centroids, idf = model.value
        column = batch.column(batch.schema.get_field_index(text))
        names = sorted(set(languages))
        member = np.array([[name == other for other in languages] for name in names])
        predicted, scores, known = [], [], []
        for _, counts in trigram_counts(column):
            cosines = unit_vectors(counts, idf) @ centroids.T
            if not names:
                predicted += [UNDETERMINED] * len(counts)
                scores += [0.0] * len(counts)
                known += [False] * len(counts)
                continue
            by_language = np.stack([cosines[:, m].max(axis=1) for m in member], axis=1)
            best = by_language.argmax(axis=1)
            closest = by_language.max(axis=1)
            chance = 1 / np.exp(SHARPNESS * (by_language - closest[:, None])).sum(axis=1)
            predicted += [names[b] for b in best]
            scores += np.clip(chance, 0, 1).tolist()
            known += (closest >= MIN_COSINE).tolist()
        for i, value in enumerate(column):
            value = value.as_py()
            if value is None or _LETTER.search(value) is None:
                predicted[i], scores[i], known[i] = UNDETERMINED, 0.0, False
        return [pa.array(predicted, pa.string()), pa.array(scores, pa.float64()), pa.array(known, pa.bool_())]

    return append_columns(texts, {"lang_pred": "string", "score": "double", "known": "boolean"}, compute)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the rows that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labelled = documents.select("doc_id", "text", "lang").where(~held_out())
    found = identify_languages(documents.select("doc_id", "text"), labelled)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "known")
