"""Exact token counts of whole texts and of all their prefixes, for length limits and budgets.

A dynamic programme runs once over each word: for every prefix it finds the one
valid last token and stores the number of tokens so far (see ``bpe``).  Counts
of a text add up from its words, so asking where a budget of tokens ends, or
how many tokens a shortened text has, needs no second encoding.

Special strings inside a text count as one token each.  A null text counts as
empty; empty tables give empty results; a column that has the name of a result
column is replaced.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.bpe import Tokenizer, UnitCache, read_definition, tokenizer_of
from marketframe.llm.frames import append_columns, read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

_counters: dict[int, "TokenCounter"] = {}


class TokenCounter:
    """Counts tokens of texts and of their prefixes for one tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._after_blank = UnitCache(lambda unit: self._count_unit(" " + unit))
        self._words = UnitCache(lambda word: tokenizer.automaton.prefixes(word)[2][-1])

    def _count_unit(self, unit: str) -> int:
        return sum(map(self._words.__getitem__, self._tokenizer.pieces(unit)))

    def count(self, text: str) -> int:
        total = 0
        for special, part in self._tokenizer.parts(text):
            if special:
                total += 1
            else:
                units = self._tokenizer.units(part)
                total += self._count_unit(units[0]) + sum(map(self._after_blank.__getitem__, units[1:]))
        self._tokenizer.automaton.trim()
        return total

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of the text's first ``i`` bytes for every ``i``, each word cut there being encoded as it then stands.

        Words are split as in the whole text.
        """
        out, before = [np.zeros(1, np.int32)], 0
        for special, part in self._tokenizer.parts(text):
            if special:
                out.append(np.full(len(part.encode()), before + 1, np.int32))
                before += 1
                continue
            for i, unit in enumerate(self._tokenizer.units(part)):
                for word in self._tokenizer.pieces(" " + unit if i else unit):
                    counts = np.array(self._tokenizer.automaton.prefixes(word)[2][1:], np.int32) + before
                    out.append(counts)
                    before = int(counts[-1])
        return np.concatenate(out)

    def fit(self, text: str, budget: int) -> str:
        """The longest prefix in whole characters that takes at most ``budget`` tokens."""
        counts = self.prefix_counts(text)
        end = int(np.flatnonzero(counts <= budget)[-1])
        return text.encode()[:end].decode("utf-8", "ignore")


def _counter(definition: str) -> TokenCounter:
    key = hash(definition)
    if key not in _counters:
        _counters[key] = TokenCounter(tokenizer_of(definition))
    return _counters[key]


def add_token_counts(texts: DataFrame, tokenizer_path: str, text: str = "text", prefix_counts: bool = False) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``; with ``prefix_counts`` also ``tokens_at``, the count at every byte."""
    definition = texts.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    types = {"n_bytes": "long", "n_tokens": "long"} | ({"tokens_at": "array<int>"} if prefix_counts else {})

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counter = _counter(definition.value)
        column = batch.column(batch.schema.get_field_index(text))
        sizes, counts, at = [], [], []
        for value in column:
            value = value.as_py() or ""
            sizes.append(len(value.encode()))
            counts.append(counter.count(value))
            if prefix_counts:
                at.append(counter.prefix_counts(value))
        return [pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())] + ([pa.array(at, pa.list_(pa.int32()))] if prefix_counts else [])

    return append_columns(texts, types, compute)


def fit_to_budget(texts: DataFrame, tokenizer_path: str, budget: int, text: str = "text") -> DataFrame:
    """Cut each text to its longest prefix of at most ``budget`` tokens; null stays null."""
    definition = texts.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counter = _counter(definition.value)
        column = batch.column(batch.schema.get_field_index("__whole"))
        return [pa.array([None if v is None else counter.fit(v, budget) for v in column.to_pylist()], pa.string())]

    whole = texts.withColumn("__whole", F.col(text))
    return append_columns(whole, {text: "string"}, compute).select(*texts.columns)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = add_token_counts(documents, path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
