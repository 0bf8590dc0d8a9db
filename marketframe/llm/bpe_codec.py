"""Texts to token ids and back with a merge automaton.

The merges of a tokenizer file are compiled into one deterministic automaton
(see ``bpe``).  Each pre-split word runs through its transition table; the
path's arcs are the token ids, and emitting the arcs' labels decodes them.

The text of a null counts as empty.  Special strings inside a text become their
own token.  Characters added to Unicode after the tokenizer library's release
may be split differently.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketframe.llm.bpe import Tokenizer, UnitCache, read_definition, tokenizer_of
from marketframe.llm.frames import append_columns, read_table

VOCABULARY = "word_bpe_49k.json"

_codecs: dict[int, "Codec"] = {}


class Codec:
    """Encodes and decodes with a vocabulary that marks word ends."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._labels = tokenizer.automaton.labels | {i: s for s, i in tokenizer.special.items()}
        self._words = UnitCache(tokenizer.automaton.encode)
        self._printed = UnitCache(self._print, 200_000)

    def _ids(self, unit: str) -> list[int]:
        return [i for word in self._tokenizer.pieces(unit) for i in self._words[word]]

    def _print(self, unit: str) -> tuple[int, str, str]:
        ids = self._ids(unit)
        return len(ids), " ".join(map(str, ids)), self.decode(ids)

    def encode(self, text: str) -> list[int]:
        out = []
        for special, part in self._tokenizer.parts(text):
            if special:
                out.append(self._tokenizer.special[part])
            else:
                for unit in self._tokenizer.units(part):
                    out.extend(self._ids(unit))
        return out

    def decode(self, ids: list[int]) -> str:
        """The arcs' labels in order, joined by blanks, as a tokenizer without a decoder joins them."""
        return " ".join([self._labels[i] for i in ids])

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, the decimal ids joined by blanks, and the decoded text."""
        count, ids, labels = 0, [], []
        for special, part in self._tokenizer.parts(text):
            if special:
                done = [(1, str(self._tokenizer.special[part]), part)]
            else:
                done = list(map(self._printed.__getitem__, self._tokenizer.units(part)))
            count += sum([d[0] for d in done])
            ids += [d[1] for d in done]
            labels += [d[2] for d in done]
        self._tokenizer.automaton.trim()
        return count, " ".join(ids), " ".join(labels)


def _codec(definition: str) -> Codec:
    key = hash(definition)
    if key not in _codecs:
        _codecs[key] = Codec(tokenizer_of(definition))
    return _codecs[key]


def encode_texts(texts: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every text as an array."""
    definition = texts.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = _codec(definition.value)
        column = batch.column(batch.schema.get_field_index(text))
        return [pa.array([codec.encode(v.as_py() or "") for v in column], pa.list_(pa.int32()))]

    return append_columns(texts, {ids: "array<int>"}, compute)


def decode_tokens(tokens: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the token ids decode to; null ids give null."""
    definition = tokens.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = _codec(definition.value)
        column = batch.column(batch.schema.get_field_index(ids))
        return [pa.array([None if not v.is_valid else codec.decode(v.as_py()) for v in column], pa.string())]

    return append_columns(tokens, {text: "string"}, compute)


def add_round_trips(texts: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Encode and decode every text; add ``n_tokens`` and SHA-256 digests of the ids and of the decoded text."""
    definition = texts.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = _codec(definition.value)
        counts, ids, decoded = [], [], []
        for value in batch.column(batch.schema.get_field_index(text)):
            count, printed, labels = codec.round_trip(value.as_py() or "")
            counts.append(count)
            ids.append(hashlib.sha256(printed.encode()).hexdigest())
            decoded.append(hashlib.sha256(labels.encode()).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]

    return append_columns(texts, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, compute)


def document_token_round_trips(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return add_round_trips(documents, path).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
