"""Token counts, encoding and decoding against the tokenizers library."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.llm import bpe, bpe_codec, token_counts

tokenizers_library = pytest.importorskip("tokenizers")


def _both(folder, name):
    path = os.path.join(folder, name)
    return path, bpe.tokenizer_of(bpe.read_definition(path)), tokenizers_library.Tokenizer.from_file(path)


def test_counts_equal_the_library(spark, tokenizers, odd_documents):
    path, _, library = _both(tokenizers, token_counts.VOCABULARY)
    rows = token_counts.add_token_counts(odd_documents, path).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        text = row["text"] or ""
        assert row["n_bytes"] == len(text.encode())
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
    assert dict(token_counts.add_token_counts(odd_documents, path).dtypes)["n_tokens"] == "bigint"  # replaces the text column


def test_ids_and_decoded_text_equal_the_library(spark, tokenizers, odd_documents):
    path, _, library = _both(tokenizers, bpe_codec.VOCABULARY)
    for row in bpe_codec.add_round_trips(odd_documents, path).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_encoded_arrays_decode(spark, tokenizers, odd_documents):
    path, _, library = _both(tokenizers, bpe_codec.VOCABULARY)
    encoded = bpe_codec.encode_texts(odd_documents, path)
    for row in bpe_codec.decode_tokens(encoded, path).collect():
        assert row["decoded"] == library.decode(row["token_ids"], skip_special_tokens=False)


def test_empty_tables(spark, tokenizers, odd_documents):
    none = odd_documents.where("doc_id = -1")
    assert token_counts.add_token_counts(none, os.path.join(tokenizers, token_counts.VOCABULARY)).count() == 0
    assert bpe_codec.encode_texts(none, os.path.join(tokenizers, bpe_codec.VOCABULARY)).count() == 0


@settings(max_examples=200, deadline=None)
@given(text=st.text(st.sampled_from("aaabt hein  \n\t'srdl.,!É漢1😀"), max_size=40))
def test_any_text_has_the_library_tokens(text):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    _, tokenizer, library = _both(folder, token_counts.VOCABULARY)
    assert token_counts.TokenCounter(tokenizer).count(text) == len(library.encode(text, add_special_tokens=False).ids)
    _, tokenizer, library = _both(folder, bpe_codec.VOCABULARY)
    assert bpe_codec.Codec(tokenizer).encode(text) == library.encode(text, add_special_tokens=False).ids


def test_prefix_counts_answer_budgets(spark, tokenizers):
    path, tokenizer, library = _both(tokenizers, token_counts.VOCABULARY)
    counter = token_counts.TokenCounter(tokenizer)
    text = "Unbelievable antidisestablishmentarianism, größer"
    counts = counter.prefix_counts(text)
    assert len(counts) == len(text.encode()) + 1 and counts[-1] == counter.count(text)
    for end in range(len("Unbelievable antidis")):
        assert counts[end] == len(library.encode(text[:end], add_special_tokens=False).ids)
    texts = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    cut = {r["doc_id"]: r["text"] for r in token_counts.fit_to_budget(texts, path, 4).collect()}
    assert cut[2] is None and text.startswith(cut[1]) and counter.count(cut[1]) <= 4 < counter.count(text[: len(cut[1]) + 1])
