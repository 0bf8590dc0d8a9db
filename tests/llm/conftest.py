import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts made up for these tests: nulls, blanks, repeated rows, odd white space, a very long text, clashing columns."""
    texts = [
        (1, "The quick brown fox jumps over the lazy dog. " * 3),
        (2, None), (3, ""), (4, " \t\n "), (5, "word"), (6, "a  b\n\n c 　 d\x1ce"),
        (7, "ÉCOLE größe naïve ΣΑΣ 漢字漢字 😀😀 12345"), (8, "x" * 5000), (9, "It's we'll 'res <|endoftext|> done<|endoftext|>"),
        (10, "lorem ipsum dolor " * 4000), (11, "!!! ### $$$ |||"), (11, "!!! ### $$$ |||"), (None, "a text without an id"),
    ]
    return spark.createDataFrame([(i, t, None, "made up", 7) for i, t in texts],
                                 "doc_id long, text string, lang string, n_tokens string, score int")
