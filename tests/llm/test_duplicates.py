"""Near duplicates and repeated passages against brute force."""

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest

from marketframe.llm import near_duplicates, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: copies, texts with a few changed words, shared passages, nulls, short and repeated rows."""
    rng = random.Random(11)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    rows, shared = [], words(60)
    for i in range(60):
        rows.append((i, " ".join(words(rng.randrange(20, 200)))))
    base = words(150)
    for i in range(60, 110):
        changed = list(base)
        for _ in range(rng.randrange(0, 4)):
            changed[rng.randrange(150)] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(changed)))
    for i in range(110, 130):
        rows.append((i, " ".join(words(40)) + "\n" + " ".join(shared) + "  " + " ".join(words(30))))
    rows += [(130, rows[0][1]), (131, rows[0][1].replace(" ", "\n")), (132, "one two"), (133, "one two"), (134, None), (135, ""), (None, "no id")]
    rows += [(140, " ".join(shared[:30] * 3)), (141, " ".join(["same"] * 100)), (141, " ".join(["same"] * 100))]
    return rows


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None else len(t), "x") for i, t in rows], "doc_id long, text string, n_chars long, copies string")


def _removed(rows, length):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at: at + length])
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((-1 if i is None else i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("length, group_bytes", [(20, 8 << 20), (20, 2000), (15, 5000)])
def test_passages_equal_brute_force(spark, corpus, monkeypatch, length, group_bytes):
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", group_bytes)
    got = substring_dedup.summarise_removal(_documents(spark, corpus), length=length).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == _removed(corpus, length)


def test_removal_keeps_columns_and_untouched_texts(spark, corpus):
    documents = _documents(spark, corpus)
    left = substring_dedup.remove_repeated_passages(documents)
    assert left.columns == documents.columns
    rows = {r["doc_id"]: r for r in left.collect()}
    assert 130 not in rows and 131 not in rows  # nothing of them is new
    assert rows[0]["text"] == corpus[0][1] and rows[134]["text"] is None and rows[135]["text"] == ""
    assert rows[115]["n_chars"] == len(rows[115]["text"]) < len(corpus[115][1])
    assert substring_dedup.remove_repeated_passages(documents.where("false")).count() == 0


def test_links_and_classes_equal_brute_force(spark, corpus):
    rows = [r for r in corpus if r[0] != 141]
    for block in (near_duplicates.BLOCK_TEXTS, 8):  # the second cuts the large group into blocks
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(near_duplicates, "BLOCK_TEXTS", block)
            got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_classes(_documents(spark, rows)).collect()}
        shingles = {i: {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} for i, t in rows if i is not None and (w := WORD.findall(t or ""))}
        links, root = defaultdict(int), {i: i for i in shingles}

        def top(i):
            while root[i] != i:
                i = root[i]
            return i

        for a in shingles:
            for b in shingles:
                if a < b and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                    links[a] += 1
                    links[b] += 1
                    high, low = sorted((top(a), top(b)), reverse=True)
                    root[high] = low
        assert len(got) == len(rows)
        assert {i: got[i]["n_links"] for i in shingles} == {i: links[i] for i in shingles}
        assert {i: got[i]["class_id"] for i in shingles} == {i: top(i) for i in shingles}
        assert got[None]["class_id"] is None and got[134]["class_id"] == 134


def test_one_of_each_class_stays(spark, corpus):
    documents = _documents(spark, corpus)
    kept = near_duplicates.keep_one_of_each_class(documents)
    assert kept.columns == documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert None in ids and 0 in ids and 60 in ids and 130 not in ids and 134 in ids and not set(range(61, 110)) & set(ids)
    assert near_duplicates.keep_one_of_each_class(documents.where("false")).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in near_duplicates.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_hashes_of_a_group_are_held_by_block():
    """Made-up texts of 11 MB with 2.4 million words: hashing them takes the memory of a block, not of the group."""
    rows = pa.table({"__order": pa.array(range(400), pa.int64()), "__text": ["made up words " * 2000] * 400})
    words = sum(len(block.hashes) for block in substring_dedup._Group(rows).hashed())
    tracemalloc.start()
    try:
        for _ in substring_dedup._Group(rows).hashed():
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 2_400_000 and peak < 50 << 20


def test_a_repeated_row_is_no_link(spark):
    rows = [(1, "one two three four five six")] * 3 + [(2, "one two  three four five six"), (3, "other words")] + [(3, "other words")]
    got = {(r.doc_id, r.class_id, r.n_links, r.n_copies) for r in near_duplicates.near_duplicate_classes(_documents(spark, rows)).collect()}
    assert got == {(1, 1, 1, 2), (2, 1, 1, 2), (3, 3, 0, 1)}
