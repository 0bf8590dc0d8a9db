"""SimHash components against brute force over all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from marketframe.llm import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints, threshold=2):
    """Smallest id reachable for pairs (id, fingerprint)."""
    root = {i: i for i, _ in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(prints):
        for j, b in prints[:k]:
            if (a ^ b).bit_count() <= threshold:
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: top(i) for i, _ in prints}


def test_every_block_is_near_exactly_one_code_word():
    flips, beyond = simhash.ways_to_anchors(1)
    assert ((flips >= 0) & (beyond == 0)).sum(axis=1).tolist() == [1] * 2048


def test_linked_fingerprints_share_an_anchor():
    rng = random.Random(5)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        owner, anchor = simhash.anchors(np.array([a, b], np.uint64))
        assert set(anchor[owner == 0]) & set(anchor[owner == 1])


@pytest.mark.parametrize("crowded", [2048, 3])
def test_components_equal_brute_force(spark, monkeypatch, crowded):
    """Fingerprints made up as chains of small steps, also with anchors that count as crowded."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng, prints = random.Random(3), []
    for _ in range(12):
        one = rng.getrandbits(64)
        for _ in range(25):
            prints.append(one)
            for _ in range(rng.randrange(5)):
                one ^= 1 << rng.randrange(64)
    rng.shuffle(prints)
    monkeypatch.setattr(simhash, "fingerprints", lambda rows, **_: rows.withColumn("simhash", rows["text"].cast("long")))
    rows = [(i, str(p - (1 << 64) if p >> 63 else p)) for i, p in enumerate(prints)]
    got = simhash.simhash_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == _components(list(enumerate(prints)))


def test_texts_equal_brute_force(spark, odd_documents):
    """Copies and near copies made up for the test, added to odd rows with clashing column names."""
    rng = random.Random(8)
    base = [f"word{rng.randrange(500)}" for _ in range(3000)]
    texts = []
    for i in range(100, 160):
        words = list(base)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"new{i}"
        texts.append((i, ("  " if i % 2 else "\n").join(words).upper() if i % 3 else " ".join(words)))
    documents = odd_documents.select("doc_id", "text", odd_documents["lang"].alias("simhash")).union(
        spark.createDataFrame([(i, t, None) for i, t in texts], "doc_id long, text string, simhash string"))
    rows = [(r.doc_id, _fingerprint(r.text)) for r in documents.collect()]
    wanted = _components([r for r in rows if r[0] is not None])
    got = simhash.simhash_components(documents).collect()
    assert sorted((str(r.doc_id), r.simhash % 2**64, str(r.component_id)) for r in got) == sorted(
        (str(i), p, str(wanted.get(i))) for i, p in rows)
    assert len(set(wanted[i] for i in range(100, 160))) < 60


def test_rows_of_one_id_are_one_document_and_no_rows_give_none(spark):
    rows = [(5, "one two three"), (7, "four five six"), (7, "one two three"), (9, "four five six")]
    got = simhash.simhash_components(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(5, 5), (7, 5), (9, 5)}
    assert simhash.simhash_components(spark.createDataFrame([], "doc_id int, text string")).count() == 0
