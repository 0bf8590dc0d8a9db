"""Quality rules, license scans, decontamination, toxicity and languages on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from marketframe.llm import decontamination, language, licenses, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed, n=120, words="river stone light garden morning letter window quiet paper summer road evening water silver".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) + str(rng.randrange(40)) * (rng.random() < 0.3) for _ in range(n))


def _statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_count(spark, odd_documents):
    rows = quality.text_statistics(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert tuple(row[c] for c in quality.STATISTICS) == _statistics(row["text"])


def test_rules_reject_junk_and_keep_prose(spark):
    junk = [" ".join(w + "$$$###" for w in _prose(i).split()) for i in range(40)] + ["Buy now! " * 200, "short", None]
    texts = [(i, _prose(1000 + i)) for i in range(300)] + [(1000 + i, t) for i, t in enumerate(junk)]
    documents = spark.createDataFrame([(i, t, "kept") for i, t in texts], "doc_id long, text string, quality string")
    kept = quality.drop_low_quality(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(300))
    assert quality.drop_low_quality(documents.where("doc_id < 0")).count() == 0


def test_license_places_and_overlaps(spark):
    texts = [(1, "Under the MIT License. mit-license, and the Apache\nLicense, Version 2.0"), (2, "SPDX-License-Identifier: GPL-3.0-only"),
             (3, "the GNU Lesser General Public License version 2.1"), (4, None), (5, "permit licenses"), (6, "CC BY 4.0")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"]) == (3, 2, 8, "apache,mit")
    assert got[2]["labels"] == "gpl" and got[2]["n_base"] == 0 and got[2]["first_word"] is None
    assert got[3]["labels"] == "lgpl"  # the shorter name inside it does not count
    assert (got[4]["n_words"], got[4]["labels"], got[4]["score"]) == (0, "", 0.0)
    assert got[5]["labels"] == "" and got[6]["labels"] == "cc-by"


def test_reordered_benchmark_passages_are_found(spark):
    item = _prose(5, 40).split()
    reordered = " ".join(item[20:] + ["between"] + item[:20])
    texts = [(1, _prose(6) + " " + " ".join(item)), (2, _prose(7) + " " + reordered.upper()), (3, _prose(8) + " " + " ".join(item[:8])), (4, None), (5, "")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, "too short"), (11, None), (9, " ".join(item))], "item_id long, text string")
    for block_bytes in (decontamination.BLOCK_TEXT_BYTES, 100):  # one block, and several
        found = decontamination.add_benchmark_hits(documents, benchmark, block_bytes=block_bytes).collect()
        assert {r["doc_id"]: [h["item_id"] for h in r["benchmark_hits"]] for r in found} == {1: [9], 2: [9], 3: [], 4: [], 5: []}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(documents, benchmark).collect()} == {3, 4, 5}
    assert decontamination.drop_contaminated(documents, benchmark.where("item_id = 0")).count() == 5


def test_common_phrases_are_no_leak(spark):
    question = "What is the capital of France"
    long = _prose(5, 16).split()
    apart = " ".join(long[:4]) + " " + _prose(6, 500) + " " + " ".join(long[8:12])
    texts = [(1, "Tell me what is the capital city"), (2, "So: what is the capital of France?"), (3, apart), (4, " ".join(long[:4] + ["between"] + long[8:12]))]
    found = decontamination.add_benchmark_hits(spark.createDataFrame(texts, "doc_id long, text string"),
                                               spark.createDataFrame([(1, question), (2, " ".join(long))], "item_id long, text string")).collect()
    assert {r["doc_id"]: [(h["item_id"], h["matched_words"]) for h in r["benchmark_hits"]] for r in found} == {1: [], 2: [(1, 6)], 3: [], 4: [(2, 8)]}


def test_nearest_examples_tell_toxic_texts(spark):
    insults = ["blorgface", "grumblefool", "snarkwit"]  # made-up insults
    rows = [(i, _prose(i, 60) + (f" {insults[i % 3]}{'s' * (i % 2)} " if i % 4 == 0 else " ") + _prose(5000 + i, 20), int(i % 4 == 0)) for i in range(600)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, "")], "doc_id long, text string")
    learned = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(documents, learned).collect()}
    assert len(got) == 602 and got[9000]["score"] == got[9001]["score"] == toxicity.BASE_SCORE
    wrong = [i for i, _, toxic in rows if i >= 400 and (got[i]["score"] >= toxicity.THRESHOLD) != bool(toxic)]
    assert len(wrong) <= 2
    assert all(e["toxic"] == 1 for e in got[400]["evidence"][:3])
    assert {r["score"] for r in toxicity.score_toxicity(documents, learned.where("toxic = 0")).collect()} == {toxicity.BASE_SCORE}


def test_rare_insults_and_clean_texts_are_compared(spark):
    # Made-up texts: one insult stands in 3 examples only, which alone could also be chance.
    rows = [(i, _prose(i, 60) + (" blorgface" if i % 4 == 0 else "") + (" snarkwit snarkwit" if i in (1, 5, 9) else ""), int(i % 4 == 0 or i in (1, 5, 9))) for i in range(400)]
    asked = [(1000, "you snarkwit"), (1001, _prose(3, 60)), (1002, "words unheard")]
    documents = spark.createDataFrame([r[:2] for r in rows] + asked, "doc_id long, text string")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(documents, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")).collect()}
    assert {e["id"] for e in got[1000]["evidence"]} == {1, 5, 9} and got[1000]["score"] >= toxicity.THRESHOLD
    assert got[1001]["evidence"][0]["id"] == 3 and got[1001]["evidence"][0]["toxic"] == 0
    assert got[1002]["score"] == toxicity.BASE_SCORE


def test_block_index_returns_the_exact_nearest():
    import numpy as np

    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(500):
        features = np.sort(rng.choice(50, 5, replace=False))
        weights = rng.random(5)
        vectors.append((features, weights / np.linalg.norm(weights)))
    index = toxicity.ExampleIndex(list(range(500)), np.zeros(500, int), vectors, 50)
    dense = np.zeros((500, 50))
    for row, (features, weights) in zip(dense, vectors):
        row[features] = weights
    for features, weights in vectors[:40]:
        _, cosines = index.nearest(features, weights, 10)
        assert np.allclose(cosines, np.sort(dense[:, features] @ weights)[::-1][:10], atol=1e-5)


def test_languages(spark):
    samples = {"en": "the and of with from that this which have been", "de": "der und nicht mit dass wurde über auch nach einer",
               "es": "los las que por para como este desde cuando también"}
    rows = [(100 * k + i, _prose(i, 80, words.split()), lang) for k, (lang, words) in enumerate(samples.items()) for i in range(60)]
    documents = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 34 !!", "de"), (902, "der und nicht", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(documents, documents.where("doc_id % 3 = 0")).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und" and got[902]["lang_pred"] == "de"
    assert all(0 <= r["score"] <= 1 for r in got.values())


@pytest.mark.parametrize("job", [quality.text_statistics, licenses.scan_licenses])
def test_odd_and_empty_tables(spark, odd_documents, job):
    assert job(odd_documents).count() == odd_documents.count()
    assert job(odd_documents.where("false")).count() == 0


def test_held_out_texts_teach_nothing_about_languages(spark):
    rows = [(i, _prose(i, 40, words.split()), lang) for lang, words in (("en", "the and of with from that this"), ("de", "der und nicht mit dass wurde"))
            for i in range(100 * (lang == "de"), 100 * (lang == "de") + 50)]
    got = []
    for changed in ("der und nicht", "zzz qqq xxx " * 500):
        documents = spark.createDataFrame([*rows, (900, changed, "de")], "doc_id long, text string, lang string")
        found = language.identify_languages(documents, documents.where("doc_id != 900")).where("doc_id != 900")
        got.append(sorted((r.doc_id, r.lang_pred, r.score) for r in found.collect()))
    assert got[0] == got[1]


def test_version_forms_and_many_license_mentions():
    scanner = licenses.Scanner()
    for name in ("apache license v2.0", "apache license 2.0", "apache license, version 2.0", "apache license v. 2.0"):
        assert [(d.label, d.end, d.weight) for d in scanner.detect(name.encode())] == [("apache", len(name), 0.85)]
    many = scanner.detect(b"all rights reserved. " * 100_000)
    assert len(many) == 100_000 and all(a.end <= b.start for a, b in zip(many, many[1:]))


def test_contained_spans_equal_a_plain_comparison():
    rng = random.Random(2)
    for _ in range(300):
        spans = list({(s, s + rng.randrange(1, 9), rng.randrange(6)) for s in (rng.randrange(12) for _ in range(rng.randrange(9)))})
        plain = {a for a in spans if not any(b[2] < a[2] and b[0] <= a[0] and a[1] <= b[1] for b in spans)}
        assert set(licenses.uncontained(spans)) == plain


def test_conflicting_labels_and_texts_give_one_score(spark):
    rows = [(i, _prose(i, 30) + " blorgface" * (i % 2)) for i in range(60)] + [(1, "another text blorgface")]
    labels = [(i, i % 2) for i in range(40)] + [(3, 0), (4, 1)]
    scores = []
    for turn in (1, -1):
        documents = spark.createDataFrame(rows[::turn], "doc_id long, text string").repartition(3 + turn)
        found = toxicity.score_toxicity(documents, spark.createDataFrame(labels[::turn], "doc_id long, toxic int"))
        scores.append(sorted((r.doc_id, round(r.score, 6)) for r in found.collect()))
    assert scores[0] == scores[1]


def test_items_of_any_id_type(spark):
    item = _prose(5, 30)
    documents = spark.createDataFrame([(1, item), (2, "nothing of it")], "doc_id long, text string")
    for kind in ("short", "string", "int"):
        benchmark = spark.createDataFrame([(7, item)], "item_id int, text string").selectExpr(f"cast(item_id as {kind}) as item_id", "text")
        assert [len(r.benchmark_hits) for r in decontamination.add_benchmark_hits(documents, benchmark).orderBy("doc_id").collect()] == [1, 0]
