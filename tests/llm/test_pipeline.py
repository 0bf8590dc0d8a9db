"""The stages from raw documents to token ids on a small corpus made up for the test."""

import random

import corpus_pipeline

WORDS = "river stone light garden morning letter window quiet paper summer road evening water silver the of and to in that".split()


def _prose(seed, n=150):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) * (rng.random() < 0.5) for _ in range(n))


def test_each_stage_takes_effect(spark, tokenizers, tmp_path):
    item, passage = _prose(900, 30), _prose(901, 60)
    rows = [(i, _prose(i)) for i in range(60)]
    rows += [(100, _prose(0)), (101, _prose(1) + " more"), (102, "$$$ ### " * 60), (103, _prose(103) + " " + item), (104, None),
             (105, _prose(105) + " " + passage), (106, _prose(106) + " " + passage)]
    documents = spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {i for i, _ in rows} - {100, 101, 102, 103, 104}
    assert got[106] < 0.85 * got[105]  # the passage stays where it came first
