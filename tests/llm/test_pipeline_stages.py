"""Stages of the corpus pipeline on documents with clashing column names and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, target string, _spans string, row string, doc string"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))


def test_stages_keep_columns_and_different_texts_with_one_id(spark):
    passage = _words(99, 55)
    texts = [(1, _words(1, 80)), (1, _words(2, 80)), (1, _words(1, 80)), (2, _words(1, 80) + " end"), (3, None), (None, _words(3, 60)), (None, _words(3, 60))]
    texts += [(10 + i, f"{_words(20 + i, 40)} {passage} {_words(40 + i, 40)}") for i in range(3)]
    docs = spark.createDataFrame([(i, t, "en", "ab"[(i or 0) % 2], len(t or ""), *"vwxyz") for i, t in texts], SCHEMA)
    once = pipeline.drop_near_copies(spark, docs, "")
    assert once.columns == docs.columns
    kept = sorted((r.doc_id or 0, r.text or "") for r in once.collect())
    assert kept == sorted([(0, _words(3, 60))] * 2 + [(1, _words(1, 80)), (1, _words(2, 80)), (3, "")] + [(i, t) for i, t in texts if (i or 0) >= 10])
    cut = pipeline.cut_repeats(spark, once, "").collect()
    assert len(cut) == 6  # both texts without an id are repeated as a whole, so nothing is left of them
    assert all(passage not in (r.text or "") and r.n_chars == (None if r.text is None else len(r.text)) and r.doc == "z" for r in cut)
    assert all(_words(20 + i, 40)[:-9] in {r.doc_id: r.text for r in cut}[10 + i] for i in range(3))
    mixed = pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and {r.size for r in mixed.collect()} == {"v"}
