"""Corpus operators against brute force, on small tables that the tests make up."""

from __future__ import annotations

import os
import random
import re
from itertools import product

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideline.llm import licenses, mixing, near_copies, packing, repeats, token_counts, token_files, toxicity, vector_search, vectors
from tideline.llm.byte_words import split_words

SCHEMA = "doc_id long, text string, source string, size long, score string"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, repeated and very long texts, special strings, and columns whose names the operators use too."""
    base = _words(1, 300)
    texts = [None, "", " \n ", "it's  we'll 12 é字\n\n", "a<|endoftext|>b", base, base, base.replace("a", "a", 1) + " tail", _words(2, 80) + " " + base[:900],
             _words(3, 20_000), "x" * 5000, "one two", "One, two!"]
    rows = [(i if i != 4 else None, t, [None, "a", "b", "ß"][i % 4], 7, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _key(row):
    return tuple((x is not None, x) for x in row)


def test_words_split_as_the_pattern_does():
    pattern = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    texts = ["".join(p) for p in product(["'", "s", "ll", " ", "\n", "1", "!", "é"], repeat=4)]
    words, found = split_words(texts), [[] for _ in texts]
    for i, owner in enumerate(words.owner):
        found[owner].append(words.word(i))
    assert found == [pattern.findall(t) for t in texts]


def test_token_counts_and_files(spark, docs, tokenizer, tmp_path):
    rows = [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    counted = token_counts.count_tokens(docs).select("doc_id", "n_tokens").collect()
    assert sorted(map(_key, counted)) == sorted(_key((i, len(ids))) for i, ids in rows)
    token_files.write_token_files(docs, str(tmp_path / "tokens"))
    back = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert sorted((_key([r.doc_id]), np.frombuffer(r.ids, "<u4").tolist()) for r in back) == sorted((_key([i]), [*ids, 0]) for i, ids in rows)
    assert [r.start for r in back] == [0, *np.cumsum([r.n_tokens for r in back])[:-1]]


def test_code_lengths_are_limited_and_complete():
    lengths = token_files.code_lengths(np.array([0, *(2 ** k for k in range(30))]))
    assert lengths[0] == 0 and lengths.max() == 16 and sum(2.0 ** -int(n) for n in lengths if n) == 1


def test_packing_places_every_id_once(docs, tokenizer):
    rows = packing.pack_documents(docs, capacity=256).collect()
    total = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(r.length for r in rows) == total
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) <= total / 256 + 2


def test_packing_fills_sequences_with_any_number_of_companions():
    for lengths, want in (({264: 1000, 248: 1000}, 500), ({210: 30, 204: 30, 200: 60, 206: 30}, 30)):
        counts = np.zeros(1025, np.int64)
        counts[list(lengths)] = list(lengths.values())
        plan = packing.plan_sequences(counts, 1024)
        assert sum(times for _, times in plan) == want and all(sum(filling) <= 1024 for filling, _ in plan)
        assert {n: sum(f.count(n) * times for f, times in plan) for n in lengths} == lengths


def test_repeats_equal_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = {}
    for _, text in rows:
        for i in range(len(text) - 399):
            seen[text[i:i + 400]] = seen.get(text[i:i + 400], 0) + 1
    want = []
    for doc, text in rows:
        gone = {j for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1 for j in range(i, i + 400)}
        want.append((doc, bytes(b for j, b in enumerate(text) if j not in gone), len(gone)))
    got = [(r.doc_id, bytes(r.kept), r.n_removed) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, want))


def test_phrases_in_very_many_texts_are_anchored_again(spark, monkeypatch):
    """Shared phrases of every length around the wanted one, in more texts than are put in order together."""
    monkeypatch.setattr(repeats, "SORTED_TEXTS", 3)
    phrases = [_words(900 + k, 60)[:n] for k, n in enumerate((20, 30, 45, 59, 60, 61, 80))]
    rows = [(i, f"{_words(i, 12)} {phrases[i % 7]} {_words(i + 500, 12)}", "x", "y") for i in range(140)]
    texts, seen = [r[1].encode() for r in rows], {}
    for t in texts:
        for i in range(len(t) - 59):
            seen[t[i:i + 60]] = seen.get(t[i:i + 60], 0) + 1
    want = {k: len({j for i in range(len(t) - 59) if seen[t[i:i + 60]] > 1 for j in range(i, i + 60)}) for k, t in enumerate(texts)}
    df = spark.createDataFrame(rows, "doc_id long, text string, _spans string, row string")
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(df, length=60).collect()} == want and set(map(bool, want.values())) == {True, False}


def test_near_copies(docs):
    got = {(r.doc_id, r.class_id) for r in near_copies.near_copy_classes(docs).collect()}
    assert {(5, 5), (6, 5), (7, 5), (8, 8), (11, 11), (12, 11), (0, 0), (1, 1), (2, 2)} <= got


def test_near_copies_share_a_band_however_often_a_passage_repeats():
    for seed in range(40):
        text = _words(seed, 150)
        _, _, found = near_copies.bands([text, text + f" {_words(seed + 500, 20)}" * 500])
        assert (found[0] == found[1]).any()


def test_mix_meets_its_targets(docs):
    mixed = mixing.mix_sources(docs)
    rows = mixed.collect()
    assert all(r.taken <= 2 * r["size"] and r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 2 * own[0].source_size
    again = mixing.repeat_documents(mixed).select(mixing.word_count("text").alias("n")).agg(F.sum("n")).first()[0]
    assert again == sum(r.taken for r in rows)


def test_vectors(spark):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(300, 16))
    rows[100:160] = rows[:60] + 0.02 * rng.normal(size=(60, 16))
    made = [(i, r.tolist()) for i, r in enumerate(rows)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, rows[0].tolist())]
    df = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    kept = np.array([*rows, rows[0]])
    ids = [*range(300), 303]
    unit = kept / np.linalg.norm(kept, axis=1, keepdims=True)
    want = dict(zip(ids, (unit @ unit.T >= 0.95).sum(axis=1) - 1)) | {300: 0, 301: 0, 302: 0}
    assert {r.vec_id: r.n_links for r in vectors.link_vectors(df).collect()} == want
    whole = np.floor(kept * 256)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.nearest(df.filter("vec_id % 50 = 0 and vec_id < 300"), df).collect()}
    for q in range(0, 300, 50):
        best = sorted((-int(whole[j] @ whole[q]), i) for j, i in enumerate(ids) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_toxicity_learns_stems_and_reads_clauses(spark):
    # Made-up insults for the test: words that begin with "grumf".
    rows = [(i, _words(i, 40) + (f". grumf{'abc'[i % 3]} {_words(i + 999, 5)} grumf{'xyz'[i % 3]}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = df.select("doc_id", "text")
    scored = toxicity.score_toxicity(texts, toxicity.learn_grammar(texts, df.select("doc_id", "toxic"))).join(df.select("doc_id", "toxic"), "doc_id")
    assert scored.filter("predicted <> toxic").count() <= 4
    assert toxicity.matches(["target", "other", "insult"]) == ["target", "other", "aimed insult"]
    assert toxicity.matches(["negation", "insult", "report", "insult"]) == ["negation", "negated insult", "report", "reported insult"]
    assert toxicity.matches(["threat", "other", "target"]) == ["aimed threat", "other", "target"]
    assert toxicity.matches(["negation", "other", "other", "insult", "insult"])[3:] == ["negated insult", "insult"]


def test_toxicity_learns_whole_words_and_ignores_copies(spark):
    # Made-up texts for the test: one insult, "grumfetic", and a clean and a toxic text of which there are many copies.
    rows = [(i, _words(i, 40) + (" grumfetic" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    rows += [(400 + i, f"{_words(7777 + i % 2, 60)} qqordinary. Copy {i}" + (" grumfetic" if i % 2 else ""), i % 2) for i in range(0, 400)]
    rows += [(900 + i, f"{_words(8888, 60)} zzordinary grumfetic. Copy {i}", 1) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    signs = {w: grammar.sign_of(w)[0] for w in ("grumfetic", "grumf", "grumfel", "qqordinary", "zzordinary", "path", "losers", "you")}
    assert signs == {"grumfetic": "insult", "grumf": "other", "grumfel": "other", "qqordinary": "other", "zzordinary": "other",
                     "path": "other", "losers": "insult", "you": "target"}


def test_toxicity_on_held_out_labels(spark):
    docs, labels = (spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.learn_grammar(docs, labels)).join(labels, "doc_id").filter(toxicity.held_out())
    rows = {(r.lang, r.toxic): (r.n, r.found) for r in scored.groupBy("lang", "toxic").agg(
        F.count("*").alias("n"), F.sum("predicted").alias("found")).collect()}
    toxic, clean = ([v for (_, t), v in rows.items() if t == kind] for kind in (1, 0))
    assert sum(found for _, found in toxic) >= 0.9 * sum(n for n, _ in toxic)
    assert sum(found for _, found in clean) <= 0.01 * sum(n for n, _ in clean)
    assert len(toxic) == 4 and all(found >= 0.8 * n for n, found in toxic)


def test_toxicity_reads_long_clauses_whole():
    # Made-up clauses for the test, without punctuation for more than 400 characters.
    grammar, filler = toxicity.Grammar(), "zz " * 300
    found = lambda text: {k for k, n in zip(toxicity.KINDS, grammar.features(text, grammar.finder())) if n}
    assert found(f"Fine. She said {filler} idiot. Fine") == {"reported insult"}
    assert all(found(f"idiot {'z' * n} idiot") == {"insult"} and grammar.features(f"idiot {'z' * n} idiot", grammar.finder())[0] == np.log1p(2)
               for n in range(385, 400))


def test_license_notices(spark):
    made = [(1, "Some words.\nReleased under the MIT License.\nMore words"), (2, "The license of a driver"), (3, None), (None, "Licensed under CC BY-NC 4.0.")]
    rows = licenses.scan_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.n_notices) for r in rows} == {(1, "MIT", 1), (2, None, 0), (3, None, 0), (None, "CC-BY-NC-4.0", 1)}


def test_license_texts_are_found_across_lines(spark):
    texts, header = dict(licenses.full_texts()), next(t for n, t in licenses.NOTICES if n == "GPL-3.0" and t.startswith("This program"))
    made = [(n, f"{_words(5, 50)}\n\n{t}\n{_words(6, 90)}") for n, t in texts.items()]
    made += [("GPL-3.0 header", "# " + header.replace(". ", ".\n# ")), ("in a sentence", "My code, licensed under CC BY 4.0, is short."),
             ("two", texts["MIT"] + texts["MIT"]), ("none", header[:150])]
    rows = licenses.scan_licenses(spark.createDataFrame(made, "doc_id string, text string")).collect()
    want = {n: n for n in texts} | {"GPL-3.0 header": "GPL-3.0", "in a sentence": "CC-BY-4.0", "two": "MIT", "none": None}
    assert {r.doc_id: r.license for r in rows} == want
    assert {r.doc_id: r.n_notices for r in rows if r.doc_id in ("MIT", "two", "none")} == {"MIT": 1, "two": 2, "none": 0}
