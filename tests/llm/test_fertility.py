"""Base counts of the fertility rules against plain loops, and verdicts on made-up junk."""

from __future__ import annotations

import random
import re

from tideline.llm.fertility import judge_texts

SCHEMA = "doc_id long, text string, lang string, length string, own string, band string"


def _slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(x in lines[:i] for i, x in enumerate(lines)), len(again))


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    words = ["river", "the", "and", "window", "of", "little", "garden", "people", "morning", "were", "about", "to", "street", "reading", "a"]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(70, 120))) for _ in range(200)]
    # Made-up junk for the test: shouting with marks, and text in a damaged encoding.
    junk = [p.upper().replace(" ", "!!# ") for p in prose[:4]] + ["".join(chr(0x80 + ord(c)) if c != " " else " " for c in p) for p in prose[4:8]]
    texts = [*prose, *junk, None, "", "a\nb\n\na\n \na b c a b c", "one two three " * 40, "é字 ｘ y\x1fz", prose[0], "x" * 300_000]
    rows = [(i, t, "en" if i % 40 else None, "x", "y", "z") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _slow_counts(text or ""), i
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)
    assert not any(got[i].kept for i in range(200, 208)) and sum(got[i].kept for i in range(200)) >= 190


def test_no_texts(spark):
    assert judge_texts(spark.createDataFrame([], SCHEMA)).count() == 0
