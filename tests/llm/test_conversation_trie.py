"""The conversation trie against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tideline.llm.conversation_trie import conversation_trie, subtree_sums

SCHEMA = "conv_id long, turn int, role string, text string, depth string, weight long, part string"


def _prefix_table(rows, others=()):
    """All prefixes with their members, summed up the slow way."""
    talks = {i: [] for i in others}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    table = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        ends = ",".join(map(str, sorted(c for c in own if len(paths[c]) == len(node))))
        table.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
                   len(leaves), sum((len(members[n]) - 1) * words(n) for n in below), hashlib.sha256(ends.encode()).hexdigest()))
    return table


@pytest.mark.parametrize("part_turns", [3, 16, 1 << 16])
def test_trie_equals_brute_force(spark, part_turns):
    # Made-up chat turns for the test: few texts, so that many conversations share their beginnings.
    rng = random.Random(part_turns)
    rows = [(c, t, rng.choice(["user", None]) if t > 2 else "user", rng.choice(["a b", "c", None]) if t else "hello there you", "x", 1, "y")
            for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(100 + c, t, "user", f"turn {t}", "x", 1, "y") for c in range(3) for t in range(40 - c)]  # long ones that end inside each other
    rows += [(7, None, "system", "first", None, None, None), (8, 1, "user", "again", "", 0, ""), (8, 1, "user", "again", "", 0, ""), (None, 0, "user", "x", "", 0, "")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(500,), (501,), (3,)], "conv_id long")
    got = [tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, part_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == _prefix_table(rows, [500, 501])


def test_no_conversation_has_no_node(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_subtree_sums_of_random_forests():
    rng = random.Random(1)
    for n in [1, 2, 3, 10, 200]:
        parents = [rng.randint(-1 if i % 50 == 0 else max(0, i - rng.randint(1, 9)), i - 1) for i in range(n)]
        values = [rng.randint(0, 9) for _ in range(n)]
        want = values[:]
        for i in reversed(range(n)):
            if parents[i] >= 0:
                want[parents[i]] += want[i]
        assert subtree_sums(parents, [values, [2 * v for v in values]]) == [want, [2 * w for w in want]]
