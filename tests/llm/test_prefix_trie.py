"""The trie against one built turn by turn in plain Python."""

import hashlib
import random

import pytest

from gridline.llm.prefix_trie import prefix_trie

KIND = "conv_id long, turn long, role string, text string"


def expected(rows, ids=()):
    """Rows of the trie, each subtree walked in full."""
    convs = {c: [] for c in ids}
    for c, turn, role, text in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        tokens = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), tokens,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_turns(seed, convs=60):
    """Invented chat turns of few different texts, so that openings are shared."""
    rng = random.Random(seed)
    rows = []
    for c in range(convs):
        for turn in range(rng.randrange(9)):
            rows.append((c * 7 - 30, turn, rng.choice(["user", "user", "assistant", None]), rng.choice(["hello", "hello", "ünï", "", None])))
    return rows


@pytest.mark.parametrize("small", [5, 10_000])
def test_same_as_walking_every_subtree(spark, small):
    rows = made_turns(small)
    got = prefix_trie(spark.createDataFrame(rows, KIND), small=small).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_long_conversation_is_cut_in_parts(spark):
    # One invented conversation of over two thousand turns, and one that leaves it half-way.
    rows = [(1, t, "user", "ab"[t % 2]) for t in range(2_100)] + [(2, t, "user", "ab"[t % 2] if t < 1_050 else "c") for t in range(1_060)]
    got = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, KIND), small=500).collect()}
    assert len(got) == 2_101 + 10
    assert (got[1, 0].n_leaves, got[1, 0].saved_tokens) == (2, 1_050)
    assert (got[1, 1_050].n_children, got[1, 1_051].n_leaves, got[1, 1_000].saved_tokens) == (2, 1, 51)


def test_odd_rows(spark):
    odd = [(5, None, None, None), (5, 0, "user", "x"), (5, 0, "user", "x"), (9, None, "", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, "extra") for r in odd], KIND + ", node string")
    ids = spark.createDataFrame([(5,), (7,), (7,), (None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=str) == expected(odd, ids=(5, 7))
    assert prefix_trie(turns.limit(0)).count() == 0
    assert prefix_trie(turns.limit(0), ids).collect()[0].n_convs == 2
