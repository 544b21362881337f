"""The trie against one built prefix by prefix in plain Python."""

import hashlib

import pytest

from sentiloom.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_trie(talks):
    """Rows of ``trie_report`` from a dict of all prefixes."""
    members = {}
    for conv_id, turns in talks:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    ended = {}
    for conv_id, turns in talks:
        ended.setdefault(tuple(turns), []).append(conv_id)
    rows = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(ended.get(prefix, []))))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.add((min(ids), len(prefix), parent, len(ids), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


# Made-up chat turns: shared openings, copies, one conversation within another, and none at all.
HELLO, ASK, SORRY = ("user", "hello"), ("assistant", "how can I help?"), ("assistant", "désolé 🙂")
TALKS = [
    (9, [HELLO, ASK, ("user", "refund")]), (2, [HELLO, ASK, ("user", "refund")]), (10, [HELLO, ASK]),
    (4, [HELLO, SORRY]), (5, []), (6, [("user", ""), ("", "")]), (7, [("", "user")]), (8, [("userhello", "")]),
    (-3, [HELLO, ASK, ("user", "refund"), SORRY, HELLO, HELLO]),
]


@pytest.mark.parametrize("talks", [TALKS, [(1, [])], []], ids=["shared", "turnless", "none"])
def test_trie_equals_plain_version(spark, talks):
    found = [tuple(r) for r in prefix_trie.trie_report(spark.createDataFrame(talks, SCHEMA)).collect()]
    assert set(found) == (plain_trie(talks) if talks else set())
    assert len(found) == len(set(found))


def test_ids_of_a_large_group_are_digested_in_order(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 7)
    ends = spark.range(0, 5000).selectExpr("cast(if(id % 10 = 0, 'b', 'a') as binary) as node", "id * 3 - 2000 as conv_id")
    found = {bytes(r["node"]): r["ids_sha256"] for r in prefix_trie.id_digests(ends.repartition(5)).collect()}
    ids = {b"a": [i * 3 - 2000 for i in range(5000) if i % 10], b"b": [i * 3 - 2000 for i in range(0, 5000, 10)]}
    assert found == {n: hashlib.sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for n, v in ids.items()}


def test_turns_are_put_in_order(spark):
    # Made-up turns: out of order, without a number, without role or text, repeated, and without a conversation.
    turns = [(1, 2, "user", "b"), (1, None, "user", "first"), (1, 1, None, "a"), (1, 2, "user", "b"), (2, 0, "user", None),
             (None, 0, "user", "lost")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, turns string")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in prefix_trie.conversations(df).collect()}
    assert found == {1: [("user", "first"), ("", "a"), ("user", "b"), ("user", "b")], 2: [("user", "")]}
