"""The tree of openings against a plain version; all chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from vitrine.llm import prefix_tree


def plain_tree(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}`` as rows."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = {p for p in below if len(p) == len(path) + 1}
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(convs), len(path), parent, len(convs), len(children), leaves, saved, digest))
    return rows


@pytest.mark.parametrize("together", [2_000, 2])
def test_tree_equals_a_plain_version(spark, monkeypatch, together):
    monkeypatch.setattr(prefix_tree, "ENDS_TOGETHER", together)
    draw = random.Random(4)
    rows = []
    for conv in range(300):
        size = draw.randrange(1, 7)
        common = conv % 3 == 0  # a third of all conversations are the same
        for turn in range(3 if common else size):
            said = (None if turn == 2 else "hello there") if common else " ".join(["ok"] * draw.randrange(4))
            rows.append((conv, turn if turn else None, draw.choice(["user", None]) if not common and turn else "user", said, 9))
    rows += [(1000, 0, "user", "long " * 20_000, 9), (1001, 0, "user", "long " * 20_000, 9), (None, 0, "user", "x", 9)]
    rows += [(1002, i, "user", "again", 9) for i in range(300)] + [(1003, i, "user", "again", 9) for i in range(299)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(4)
    conversations = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1])):
        if conv is not None:
            conversations[conv].append((role or "", text or ""))
    paths = prefix_tree.conversation_paths(table)
    paths = paths.unionByName(spark.createDataFrame([(5000, [])], paths.schema))
    conversations[5000] = []
    assert {tuple(r) for r in prefix_tree.prefix_tree(paths).collect()} == plain_tree(conversations)


def test_few_and_no_conversations(spark):
    rows = [(7, 1, "user", "b"), (7, 1, "user", "b"), (7, 0, "user", "a")]
    paths = prefix_tree.conversation_paths(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    want = plain_tree({7: [("user", "a"), ("user", "b"), ("user", "b")]})
    assert {tuple(r) for r in prefix_tree.prefix_tree(paths).collect()} == want
    assert prefix_tree.prefix_tree(paths.limit(0)).count() == 0
