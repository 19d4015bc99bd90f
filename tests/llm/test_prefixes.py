"""The conversation trie against one built from Python lists, and the radix tree against a dictionary."""

import random
import sys
from collections import defaultdict
from hashlib import sha256

import pytest

from larder.llm.prefixes import identified, prefix_trie
from larder.llm.radix import Full, Indexed, Short, tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, words int, key string"


def found_keys(node, before=b""):
    before += node.shared
    here = {before: node.own} if node.own is not None else {}
    for child in node.children:
        here |= found_keys(child, before)
    return here


def test_radix_tree_holds_every_key():
    random.seed(1)
    keys = {bytes(random.choices(range(n), k=random.randrange(9))) for n in (2, 5, 40, 256) for _ in range(600)}
    keys = sorted(keys, key=hash) + [b"\x07" * 500, b"\x07" * 400 + b"\x08"]
    root = tree(keys)
    assert found_keys(root) == {key: n for n, key in enumerate(keys)}
    assert isinstance(root.children, Full)
    assert [type(tree(bytes([b]) for b in range(n)).children) for n in (3, 16, 17, 48, 49)] == [Short, Short, Indexed, Indexed, Full]


def plain_trie(rows):
    """All nodes of the trie, from Python dictionaries."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[: d - 1]].add(path[:d])

    def below(path):
        leaves, saved = (0, 0) if children[path] else (1, 0)
        for child in children[path]:
            leaves, saved = (a + b for a, b in zip((leaves, saved), below(child)))
        return leaves, saved + (len(members[path]) - 1) * (len(path[-1][1].split()) if path else 0)

    return sorted(
        (m[0], len(path), members[path[:-1]][0] if path else -1, len(m), len(children[path]), *below(path), sha256(",".join(map(str, ends[path])).encode()).hexdigest())
        for path, m in members.items()
    )


@pytest.mark.parametrize("size, tree_keys", [(300, 6), (300, 40), (300, 1000), (1, 5)])
def test_equals_a_trie_of_lists(spark, size, tree_keys):
    random.seed(size + tree_keys)
    rows = []
    for conv in range(size):
        common = conv % 3 == 0
        for turn in range(3 if common else random.randrange(1, 7)):
            text = f"said before {turn}" if common else random.choice(["", None, "a b", "a  b\tc", "é ü", f"own words {random.randrange(9)}"])
            rows.append((conv * 7, turn if turn else None, random.choice(["user", None]) if turn > 3 else "user", text, 1, "x"))
    rows += [(14, 1, "user", "tie", 1, None), (14, 1, "user", "tie", 1, None), (None, 0, "user", "no conversation", 1, None)] if size > 1 else []
    rows += [(9999, t, "user", f"long {t % 50}", 1, None) for t in range(1500)] if tree_keys == 40 else []
    got = prefix_trie(identified(spark.createDataFrame(rows, SCHEMA).repartition(4)), tree_keys)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    sys.setrecursionlimit(10_000)
    assert sorted(map(tuple, got.fillna({"parent_conv_id": -1}).collect())) == plain_trie(rows)


def test_conversation_without_turns_and_no_conversations(spark):
    kind = "conv_id bigint, turns array<struct<id: binary, words: int>>"
    row = prefix_trie(spark.createDataFrame([(5, []), (3, [])], kind)).first()
    assert (row.conv_id, row.depth, row.parent_conv_id, row.n_convs, row.n_children, row.n_leaves) == (3, 0, None, 2, 0, 1)
    assert row.ends_sha256 == sha256(b"3,5").hexdigest()
    assert prefix_trie(identified(spark.createDataFrame([], SCHEMA))).collect() == []
