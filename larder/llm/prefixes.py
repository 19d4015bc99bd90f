"""The trie of conversation prefixes: which beginnings conversations share, and what sharing them would save.

A turn's id is a hash of its role and text, and a conversation's key is the ids of its turns one after another. Equal
conversations are counted first. Their keys are then range-partitioned, and each partition builds adaptive radix trees over
a bounded number of neighbouring keys at a time. Only the depths where a turn ends are nodes of the trie.

All that lies below the first and the last key of such a tree, off their own paths, is complete there and is written out.
Those two paths may go on in the neighbouring trees: each is passed on as one key with its nodes' counts so far, and the keys
passed on are treated in the same way until one tree holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.radix import tree
from larder.llm.tables import saved, ship_package

ID_BYTES = 16
TREE_KEYS = 1000  #: keys in one radix tree
MOST_PARTS = 10_000
CHUNK_IDS = 256  #: conversation ids from one range that are joined before they are hashed
WORD = r"[^\x20\x09-\x0D]+"

#: What is known of a node at ``depth``, apart from nodes below it that are still to come.
MARK = "struct<depth: int, members: bigint, conv_id: bigint, children: bigint, leaves: bigint, saved: bigint, ends: string>"
KEYS = f"key binary, words array<int>, marks array<{MARK}>"
NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, node binary, parent binary"
)
_MARKS = pa.list_(pa.struct([("depth", pa.int32()), *[(n, pa.int64()) for n in ("members", "conv_id", "children", "leaves", "saved")], ("ends", pa.string())]))
_NOBODY = sha256(b"").hexdigest()


def identified(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns, in order, as ids and numbers of words.

    Turns are ordered by turn (null first), then role and text. A null role or text counts as empty, and repeated rows are
    turns of their own. Rows without a conv_id are left out. Other columns don't matter.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    place = F.expr("row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text)")
    turn = F.struct(
        place.alias("place"), F.unhex(F.md5(F.concat(F.octet_length("role"), F.lit(":"), "role", "text"))).alias("id"),
        F.regexp_count("text", F.lit(WORD)).alias("words"),
    )
    ordered = rows.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("turns"))


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal keys, with the hash of all its conversation ids in order."""
    key, words, least, count, ends = None, None, 0, 0, sha256()
    done: list[tuple] = []

    def written() -> pa.RecordBatch:
        marks = [[{"depth": len(w), "members": n, "conv_id": first, "children": 0, "leaves": 0, "saved": 0, "ends": e}] for _, w, first, n, e in done]
        return pa.RecordBatch.from_pydict({
            "key": pa.array([d[0] for d in done], pa.binary()), "words": pa.array([d[1] for d in done], pa.list_(pa.int32())), "marks": pa.array(marks, _MARKS),
        })

    for batch in batches:
        for row in batch.to_pylist():
            if key != row["key"]:
                if key is not None:
                    done.append((key, words, least, count, ends.hexdigest()))
                key, words, least, count, ends = row["key"], row["words"], row["least"], 0, sha256()
            ends.update(b"," * (count > 0) + row["ids"].encode())
            count += row["n"]
        if done:
            yield written()
            done = []
    if key is not None:
        done.append((key, words, least, count, ends.hexdigest()))
        yield written()


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """Each different sequence of turns once, with its conversations' number, smallest id, and hash of all ids.

    The ids of a sequence are joined by ranges first, so that one that very many conversations share is hashed from few rows.
    """
    key = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
    rows = conversations.select(key.alias("key"), F.transform("turns", lambda t: t["words"]).alias("words"), "conv_id", F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk"))
    chunks = rows.groupBy("key", "chunk").agg(
        F.first("words").alias("words"), F.min("conv_id").alias("least"), F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    return chunks.repartition("key").sortWithinPartitions("key", "chunk").mapInArrow(_copies, KEYS)


class _Trie:
    """The trie of some keys, as columns by node; a node comes after its parent."""

    def __init__(self, keys: list[bytes], words: list, marks: list) -> None:
        self.parent, self.depth, self.sample = [-1], [0], [0]
        self.last = [0] * len(keys)  # the node where each key ends
        waiting = [(tree(keys), 0, 0)]
        while waiting:
            node, at, above = waiting.pop()
            end = at + len(node.shared)
            for depth in range(at // ID_BYTES + 1, end // ID_BYTES + 1):
                self.parent.append(above)
                self.depth.append(depth)
                self.sample.append(node.sample)
                above = len(self.parent) - 1
            if node.own is not None:
                self.last[node.own] = above
            waiting += [(child, end, above) for child in node.children]
        size = len(self.parent)
        self.words = [words[s][d - 1] if d else 0 for s, d in zip(self.sample, self.depth)]
        self.members, self.children, self.leaves, self.saved = ([0] * size for _ in range(4))
        self.conv: list[int | None] = [None] * size
        self.ends: list[str | None] = [None] * size
        for number, known in enumerate(marks):
            node = self.last[number]
            for mark in sorted(known, key=lambda m: -m["depth"]):
                while self.depth[node] > mark["depth"]:
                    node = self.parent[node]
                self._add(node, mark["members"], mark["conv_id"], mark["leaves"], mark["saved"])
                self.children[node] += mark["children"]
                self.ends[node] = mark["ends"] or self.ends[node]

    def _add(self, node: int, members: int, conv: int | None, leaves: int, saved: int) -> None:
        self.members[node] += members
        self.leaves[node] += leaves
        self.saved[node] += saved
        if conv is not None and (self.conv[node] is None or conv < self.conv[node]):
            self.conv[node] = conv

    def path(self, key: int) -> list[int]:
        """Nodes from where ``key`` ends up to the root."""
        nodes, node = [], self.last[key]
        while node >= 0:
            nodes.append(node)
            node = self.parent[node]
        return nodes

    def close(self, unfinished: set[int]) -> list[int]:
        """Add up all nodes from the bottom but the unfinished ones, which only take what finished children give."""
        closed = []
        for node in range(len(self.parent) - 1, -1, -1):
            if node in unfinished:
                continue
            closed.append(node)
            self.leaves[node] = self.leaves[node] or 1
            self.saved[node] += (self.members[node] - 1) * self.words[node]
            if node:
                above = self.parent[node]
                self.children[above] += 1
                self._add(above, self.members[node], self.conv[node], self.leaves[node], self.saved[node])
        return closed

    def names(self, keys: list[bytes], nodes: set[int] | range) -> dict[int, bytes]:
        """A hash of the turns down to each of ``nodes``, which include their parents."""
        named: dict[int, bytes] = {-1: b""}
        for node in sorted(nodes):
            depth = self.depth[node]
            named[node] = md5(named[self.parent[node]] + keys[self.sample[node]][(depth - 1) * ID_BYTES : depth * ID_BYTES] if depth else b"").digest()
        return named


def _nodes(size: int, whole: bool, passed_on: bool):
    """Build tries of ``size`` keys at a time; return finished nodes, and the unfinished paths as keys.

    ``whole``: all keys are here, so every node is finished. ``passed_on``: the keys come from earlier trees, whose nodes
    refer to their parents here by name.
    """

    def built(rows: list[dict]) -> pa.RecordBatch:
        keys, words, marks = ([r[c] for r in rows] for c in ("key", "words", "marks"))
        trie = _Trie(keys, words, marks)
        first, last = (trie.path(0), trie.path(len(keys) - 1)) if not whole else ([], [])
        unfinished = {*first, *last}
        closed = trie.close(unfinished)
        named = trie.names(keys, range(len(trie.parent)) if passed_on else unfinished)
        pick = lambda column: [column[n] for n in closed]
        own_parent = [trie.parent[n] >= 0 and trie.parent[n] not in unfinished for n in closed]
        columns = {
            "conv_id": pick(trie.conv), "depth": pick(trie.depth),
            "parent_conv_id": [trie.conv[trie.parent[n]] if own else None for n, own in zip(closed, own_parent)],
            "n_convs": pick(trie.members), "n_children": pick(trie.children), "n_leaves": pick(trie.leaves), "saved_tokens": pick(trie.saved),
            "ends_sha256": [trie.ends[n] or _NOBODY for n in closed], "node": [named[n] if passed_on else None for n in closed],
            "parent": [named[trie.parent[n]] if not own and n else None for n, own in zip(closed, own_parent)],
        }
        on = []
        for key, path in ((0, first), (len(keys) - 1, [n for n in last if n not in set(first)])):
            if path:
                on.append((keys[key], words[key], [
                    {"depth": trie.depth[n], "members": trie.members[n], "conv_id": trie.conv[n], "children": trie.children[n], "leaves": trie.leaves[n], "saved": trie.saved[n], "ends": trie.ends[n]}
                    for n in path
                ]))
        spare, blank = len(on), len(closed)
        kinds = {"conv_id": pa.int64(), "ends_sha256": pa.string(), "node": pa.binary(), "parent": pa.binary()}
        arrays = {name: pa.array(values + [None] * spare, kinds.get(name, pa.int64())) for name, values in columns.items()}
        for name, at, kind in (("key", 0, pa.binary()), ("words", 1, pa.list_(pa.int32())), ("marks", 2, _MARKS)):
            arrays[name] = pa.array([None] * blank + [o[at] for o in on], kind)
        return pa.RecordBatch.from_pydict(arrays)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= size and not whole:
                yield built(held[:size])
                held = held[size:]
        if held:
            yield built(held)

    return of


def prefix_trie(conversations: DataFrame, tree_keys: int = TREE_KEYS) -> DataFrame:
    """Every node of the trie of ``conversations``, which come from :func:`identified`.

    A node is a sequence of turns that some conversation begins with. Returns conv_id (the smallest conversation that begins
    so), depth (turns), parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes below without children, or
    itself), saved_tokens (words that need not be repeated if each node below, and this one, were kept once) and
    ends_sha256 (hash of the ids, in order and joined by commas, of conversations that end here). Conversations without turns
    belong to the root alone. Without conversations there are no nodes.
    """
    ship_package(conversations.sparkSession)
    keys = saved(distinct_conversations(conversations))
    left, before, found = keys.count(), None, []
    while left:
        whole = left <= tree_keys or (before is not None and left > before / 2)
        parts = min(-(-left // tree_keys), MOST_PARTS)
        ordered = (keys.coalesce(1) if whole else keys.repartitionByRange(parts, "key")).sortWithinPartitions("key")
        built = saved(ordered.mapInArrow(_nodes(tree_keys, whole, before is not None), f"{NODES}, {KEYS}"))
        found.append(built.where("key IS NULL").drop("key", "words", "marks"))
        keys = built.where("key IS NOT NULL").select("key", "words", "marks")
        left, before = 0 if whole else keys.count(), left
    if not found:
        return conversations.sparkSession.createDataFrame([], NODES).drop("node", "parent")
    nodes = reduce(DataFrame.union, found)
    columns = [c for c in nodes.columns if c not in ("node", "parent")]
    above = nodes.where("node IS NOT NULL").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    distant = nodes.where("parent IS NOT NULL").drop("parent_conv_id").join(above, "parent")
    return nodes.where("parent IS NULL").select(columns).union(distant.select(columns))
