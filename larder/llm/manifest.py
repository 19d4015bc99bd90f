"""A Merkle manifest of a dataset: one root for all documents, and a proof for each that it belongs to that root.

Documents are the leaves of one tree for each source, in the order of their ids; the sources' roots are the leaves of a last
tree. A node is the hash of up to ``FANOUT`` consecutive nodes below it.

Leaves are numbered by one range shuffle and dealt into blocks, each a complete subtree of fixed height. Every block hashes
its own subtree, and then the blocks exchange roots in a butterfly: in each round a block meets one partner from every
sibling subtree and hashes their common parent itself. After the last round each block knows everything above it, so no
pass leads back down, and the rounds move one short row a block. Only ids, sources and hashes are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import saved, ship_package

FANOUT = 3
HEIGHT = 8  #: levels in a block, so that one has up to 6561 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left: string, right: string>>"
_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf(*fields: Column) -> Column:
    """A document's leaf: the SHA-256 of its fields, each as its length in bytes and its value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; any change to the document changes it."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number a sorted partition's sources from 0, and the leaves of each."""
    last, run, at = None, -1, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        source = batch.column("source").to_pylist()
        runs, places = np.empty(len(source), np.int64), np.empty(len(source), np.int64)
        for i, name in enumerate(source):
            if run < 0 or name != last:
                last, run, at = name, run + 1, 0
            runs[i], places[i] = run, at
            at += 1
        yield batch.append_column("run", pa.array(runs)).append_column("at", pa.array(places))


def numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with the number of their source among all sources (``tree``) and their own number in it (``at``).

    ``leaves`` has source, doc_id, leaf and other columns. Every partition of the range shuffle numbers its own rows; the
    driver then adds up what lies before each partition, from one row a partition.
    """
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("leaf")]
    leaves = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in leaves.schema)
    leaves = saved(leaves.mapInArrow(_runs, f"{schema}, run bigint, at bigint"))
    ends = leaves.groupBy("part").agg(
        F.min_by("source", F.struct("run", "at")).alias("first"), F.max_by("source", F.struct("run", "at")).alias("last"),
        F.max(F.struct("run", "at")).alias("end"),
    )
    trees, before = {}, {}
    tree, last, rows = -1, None, 0
    for part in sorted(ends.collect(), key=lambda r: r.part):
        goes_on = tree >= 0 and part.first == last
        trees[part.part] = tree if goes_on else tree + 1
        before[part.part] = rows if goes_on else 0
        tree, last = trees[part.part] + part.end.run, part.last
        rows = part.end.at + 1 + (before[part.part] if part.end.run == 0 else 0)
    by_part = lambda values: F.lit([values.get(p, 0) for p in range(max(values, default=0) + 1)]).cast("array<bigint>")[F.col("part")]
    at = F.col("at") + F.when(F.col("run") == 0, by_part(before)).otherwise(0)
    return leaves.select("*", (by_part(trees) + F.col("run")).alias("tree"), at.alias("place")).drop("part", "run", "at").withColumnRenamed("place", "at")


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A sorted partition as tables of whole blocks; a block begins where ``at`` is 0."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        begins = np.flatnonzero(batch.column("at").to_numpy() == 0)
        if held and len(begins):
            yield pa.Table.from_batches([*held, batch.slice(0, begins[-1])])
            held = [batch.slice(begins[-1])]
        elif len(begins) and begins[-1]:
            yield pa.Table.from_batches([batch.slice(0, begins[-1])])
            held = [batch.slice(begins[-1])]
        elif batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def subtrees(table: pa.Table, fanout: int, height: int) -> tuple[np.ndarray, list[str], list[tuple[np.ndarray, np.ndarray, list[str], list[str]]]]:
    """Hash the subtrees of all blocks in ``table``.

    Returns the block of each leaf, the root of each block, and for each level: the leaves below it, the node of each, and
    all nodes' left and right siblings. A tree of one block ends at a single node; other blocks reach the full height.
    """
    at = table["at"].to_numpy()
    of = np.cumsum(at == 0) - 1
    single = table["block"].to_numpy()[at == 0] == 0
    nodes, owner, mine = table["leaf"].to_pylist(), of, np.arange(len(at))
    roots, levels = [""] * len(single), []
    for level in range(height + 1):
        done = single & (np.bincount(owner, minlength=len(single)) == 1) if level < height else np.ones(len(single), bool)
        for n in np.flatnonzero(done[owner]):
            roots[owner[n]] = nodes[n]
        keep = ~done[owner]
        if not keep.any():
            break
        kept = np.flatnonzero(keep)
        nodes, owner, at = [nodes[n] for n in kept], owner[kept], at[kept] // fanout
        renumbered = np.cumsum(keep) - 1
        below = np.flatnonzero((mine >= 0) & keep[mine])
        mine = np.where((mine >= 0) & keep[mine], renumbered[mine], -1)
        begins = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(at) != 0)))
        ends = np.append(begins[1:], len(nodes))
        left, right, parents = [], [], []
        for a, b in zip(begins.tolist(), ends.tolist()):
            run = nodes[a:b]
            parents.append(sha256("".join(run).encode()).hexdigest())
            left += ["".join(run[:i]) for i in range(b - a)]
            right += ["".join(run[i + 1 :]) for i in range(b - a)]
        levels.append((below, mine[below], left, right))
        parent = np.repeat(np.arange(len(begins)), ends - begins)
        mine = np.where(mine >= 0, parent[mine], -1)
        nodes, owner, at = parents, owner[begins], at[begins]
    return of, roots, levels


def _roots(fanout: int, height: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            first = table.filter(pa.array(table["at"].to_numpy() == 0))
            yield pa.RecordBatch.from_pydict({
                "tree": first["tree"].combine_chunks(), "block": first["block"].combine_chunks(), "node": subtrees(table, fanout, height)[1],
            })

    return of


def _proofs(fanout: int, height: int, names: Sequence[str]):
    """The leaves with their whole proofs: the steps inside their blocks, then those above, which the first leaf brings."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            block, _, levels = subtrees(table, fanout, height)
            above = table["above"].combine_chunks().filter(pa.array(table["at"].to_numpy() == 0))
            steps = above.flatten()
            count = above.value_lengths().to_numpy()
            first = np.cumsum(count) - count
            left, right, row, step = [steps.field("left")], [steps.field("right")], [], []
            size = len(steps)
            for below, node, lefts, rights in levels:
                row.append(below)
                step.append(node + size)
                left.append(pa.array(lefts, pa.string()))
                right.append(pa.array(rights, pa.string()))
                size += len(lefts)
            mine = count[block]
            row.append(np.repeat(np.arange(len(block)), mine))
            within = np.arange(mine.sum()) - np.repeat(np.cumsum(mine) - mine, mine)
            step.append(np.repeat(first[block], mine) + within)
            row, step = np.concatenate(row), np.concatenate(step)
            pool = pa.StructArray.from_arrays([pa.concat_arrays(left), pa.concat_arrays(right)], ["left", "right"])
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(block)))).astype(np.int32)
            proof = pa.ListArray.from_arrays(pa.array(ends), pool.take(pa.array(step[np.argsort(row, kind="stable")])))
            yield from table.select(names).append_column("proof", proof.cast(_STEPS)).to_batches()

    return of


def exchanged(blocks: DataFrame, fanout: int) -> DataFrame:
    """Each block with the root of its tree and the steps (``above``) from the block's own root to it.

    ``blocks`` has tree, block (0 upwards in each tree) and node. In round r, the subtrees of fanout**r blocks below one
    parent exchange nodes: a block takes a sibling's node from the block at its own place there, and where the last subtree
    has no such block, from another one of it. All blocks of a subtree have hashed its node for themselves.
    """
    sizes = blocks.groupBy("tree").agg(F.count("*").alias("blocks"))
    state = saved(blocks.join(sizes, "tree").withColumn("above", F.expr(f"CAST(array() AS {STEPS})")))
    most, width = sizes.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        subtree = F.floor(F.col("block") / width)
        first = F.floor(subtree / fanout) * fanout
        siblings = F.filter(F.sequence(first, first + fanout - 1), lambda s: s * width < F.col("blocks"))
        rows_there = lambda s: F.least(F.lit(width), F.col("blocks") - s * width)
        partner = F.transform(siblings, lambda s: F.struct(s.alias("subtree"), (s * width + F.col("block") % width % rows_there(s)).alias("partner")))
        open_trees = state.where(F.col("blocks") > width)
        asked = open_trees.select("tree", "block", subtree.alias("own"), F.inline(partner))
        there = state.select("tree", F.col("block").alias("partner"), "node")
        met = asked.join(there, ["tree", "partner"]).groupBy("tree", "block", "own").agg(F.sort_array(F.collect_list(F.struct("subtree", "node"))).alias("run"))
        joined = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda n: n["node"]), "")
        step = F.struct(joined(lambda n: n["subtree"] < F.col("own")).alias("left"), joined(lambda n: n["subtree"] > F.col("own")).alias("right"))
        met = met.select("tree", "block", step.alias("step"), F.sha2(joined(lambda n: F.lit(True)), 256).alias("parent"))
        state = saved(state.join(met, ["tree", "block"], "left").select(
            "tree", "block", "blocks", F.coalesce("parent", "node").alias("node"),
            F.when(F.col("step").isNull(), F.col("above")).otherwise(F.concat("above", F.array("step"))).alias("above"),
        ))
        width *= fanout
    return state.drop("blocks")


def _in_blocks(leaves: DataFrame, size: int) -> DataFrame:
    return leaves.withColumn("block", F.floor(F.col("at") / size)).withColumn("at", F.col("at") % size)


def _block_by_block(rows: DataFrame) -> DataFrame:
    """Whole blocks side by side, in order.

    The hash keeps this a shuffle of its own: after a join on the same columns, Spark drops a plain repartition by them, and
    may then turn the join into a broadcast that leaves blocks scattered.
    """
    return rows.repartition(F.xxhash64("tree", "block")).sortWithinPartitions("tree", "block", "at")


def _block_roots(leaves: DataFrame, fanout: int, height: int) -> DataFrame:
    light = _block_by_block(leaves.select("tree", "block", "at", "leaf"))
    return exchanged(light.mapInArrow(_roots(fanout, height), "tree bigint, block bigint, node string"), fanout)


def _proven(leaves: DataFrame, above: DataFrame, fanout: int, height: int) -> DataFrame:
    """All leaves with their proofs. ``above`` has the steps above each block, and columns that its leaves get as well."""
    rows = leaves.join(above.withColumnRenamed("above", "steps"), ["tree", "block"])
    rows = rows.withColumn("above", F.when(F.col("at") == 0, F.col("steps"))).drop("steps")
    names = [c for c in rows.columns if c not in ("block", "at", "above")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(names).schema)
    return _block_by_block(rows).mapInArrow(_proofs(fanout, height, names), f"{schema}, proof {STEPS}")


def manifest(docs: DataFrame, carry: Sequence[str] = (), fanout: int = FANOUT, height: int = HEIGHT) -> DataFrame:
    """The manifest of ``docs``: doc_id, leaf, subroot (of its source), root (of all), proof, and the columns in ``carry``.

    Sources are ordered by their bytes, null first, and documents within one by doc_id, null first. Repeated rows and
    repeated ids are leaves of their own, ordered by their hashes. A null or empty field is hashed as such. A single
    document is its own root and has an empty proof. No documents give no rows. Other columns don't matter.
    """
    ship_package(docs.sparkSession)
    size = fanout**height
    fields = [F.col("doc_id").cast("bigint"), *[F.col(f) for f in FIELDS[1:]]]
    carried = F.struct(F.lit(None).cast("int").alias("_none"), *carry).alias("carried")
    leaves = docs.select(fields[0].alias("doc_id"), "source", leaf(*fields).alias("leaf"), carried)
    leaves = _in_blocks(numbered(saved(leaves)).drop("source"), size)  # written first: a range shuffle reads its input twice
    blocks = _block_roots(leaves, fanout, height)

    subroots = blocks.where("block = 0").select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), F.col("tree").alias("source_tree"), F.col("node").alias("leaf"))
    subroots = _in_blocks(subroots, size)
    last = _block_roots(subroots, fanout, height)
    sources = _proven(subroots, last.select("tree", "block", "above", F.col("node").alias("root")), fanout, height)
    sources = saved(sources.select(F.col("source_tree").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("last")))

    above = blocks.join(sources, "tree").select("tree", "block", F.concat("above", "last").alias("above"), "subroot", "root")
    return _proven(leaves, above, fanout, height).select("doc_id", "leaf", "subroot", "root", "proof", *[F.col("carried")[c].alias(c) for c in carry])
