"""The manifest against one built node by node, over several heights of blocks."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from larder.llm.manifest import folded, manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, at int, tree string"


def sha(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(leaves, fanout=3):
    """The root, and each leaf's siblings from the bottom up."""
    siblings, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += [node for other, (node, _) in enumerate(run) if other != at]
        nodes = [(sha("".join(node for node, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], siblings


def plain_manifest(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0], plain_leaf(*row[:5])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        leaves = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[name] = leaves, *plain_tree([leaf for _, leaf in leaves])
    root, above = plain_tree([trees[name][1] for name in names])
    return sorted(
        (str(doc), leaf, trees[name][1], root, sha("".join(mine + above[n])))
        for n, name in enumerate(names) for (doc, leaf), mine in zip(trees[name][0], trees[name][2])
    )


@pytest.mark.parametrize("height, count", [(1, 40), (2, 400), (8, 400), (2, 1)])
def test_equals_a_manifest_built_node_by_node(spark, height, count):
    random.seed(height)
    names = [None, "", "a", "b", "é", "z"] + [f"s{i}" for i in range(30)]
    rows = [(i, random.choice(names[:3] * 9 + names), random.choice(["en", None]), i, random.choice(["", None, "line\nline", "ü" * i]), 7, "x") for i in range(count)]
    rows += [(3, "a", None, None, "again", 1, "y")] * 2 + [(None, "a", "en", 1, "no id", 2, None)] if count > 1 else []
    got = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["at"], height=height)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof", "at"]
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    found = got.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256), (folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("holds")).collect()
    assert all(r.holds for r in found)
    assert sorted((str(r[0]), *r[1:5]) for r in found) == plain_manifest(rows)


def test_changed_text_does_not_fold_to_the_root(spark):
    rows = [(i, "a", "en", 3, f"text {i}", 0, "") for i in range(10)]
    got = manifest(spark.createDataFrame(rows, SCHEMA))
    other = F.sha2(F.concat("leaf", F.lit("changed")), 256)
    assert got.where(folded(other, F.col("proof")) == F.col("root")).count() == 0


def test_no_documents(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_very_long_text(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1)], "doc_id bigint, source string, lang string, n_chars bigint").withColumn("text", F.repeat(F.lit("long "), 2_000_000))
    row = manifest(docs).first()
    assert row.leaf == row.root == plain_leaf(1, "a", "en", 1, "long " * 2_000_000) and row.proof == []
