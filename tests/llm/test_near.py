"""Near-duplicates against all pairs compared by brute force."""

import random
import re
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from larder.llm import near, words


def weights(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)] or ([tuple(w)] if w else [])
    return {r: 1 + log(n) for r, n in Counter(runs).items()}


def similarity(x, y):
    both = x.keys() & y.keys()
    every = x.keys() | y.keys()
    return sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in every) for i in both)


def made_up_texts(families=25):
    rng = random.Random(11)
    texts = [None, "", " ", "", "one two", "one  two", "one three"]
    for _ in range(families):
        base = [f"w{rng.randint(0, 3000)}" for _ in range(rng.randint(30, 300))] * rng.choice([1, 1, 2])
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, len(base) // 12])):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    return texts


def test_exact_similarity():
    texts = made_up_texts(6)
    import pyarrow as pa
    packed = [np.frombuffer(r.as_buffer(), np.uint64) for b in near._runs([pa.RecordBatch.from_pydict({"i": range(len(texts)), "t": texts})]) for r in b["runs"]]
    for i, j in combinations(range(len(texts)), 2):
        assert near.probability_jaccard(packed[i], packed[j]) == pytest.approx(similarity(weights(texts[i]), weights(texts[j])))


def test_registers_agree_with_the_similarity():
    import pyarrow as pa
    texts = [t for t in made_up_texts(40) if t and len(t) > 50]
    (_, n, w), = words.read(pa.array(texts))
    text, key, count = near.shingles(w)
    signature = near.signatures(text, key, 1 + np.log(count), n)
    errors = [(signature[i] == signature[j]).mean() - similarity(weights(texts[i]), weights(texts[j])) for i, j in zip(range(n - 1), range(1, n))]
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_classes_match_brute_force(spark):
    texts = made_up_texts()
    parent = list(range(len(texts)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    known = [weights(t) for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        if known[i] and known[j] and similarity(known[i], known[j]) >= 0.8:
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[-1], 1)], "doc_id bigint, text string, bucket int")
    got = [(r.doc_id, r.class_id) for r in near.near_duplicates(docs).collect()]
    assert sorted(x for x in got if x[0] is not None) == [(i, root(i)) for i in range(len(texts))]
    assert (None, None) in got and len(got) == len(texts) + 1
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_similar_texts_meet_among_many_from_one_template(spark):
    rng = random.Random(5)
    template = [f"t{i}" for i in range(240)]
    fresh = lambda n: [f"u{rng.randrange(10**9)}" for _ in range(n)]
    texts = []
    for _ in range(600):  # two from the template have a similarity of about 0.65, each pair one of just over 0.8
        own = fresh(60)
        texts += [" ".join(template + own), " ".join(template + own[:32] + fresh(28))]
    known = [weights(t) for t in texts[:6]]
    assert all((similarity(known[i], known[j]) >= 0.8) == (i // 2 == j // 2) for i, j in combinations(range(6), 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_rows_with_one_id_come_back_once_each(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (7, text), (7, text), (7, text + " end"), (8, "something else"), (8, text), (9, "alone"), (9, "alone")]
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (7, 1), (7, 1), (7, 1), (8, 1), (8, 1), (9, 9), (9, 9)]


def test_variants_of_a_text_meet_in_a_pivot(spark):
    rng = random.Random(6)
    base = [f"t{i}" for i in range(400)]
    texts = [" ".join(base)] + [" ".join(base[:at] + [f"u{i}"] * 9 + base[at:]) for i, at in enumerate(rng.randrange(400) for _ in range(200))]
    runs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").mapInArrow(near._runs, "doc_id bigint, runs binary")
    entries = near.rare_entries(runs.withColumn("root", near.F.col("doc_id")), 0.8)
    assert near.rare_pivot_pairs(entries, 0.8).count() < 20 * len(texts)


def entries_of(spark, texts, root):
    runs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").mapInArrow(near._runs, "doc_id bigint, runs binary")
    return near.rare_entries(runs.withColumn("root", root), 0.8)


def test_variants_changed_too_much_are_not_paired(spark):
    rng = random.Random(7)
    base = [f"t{i}" for i in range(150)]

    def changed(times):
        copy = list(base)
        for at in rng.sample(range(4, 146, 6), times):
            copy[at] = f"u{rng.randrange(10**9)}"
        return " ".join(copy)

    # The first half is one class; the others, with a similarity to the text below 0.8, are each their own.
    texts = [changed(1) for _ in range(100)] + [changed(4 + i % 3) for i in range(100)]
    assert all(similarity(weights(" ".join(base)), weights(t)) < 0.8 for t in texts[100:])
    entries = entries_of(spark, texts, near.F.expr("if(doc_id < 100, 0, doc_id)"))
    assert near.rare_pairs(entries, 0.8).count() < len(texts)


def test_similar_texts_are_paired_by_their_rarest_runs(spark):
    rng = random.Random(8)
    texts = [t for t in made_up_texts(12) if t and len(t) > 50]
    texts += [" ".join(t.split()[: rng.randint(20, 300)] * rng.choice([1, 3])) for t in texts]
    known = [weights(t) for t in texts]
    alike = {(j, i) for i, j in combinations(range(len(texts)), 2) if similarity(known[i], known[j]) >= 0.8}
    found = {tuple(r) for r in near.rare_pairs(entries_of(spark, texts, near.F.col("doc_id")), 0.8).collect()}
    assert len(alike) > 30 and alike <= found
