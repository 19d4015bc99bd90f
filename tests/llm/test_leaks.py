"""Benchmark decontamination against scores of all items by brute force."""

import random
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa

from larder.llm import leaks, words


def made_up(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "a"]) if rng.random() < 0.4 else f"w{rng.randint(0, 400)}" for _ in range(n))


def brute(passage, items):
    """BM25 of every item for the passage's distinct words, as a share of the item's own score."""
    bags = [Counter(t.lower().split()) for t in items]
    mean = sum(sum(b.values()) for b in bags) / len(bags)
    held = Counter(w for b in bags for w in b)
    idf = {w: log(1 + (len(bags) - n + 0.5) / (n + 0.5)) for w, n in held.items()}
    one = lambda b, w: idf[w] * b[w] * 2.2 / (b[w] + 1.2 * (0.25 + 0.75 * sum(b.values()) / mean))
    return [sum(one(b, w) for w in b if w in passage) / sum(one(b, w) for w in b) for b in bags]


def test_no_item_above_the_threshold_is_skipped():
    rng = random.Random(2)
    items = [made_up(rng, rng.randint(8, 40)) for _ in range(70)]
    table = pa.table({"item_id": range(70), "text": items})
    split = leaks.item_words(table["text"])
    terms, held = np.unique(np.concatenate([np.unique(keys) for keys in split]), return_counts=True)
    index = leaks.build_index(table, leaks.Corpus(70, np.mean([len(keys) for keys in split]), terms, held), 40)
    texts = ["", *(" ".join(made_up(rng, rng.randint(0, 90)) if rng.random() < 0.6 else rng.choice(items).upper() for _ in range(4)) for _ in range(60))]
    (_, _, w), = words.read(pa.array(texts), lower=True)
    got = {(t, i): s for t, i, s, _, _ in sorted(leaks._matches(w, index), key=lambda x: x[2])}
    want = {}
    for t, text in enumerate(texts):
        split = text.lower().split()
        for at in range(0, len(split), index.stride):
            for i, s in enumerate(brute(set(split[at : at + 2 * index.stride]), items)):
                if s >= leaks.THRESHOLD:
                    want[t, i] = max(s, want.get((t, i), 0))
    assert got.keys() == want.keys() and len(want) > 50
    assert np.allclose([got[k] for k in want], list(want.values()))


def test_finds_planted_items_and_keeps_clean_documents(spark, monkeypatch):
    rng = random.Random(4)
    items = [(i, made_up(rng, rng.randint(16, 60))) for i in range(50)] + [(None, made_up(rng, 30)), (90, None), (91, ""), (92, "The"), (93, "of the and"), (94, made_up(rng, 700))]
    docs, want = [(900, None, 1), (901, "", 1), (None, "x", 1)], set()
    for d in range(200):
        text = made_up(rng, rng.randint(0, 500))
        if d % 4 == 0:
            text, want = f"{text}\n{items[d % 50][1]} {made_up(rng, 50)}", want | {(d, d % 50)}
        docs.append((d, text, 1))
    docs.append((950, f"{made_up(rng, 20)} {items[50][1]} {made_up(rng, 20)}", 1))
    docs.append((951, f"{made_up(rng, 900)} {items[-1][1]} {made_up(rng, 20)}", 1))
    want |= {(950, None), (951, 94)}
    table, benchmark = spark.createDataFrame(docs, "doc_id bigint, text string, item_id int"), spark.createDataFrame(items, "item_id int, text string")
    found = leaks.find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    monkeypatch.setattr(leaks, "INDEX_ITEMS", 20)
    again = leaks.find_leaks(table, benchmark).collect()
    rounded = lambda rows: sorted((str(r.doc_id), str(r.item_id), round(r.score, 9)) for r in rows)
    assert rounded(again) == rounded(found)  # scores don't depend on how the items are spread over indexes
    kept = leaks.without_leaks(table, benchmark)
    assert kept.columns == table.columns and kept.count() == len(docs) - len({d for d, _ in want})
    assert leaks.find_leaks(table, benchmark.limit(0)).count() == 0 and leaks.find_leaks(table.limit(0), benchmark).count() == 0
