"""The language model: exact counts, probabilities that sum to 1, and better scores than word counts."""

import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from larder.llm import language
from larder.llm.tables import read_corpus
from tests.conftest import data_dir


def brute(rows):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in split}
    counts = Counter(w for i, ws in split.items() if not held[i] for w in ws)
    n, v = sum(counts.values()), len(counts)
    return {
        i: (held[i], len(ws), sum(counts[w] > 0 for w in ws), n, sum(log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        for i, ws in split.items()
    }


def test_counts_and_base_scores(spark):
    rng = random.Random(6)
    rows = [(0, None), (1, ""), (2, " x"), *((i, " ".join(rng.choice(["Ab", "ab", "é", "ÉA", "z" * 9, f"w{rng.randint(0, 90)}"]) for _ in range(rng.randint(0, 80)))) for i in range(3, 200))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, home int")
    want = brute(rows)
    got = {r.doc_id: r for r in language.score_language(docs).collect()}
    assert got.keys() == want.keys()
    for i, (held, tokens, known, n, base) in want.items():
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (held, tokens, known, n)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert language.score_language(docs.limit(0)).count() == 0


def test_spelling_probabilities_sum_to_one():
    cell = np.array([a << 16 | b << 8 | c for a in (32, 97) for b in (97, 98) for c in (32, 98, 99)])
    count = np.array([1, 2, 3, 4, 50, 600, 1, 1, 1, 1, 1, 10**6])
    table = language.spelling_table(cell, [language.spelling_chain(cell, count, s) for s in range(3)])
    assert np.allclose((10.0 ** table.reshape(-1, 256)).sum(1), 1, atol=1e-3)


def test_predicts_held_out_texts_better_than_word_counts(spark):
    rows = language.score_language(read_corpus(spark, data_dir("sf0.1"), "documents")).where("held_out").toPandas()
    print("log10 a token:", rows.score.sum() / rows.n_tokens.sum(), "word counts:", rows.base_score.sum() / rows.n_tokens.sum())
    assert rows.score.sum() / rows.n_tokens.sum() > rows.base_score.sum() / rows.n_tokens.sum() + 0.3


def test_pair_probabilities_sum_to_one(monkeypatch):
    monkeypatch.setattr(language, "ROOM_CUSTOMERS", 500)
    rng = np.random.default_rng(4)
    word = np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64) * np.uint64(2))
    before = np.full(len(word), 5, np.uint64)
    count = rng.integers(0, 9, len(word)) ** 2  # what follows one word
    corpus = count + 1
    rooms = np.array([np.bincount(word >> np.uint64(52), x, 1 << 12) for x in (corpus, corpus > 0)])
    totals = language.WordTotals(len(word), int(corpus.sum()), int(np.sum(corpus == 1)), int(np.sum(corpus == 2)), rooms)
    customers = np.full(len(word), count.sum())
    room, n_rooms, share = totals.room(word, customers)
    assert n_rooms[0] >= 8 and len(np.unique(room)) == n_rooms[0]
    key = language.pair_keys(before, word, room)
    order = np.argsort(key)
    parent = (totals.known(corpus) + totals.fresh * share / np.bincount(room)[room]) / share
    old, fresh = language.seat_pairs(key[order], count[order], parent[order], 1)
    assert np.sum((old + fresh * parent[order]) / (customers + n_rooms * language.PAIR_STRENGTH)) == pytest.approx(1, abs=0.02)


def test_word_order_counts(spark):
    rng = random.Random(8)
    line = "the cat sat on a mat and the dog ran to its home".split()
    rows = [(i, " ".join(line[rng.randint(0, 5) :] * 3)) for i in range(200)]
    held = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    rows += [(held[0], " ".join(line)), (held[1], " ".join(reversed(line)))]
    scores = {r.doc_id: r.score for r in language.score_language(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert scores[held[0]] > scores[held[1]] + 5
