"""Packing: exact ids, every id in one piece, and no padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from larder.llm import packing, words
from larder.llm.tokens import Encoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def made_up_texts(n=300):
    rng = random.Random(8)
    bits = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", " ", " ", "　", "'s", "'", "don't", "é", "日本", "😀", "12", "3.5", "word", "Word", ",", "...", "<|endoftext|>", "_", "\x1c"]
    return [None, "", " ", "\n", *("".join(rng.choice(bits) + rng.choice(["", " ", "ab"]) for _ in range(rng.randint(0, 40))) for _ in range(n))]


def test_ids_equal_the_tokenizer(tokenizer):
    texts = made_up_texts(3000)
    encoder = Encoder(packing.vocabulary())
    for _ in range(2):
        (_, _, w), = words.read(pa.array(texts))
        ids, at = encoder.encode(w.data, w.bounds, w)
        for i, t in enumerate(texts):
            assert ids[at[i] : at[i + 1]].tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids, repr(t)


def test_every_id_is_in_one_piece(spark, tokenizer):
    texts = [t and t * (i % 40) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, start string")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, packing.vocabulary()).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, t in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length])
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.LENGTH and at & (at - 1) == 0
    assert packing.pack_documents(docs.limit(0), packing.vocabulary()).count() == 0


def test_related_documents_share_sequences():
    rng = random.Random(1)
    topics = [[f"t{k}w{i}" for i in range(300)] for k in range(10)]
    texts = [" ".join(rng.choices(topics[i % 10], k=50)) for i in range(400)]
    (_, _, w), = words.read(pa.array(texts))
    order = packing.chain(np.full(len(texts), 150), packing.Neighbours(w))
    assert sorted(order) == list(range(len(texts)))
    assert np.mean(order[1:] % 10 == order[:-1] % 10) > 0.8


def test_related_documents_meet_in_one_shard_wherever_they_lie(spark, monkeypatch):
    rng = random.Random(3)
    common = lambda n: rng.choices([f"c{i}" for i in range(200)], k=n)
    texts = [" ".join(common(60) + rng.choices([f"pair{i % 500}w{k}" for k in range(4)], k=20)) for i in range(1000)]  # i and i + 500 belong together
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(7)
    place = {r.doc_id: n for n, r in enumerate(packing.by_topic(docs).collect())}
    near = [abs(place[i] - place[i + 500]) < 20 for i in range(500)]
    assert len(place) == 1000 and np.mean(near) > 0.3  # they choose among four shared words, by chance 0.04
