"""Sharding: exact sizes, gapless slots, and an even spread."""

import zlib
from collections import defaultdict

from larder.llm.shards import communication_matrix, shuffle_into_shards


def test_matrix_has_exact_sums():
    parts = [0, 5, 1000, 37, 12]
    matrix = communication_matrix(parts, 7, 3)
    assert [sum(row) for row in matrix] == parts
    columns = [sum(c) for c in zip(*matrix)]
    assert max(columns) - min(columns) <= 1
    big = communication_matrix([3 * 10**9, 2 * 10**9 + 1], 4, 1)
    assert [sum(row) for row in big] == [3 * 10**9, 2 * 10**9 + 1]
    assert max(map(sum, zip(*big))) - min(map(sum, zip(*big))) <= 1


def test_every_row_gets_one_slot(spark):
    rows = [(i, None if i % 50 == 0 else f"tëxt {i % 7}", i, None) for i in range(2003)] + [(7, "again", 0, None), (7, "again", 0, None), (None, "no id", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, part int, size string")
    got = shuffle_into_shards(docs, 24).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = defaultdict(set)
    for i, t, *_ in rows:
        texts[i].add((len((t or "").encode()) + 8, zlib.crc32((t or "").encode())))
    assert all((r.size, r.text_crc32) in texts[r.doc_id] for r in got)
    low = sum(r.shard < 12 for r in got if r.doc_id is not None and r.doc_id < 1000)
    assert 400 < low < 600
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, shuffle_into_shards(docs.repartition(5), 24).collect()), key=str)


def test_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id bigint, text string")
    assert len({r.shard for r in shuffle_into_shards(docs, 24).collect()}) == 2
    assert shuffle_into_shards(docs.limit(0), 24).count() == 0
