"""Top-k search against sorting all scores."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.search import top_k

SCHEMA = "vec_id bigint, embedding array<float>, rank int, score string"


def whole(vector):
    return None if vector is None or any(x is None or not math.isfinite(x) for x in vector) else [math.floor(1024 * x) for x in vector]


def plain_top_k(rows, k):
    rows = [(i, whole(v)) for i, v, *_ in rows if i is not None]
    rows = [(i, v) for i, v in rows if v is not None]
    found = []
    for query in {i for i, _ in rows if i % 10 == 0}:
        vector = min(v for i, v in rows if i == query)
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in rows if i != query)
        found += [(query, n, i, -score) for n, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("k, block, spread", [(10, 4096, 1.0), (3, 7, 1.0), (5, 4096, 1e-2), (4, 10, 30000.0)])
def test_equals_sorting_all_scores(spark, k, block, spread):
    random.seed(k)
    vector = lambda: [float(np.float32(random.gauss(0, spread))) for _ in range(8)]
    common = vector()
    rows = [(i, common if i % 3 == 0 else vector(), 1, "x") for i in range(400)]
    rows += [(1000, None, 1, None), (1010, [1.0, None] * 4, 1, None), (1020, [math.nan] * 8, 1, None), (1030, [math.inf] * 8, 1, None)]
    rows += [(1040, [], 1, None), (1050, vector()[:3], 1, None), (1060, [0.0] * 8, 1, None), (None, vector(), 1, None), (5, vector(), 1, None), (7, common, 1, None), (7, common, 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = top_k(docs, F.col("vec_id") % 10 == 0, k, block=block)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_top_k(rows, k)


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0], 1, ""), (1, [2.0], 1, ""), (2, [-2.0], 1, "")]
    got = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2 * 1024**2), (0, 2, 2, -2 * 1024**2)]
    assert top_k(spark.createDataFrame(rows[:1], SCHEMA), F.col("vec_id") == 0).collect() == []
    assert top_k(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_huge_components_are_searched_without_failing(spark):
    rows = [(i, [3e38, -3e38, float(i)], 1, "") for i in range(30)]
    assert top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, 5).count() == 5
