"""The quality classifier: held-out accuracy, and odd rows."""

import numpy as np

from larder.llm import quality
from larder.llm.tables import read_corpus
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    rows = quality.quality_scores_job(spark, root).join(read_corpus(spark, root, "labels"), "doc_id").where("held_out").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    auc = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    print("auc", auc, "accuracy", (rows.predicted == rows.quality).mean(), len(rows))
    assert auc > 0.9 and (rows.predicted == rows.quality).mean() > 0.9


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", None), (None, "a b", 1.0)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    model = quality.train(docs, labels)
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)


def test_trees_learn_a_split():
    x = np.random.default_rng(1).random((2000, 3))
    y = (x[:, 1] > 0.6).astype(float)
    assert ((quality.fit(x, y).score(x) > 0.5) == y).mean() > 0.97
