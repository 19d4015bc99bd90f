"""The corpus pipeline on made-up documents, odd rows included."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randint(0, 9000)}"
    text = lambda n: " ".join(word() for _ in range(n))
    item, long = text(30), text(200)
    docs = [(1, text(100)), (2, long), (3, long + " end"), (4, text(50) + " " + item + " " + text(50)), (5, text(60) + " me@mail.example.com " + text(60)),
            (6, "### " * 50), (7, None), (8, ""), (9, long), (10, text(4000)), (2, long), (None, long)]
    spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in docs], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)))
        assert after.columns == docs.columns, name
        docs = after
        left.append(sorted(r.doc_id or 0 for r in docs.collect()))
    assert left == [[0, 1, 2, 2, 3, 4, 5, 9, 10], [1, 2, 4, 5, 10], [1, 2, 5, 10], [1, 2, 5, 10]]
    assert [r.doc_id for r in docs.where("text LIKE '%<EMAIL>%'").collect()] == [5]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {1, 2, 5, 10}
