"""A uniform shuffle into shards whose row counts differ by at most one.

The number of rows that each part of the table sends to each shard is drawn first, from the multivariate hypergeometric
distribution: these are the counts that a perfect shuffle of all rows would give. Then every part orders its own rows at
random and deals them out by these counts, and every shard orders what it gets at random again. Rows move twice, as ids
and sizes only, and no task holds a whole shard. Everything on rows is built-in column functions; the driver draws the
counts, a table of parts by shards.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import read_corpus

SHARDS = 24
PART_ROWS = 100_000
MOST_PARTS = 4096
_EXACT_BELOW = 10**9  # numpy's own hypergeometric draws end here


def _draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """Hypergeometric draw; beyond a billion rows by its normal limit, within what is possible."""
    if good + bad < _EXACT_BELOW:
        return int(rng.hypergeometric(good, bad, taken)) if taken else 0
    total = good + bad
    mean = taken * good / total
    spread = (mean * (bad / total) * (total - taken) / (total - 1)) ** 0.5
    return int(np.clip(round(rng.normal(mean, spread)), max(0, taken - bad), min(taken, good)))


def communication_matrix(parts: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each part sends to each shard: rows sum to ``parts``, columns to shard sizes at most one apart."""
    rng, total = np.random.default_rng(seed), sum(parts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in parts:
        sent = []
        for s in range(shards):
            sent.append(_draw(rng, room[s], sum(room[s + 1 :]), rows - sum(sent)))
        room = [a - b for a, b in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The shard of every document and its slot there (0 upwards, without gaps).

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law (``rows``), shard and slot. A null text has
    no bytes; repeated rows and null ids are rows like any other; other columns are ignored.
    """
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"))
    parts = int(np.clip(ids.count() // PART_ROWS, 8, MOST_PARTS))
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(parts)).cast("int")
    counts = {r[0]: r[1] for r in ids.groupBy(part).count().collect()}
    matrix = communication_matrix([counts.get(p, 0) for p in range(parts)], shards, seed)
    ends = F.from_json(F.lit(json.dumps([np.cumsum(row).tolist() for row in matrix])), "array<array<bigint>>")

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("part", part)
    at_random = lambda salt: [F.xxhash64("doc_id", F.lit(seed), F.lit(salt)), F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    place = F.row_number().over(Window.partitionBy("part").orderBy(*at_random("first")))
    sent = rows.withColumn("place", place).withColumn("ends", F.get(ends, F.col("part")))
    sent = sent.select("doc_id", "size", "text_crc32", F.size(F.filter("ends", lambda e: e < F.col("place"))).alias("shard"))

    stretch = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("stretch")), F.lit(max(1, parts // shards * 2)))
    sent = sent.withColumn("stretch", stretch)
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = sent.groupBy("shard", "stretch").count().select(
        "shard", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin")
    )
    place = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy(*at_random("second")))
    return sent.withColumn("place", place).join(begins, ["shard", "stretch"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", (F.col("begin") + F.col("place") - 1).alias("slot")
    )


def shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot. The law on row counts has no stable placement, so ``grown_shard`` is null."""
    placed = shuffle_into_shards(read_corpus(spark, root, "documents"))
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))
