"""From raw documents to packed training sequences, in stages that are each written before the next begins.

``run(spark, root)`` reads ``documents`` (and ``benchmark``) in folder ``root``. Every stage is a function of the session,
the documents that the stage before kept, and the folder; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import leaks, near, packing, personal, rules
from larder.llm.tables import read_corpus, saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that all quality rules pass."""
    return rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each class of near-duplicates: the one with the smallest doc_id. Rows are compared whatever their ids."""
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()))
    classes = near.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = rows.select("doc_id", "_row").join(classes, "_row").groupBy("class_id").agg(F.min(order)["_row"].alias("_row")).select("_row")
    return rows.join(firsts, "_row", "left_semi").drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return leaks.without_leaks(docs, read_corpus(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The same documents, with personal data in their texts replaced by its kind."""
    return personal.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return packing.pack_documents(docs, packing.vocabulary())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each result is written to the shared folder and read back."""
    docs = read_corpus(spark, root, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, root))
    return docs
