"""Reading corpus tables, dealing them into bounded groups, and keeping intermediate results on shared storage."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import larder
from larder.session import shared_dir

GROUP_BYTES = 12 << 20
LAST_ID = np.iinfo(np.int64).max


def read_corpus(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once, so that tasks can import it wherever the driver runs."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        folder = os.path.dirname(os.path.abspath(larder.__file__))
        name = os.path.join(tempfile.mkdtemp(prefix="larder-"), "larder_package")
        context.addPyFile(shutil.make_archive(name, "zip", os.path.dirname(folder), os.path.basename(folder)))
        _shipped.add(context.applicationId)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps survive a lost executor without recomputing it."""
    path = f"{shared_dir(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_groups(docs: DataFrame, *extra: F.Column, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """Documents with a ``home``: one of so many groups that each holds about ``group_bytes`` of text."""
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    homes = max(8, -(-total // group_bytes))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return docs.select("doc_id", "text", *extra, F.pmod(key, F.lit(homes)).cast("int").alias("home")), homes


def ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Document ids as integers; a null id counts as later than any other."""
    return column.cast(pa.int64()).fill_null(LAST_ID).to_numpy()
