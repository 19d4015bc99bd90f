"""Writing report tables to the shared folder.

Written tables double as lineage cuts: a job that writes a table and reads it
back hands later stages a plain Parquet scan instead of the whole upstream plan.
Tables are versioned rather than overwritten: a rerun writes a new version,
which replaces the old one for readers, and nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import output_path


def write_table(
    df: DataFrame,
    spark: SparkSession,
    source_root: str,
    table: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return the written rows as a fresh scan.

    Each run writes a complete new folder ``version=<time>-<id>`` (laid out by
    ``partition_by`` inside it) and never deletes anything, so a rerun replaces
    the table's current version instead of adding rows to it, and a stopped
    run leaves the previous version intact. :func:`read_current` reads the
    newest version.
    """
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{output_path(spark, source_root, table)}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _finished(spark: SparkSession, path: str) -> list[str]:
    """The table's version folders whose write committed (they hold Spark's ``_SUCCESS`` marker), newest first."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in store.listStatus(folder)]
    done = [p for p in found if p.getName().startswith("version=") and store.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted((p.toString() for p in done), reverse=True)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest finished version of a table written by :func:`write_table`, also when it has no rows.

    An empty version laid out in folders holds no file to take columns from;
    they come from an earlier version then.
    """
    versions = _finished(spark, path)
    for version in versions:
        try:
            rows = spark.read.parquet(version)
        except AnalysisException as err:
            if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            continue
        return rows if version == versions[0] else rows.limit(0)
    raise FileNotFoundError(f"no finished version with columns in {path}")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows that tie on the version are copies, so any survivor would do; the
    remaining columns break the tie so the survivor is the same on every run.
    A grouped ``max`` over a struct combines partially before the shuffle, so a
    key holding a large share of the rows costs one small row per map task.
    """
    rest = [c for c in df.columns if c not in keys and c != version]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [version, *rest]]).select(
        *df.columns
    )


def merge_latest(target: DataFrame | None, updates: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Upsert ``updates`` into ``target``: per key the newest version wins.

    Merging is a union followed by :func:`latest_per_key`, so the result does not
    depend on batch order, and merging the same batch twice changes nothing.
    """
    combined = updates if target is None else target.unionByName(updates)
    return latest_per_key(combined, keys, version)


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def upsert_latest(
    spark: SparkSession,
    source_root: str,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    version: str,
) -> DataFrame:
    """Merge ``updates`` into a keyed table where the newest version of a key wins.

    The table is a series of immutable snapshots, ``snapshot=1, 2, ...``. A merge
    reads the newest snapshot, combines it with the batch and appends the result
    as the next snapshot; Spark's commit protocol publishes the snapshot's files
    only when the job succeeds, so a stopped run leaves the previous snapshot as
    the table and a rerun merges again from it. Replaying a batch, or merging
    batches in any order, yields the same rows.
    """
    path = output_path(spark, source_root, table)
    existing = _existing(spark, path)
    columns = updates.columns
    if existing is None:
        current, number = None, 1
    else:
        latest = existing.agg(F.max("snapshot")).first()[0]
        current = existing.where(F.col("snapshot") == latest).select(*columns)
        number = latest + 1
    merged = merge_latest(current, updates.select(*columns), keys, version)
    merged.withColumn("snapshot", F.lit(number).cast("bigint")).write.mode("append").partitionBy("snapshot").parquet(path)
    return spark.read.parquet(path).where(F.col("snapshot") == number).select(*columns)
