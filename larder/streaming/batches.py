"""Tables written one micro-batch at a time, with a commit log deciding what is visible.

Every batch writes its rows under ``_batch=<id>/_attempt=<uuid>`` and then
appends ``(_batch, _attempt, _base)`` to the table's commit log. Readers see
only committed attempts, so files left by a stopped attempt stay invisible, and
a batch that is already committed is skipped when the stream replays it.

A table whose rows supersede one another can be compacted: the reduced current
state is written as a *base* attempt of a batch, and readers start from the
newest base instead of the first batch. Nothing is ever overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import output_path

# Version of the streaming jobs' state and folder layout. A checkpoint can only be
# resumed by the query plan that wrote it, so a change to a job's stateful
# operators or table layout bumps this and the job starts in a fresh folder.
LAYOUT_VERSION = 5
# Micro-batches between compactions of a table whose rows supersede one another.
COMPACT_EVERY = 20


def job_folder(spark: SparkSession, source_root: str, job: str) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a streaming job for one input folder."""
    base = f"{output_path(spark, source_root, job)}/layout={LAYOUT_VERSION}"
    return base, f"{base}/_checkpoint"


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _commits(self) -> str:
        return f"{self.path}/commits"

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except Exception as err:
            text = str(err)
            if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
                return None
            raise

    def commits(self) -> DataFrame | None:
        return self._read(self._commits)

    def is_committed(self, batch_id: int, base: bool = False) -> bool:
        log = self.commits()
        if log is None:
            return False
        return log.where((F.col("_batch") == batch_id) & (F.col("_base") == base)).limit(1).count() > 0

    def visible(self, before: int | None = None) -> DataFrame | None:
        """Rows of committed attempts from the newest base on, optionally only of batches before ``before``.

        Columns include ``_batch``; ``_attempt`` is dropped.
        """
        data, log = self._read(self._data), self.commits()
        if data is None or log is None:
            return None
        if before is not None:
            data = data.where(F.col("_batch") < before)
            log = log.where(F.col("_batch") < before)
        newest_base = log.where(F.col("_base")).agg(F.max("_batch")).first()[0]
        if newest_base is not None:
            base_attempts = log.where(F.col("_base") & (F.col("_batch") == newest_base))
            later = log.where(~F.col("_base") & (F.col("_batch") > newest_base))
            log = base_attempts.unionByName(later)
        keys = F.broadcast(log.select("_batch", "_attempt").distinct())
        return data.join(keys, ["_batch", "_attempt"], "left_semi").drop("_attempt")

    def append(self, df: DataFrame, batch_id: int, base: bool = False) -> None:
        """Write ``df`` as batch ``batch_id`` (or as its base) and commit it."""
        attempt = uuid.uuid4().hex
        staged = df.withColumn("_batch", F.lit(batch_id).cast("bigint")).withColumn("_attempt", F.lit(attempt))
        staged.write.mode("append").partitionBy(*self.partition_by, "_batch", "_attempt").parquet(self._data)
        commit = self.spark.createDataFrame([(batch_id, attempt, base)], "_batch bigint, _attempt string, _base boolean")
        commit.coalesce(1).write.mode("append").parquet(self._commits)

    def compact(self, batch_id: int, reduce) -> None:
        """Write ``reduce(visible rows up to batch_id)`` as the base of ``batch_id``, unless already done.

        ``reduce`` maps the visible rows (with ``_batch``) to the rows a reader
        should start from; it must drop ``_batch``.
        """
        if self.is_committed(batch_id, base=True):
            return
        rows = self.visible(before=batch_id + 1)
        if rows is not None:
            self.append(reduce(rows), batch_id, base=True)


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row from the newest batch (``_batch`` is dropped)."""
    rest = [c for c in rows.columns if c not in keys and c != "_batch"]
    best = rows.groupBy(*keys).agg(F.max(F.struct("_batch", *rest)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in rest])
