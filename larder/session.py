"""Session settings the jobs rely on, and where they write their tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "larder.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    ``larder.warehouse.dir`` wins when set; otherwise a ``larder`` folder under
    ``spark.checkpoint.dir``, and on one machine also under ``spark.sql.warehouse.dir``.
    Each must name storage every executor can reach.
    """
    warehouse = spark.conf.get(WAREHOUSE_CONF, None)
    if warehouse:
        return warehouse.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None)
    if not checkpoint:
        try:
            checkpoint = spark.sparkContext.getCheckpointDir()
        except Exception:
            checkpoint = None
    if not checkpoint and spark.sparkContext.master.startswith("local"):
        checkpoint = spark.conf.get("spark.sql.warehouse.dir", None)
    if not checkpoint:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or {CHECKPOINT_CONF} to a shared folder before running jobs that write tables"
        )
    return checkpoint.rstrip("/") + "/larder"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not _context_checkpoint(spark):
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set(CHECKPOINT_CONF, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def _context_checkpoint(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_path(spark: SparkSession, source_root: str, table: str) -> str:
    """Folder of a written table, kept apart per input folder so scales never mix."""
    local = "://" not in source_root
    tag = hashlib.sha1((os.path.abspath(source_root) if local else source_root.rstrip("/")).encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/{tag}/{table}"


def use_utc(spark: SparkSession) -> None:
    """Dates and times in the reports are UTC calendar days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
