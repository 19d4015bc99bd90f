"""Streaming re-fulfilment queue: positions recomputed for the recipes each batch touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.fulfilment import fulfilment_queue
from larder.session import use_utc
from larder.sources.tables import stream_table
from larder.streaming.activity import run_until_caught_up
from larder.streaming.batches import COMPACT_EVERY, BatchTable, job_folder

_ORDER_COLUMNS = ["order_id", "customer_id", "recipe_id", "ordered_at"]
QUEUE_COLUMNS = ["recipe_id", "customer_id", "order_id", "ordered_at", "fulfill_order"]
# Hash buckets the arrived orders are laid out in, so a batch reads back only the recipes it touches.
RECIPE_BUCKETS = 256


def _recipe_bucket():
    return F.pmod(F.xxhash64("recipe_id"), F.lit(RECIPE_BUCKETS)).cast("int")


class FulfilmentQueue:
    """Arrived lost-order rows and, per batch, the renumbered queues of the recipes it touched.

    An older order arriving late shifts the newer orders of its recipe, so each
    batch renumbers exactly the recipes it contains; the current queue of a
    recipe is the one from the latest batch that touched it.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = COMPACT_EVERY):
        self.arrived = BatchTable(spark, f"{path}/arrived", ["recipe_bucket"])
        self.queues = BatchTable(spark, f"{path}/queues")
        self.compact_every = compact_every

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*_ORDER_COLUMNS).withColumn("recipe_bucket", _recipe_bucket())
        if not self.queues.is_committed(batch_id):
            prior = self.arrived.visible(before=batch_id)
            touched = rows.select("recipe_bucket", "recipe_id").distinct()
            everything = rows
            if prior is not None:
                # Joining on the bucket lets dynamic partition pruning skip the buckets this batch never touches.
                earlier = prior.join(touched, ["recipe_bucket", "recipe_id"], "left_semi").select(*rows.columns)
                everything = earlier.unionByName(rows)
            self.queues.append(fulfilment_queue(everything.drop("recipe_bucket")), batch_id)
        if not self.arrived.is_committed(batch_id):
            self.arrived.append(rows, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.queues.compact(batch_id, _current_queues)

    def table(self) -> DataFrame | None:
        rows = self.queues.visible()
        return _current_queues(rows) if rows is not None else None


def _current_queues(rows: DataFrame) -> DataFrame:
    """Each recipe's queue from the newest batch that renumbered it."""
    latest = rows.groupBy("recipe_id").agg(F.max("_batch").alias("_batch"))
    return rows.join(latest, ["recipe_id", "_batch"], "left_semi").select(*QUEUE_COLUMNS)


def streaming_fulfilment_queue_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base, checkpoint = job_folder(spark, root, "streaming_fulfilment_queue")
    queue = FulfilmentQueue(spark, base)
    run_until_caught_up(stream_table(spark, root, "customer_lost_orders"), queue.handle, checkpoint)
    return queue.table() or spark.createDataFrame(
        [], "recipe_id bigint, customer_id bigint, order_id bigint, ordered_at timestamp_ntz, fulfill_order int"
    )
