"""Streaming versions of the clickstream tables: ingest, sessions, daily sessions, recipe views.

No watermark is used: the tables must take rows however late they arrive.
Sessions keep their running start, end and count in Spark's state store and
recipe views their distinct keys, so those batches cost work in proportion to
their own rows. The ingest compares each batch with the already written events
of the same days only (the table is partitioned by day), rather than keeping
every event text in the state store a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.events import VIEW_RECIPE, with_event_fields
from larder.functions.times import day_of
from larder.plans.activity import (
    INGEST_COLUMNS, parse_distinct, quarantined_events, sessions_by_day, valid_events, with_session_length,
)
from larder.session import use_utc
from larder.sources.tables import stream_table
from larder.streaming.batches import COMPACT_EVERY, BatchTable, job_folder, latest_per_key

_EVENT_KEY = ["session_id", "event_timestamp", "event_details"]
# Files that one micro-batch writes for a day at most.
FILES_A_DAY = 4
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process every row available now in micro-batches, then stop.

    Running state is kept in RocksDB, on the executors' disks, so that it may
    outgrow their memory; a provider that the session names is left as it is.
    """
    conf = stream.sparkSession.conf
    if conf.get(_STATE_PROVIDER) == _IN_MEMORY:
        conf.set(_STATE_PROVIDER, _ROCKSDB)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def _new_rows(batch: DataFrame, prior: DataFrame | None, keys: list[str]) -> DataFrame:
    if prior is None:
        return batch
    condition = None
    for k in keys:
        test = batch[k].eqNullSafe(prior[k])
        condition = test if condition is None else condition & test
    return batch.join(prior, condition, "left_anti")


def _by_day(events: DataFrame) -> DataFrame:
    """Each day's events in a few tasks, so that a batch writes at most ``FILES_A_DAY`` files a day and not one from every task."""
    return events.repartition("event_date", F.pmod(F.xxhash64(*_EVENT_KEY), F.lit(FILES_A_DAY)))


class ActivityIngest:
    """Typed events partitioned by event_date, plus a quarantine of unusable rows; copies dropped."""

    def __init__(self, spark: SparkSession, path: str):
        self.events = BatchTable(spark, f"{path}/events", ["event_date"])
        self.quarantine = BatchTable(spark, f"{path}/quarantine")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_distinct(batch).persist()
        try:
            self._write(valid_events(parsed), quarantined_events(parsed), batch_id)
        finally:
            parsed.unpersist()

    def _write(self, valid: DataFrame, invalid: DataFrame, batch_id: int) -> None:
        if not self.events.is_committed(batch_id):
            prior = self.events.visible(before=batch_id)
            if prior is not None:
                # Spark skips the folders of other days for a list of days, but not for a join with them. The list has an
                # entry for each day's folder that the batch writes.
                days = [day for (day,) in valid.select(F.unix_date("event_date")).distinct().collect()]
                prior = prior.where(F.unix_date("event_date").isin(days)).select(*_EVENT_KEY)
            self.events.append(_by_day(_new_rows(valid, prior, _EVENT_KEY)).select(*INGEST_COLUMNS), batch_id)
        if not self.quarantine.is_committed(batch_id):
            prior = self.quarantine.visible(before=batch_id)
            prior = prior.select(*_EVENT_KEY) if prior is not None else None
            self.quarantine.append(_new_rows(invalid, prior, _EVENT_KEY), batch_id)

    def table(self) -> DataFrame | None:
        rows = self.events.visible()
        return rows.select(*INGEST_COLUMNS) if rows is not None else None


def session_spans(stream: DataFrame) -> DataFrame:
    """Start, end and event count so far of every streaming session.

    Spark combines each task's rows before the shuffle, so a session with a
    large share of a batch costs one row a task. No watermark: a session takes
    rows however late they arrive.
    """
    return stream.groupBy("session_id").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
    )


class SessionState:
    """The session table, and the daily sessions that follow from it.

    Each micro-batch appends the sessions it changed; the newest row of a
    session wins on read.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = COMPACT_EVERY):
        self.sessions = BatchTable(spark, f"{path}/sessions")
        self.compact_every = compact_every

    def handle(self, updates: DataFrame, batch_id: int) -> None:
        """Write the sessions of :func:`session_spans` that one micro-batch changed; a replayed batch is skipped."""
        if not self.sessions.is_committed(batch_id):
            self.sessions.append(updates, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.sessions.compact(batch_id, lambda rows: latest_per_key(rows, ["session_id"]))

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_until_caught_up(session_spans(stream), self.handle, checkpoint, "update")

    def session_table(self) -> DataFrame | None:
        rows = self.sessions.visible()
        return with_session_length(latest_per_key(rows, ["session_id"])) if rows is not None else None

    def daily_table(self) -> DataFrame | None:
        sessions = self.session_table()
        return sessions_by_day(sessions) if sessions is not None else None


def new_views(stream: DataFrame) -> DataFrame:
    """Streaming recipe views never seen before: distinct (session, time, recipe id), NULL ids included.

    Spark's streaming deduplication keeps every view key in the state store
    with no watermark, so a copy is dropped however late it arrives.
    """
    return (
        with_event_fields(stream.select("session_id", "event_timestamp", "event_details"))
        .where(F.col("event_type") == VIEW_RECIPE)
        .select("session_id", "event_timestamp", "recipe_id", day_of(F.col("event_timestamp")).alias("view_date"))
        .dropDuplicates(["session_id", "event_timestamp", "recipe_id"])
    )


class RecipeViews:
    """View counts per day and recipe, kept as per-batch deltas of first-seen views."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = COMPACT_EVERY):
        self.counts = BatchTable(spark, f"{path}/view_count_deltas")
        self.compact_every = compact_every

    def handle(self, views: DataFrame, batch_id: int) -> None:
        """Write the counts of one micro-batch of :func:`new_views`; a replayed batch is skipped."""
        if not self.counts.is_committed(batch_id):
            self.counts.append(views.groupBy("view_date", "recipe_id").agg(F.count(F.lit(1)).alias("view_count")), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.counts.compact(batch_id, _sum_views)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_until_caught_up(new_views(stream), self.handle, checkpoint)

    def table(self) -> DataFrame | None:
        rows = self.counts.visible()
        return _sum_views(rows) if rows is not None else None


def _sum_views(rows: DataFrame) -> DataFrame:
    return rows.groupBy("view_date", "recipe_id").agg(F.sum("view_count").alias("view_count"))


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def streaming_activity_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base, checkpoint = job_folder(spark, root, "streaming_activity_ingest")
    sink = ActivityIngest(spark, base)
    run_until_caught_up(stream_table(spark, root, "website_activity"), sink.handle, checkpoint)
    return sink.table() or _empty(
        spark, "session_id string, event_timestamp timestamp_ntz, event_details string, event_date date, event_type string, recipe_id string"
    )


def streaming_session_summary_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base, checkpoint = job_folder(spark, root, "streaming_session_summary")
    state = SessionState(spark, base)
    state.run(stream_table(spark, root, "website_activity"), checkpoint)
    return state.session_table() or _empty(
        spark,
        "session_id string, session_start timestamp_ntz, session_end timestamp_ntz, session_date date, session_seconds bigint, event_count bigint",
    )


def streaming_daily_unique_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base, checkpoint = job_folder(spark, root, "streaming_daily_unique_sessions")
    state = SessionState(spark, base)
    state.run(stream_table(spark, root, "website_activity"), checkpoint)
    return state.daily_table() or _empty(spark, "session_date date, unique_sessions bigint, avg_session_seconds double")


def streaming_recipe_views_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base, checkpoint = job_folder(spark, root, "streaming_recipe_views")
    views = RecipeViews(spark, base)
    views.run(stream_table(spark, root, "website_activity"), checkpoint)
    return views.table() or _empty(spark, "view_date date, recipe_id string, view_count bigint")
