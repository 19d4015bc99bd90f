"""Streaming jobs fed in several micro-batches must end equal to their batch reports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from larder.plans import activity, fulfilment
from larder.sources.tables import read_table, stream_table
from larder.streaming.activity import FILES_A_DAY, ActivityIngest, RecipeViews, SessionState, run_until_caught_up
from larder.streaming.queue import FulfilmentQueue
from tests.conftest import data_dir


def _split(spark, table, folder, parts):
    """Write the table's rows, in stored order, as ``parts`` files that arrive one after another."""
    rows = read_table(spark, data_dir("odd"), table).withColumn("_n", F.monotonically_increasing_id())
    bounds = rows.agg(F.min("_n"), F.max("_n")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    staging = tempfile.mkdtemp(prefix="staging-")
    for i in range(parts):
        chunk = rows.where((F.col("_n") >= bounds[0] + i * step) & (F.col("_n") < bounds[0] + (i + 1) * step)).drop("_n")
        chunk.coalesce(1).write.parquet(os.path.join(staging, f"part{i}"))
        for name in os.listdir(os.path.join(staging, f"part{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(staging, f"part{i}", name), os.path.join(folder, f"{table}-{i:03d}.parquet"))


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def arriving(spark):
    folder = tempfile.mkdtemp(prefix="arriving-")
    _split(spark, "website_activity", folder, 4)
    _split(spark, "customer_lost_orders", folder, 3)
    return folder


def _run(spark, folder, table, handler):
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    stream = stream_table(spark, folder, table, files_per_trigger=1, pattern=f"{table}-*.parquet")
    run_until_caught_up(stream, handler, checkpoint)


def test_ingest_in_batches_equals_batch_ingest(spark, arriving):
    sink = ActivityIngest(spark, tempfile.mkdtemp(prefix="ingest-"))
    _run(spark, arriving, "website_activity", sink.handle)
    expected = activity.ingest_events(read_table(spark, data_dir("odd"), "website_activity"))[0]
    assert _rows(sink.table()) == _rows(expected)


@pytest.mark.parametrize("compact_every", [20, 2])
def test_sessions_and_days_follow_late_rows(spark, arriving, compact_every):
    state = SessionState(spark, tempfile.mkdtemp(prefix="sessions-"), compact_every=compact_every)
    stream = stream_table(spark, arriving, "website_activity", files_per_trigger=1, pattern="website_activity-*.parquet")
    state.run(stream, tempfile.mkdtemp(prefix="ckpt-"))
    assert state.sessions.commits().where("NOT _base").count() == 4
    assert state.sessions.commits().where("_base").count() == 4 // compact_every
    source = read_table(spark, data_dir("odd"), "website_activity")
    assert _rows(state.session_table()) == _rows(activity.session_summary(source))
    assert _rows(state.daily_table()) == _rows(activity.daily_unique_sessions(source))


@pytest.mark.parametrize("compact_every", [20, 3])
def test_recipe_views_count_each_copy_once(spark, arriving, compact_every):
    views = RecipeViews(spark, tempfile.mkdtemp(prefix="views-"), compact_every=compact_every)
    stream = stream_table(spark, arriving, "website_activity", files_per_trigger=1, pattern="website_activity-*.parquet")
    views.run(stream, tempfile.mkdtemp(prefix="ckpt-"))
    expected = activity.recipe_views_by_day(read_table(spark, data_dir("odd"), "website_activity"))
    assert _rows(views.table()) == _rows(expected)


@pytest.mark.parametrize("compact_every", [20, 2])
def test_queue_renumbers_recipes_touched_by_late_orders(spark, arriving, compact_every):
    queue = FulfilmentQueue(spark, tempfile.mkdtemp(prefix="queue-"), compact_every=compact_every)
    _run(spark, arriving, "customer_lost_orders", queue.handle)
    expected = fulfilment.fulfilment_queue(read_table(spark, data_dir("odd"), "customer_lost_orders"))
    assert _rows(queue.table()) == _rows(expected)


def test_replayed_batch_changes_nothing(spark, arriving):
    state = SessionState(spark, tempfile.mkdtemp(prefix="replay-"))
    stream = stream_table(spark, arriving, "website_activity", files_per_trigger=2, pattern="website_activity-*.parquet")
    state.run(stream, tempfile.mkdtemp(prefix="ckpt-"))
    # A replay of batch 0 after a failure delivers it again; its rows are already committed.
    made_up = spark.sql("SELECT 's-new' AS session_id, timestamp_ntz'2025-09-01' AS session_start, timestamp_ntz'2025-09-02' AS session_end, 1L AS event_count")
    state.handle(made_up, 0)
    source = read_table(spark, data_dir("odd"), "website_activity")
    assert _rows(state.session_table()) == _rows(activity.session_summary(source))
    assert _rows(state.daily_table()) == _rows(activity.daily_unique_sessions(source))


def test_stopped_attempt_stays_invisible(spark):
    source = read_table(spark, data_dir("odd"), "customer_lost_orders")
    queue = FulfilmentQueue(spark, tempfile.mkdtemp(prefix="stopped-"))
    queue.handle(source, 0)
    # Files of an attempt whose commit never happened must not be read.
    leftover = source.withColumn("recipe_bucket", F.lit(0)).withColumn("_batch", F.lit(1).cast("bigint")).withColumn("_attempt", F.lit("lost"))
    leftover.write.mode("append").partitionBy(*queue.arrived.partition_by, "_batch", "_attempt").parquet(queue.arrived.path + "/data")
    assert queue.arrived.visible().count() == source.count()


def test_rerun_from_checkpoint_changes_nothing(spark):
    from larder.streaming import activity as streaming_activity
    from larder.streaming import queue as streaming_queue

    spark.conf.set("larder.warehouse.dir", tempfile.mkdtemp(prefix="rerun-"))
    try:
        folder = data_dir("sf0.001")
        for job in (streaming_queue.streaming_fulfilment_queue_job, streaming_activity.streaming_session_summary_job):
            first = _rows(job(spark, folder))
            assert first and _rows(job(spark, folder)) == first
    finally:
        spark.conf.unset("larder.warehouse.dir")


def test_jobs_read_tables_stored_as_folders(spark, tmp_path):
    from larder.streaming import activity as streaming_activity
    from larder.streaming import queue as streaming_queue

    for name in ("website_activity", "customer_lost_orders"):
        read_table(spark, data_dir("odd"), name).repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    events, orders = (read_table(spark, data_dir("odd"), name) for name in ("website_activity", "customer_lost_orders"))
    spark.conf.set("larder.warehouse.dir", tempfile.mkdtemp(prefix="folders-"))
    try:
        for job, expected in (
            (streaming_activity.streaming_activity_ingest_job, activity.ingest_events(events)[0]),
            (streaming_activity.streaming_session_summary_job, activity.session_summary(events)),
            (streaming_activity.streaming_daily_unique_sessions_job, activity.daily_unique_sessions(events)),
            (streaming_activity.streaming_recipe_views_job, activity.recipe_views_by_day(events)),
            (streaming_queue.streaming_fulfilment_queue_job, fulfilment.fulfilment_queue(orders)),
        ):
            assert _rows(job(spark, str(tmp_path))) == _rows(expected), job.__name__
    finally:
        spark.conf.unset("larder.warehouse.dir")


def test_ingest_batch_writes_few_files_a_day(spark, tmp_path):
    import datetime as dt

    from larder.sources.tables import SCHEMAS

    # Made-up site events of one day for the test.
    rows = [(f"s{n}", dt.datetime(2025, 9, 1, n % 24), '{"event":"search"}') for n in range(400)]
    sink = ActivityIngest(spark, str(tmp_path))
    sink.handle(spark.createDataFrame(rows, SCHEMAS["website_activity"]).repartition(8), 0)
    assert sink.table().count() == 400
    assert len(list((tmp_path / "events" / "data").rglob("*.parquet"))) <= FILES_A_DAY


def test_ingest_reads_earlier_events_of_the_batch_s_days_only(spark, tmp_path):
    import datetime as dt

    from larder.sources.tables import SCHEMAS

    # Made-up site events for the test, some without a time.
    event = lambda session, day: (session, day and dt.datetime(2025, 9, day), '{"event":"search"}')
    batch = lambda *rows: spark.createDataFrame([event(*row) for row in rows], SCHEMAS["website_activity"])
    sink = ActivityIngest(spark, str(tmp_path))
    sink.handle(batch(("a", 1), ("a", 2), ("a", 3)), 0)
    # The files of the last day are made unreadable for the test: a batch of other days doesn't need them.
    spoilt = {path: path.read_bytes() for path in tmp_path.glob("events/data/event_date=2025-09-03/**/*.parquet")}
    assert spoilt
    for path in spoilt:
        path.write_bytes(b"not a table")
    sink.handle(batch(("a", 1), ("b", 1), ("a", 2), ("b", 4), ("a", None)), 1)
    for path, content in spoilt.items():
        path.write_bytes(content)
    sink.handle(batch(("a", None)), 2)
    found = sorted((r.session_id, r.event_timestamp.day if r.event_timestamp else 0) for r in sink.table().collect())
    assert found == [("a", 0), ("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 4)]
