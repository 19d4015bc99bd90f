"""Ways that many visitors take through the recipes."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.events import VIEW_RECIPE
from larder.plans.activity import read_activity, typed_events
from larder.session import ensure_checkpoint_dir, shared_dir

MIN_SESSIONS = 2
MIN_SHARE = 0.005  # of the sessions with a view


def recipe_view_paths(activity: DataFrame, min_sessions: int = MIN_SESSIONS, min_share: float = MIN_SHARE) -> DataFrame:
    """Lists of two or more different recipes that enough sessions view in this order, each strictly later than the one before.

    Anything may lie between the views. A session counts once for each path that
    it follows, however often. Views without a session, or without a time, don't
    count as steps.

    Paths grow by one recipe at a time. A path can't have more sessions than any
    part of it, so only frequent paths grow, and only by pairs that are frequent
    themselves. For each session and path it is enough to know the earliest time
    at which the session has completed the path.
    """
    spark = activity.sparkSession
    ensure_checkpoint_dir(spark, f"{shared_dir(spark)}/checkpoints")
    views = typed_events(activity).where((F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull())
    views = views.select("session_id", "recipe_id", F.col("event_timestamp").alias("at")).distinct().checkpoint()
    least = max(min_sessions, ceil(round(views.select("session_id").distinct().count() * min_share, 6)))

    def frequent(followed: DataFrame) -> DataFrame:
        return followed.groupBy("path").agg(F.count(F.lit(1)).alias("session_count")).where(F.col("session_count") >= least)

    common = views.groupBy("recipe_id").agg(F.count_distinct("session_id").alias("_n")).where(F.col("_n") >= least).select("recipe_id")
    steps = views.where(F.col("at").isNotNull()).join(common, "recipe_id", "left_semi")
    followed = steps.groupBy("session_id", F.array("recipe_id").alias("path")).agg(F.min("at").alias("done_at"))
    steps = steps.select("session_id", F.col("recipe_id").alias("next"), "at")
    found, pairs = [], None
    while True:
        longer = followed.join(steps, "session_id").where((F.col("at") > F.col("done_at")) & ~F.array_contains("path", F.col("next")))
        if pairs is not None:
            longer = longer.withColumn("_pair", F.array(F.element_at("path", -1), F.col("next"))).join(pairs, "_pair", "left_semi")
        longer = longer.groupBy("session_id", F.concat("path", F.array("next")).alias("path")).agg(F.min("at").alias("done_at")).checkpoint()
        counts = frequent(longer).checkpoint()
        found.append(counts)
        if counts.isEmpty():
            break
        if pairs is None:
            pairs = counts.select(F.col("path").alias("_pair"))
        followed = longer.join(counts.select("path"), "path", "left_semi")
    result = found[0]
    for counts in found[1:]:
        result = result.union(counts)
    return result


def recipe_view_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_view_paths(read_activity(spark, root))
