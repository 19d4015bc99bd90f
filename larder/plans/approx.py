"""Approximate clickstream metrics with stated error bounds.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``). Both merge
partial sketches on the map side, so a day or recipe holding a large share of
the rows ships one small sketch per task instead of its distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.events import VIEW_RECIPE
from larder.functions.times import day_of
from larder.plans.activity import distinct_typed_events, session_summary, typed_events
from larder.session import use_utc
from larder.sources.tables import read_table, spread

# Relative standard deviation of the distinct-count sketches: 1%, so the
# promised 5% bound sits five standard deviations out.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/1000 of the day's sessions.
QUANTILE_ACCURACY = 1000
# Share of a day's views a recipe needs to be listed as a top recipe.
TOP_SHARE = 0.01


def approx_daily_active_sessions(activity: DataFrame) -> DataFrame:
    """Estimated distinct sessions with at least one event on each day."""
    return activity.groupBy(day_of(F.col("event_timestamp")).alias("activity_date")).agg(
        F.approx_count_distinct("session_id", DISTINCT_RSD).cast("bigint").alias("active_sessions_estimate")
    )


def approx_session_length_quantiles(activity: DataFrame) -> DataFrame:
    """Per session day: exact session count, approximate median and 90th percentile length."""
    quantiles = F.percentile_approx("session_seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    per_day = session_summary(activity).groupBy("session_date").agg(F.count(F.lit(1)).alias("n_sessions"), quantiles.alias("_q"))
    return per_day.select(
        "session_date", "n_sessions", F.col("_q")[0].cast("bigint").alias("median_seconds"), F.col("_q")[1].cast("bigint").alias("p90_seconds")
    )


def approx_recipe_viewers(activity: DataFrame) -> DataFrame:
    """Distinct sessions that viewed each recipe id.

    Most recipes have few viewers, where a sketch's register collisions already
    cost more than the allowed 5%, so the count is exact: Spark reduces to
    distinct (recipe, session) pairs first, spread over the cluster by both
    columns, and then counts per recipe.
    """
    views = typed_events(activity).where((F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull())
    return views.groupBy("recipe_id").agg(F.count_distinct("session_id").alias("viewer_sessions_estimate"))


def top_viewed_recipes(activity: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Per day, recipes with at least ``share`` of the day's distinct views, with their view counts.

    Counts per day and recipe are exact: the grouped count combines on the map
    side, and its output (days times recipes) is far smaller than the events.
    """
    views = distinct_typed_events(activity).where((F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull())
    counts = views.groupBy(day_of(F.col("event_timestamp")).alias("view_date"), "recipe_id").agg(
        F.count(F.lit(1)).alias("view_count_estimate")
    )
    totals = counts.groupBy("view_date").agg(F.sum("view_count_estimate").alias("_day_views"))
    return (
        counts.join(totals, "view_date")
        .where(F.col("view_count_estimate") >= F.col("_day_views") * F.lit(share))
        .select("view_date", "recipe_id", "view_count_estimate")
    )


def _activity(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, root, "website_activity"), "session_id", "event_timestamp")


def approx_daily_active_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_sessions(_activity(spark, root))


def approx_session_length_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_session_length_quantiles(_activity(spark, root))


def approx_recipe_viewers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_recipe_viewers(_activity(spark, root))


def approx_top_viewed_recipes_job(spark: SparkSession, root: str) -> DataFrame:
    return top_viewed_recipes(_activity(spark, root))


# Reference SQL (DuckDB) for the report whose counts are exact.

APPROX_TOP_VIEWED_RECIPES_SQL = """WITH raw_json AS (
  SELECT session_id, event_timestamp, CASE WHEN json_valid(event_details) THEN CAST(event_details AS JSON) END AS j
  FROM website_activity
),
views AS (
  SELECT DISTINCT session_id, event_timestamp, json_extract_string(j, '$.recipe_id') AS recipe_id
  FROM raw_json
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR' AND json_extract_string(j, '$.event') = 'view_recipe'
    AND json_extract_string(j, '$.recipe_id') IS NOT NULL
),
counts AS (SELECT CAST(event_timestamp AS DATE) AS view_date, recipe_id, count(*) AS view_count_estimate FROM views GROUP BY 1, 2)
SELECT view_date, recipe_id, view_count_estimate FROM counts
QUALIFY view_count_estimate >= sum(view_count_estimate) OVER (PARTITION BY view_date) * 0.01"""

APPROX_RECIPE_VIEWERS_SQL = """WITH raw_json AS (
  SELECT session_id, CASE WHEN json_valid(event_details) THEN CAST(event_details AS JSON) END AS j FROM website_activity
)
SELECT json_extract_string(j, '$.recipe_id') AS recipe_id, count(DISTINCT session_id) AS viewer_sessions_estimate
FROM raw_json
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR' AND json_extract_string(j, '$.event') = 'view_recipe'
  AND json_extract_string(j, '$.recipe_id') IS NOT NULL
GROUP BY 1"""
