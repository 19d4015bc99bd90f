"""Site clickstream: event ingest, sessions and daily session reports.

Events carry a stored session id; a session is every event with that id. One
automated session can hold a large share of all rows, so per-session work is
either a grouped aggregate (combined on the map side before the shuffle) or a
ranking split into hour buckets by :mod:`larder.operators.numbering`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.events import SEARCH, VIEW_RECIPE, with_event_fields
from larder.functions.events import parsed as json_value
from larder.functions.times import day_of, epoch_micros, mean_half_up, whole_seconds_between
from larder.operators.numbering import count_strictly_earlier, number_rows
from larder.operators.ranking import joined_in_order
from larder.session import use_utc
from larder.sources.sinks import write_table
from larder.sources.tables import read_table, spread

_HOUR_MICROS = 3_600_000_000
INGEST_COLUMNS = ["session_id", "event_timestamp", "event_details", "event_date", "event_type", "recipe_id"]


def hour_bucket(ts: Column) -> Column:
    """Hour since the epoch: the chunk a long session is ranked in."""
    return F.floor(epoch_micros(ts) / F.lit(_HOUR_MICROS)).cast("bigint")


def distinct_rows(activity: DataFrame) -> DataFrame:
    return activity.select("session_id", "event_timestamp", "event_details").distinct()


def parse_distinct(activity: DataFrame) -> DataFrame:
    """:func:`parse_events` of the distinct raw rows: exact copies collapse first, so each distinct text is parsed once."""
    return parse_events(distinct_rows(activity))


def parse_events(activity: DataFrame) -> DataFrame:
    """Raw rows with their parsed fields, their day and the reason for rejection, NULL for valid ones.

    Valid means a JSON object whose top-level ``event`` is a string.
    """
    parsed = with_event_fields(activity).withColumn("event_date", day_of(F.col("event_timestamp")))
    reason = F.when(json_value(F.col("event_details")).isNull(), F.lit("unparsable_json")).otherwise(F.lit("no_event_string"))
    return parsed.withColumn("reason", F.when(F.col("event_type").isNull(), reason))


def valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)


def quarantined_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("session_id", "event_timestamp", "event_details", "reason")


def ingest_events(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid typed events, gathered by day, and quarantined rows with a reason); copies dropped.

    Only the few unusable rows are compared with one another for the
    quarantine, and a day's rows are gathered before parsing makes them wider.
    """
    by_day = distinct_rows(activity).withColumn("event_date", day_of(F.col("event_timestamp"))).hint("rebalance", "event_date")
    return valid_events(parse_events(by_day)), quarantined_events(parse_events(activity)).distinct()


def typed_events(activity: DataFrame) -> DataFrame:
    """Every raw row with ``event_type`` and ``recipe_id`` parsed (NULL when unusable); copies kept."""
    return with_event_fields(activity.select("session_id", "event_timestamp", "event_details")).drop("event_details")


def distinct_typed_events(activity: DataFrame) -> DataFrame:
    """Distinct (session_id, event_timestamp, event_type, recipe_id) after parsing."""
    return typed_events(activity).distinct()


def session_summary(activity: DataFrame) -> DataFrame:
    """Start, end, day, whole seconds and event count of every session (all rows, copies included)."""
    spans = activity.groupBy("session_id").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return with_session_length(spans)


def with_session_length(spans: DataFrame) -> DataFrame:
    """Sessions, given by start, end and event count, with their day and whole seconds."""
    return spans.select(
        "session_id",
        "session_start",
        "session_end",
        day_of(F.col("session_start")).alias("session_date"),
        whole_seconds_between(F.col("session_start"), F.col("session_end")).alias("session_seconds"),
        "event_count",
    )


def daily_unique_sessions(activity: DataFrame) -> DataFrame:
    """Per day: sessions starting that day and their mean length in seconds (half up, 2 places)."""
    return sessions_by_day(session_summary(activity))


def sessions_by_day(sessions: DataFrame) -> DataFrame:
    """Per ``session_date``: the number of sessions and their mean length."""
    return (
        sessions.groupBy("session_date")
        .agg(F.count(F.lit(1)).alias("unique_sessions"), F.sum("session_seconds").alias("_total"))
        .select("session_date", "unique_sessions", mean_half_up(F.col("_total"), F.col("unique_sessions")).alias("avg_session_seconds"))
    )


def searches_before_view(activity: DataFrame) -> DataFrame:
    """Per view_recipe event: how many search or view events precede it in its session (copies kept).

    Events are numbered per session by time, then type, then recipe id (NULL
    last); a view's count is its number less one. ``view_date`` is the day of
    the session's first search or view.
    """
    events = typed_events(activity).where(F.col("event_type").isin(SEARCH, VIEW_RECIPE))
    numbered = number_rows(
        events,
        ["session_id"],
        [F.col("event_timestamp").asc(), F.col("event_type").asc(), F.col("recipe_id").asc_nulls_last()],
        hour_bucket(F.col("event_timestamp")),
        "_position",
        group_min=["event_timestamp"],
    )
    return numbered.where(F.col("event_type") == VIEW_RECIPE).select(
        "session_id",
        "event_timestamp",
        "recipe_id",
        (F.col("_position") - 1).cast("int").alias("search_count"),
        day_of(F.col("group_min_event_timestamp")).alias("view_date"),
    )


def search_view_pairs(activity: DataFrame) -> DataFrame:
    """Per session: pairs of a recipe view and a strictly earlier search (distinct parsed events)."""
    events = distinct_typed_events(activity).where(F.col("event_type").isin(SEARCH, VIEW_RECIPE))
    counted = count_strictly_earlier(
        events,
        ["session_id"],
        epoch_micros(F.col("event_timestamp")),
        F.col("event_type") == SEARCH,
        hour_bucket(F.col("event_timestamp")),
        "_earlier_searches",
    )
    return (
        counted.where(F.col("event_type") == VIEW_RECIPE)
        .groupBy("session_id")
        .agg(F.sum("_earlier_searches").alias("search_count"))
        .where(F.col("search_count") > 0)
    )


def recipe_views_by_day(activity: DataFrame) -> DataFrame:
    """Distinct recipe views per day of the view and recipe id (a NULL id is its own row)."""
    views = distinct_typed_events(activity).where(F.col("event_type") == VIEW_RECIPE)
    return views.groupBy(day_of(F.col("event_timestamp")).alias("view_date"), "recipe_id").agg(
        F.count(F.lit(1)).alias("view_count")
    )


def _top_recipes(views: DataFrame, day: str) -> DataFrame:
    """Per day: the highest view count and every recipe id (ascending text) having it."""
    named = views.where(F.col("recipe_id").isNotNull())
    best = named.groupBy(day).agg(F.max("view_count").alias("_best"))
    return (
        named.join(best, day)
        .where(F.col("view_count") == F.col("_best"))
        .groupBy(day)
        .agg(joined_in_order(F.col("recipe_id"), F.col("recipe_id")).alias("most_viewed_recipes"), F.max("view_count").alias("view_count"))
    )


def most_viewed_recipe_by_day(activity: DataFrame) -> DataFrame:
    """Per day with views: every recipe tied for the most views, and that count."""
    return _top_recipes(recipe_views_by_day(activity), "view_date").select("view_date", "most_viewed_recipes", "view_count")


def event_type_daily_counts(activity: DataFrame) -> DataFrame:
    """Distinct logged rows per day and parsed event type (NULL type for unusable details)."""
    distinct = activity.select("session_id", "event_timestamp", "event_details").distinct()
    return (
        with_event_fields(distinct)
        .groupBy(day_of(F.col("event_timestamp")).alias("event_date"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def daily_sessions_by_position(activity: DataFrame) -> DataFrame:
    """Daily report over timed sessions, with views measured by their position in the session.

    Timed sessions (first event strictly before the last) give the count and
    mean length per day. Views give the mean number of earlier searches and
    views, and every recipe tied for most views; a view belongs to the day of
    its session's first search or view. Days without views keep NULLs.
    """
    timed = (
        session_summary(activity)
        .where(F.col("session_start") < F.col("session_end"))
        .groupBy("session_date")
        .agg(F.count(F.lit(1)).alias("session_count"), F.sum("session_seconds").alias("_total"))
        .select("session_date", "session_count", mean_half_up(F.col("_total"), F.col("session_count")).alias("avg_session_seconds"))
    )
    views = searches_before_view(activity)
    searches = views.groupBy(F.col("view_date").alias("session_date")).agg(
        mean_half_up(F.sum("search_count"), F.count(F.lit(1))).alias("avg_searches_before_recipe")
    )
    counts = views.groupBy(F.col("view_date").alias("session_date"), "recipe_id").agg(F.count(F.lit(1)).alias("view_count"))
    top = _top_recipes(counts, "session_date").select("session_date", F.col("most_viewed_recipes").alias("most_viewed_recipe"))
    return (
        timed.join(searches, "session_date", "left")
        .join(top, "session_date", "left")
        .select("session_date", "session_count", "avg_session_seconds", "avg_searches_before_recipe", "most_viewed_recipe")
    )


def daily_sessions_by_pairs(activity: DataFrame) -> DataFrame:
    """Daily report over sessions that last over 0 seconds and have a search before a view.

    Means are over those sessions; the day's recipe is the greatest id (as
    text) among the most viewed that day, counting distinct views on their own day.
    """
    sessions = session_summary(activity).where(F.col("session_seconds") > 0).select("session_id", "session_date", "session_seconds")
    kept = sessions.join(search_view_pairs(activity), "session_id")
    per_day = kept.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("session_seconds").alias("_seconds"),
        F.sum("search_count").alias("_pairs"),
    )
    views = recipe_views_by_day(activity).where(F.col("recipe_id").isNotNull())
    best = views.groupBy("view_date").agg(F.max(F.struct("view_count", "recipe_id")).getField("recipe_id").alias("most_viewed_recipe_id"))
    return per_day.join(best.withColumnRenamed("view_date", "session_date"), "session_date").select(
        "session_date",
        "session_count",
        mean_half_up(F.col("_seconds"), F.col("session_count")).alias("avg_session_seconds"),
        mean_half_up(F.col("_pairs"), F.col("session_count")).alias("avg_search_count"),
        "most_viewed_recipe_id",
    )


SAVE_RECIPE = "save_recipe"


def recipe_save_rate(activity: DataFrame) -> DataFrame:
    """Per recipe id: distinct sessions that viewed it, that saved it, and the share of viewers who saved.

    Sessions that saved a recipe without viewing it are savers but don't count
    in ``save_rate``, which is NULL for a recipe never viewed.
    """
    did = lambda kind: F.coalesce(F.bool_or(F.col("event_type") == kind), F.lit(False))
    per_session = typed_events(activity).groupBy("recipe_id", "session_id").agg(did(VIEW_RECIPE).alias("_viewed"), did(SAVE_RECIPE).alias("_saved"))
    counts = per_session.groupBy("recipe_id").agg(
        F.count_if("_viewed").alias("viewer_sessions"),
        F.count_if("_saved").alias("saver_sessions"),
        F.count_if(F.col("_viewed") & F.col("_saved")).alias("_both"),
    )
    return counts.where(F.col("recipe_id").isNotNull() & ((F.col("viewer_sessions") > 0) | (F.col("saver_sessions") > 0))).select(
        "recipe_id",
        "viewer_sessions",
        "saver_sessions",
        F.when(F.col("viewer_sessions") > 0, F.col("_both") / F.col("viewer_sessions")).alias("save_rate"),
    )


def recipe_popularity_trend(activity: DataFrame) -> DataFrame:
    """Per week (named by its Monday) and recipe: sessions that viewed it, the change from the week before, and its rank.

    A recipe not viewed the week before counts as 0 then; the change is NULL
    when no recipe at all was viewed that week. Equal numbers share a rank, and
    ranks have no gaps. Copies and repeated views count once.
    """
    views = typed_events(activity).where((F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("event_timestamp")))
    weekly = views.select(week.alias("week_start"), "recipe_id", "session_id").distinct().groupBy("week_start", "recipe_id").agg(
        F.count("*").alias("viewer_sessions")
    )
    next_week = F.date_add("week_start", 7).alias("week_start")
    before = weekly.select(next_week, "recipe_id", F.col("viewer_sessions").alias("_before"))
    any_before = weekly.select(next_week).distinct().withColumn("_any", F.lit(0))
    # Ranks are of distinct numbers, so no window holds a week's recipes.
    ranks = weekly.select("week_start", "viewer_sessions").distinct().withColumn(
        "popularity_rank", F.dense_rank().over(Window.partitionBy("week_start").orderBy(F.desc("viewer_sessions")))
    )
    return (
        weekly.join(before, ["week_start", "recipe_id"], "left")
        .join(any_before, "week_start", "left")
        .join(ranks, ["week_start", "viewer_sessions"])
        .select(
            "week_start", "recipe_id", "viewer_sessions",
            (F.col("viewer_sessions") - F.coalesce("_before", "_any")).alias("session_change"), "popularity_rank",
        )
    )


def session_funnel_by_day(activity: DataFrame) -> DataFrame:
    """Per session day: sessions, and how many went on to search, then view a recipe, then save one, in that order.

    A session searched when it has a search; it viewed after searching when a
    view follows its first search strictly later; it saved after viewing when
    a save follows that first later view strictly later. Sessions are dated by
    their earliest event.
    """
    events = count_strictly_earlier(
        distinct_typed_events(activity),
        ["session_id"],
        epoch_micros(F.col("event_timestamp")),
        F.col("event_type") == SEARCH,
        hour_bucket(F.col("event_timestamp")),
        "_earlier_searches",
    )
    kind = F.col("event_type")
    per_session = events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("_start"),
        F.count_if(kind == SEARCH).alias("_searches"),
        F.min(F.when((kind == VIEW_RECIPE) & (F.col("_earlier_searches") > 0), F.col("event_timestamp"))).alias("_view"),
        F.max(F.when(kind == SAVE_RECIPE, F.col("event_timestamp"))).alias("_last_save"),
    )
    # Some save follows the first later view exactly when the session's last save does.
    return per_session.groupBy(day_of(F.col("_start")).alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_searches") > 0).alias("searched"),
        F.count("_view").alias("viewed_after_search"),
        F.count_if(F.col("_last_save") > F.col("_view")).alias("saved_after_view"),
    )


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, root, "website_activity"), "session_id", "event_timestamp")


def ingest_website_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Write typed events partitioned by day, and the quarantine.

    Each write reads the input for itself, which is cheaper than keeping all
    parsed rows. A day is one file, or several of an even size.
    """
    events, quarantined = ingest_events(read_activity(spark, root))
    write_table(quarantined, spark, root, "website_activity_quarantine")
    return write_table(events, spark, root, "website_events", partition_by=["event_date"])


def session_summary_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return session_summary(read_table(spark, root, "website_activity"))


def daily_unique_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return daily_unique_sessions(read_table(spark, root, "website_activity"))


def searches_before_view_job(spark: SparkSession, root: str) -> DataFrame:
    return searches_before_view(read_activity(spark, root))


def search_view_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return search_view_pairs(read_activity(spark, root))


def recipe_views_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_views_by_day(read_activity(spark, root))


def most_viewed_recipe_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return most_viewed_recipe_by_day(read_activity(spark, root))


def event_type_daily_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return event_type_daily_counts(read_activity(spark, root))


def recipe_save_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_save_rate(read_activity(spark, root))


def recipe_popularity_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_popularity_trend(read_activity(spark, root))


def session_funnel_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return session_funnel_by_day(read_activity(spark, root))


def daily_sessions_by_position_job(spark: SparkSession, root: str) -> DataFrame:
    report = write_table(daily_sessions_by_position(read_activity(spark, root)), spark, root, "daily_sessions_by_position")
    return report.orderBy("session_date")


def daily_sessions_by_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    report = write_table(daily_sessions_by_pairs(read_activity(spark, root)), spark, root, "daily_sessions_by_pairs")
    return report.orderBy("session_date")


# Reference SQL (DuckDB), over views named like the input tables.

_PARSED = """raw_json AS (
  SELECT session_id, event_timestamp, event_details,
         CASE WHEN json_valid(event_details) THEN CAST(event_details AS JSON) END AS j
  FROM website_activity
),
parsed AS (
  SELECT session_id, event_timestamp, event_details,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.event') END AS event_type,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.recipe_id') END AS recipe_id
  FROM raw_json
)"""

_DISTINCT_EVENTS = f"""{_PARSED},
events AS (SELECT DISTINCT session_id, event_timestamp, event_type, recipe_id FROM parsed)"""

_SESSIONS = """sessions AS (
  SELECT session_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
         CAST(min(event_timestamp) AS DATE) AS session_date,
         (epoch_us(max(event_timestamp)) // 1000000) - (epoch_us(min(event_timestamp)) // 1000000) AS session_seconds,
         count(*) AS event_count
  FROM website_activity GROUP BY session_id
)"""


def _mean(total: str, n: str) -> str:
    return f"((200 * {total} + {n}) // (2 * {n})) / 100.0"


INGEST_WEBSITE_ACTIVITY_SQL = f"""WITH {_PARSED}
SELECT DISTINCT session_id, event_timestamp, event_details, CAST(event_timestamp AS DATE) AS event_date, event_type, recipe_id
FROM parsed WHERE event_type IS NOT NULL"""

SESSION_SUMMARY_SQL = f"""WITH {_SESSIONS}
SELECT session_id, session_start, session_end, session_date, session_seconds, event_count FROM sessions"""

DAILY_UNIQUE_SESSIONS_SQL = f"""WITH {_SESSIONS}
SELECT session_date, count(*) AS unique_sessions, {_mean('sum(session_seconds)', 'count(*)')} AS avg_session_seconds
FROM sessions GROUP BY 1"""

_POSITIONS = f"""{_PARSED},
numbered AS (
  SELECT session_id, event_timestamp, event_type, recipe_id,
         row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_type, recipe_id NULLS LAST) AS position,
         CAST(min(event_timestamp) OVER (PARTITION BY session_id) AS DATE) AS view_date
  FROM parsed WHERE event_type IN ('search', 'view_recipe')
),
views AS (
  SELECT session_id, event_timestamp, recipe_id, CAST(position - 1 AS INTEGER) AS search_count, view_date
  FROM numbered WHERE event_type = 'view_recipe'
)"""

SEARCHES_BEFORE_VIEW_SQL = f"""WITH {_POSITIONS}
SELECT session_id, event_timestamp, recipe_id, search_count, view_date FROM views"""

_PAIRS = f"""{_DISTINCT_EVENTS},
pairs AS (
  SELECT v.session_id, count(*) AS search_count
  FROM events v JOIN events s ON s.session_id = v.session_id AND s.event_timestamp < v.event_timestamp
  WHERE v.event_type = 'view_recipe' AND s.event_type = 'search'
  GROUP BY v.session_id
)"""

SEARCH_VIEW_PAIRS_SQL = f"""WITH {_PAIRS}
SELECT session_id, search_count FROM pairs"""

_VIEW_COUNTS = f"""{_DISTINCT_EVENTS},
view_counts AS (
  SELECT CAST(event_timestamp AS DATE) AS view_date, recipe_id, count(*) AS view_count
  FROM events WHERE event_type = 'view_recipe' GROUP BY 1, 2
)"""

RECIPE_VIEWS_BY_DAY_SQL = f"""WITH {_VIEW_COUNTS}
SELECT view_date, recipe_id, view_count FROM view_counts"""

MOST_VIEWED_RECIPE_BY_DAY_SQL = f"""WITH {_VIEW_COUNTS}
SELECT view_date, string_agg(recipe_id, ', ' ORDER BY recipe_id) AS most_viewed_recipes, max(view_count) AS view_count
FROM (SELECT * FROM view_counts WHERE recipe_id IS NOT NULL QUALIFY view_count = max(view_count) OVER (PARTITION BY view_date))
GROUP BY view_date"""

EVENT_TYPE_DAILY_COUNTS_SQL = f"""WITH {_PARSED}
SELECT CAST(event_timestamp AS DATE) AS event_date, event_type, count(*) AS event_count
FROM (SELECT DISTINCT session_id, event_timestamp, event_details, event_type FROM parsed) GROUP BY 1, 2"""

DAILY_SESSIONS_BY_POSITION_SQL = f"""WITH {_SESSIONS}, {_POSITIONS},
timed AS (
  SELECT session_date, count(*) AS session_count, {_mean('sum(session_seconds)', 'count(*)')} AS avg_session_seconds
  FROM sessions WHERE session_start < session_end GROUP BY 1
),
searches AS (
  SELECT view_date, {_mean('sum(search_count)', 'count(*)')} AS avg_searches_before_recipe FROM views GROUP BY 1
),
counts AS (SELECT view_date, recipe_id, count(*) AS n FROM views WHERE recipe_id IS NOT NULL GROUP BY 1, 2),
top AS (
  SELECT view_date, string_agg(recipe_id, ', ' ORDER BY recipe_id) AS most_viewed_recipe
  FROM (SELECT * FROM counts QUALIFY n = max(n) OVER (PARTITION BY view_date)) GROUP BY 1
)
SELECT t.session_date, t.session_count, t.avg_session_seconds, s.avg_searches_before_recipe, p.most_viewed_recipe
FROM timed t LEFT JOIN searches s ON s.view_date = t.session_date LEFT JOIN top p ON p.view_date = t.session_date
ORDER BY t.session_date"""

DAILY_SESSIONS_BY_PAIRS_SQL = f"""WITH {_SESSIONS}, {_PAIRS},
view_counts AS (
  SELECT CAST(event_timestamp AS DATE) AS view_date, recipe_id, count(*) AS view_count
  FROM events WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL GROUP BY 1, 2
),
top AS (SELECT view_date, arg_max(recipe_id, (view_count, recipe_id)) AS most_viewed_recipe_id FROM view_counts GROUP BY 1),
kept AS (
  SELECT s.session_date, s.session_seconds, p.search_count
  FROM sessions s JOIN pairs p ON p.session_id = s.session_id WHERE s.session_seconds > 0
)
SELECT k.session_date, count(*) AS session_count, {_mean('sum(k.session_seconds)', 'count(*)')} AS avg_session_seconds,
       {_mean('sum(k.search_count)', 'count(*)')} AS avg_search_count, t.most_viewed_recipe_id
FROM kept k JOIN top t ON t.view_date = k.session_date
GROUP BY k.session_date, t.most_viewed_recipe_id ORDER BY k.session_date"""

RECIPE_SAVE_RATE_SQL = f"""WITH {_DISTINCT_EVENTS},
per_session AS (
  SELECT recipe_id, session_id, bool_or(event_type = 'view_recipe') AS viewed, bool_or(event_type = 'save_recipe') AS saved
  FROM events WHERE recipe_id IS NOT NULL GROUP BY ALL
),
counts AS (
  SELECT recipe_id, count(*) FILTER (WHERE viewed) AS viewer_sessions, count(*) FILTER (WHERE saved) AS saver_sessions,
         count(*) FILTER (WHERE viewed AND saved) AS both_sessions
  FROM per_session GROUP BY 1
)
SELECT recipe_id, viewer_sessions, saver_sessions,
       CASE WHEN viewer_sessions > 0 THEN both_sessions / viewer_sessions END AS save_rate
FROM counts WHERE viewer_sessions > 0 OR saver_sessions > 0"""

RECIPE_POPULARITY_TREND_SQL = f"""WITH {_DISTINCT_EVENTS},
weekly AS (
  SELECT CAST(date_trunc('week', event_timestamp) AS DATE) AS week_start, recipe_id, count(DISTINCT session_id) AS viewer_sessions
  FROM events WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL GROUP BY ALL
)
SELECT w.week_start, w.recipe_id, w.viewer_sessions,
       CASE WHEN w.week_start - 7 IN (SELECT week_start FROM weekly) THEN w.viewer_sessions - coalesce(b.viewer_sessions, 0) END AS session_change,
       dense_rank() OVER (PARTITION BY w.week_start ORDER BY w.viewer_sessions DESC) AS popularity_rank
FROM weekly w LEFT JOIN weekly b ON b.recipe_id = w.recipe_id AND b.week_start = w.week_start - 7"""

SESSION_FUNNEL_BY_DAY_SQL = f"""WITH {_DISTINCT_EVENTS},
firsts AS (
  SELECT session_id, min(event_timestamp) AS s_start, min(event_timestamp) FILTER (WHERE event_type = 'search') AS s_search
  FROM events GROUP BY 1
),
views AS (
  SELECT e.session_id, min(e.event_timestamp) AS s_view
  FROM events e JOIN firsts f ON f.session_id = e.session_id
  WHERE e.event_type = 'view_recipe' AND e.event_timestamp > f.s_search GROUP BY 1
),
saves AS (
  SELECT DISTINCT e.session_id
  FROM events e JOIN views v ON v.session_id = e.session_id
  WHERE e.event_type = 'save_recipe' AND e.event_timestamp > v.s_view
)
SELECT CAST(f.s_start AS DATE) AS session_date, count(*) AS sessions, count(f.s_search) AS searched,
       count(v.s_view) AS viewed_after_search, count(s.session_id) AS saved_after_view
FROM firsts f LEFT JOIN views v ON v.session_id = f.session_id LEFT JOIN saves s ON s.session_id = f.session_id
GROUP BY 1"""
