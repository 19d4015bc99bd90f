"""What visitors look for and find: search outcomes, related recipes and the chefs who draw most visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.events import SEARCH, VIEW_RECIPE, with_event_fields
from larder.functions.text import lower_key
from larder.functions.times import epoch_micros
from larder.operators.neighbours import with_neighbour
from larder.operators.ranking import top_n_per_group
from larder.plans.activity import hour_bucket, read_activity, typed_events
from larder.sources.tables import read_table

RELATED = 10
# Sessions with more different recipes than this don't pair them out.
LONG_SESSION = 200


def search_term_outcomes(activity: DataFrame) -> DataFrame:
    """Per search text: searches, and how many led to a recipe view before the visitor searched again.

    A search is answered by a strictly later view of its session with no other
    search strictly between; searches at one instant share their answer. The
    text is the JSON string ``query``, trimmed and lower-cased. A search without
    one has no row but still ends the search before it. Exact copies count once.
    """
    raw = activity.select("session_id", "event_timestamp", "event_details")
    # Copies are dropped after parsing: both uses of the events below then start from this one shuffle.
    events = with_event_fields(raw, strings=["query"]).where(F.col("event_type").isin(SEARCH, VIEW_RECIPE)).distinct()
    events = events.select("session_id", "event_timestamp", "event_type", lower_key(F.col("query")).alias("search_text"), epoch_micros(F.col("event_timestamp")).alias("_at"))
    at = lambda kind: F.when(F.col("event_type") == kind, F.col("_at"))
    events = with_neighbour(
        events, ["session_id"], "_at", {"_next_search": at(SEARCH), "_next_view": at(VIEW_RECIPE)}, hour_bucket(F.col("event_timestamp")), later=True
    )
    answered = F.col("_next_view").isNotNull() & (F.col("_next_search").isNull() | (F.col("_next_view") <= F.col("_next_search")))
    searches = events.where((F.col("event_type") == SEARCH) & F.col("search_text").isNotNull())
    counts = searches.groupBy("search_text").agg(F.count(F.lit(1)).alias("search_count"), F.count_if(answered).alias("answered_count"))
    return counts.withColumn("answered_share", F.col("answered_count") / F.col("search_count"))


def _paired(viewed: DataFrame) -> DataFrame:
    """A row for each pair of recipes (``recipe_id`` before ``other``) in each session, from sessions of a bounded number of recipes."""
    sessions = viewed.groupBy("session_id").agg(F.sort_array(F.collect_list("recipe_id")).alias("_recipes"))
    firsts = sessions.select("_recipes", F.posexplode("_recipes").alias("_at", "recipe_id"))
    return firsts.select("recipe_id", F.explode(F.slice("_recipes", F.col("_at") + 2, F.size("_recipes"))).alias("other"))


def _leaders(members: DataFrame, n: int) -> DataFrame:
    """For each recipe, the ``n`` others with most of its long sessions in common (ties: lowest id), and no count.

    Recipes in the same long sessions are alike here, so whole sets of them are
    compared, and each set is represented by its ``n + 1`` lowest ids.
    """
    first = top_n_per_group(members, ["_long"], [F.col("recipe_id")], n + 1)
    sets = first.groupBy("_long").agg(F.collect_list("recipe_id").alias("_ids"))
    spread = sets.select("_long", "_ids", F.explode("_long").alias("session_id"))
    mine, theirs = spread.select("session_id", "_long"), spread.select("session_id", F.col("_long").alias("_theirs"), F.col("_ids"))
    common = mine.join(theirs, "session_id").groupBy("_long", "_theirs").agg(F.count(F.lit(1)).alias("_common"), F.first("_ids").alias("_ids"))
    best = top_n_per_group(common.select("_long", "_common", F.explode("_ids").alias("other")), ["_long"], [F.desc("_common"), F.col("other")], n + 1)
    best = best.groupBy("_long").agg(F.collect_list("other").alias("_others"))
    return members.join(best, "_long").select("recipe_id", F.explode("_others").alias("other")).where("recipe_id <> other")


def related_recipes(activity: DataFrame, best: int = RELATED, long_session: int = LONG_SESSION) -> DataFrame:
    """For each recipe, the ``best`` others that most sessions viewed as well (ties: lowest id, as text).

    Every session counts, but one that viewed thousands of recipes, such as an
    automated one, isn't turned into all its pairs: it adds the same to each of
    them. Sessions above ``long_session`` recipes are therefore kept as a set
    on each recipe. A pair that only they share can be among the best only if it
    is among the best by their number alone, so those few pairs are enough.
    """
    views = typed_events(activity).where((F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull())
    viewed = views.select("session_id", "recipe_id").distinct()
    # Views without a session id are counted as none, so they stay with the short sessions.
    sized = viewed.withColumn("_n", F.count("session_id").over(Window.partitionBy("session_id")))
    members = sized.where(F.col("_n") > long_session).groupBy("recipe_id").agg(F.sort_array(F.collect_list("session_id")).alias("_long"))

    # Both recipes of a pair share the same sessions: pairs are counted in one order, and turned round afterwards.
    pairs = _paired(sized.where(F.col("_n") <= long_session)).withColumn("_shared", F.lit(1))
    leaders = _leaders(members, best).select(F.least("recipe_id", "other"), F.greatest("recipe_id", "other"), F.lit(0))
    pairs = pairs.union(leaders).groupBy("recipe_id", "other").agg(F.sum("_shared").alias("_shared"))
    theirs = members.select(F.col("recipe_id").alias("other"), F.col("_long").alias("_theirs"))
    both = F.coalesce(F.size(F.array_intersect("_long", "_theirs")), F.lit(0))
    both = F.when(F.col("_long").isNull() | F.col("_theirs").isNull(), F.lit(0)).otherwise(both)
    counted = pairs.join(members, "recipe_id", "left").join(theirs, "other", "left").select(
        F.stack(F.lit(2), "recipe_id", "other", "other", "recipe_id").alias("recipe_id", "related_recipe_id"), (F.col("_shared") + both).alias("shared_sessions")
    )
    ranked = top_n_per_group(counted, ["recipe_id"], [F.desc("shared_sessions"), F.col("related_recipe_id")], best, "related_rank")
    return ranked.select("recipe_id", "related_rank", "related_recipe_id", "shared_sessions")


def chef_leaderboard(activity: DataFrame, recipes: DataFrame, chefs: DataFrame) -> DataFrame:
    """Per month, chefs by the number of sessions that viewed any of their recipes.

    ``chef_rank`` is 1 plus the chefs with more sessions, so equal chefs share a
    rank and leave a gap after it. Views of unknown recipes don't count.
    """
    views = typed_events(activity).where((F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull())
    month = F.trunc(F.to_date("event_timestamp"), "month").alias("month_start")
    viewed = views.select(month, "recipe_id", "session_id").distinct()
    authors = recipes.select(F.col("recipe_id").cast("string").alias("recipe_id"), "chef_id")
    monthly = viewed.join(authors, "recipe_id").select("month_start", "chef_id", "session_id").distinct().groupBy("month_start", "chef_id").agg(F.count("*").alias("viewer_sessions"))
    # Chefs with equal numbers are counted first, so no window holds a month's chefs.
    more = Window.partitionBy("month_start").orderBy(F.desc("viewer_sessions")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = monthly.groupBy("month_start", "viewer_sessions").agg(F.count("*").alias("_chefs")).select(
        "month_start", "viewer_sessions", (F.coalesce(F.sum("_chefs").over(more), F.lit(0)) + 1).cast("int").alias("chef_rank")
    )
    ranked = monthly.join(ranks, ["month_start", "viewer_sessions"]).join(chefs.select("chef_id", "chef_name"), "chef_id", "left")
    return ranked.select("month_start", "chef_id", "chef_name", "viewer_sessions", "chef_rank")


def chef_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    return chef_leaderboard(read_activity(spark, root), read_table(spark, root, "recipe"), read_table(spark, root, "chef_profile"))


def search_term_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return search_term_outcomes(read_activity(spark, root))


def related_recipes_job(spark: SparkSession, root: str) -> DataFrame:
    return related_recipes(read_activity(spark, root))


# Reference SQL (DuckDB), over views named like the input tables.

_PARSED = """parsed AS (
  SELECT DISTINCT session_id, event_timestamp, event_details,
         CASE WHEN json_valid(event_details) AND json_type(event_details) = 'OBJECT' AND json_type(event_details, '$.event') = 'VARCHAR'
              THEN event_details END AS doc
  FROM website_activity
)"""

SEARCH_TERM_OUTCOMES_SQL = f"""WITH {_PARSED},
events AS (
  SELECT session_id, event_timestamp AS t, json_extract_string(doc, '$.event') AS kind,
         CASE WHEN json_type(doc, '$.query') = 'VARCHAR' THEN lower(trim(json_extract_string(doc, '$.query'))) END AS search_text
  FROM parsed WHERE doc IS NOT NULL
),
instants AS (
  SELECT session_id, t, bool_or(kind = 'search') AS s, bool_or(kind = 'view_recipe') AS v
  FROM events WHERE kind IN ('search', 'view_recipe') GROUP BY ALL
),
next AS (
  SELECT session_id, t,
         min(t) FILTER (s) OVER w AS next_search, min(t) FILTER (v) OVER w AS next_view
  FROM instants WINDOW w AS (PARTITION BY session_id ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT search_text, count(*) AS search_count,
       count(*) FILTER (next_view IS NOT NULL AND (next_search IS NULL OR next_view <= next_search)) AS answered_count,
       answered_count / search_count AS answered_share
FROM events JOIN next USING (session_id, t)
WHERE kind = 'search' AND search_text IS NOT NULL GROUP BY search_text"""

RELATED_RECIPES_SQL = f"""WITH {_PARSED},
viewed AS (
  SELECT DISTINCT session_id, json_extract_string(doc, '$.recipe_id') AS recipe_id
  FROM parsed WHERE json_extract_string(doc, '$.event') = 'view_recipe' AND json_extract_string(doc, '$.recipe_id') IS NOT NULL
),
pairs AS (
  SELECT a.recipe_id, b.recipe_id AS related_recipe_id, count(*) AS shared_sessions
  FROM viewed a JOIN viewed b ON a.session_id = b.session_id AND a.recipe_id <> b.recipe_id GROUP BY ALL
)
SELECT recipe_id, CAST(row_number() OVER (PARTITION BY recipe_id ORDER BY shared_sessions DESC, related_recipe_id) AS INTEGER) AS related_rank,
       related_recipe_id, shared_sessions
FROM pairs QUALIFY related_rank <= 10"""

CHEF_LEADERBOARD_SQL = f"""WITH {_PARSED},
viewed AS (
  SELECT DISTINCT CAST(date_trunc('month', event_timestamp) AS DATE) AS month_start, r.chef_id, session_id
  FROM parsed JOIN recipe r ON json_extract_string(doc, '$.recipe_id') = CAST(r.recipe_id AS VARCHAR)
  WHERE json_extract_string(doc, '$.event') = 'view_recipe'
),
monthly AS (SELECT month_start, chef_id, count(*) AS viewer_sessions FROM viewed GROUP BY ALL)
SELECT month_start, chef_id, chef_name, viewer_sessions,
       CAST(rank() OVER (PARTITION BY month_start ORDER BY viewer_sessions DESC) AS INTEGER) AS chef_rank
FROM monthly LEFT JOIN chef_profile USING (chef_id)"""
