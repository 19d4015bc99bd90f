"""Survey food preferences: ranked tags as columns, counts, and a suggested recipe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import lower_key, strip_quotes
from larder.operators.bounded import broadcast_checked
from larder.operators.places import clean_city_lookup, geocode
from larder.operators.ranking import pivot_positions, top_n_per_group
from larder.plans import sql_parts as q
from larder.plans.places import current_customers, preference_counts
from larder.plans.recipes import recipe_tag_first_recipe
from larder.session import use_utc
from larder.sources.tables import read_table

def _tag_order() -> list:
    """Raw tag text ascending in binary order, NULL text last, then tag id."""
    return [F.col("tag_property").asc_nulls_last(), F.col("tag_id").asc()]


def _three_active(survey: DataFrame) -> DataFrame:
    """Customers with exactly three active survey rows (copies count; NULL is not active)."""
    return (
        survey.groupBy("customer_id")
        .agg(F.count(F.when(F.col("is_active"), 1)).alias("_active"))
        .where(F.col("_active") == 3)
        .select("customer_id")
    )


def exact_three_tags(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """For customers with exactly three active rows: their first three tags over *all* their rows, raw text.

    Every row is ranked, active or not, so an inactive tag can displace an
    active one; :func:`exact_three_active_tags` ranks only the active rows.
    Unknown tags are not ranked; a customer with fewer known tags gets NULLs.
    """
    three = _three_active(survey)
    rows = survey.join(three, "customer_id", "left_semi").join(tags, "tag_id")
    ranked = top_n_per_group(rows, ["customer_id"], _tag_order(), 3, "position")
    named = pivot_positions(ranked, ["customer_id"], "position", "tag_property", ["tag1", "tag2", "tag3"])
    return three.join(named, "customer_id", "left")


def exact_three_active_tags(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """As :func:`exact_three_tags`, ranking and returning only the three active rows."""
    active = survey.where(F.col("is_active")).join(_three_active(survey), "customer_id", "left_semi")
    rows = active.join(tags, "tag_id", "left")
    ranked = top_n_per_group(rows, ["customer_id"], _tag_order(), 3, "position")
    return pivot_positions(ranked, ["customer_id"], "position", "tag_property", ["tag1", "tag2", "tag3"])


def customer_preferences_wide(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Each customer's first three active preferences by raw tag text, returned trimmed and lower-cased."""
    rows = survey.where(F.col("is_active")).join(tags, "tag_id")
    ranked = top_n_per_group(rows, ["customer_id"], _tag_order(), 3, "position").withColumn(
        "pref", lower_key(F.col("tag_property"))
    )
    return pivot_positions(ranked, ["customer_id"], "position", "pref", ["food_pref_1", "food_pref_2", "food_pref_3"])


def recipe_tag_demand(survey: DataFrame, tags: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per cleaned tag: customers who prefer it and recipes that carry it, 0 where a side lacks it."""
    preferred = survey.where("is_active").join(tags, "tag_id").select(lower_key(F.col("tag_property")).alias("tag"), "customer_id").distinct()
    carried = recipes.select("recipe_id", F.explode("tag_list").alias("tag")).select(strip_quotes(lower_key(F.col("tag"))).alias("tag"), "recipe_id").distinct()
    count = lambda rows, name: rows.where("tag IS NOT NULL").groupBy("tag").agg(F.count("*").alias(name))
    both = count(preferred, "customer_count").join(count(carried, "recipe_count"), "tag", "full")
    return both.select("tag", F.coalesce("customer_count", F.lit(0)).alias("customer_count"), F.coalesce("recipe_count", F.lit(0)).alias("recipe_count"))


def duplicate_tags_report(tags: DataFrame) -> DataFrame:
    """Cleaned tag texts held by several tag ids."""
    return (
        tags.where(F.col("tag_property").isNotNull())
        .groupBy(lower_key(F.col("tag_property")).alias("clean_tag"))
        .agg(
            F.count(F.lit(1)).alias("tag_count"),
            F.min("tag_id").alias("kept_tag_id"),
            F.count_distinct("tag_property").alias("raw_variants"),
        )
        .where(F.col("tag_count") > 1)
    )


def suggested_recipe(
    customer_data: DataFrame, cities: DataFrame, survey: DataFrame, tags: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Locatable customers' top three preferences and the first recipe carrying the top one.

    Location is only an eligibility test (a semi join), so several matching
    places never repeat a customer. Without a recipe for the first preference
    the customer has no row; later preferences are not tried.
    """
    current = current_customers(customer_data)
    located = geocode(current.select("customer_id", "customer_city", "customer_state"), "customer_city", "customer_state", clean_city_lookup(cities))
    eligible = current.select("customer_id", "email", "first_name").join(located.select("customer_id"), "customer_id", "left_semi")
    # Few tags are the first preference of very many customers, so the recipes go to the customers while they are few enough.
    first_recipes, _ = broadcast_checked(
        recipe_tag_first_recipe(recipes).select(F.col("recipe_tag").alias("food_pref_1"), F.col("recipe_name").alias("suggested_recipe"))
    )
    return (
        eligible.join(customer_preferences_wide(survey, tags), "customer_id")
        .join(first_recipes, "food_pref_1")
        .select("customer_id", "email", "first_name", "food_pref_1", "food_pref_2", "food_pref_3", "suggested_recipe")
    )


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def exact_three_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_three_tags(*_read(spark, root, "customer_survey", "recipe_tags"))


def exact_three_active_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_three_active_tags(*_read(spark, root, "customer_survey", "recipe_tags"))


def customer_preferences_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_preferences_wide(*_read(spark, root, "customer_survey", "recipe_tags"))


def preference_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return preference_counts(*_read(spark, root, "customer_survey"))


def duplicate_tags_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_tags_report(*_read(spark, root, "recipe_tags"))


def recipe_tag_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_tag_demand(*(read_table(spark, root, name) for name in ("customer_survey", "recipe_tags", "recipe")))


def suggested_recipe_job(spark: SparkSession, root: str) -> DataFrame:
    report = suggested_recipe(*_read(spark, root, "customer_data", "us_cities", "customer_survey", "recipe_tags", "recipe"))
    return report.orderBy(F.col("email").asc_nulls_last())


# Reference SQL (DuckDB), over views named like the input tables.

_THREE = "three AS (SELECT customer_id FROM customer_survey GROUP BY 1 HAVING count(*) FILTER (WHERE is_active) = 3)"


def _pivot(source: str, value: str, names: tuple[str, str, str]) -> str:
    cols = ", ".join(f"max({value}) FILTER (WHERE position = {i + 1}) AS {n}" for i, n in enumerate(names))
    return f"SELECT customer_id, {cols} FROM {source} GROUP BY customer_id"


RECIPE_TAG_DEMAND_SQL = """WITH preferred AS (
  SELECT lower(trim(t.tag_property, ' ')) AS tag, count(DISTINCT s.customer_id) AS n
  FROM customer_survey s JOIN recipe_tags t ON t.tag_id = s.tag_id WHERE s.is_active AND t.tag_property IS NOT NULL GROUP BY 1
),
carried AS (
  SELECT replace(lower(trim(x.item, ' ')), '"', '') AS tag, count(DISTINCT recipe_id) AS n
  FROM recipe, unnest(tag_list) AS x(item) WHERE x.item IS NOT NULL GROUP BY 1
)
SELECT coalesce(p.tag, c.tag) AS tag, coalesce(p.n, 0) AS customer_count, coalesce(c.n, 0) AS recipe_count
FROM preferred p FULL JOIN carried c ON c.tag = p.tag"""

EXACT_THREE_TAGS_SQL = f"""WITH {_THREE},
ranked AS (
  SELECT s.customer_id, t.tag_property,
         row_number() OVER (PARTITION BY s.customer_id ORDER BY t.tag_property NULLS LAST, t.tag_id) AS position
  FROM customer_survey s JOIN recipe_tags t ON t.tag_id = s.tag_id
  WHERE s.customer_id IN (SELECT customer_id FROM three)
),
named AS ({_pivot('ranked', 'tag_property', ('tag1', 'tag2', 'tag3'))})
SELECT t.customer_id, n.tag1, n.tag2, n.tag3 FROM three t LEFT JOIN named n ON n.customer_id = t.customer_id"""

EXACT_THREE_ACTIVE_TAGS_SQL = f"""WITH {_THREE},
ranked AS (
  SELECT s.customer_id, t.tag_property,
         row_number() OVER (PARTITION BY s.customer_id ORDER BY t.tag_property NULLS LAST, s.tag_id) AS position
  FROM customer_survey s LEFT JOIN recipe_tags t ON t.tag_id = s.tag_id
  WHERE s.is_active AND s.customer_id IN (SELECT customer_id FROM three)
)
{_pivot('ranked', 'tag_property', ('tag1', 'tag2', 'tag3'))}"""

_PREFS_RANKED = """prefs_ranked AS (
  SELECT s.customer_id, lower(trim(t.tag_property)) AS pref,
         row_number() OVER (PARTITION BY s.customer_id ORDER BY t.tag_property NULLS LAST, t.tag_id) AS position
  FROM customer_survey s JOIN recipe_tags t ON t.tag_id = s.tag_id
  WHERE s.is_active
)"""

CUSTOMER_PREFERENCES_WIDE_SQL = f"""WITH {_PREFS_RANKED}
{_pivot('prefs_ranked', 'pref', ('food_pref_1', 'food_pref_2', 'food_pref_3'))}"""

PREFERENCE_COUNTS_SQL = """SELECT customer_id, count(*) AS food_pref_count FROM customer_survey WHERE is_active GROUP BY 1"""

DUPLICATE_TAGS_REPORT_SQL = """SELECT lower(trim(tag_property)) AS clean_tag, count(*) AS tag_count, min(tag_id) AS kept_tag_id,
       count(DISTINCT tag_property) AS raw_variants
FROM recipe_tags WHERE tag_property IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

SUGGESTED_RECIPE_SQL = f"""WITH {q.CURRENT_CUSTOMERS}, {q.CLEAN_CITIES}, {_PREFS_RANKED},
prefs AS ({_pivot('prefs_ranked', 'pref', ('food_pref_1', 'food_pref_2', 'food_pref_3'))}),
located AS (
  SELECT DISTINCT c.customer_id FROM current_customers c JOIN clean_cities k
    ON lower(trim(c.customer_city)) = k.match_city AND lower(trim(c.customer_state)) = k.match_state
  WHERE {q.has_point('k.geo_location')}
),
tagged AS (
  SELECT replace(lower(trim(t.tag)), '"', '') AS recipe_tag, r.recipe_id, r.recipe_name
  FROM recipe r, unnest(r.tag_list) AS t(tag) WHERE t.tag IS NOT NULL
),
first_recipe AS (SELECT recipe_tag, arg_min(recipe_name, recipe_id) AS recipe_name FROM tagged GROUP BY 1)
SELECT c.customer_id, c.email, c.first_name, p.food_pref_1, p.food_pref_2, p.food_pref_3, f.recipe_name AS suggested_recipe
FROM current_customers c
JOIN located l ON l.customer_id = c.customer_id
JOIN prefs p ON p.customer_id = c.customer_id
JOIN first_recipe f ON f.recipe_tag = p.food_pref_1
ORDER BY c.email"""
