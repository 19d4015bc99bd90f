"""Recipes: list elements, shopping lists, tag lookups and the chef recipe search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import strip_quotes
from larder.operators.lists import any_element, cleaned, contains_any, flatten_lists
from larder.session import use_utc
from larder.sources.sinks import write_table
from larder.sources.tables import read_table

# The chef of the single-chef shopping list (chef01@recipes.example).
SHOPPING_CHEF = "26f1c3e1-0538-1b90-f573-8d4cdfb39dc7"
# Chef emails, lower-cased, whose recipes the search covers.
SEARCH_CHEF_EMAILS = [f"chef{i:02d}@recipes.example" for i in range(1, 11)]
RECIPE_COLUMNS = [
    "recipe_id", "chef_id", "recipe_name", "minutes", "step_count", "ingredient_count",
    "ingredients", "steps", "tag_list", "description",
]


def recipe_list_elements(recipes: DataFrame) -> DataFrame:
    """One row per element of each recipe's ingredient, step and tag lists, with its position from 0."""
    return flatten_lists(recipes, ["recipe_id"], ["ingredients", "steps", "tag_list"])


def ingredient_counts(recipes: DataFrame, by_chef: bool) -> DataFrame:
    """Occurrences of each ingredient (double quotes removed, otherwise as stored)."""
    keys = ["chef_id"] if by_chef else []
    items = recipes.select(*keys, F.explode("ingredients").alias("_item"))
    return items.groupBy(*keys, strip_quotes(F.col("_item")).alias("ingredient")).agg(F.count(F.lit(1)).alias("count_of_recipes"))


def shopping_list(recipes: DataFrame, chef_id: str = SHOPPING_CHEF) -> DataFrame:
    """Count of each ingredient over one chef's recipes; a repeated ingredient counts each time."""
    return ingredient_counts(recipes.where(F.col("chef_id") == chef_id), by_chef=False)


def shopping_list_all_chefs(recipes: DataFrame) -> DataFrame:
    """Ingredient occurrence counts for every chef at once."""
    return ingredient_counts(recipes, by_chef=True)


def recipe_tag_first_recipe(recipes: DataFrame) -> DataFrame:
    """For each cleaned tag (lower-cased, trimmed, quotes removed): the lowest recipe id and its name."""
    tags = recipes.select("recipe_id", F.explode("tag_list").alias("_tag")).where(F.col("_tag").isNotNull())
    first = tags.groupBy(strip_quotes(F.trim(F.lower(F.col("_tag")))).alias("recipe_tag")).agg(
        F.min("recipe_id").alias("first_recipe_id")
    )
    # One row per distinct tag: a hash aggregate of ids, then the names of just those recipes.
    names = recipes.select(F.col("recipe_id").alias("first_recipe_id"), "recipe_name")
    return first.join(names, "first_recipe_id").select("recipe_tag", "first_recipe_id", "recipe_name")


def _search(recipes: DataFrame, chefs: DataFrame, same_step: bool, emails=SEARCH_CHEF_EMAILS) -> DataFrame:
    def bakes(step):
        return contains_any(cleaned(step), ["bake", "oven"])

    def calm(step):
        return ~contains_any(cleaned(step), ["boil", "stove"])

    if same_step:
        step_test = any_element(F.col("steps"), lambda s: bakes(s) & calm(s))
    else:
        step_test = any_element(F.col("steps"), bakes) & any_element(F.col("steps"), calm)
    picked = recipes.where(
        (F.col("step_count") <= 11)
        & (F.col("minutes") < 60)
        & (F.col("ingredient_count") < 10)
        & any_element(F.col("ingredients"), lambda x: contains_any(cleaned(x), ["cheese", "onion"]))
        & any_element(F.col("tag_list"), lambda t: F.trim(strip_quotes(t)) == "main-ingredient")
        & step_test
    )
    listed = chefs.where(F.lower(F.col("chef_email")).isin(emails)).select("chef_id", "chef_name", "chef_email")
    return picked.join(listed, "chef_id")


def recipe_search_any_step(recipes: DataFrame, chefs: DataFrame) -> DataFrame:
    """Quick cheese or onion main-ingredient recipes by the listed chefs that bake.

    Some step must bake (bake or oven) and some step, possibly another, must
    avoid boiling and the stove. Every recipe column plus the chef's name and email.
    """
    return _search(recipes, chefs, same_step=False).select(*RECIPE_COLUMNS, "chef_name", "chef_email")


def recipe_search_same_step(recipes: DataFrame, chefs: DataFrame) -> DataFrame:
    """As :func:`recipe_search_any_step`, but one step must both bake and avoid boiling and the stove."""
    return _search(recipes, chefs, same_step=True).select(*RECIPE_COLUMNS)


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def recipe_list_elements_job(spark: SparkSession, root: str) -> DataFrame:
    (recipes,) = _read(spark, root, "recipe")
    return write_table(recipe_list_elements(recipes), spark, root, "recipe_list_elements")


def shopping_list_job(spark: SparkSession, root: str) -> DataFrame:
    return shopping_list(*_read(spark, root, "recipe")).orderBy(F.col("ingredient").asc_nulls_last())


def shopping_list_all_chefs_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the list with a folder for each chef, so that a reader of one chef opens no other's files."""
    (recipes,) = _read(spark, root, "recipe")
    return write_table(shopping_list_all_chefs(recipes).repartition("chef_id"), spark, root, "shopping_list_by_chef", partition_by=["chef_id"])


def recipe_tag_first_recipe_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_tag_first_recipe(*_read(spark, root, "recipe"))


def recipe_search_any_step_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_search_any_step(*_read(spark, root, "recipe", "chef_profile"))


def recipe_search_same_step_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_search_same_step(*_read(spark, root, "recipe", "chef_profile"))


# Reference SQL (DuckDB), over views named like the input tables.

RECIPE_LIST_ELEMENTS_SQL = """SELECT recipe_id, 'ingredients' AS list_name, CAST(i - 1 AS INTEGER) AS element_index, ingredients[i] AS element
FROM recipe, range(1, len(ingredients) + 1) AS t(i)
UNION ALL
SELECT recipe_id, 'steps', CAST(i - 1 AS INTEGER), steps[i] FROM recipe, range(1, len(steps) + 1) AS t(i)
UNION ALL
SELECT recipe_id, 'tag_list', CAST(i - 1 AS INTEGER), tag_list[i] FROM recipe, range(1, len(tag_list) + 1) AS t(i)"""

SHOPPING_LIST_SQL = f"""SELECT replace(x.item, '"', '') AS ingredient, count(*) AS count_of_recipes
FROM recipe r, unnest(r.ingredients) AS x(item)
WHERE r.chef_id = '{SHOPPING_CHEF}'
GROUP BY 1 ORDER BY 1"""

SHOPPING_LIST_ALL_CHEFS_SQL = """SELECT r.chef_id, replace(x.item, '"', '') AS ingredient, count(*) AS count_of_recipes
FROM recipe r, unnest(r.ingredients) AS x(item)
GROUP BY 1, 2"""

RECIPE_TAG_FIRST_RECIPE_SQL = """SELECT replace(trim(lower(x.tag)), '"', '') AS recipe_tag, min(r.recipe_id) AS first_recipe_id,
       arg_min(r.recipe_name, r.recipe_id) AS recipe_name
FROM recipe r, unnest(r.tag_list) AS x(tag)
WHERE x.tag IS NOT NULL GROUP BY 1"""


def _has(items: str, test: str) -> str:
    return f"coalesce(len(list_filter({items}, lambda x: x IS NOT NULL AND coalesce({test}, false))) > 0, false)"


_CLEAN = "lower(trim(replace(x, '\"', '')))"
_BAKES = f"(contains({_CLEAN}, 'bake') OR contains({_CLEAN}, 'oven'))"
_CALM = f"NOT (contains({_CLEAN}, 'boil') OR contains({_CLEAN}, 'stove'))"
_EMAILS = ", ".join(f"'{e}'" for e in SEARCH_CHEF_EMAILS)
_COMMON = f"""r.step_count <= 11 AND r.minutes < 60 AND r.ingredient_count < 10
  AND lower(c.chef_email) IN ({_EMAILS})
  AND {_has('r.ingredients', f"(contains({_CLEAN}, 'cheese') OR contains({_CLEAN}, 'onion'))")}
  AND {_has('r.tag_list', "trim(replace(x, '\"', '')) = 'main-ingredient'")}"""

RECIPE_SEARCH_ANY_STEP_SQL = f"""SELECT r.*, c.chef_name, c.chef_email
FROM recipe r JOIN chef_profile c ON c.chef_id = r.chef_id
WHERE {_COMMON}
  AND {_has('r.steps', _BAKES)} AND {_has('r.steps', _CALM)}"""

RECIPE_SEARCH_SAME_STEP_SQL = f"""SELECT r.*
FROM recipe r JOIN chef_profile c ON c.chef_id = r.chef_id
WHERE {_COMMON}
  AND {_has('r.steps', f'({_BAKES} AND {_CALM})')}"""
