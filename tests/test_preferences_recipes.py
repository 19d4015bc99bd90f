import pytest

from larder.plans import preferences, recipes
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (preferences.exact_three_tags_job, preferences.EXACT_THREE_TAGS_SQL),
    (preferences.exact_three_active_tags_job, preferences.EXACT_THREE_ACTIVE_TAGS_SQL),
    (preferences.customer_preferences_wide_job, preferences.CUSTOMER_PREFERENCES_WIDE_SQL),
    (preferences.preference_counts_job, preferences.PREFERENCE_COUNTS_SQL),
    (preferences.duplicate_tags_report_job, preferences.DUPLICATE_TAGS_REPORT_SQL),
    (preferences.recipe_tag_demand_job, preferences.RECIPE_TAG_DEMAND_SQL),
    (preferences.suggested_recipe_job, preferences.SUGGESTED_RECIPE_SQL),
    (recipes.recipe_list_elements_job, recipes.RECIPE_LIST_ELEMENTS_SQL),
    (recipes.shopping_list_job, recipes.SHOPPING_LIST_SQL),
    (recipes.shopping_list_all_chefs_job, recipes.SHOPPING_LIST_ALL_CHEFS_SQL),
    (recipes.recipe_tag_first_recipe_job, recipes.RECIPE_TAG_FIRST_RECIPE_SQL),
    (recipes.recipe_search_any_step_job, recipes.RECIPE_SEARCH_ANY_STEP_SQL),
    (recipes.recipe_search_same_step_job, recipes.RECIPE_SEARCH_SAME_STEP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)
