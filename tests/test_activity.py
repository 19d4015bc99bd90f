import pytest

from larder.plans import activity
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (activity.ingest_website_activity_job, activity.INGEST_WEBSITE_ACTIVITY_SQL),
    (activity.session_summary_job, activity.SESSION_SUMMARY_SQL),
    (activity.daily_unique_sessions_job, activity.DAILY_UNIQUE_SESSIONS_SQL),
    (activity.searches_before_view_job, activity.SEARCHES_BEFORE_VIEW_SQL),
    (activity.search_view_pairs_job, activity.SEARCH_VIEW_PAIRS_SQL),
    (activity.recipe_views_by_day_job, activity.RECIPE_VIEWS_BY_DAY_SQL),
    (activity.most_viewed_recipe_by_day_job, activity.MOST_VIEWED_RECIPE_BY_DAY_SQL),
    (activity.event_type_daily_counts_job, activity.EVENT_TYPE_DAILY_COUNTS_SQL),
    (activity.daily_sessions_by_position_job, activity.DAILY_SESSIONS_BY_POSITION_SQL),
    (activity.daily_sessions_by_pairs_job, activity.DAILY_SESSIONS_BY_PAIRS_SQL),
    (activity.recipe_save_rate_job, activity.RECIPE_SAVE_RATE_SQL),
    (activity.recipe_popularity_trend_job, activity.RECIPE_POPULARITY_TREND_SQL),
    (activity.session_funnel_by_day_job, activity.SESSION_FUNNEL_BY_DAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql, ordered="ORDER BY t.session_date" in sql or "ORDER BY k.session_date" in sql)
