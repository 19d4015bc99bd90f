"""Approximate reports against exact answers computed by DuckDB over the same files."""

import pytest

from larder.plans import approx
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, run_sql

_PARSED = """WITH raw_json AS (
  SELECT session_id, event_timestamp, CASE WHEN json_valid(event_details) THEN CAST(event_details AS JSON) END AS j
  FROM website_activity
)"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_daily_active_sessions_within_five_percent(spark, scale):
    folder = data_dir(scale)
    _, exact = run_sql(folder, "SELECT CAST(event_timestamp AS DATE), count(DISTINCT session_id) FROM website_activity GROUP BY 1")
    got = {r[0]: r[1] for r in approx.approx_daily_active_sessions_job(spark, folder).collect()}
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recipe_viewers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    _, exact = run_sql(
        folder,
        f"""{_PARSED}
        SELECT json_extract_string(j, '$.recipe_id') AS r, count(DISTINCT session_id) FROM raw_json
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR' AND json_extract_string(j, '$.event') = 'view_recipe'
          AND r IS NOT NULL GROUP BY 1""",
    )
    got = {r[0]: r[1] for r in approx.approx_recipe_viewers_job(spark, folder).collect()}
    assert set(got) == {r for r, _ in exact}
    for recipe, n in exact:
        assert abs(got[recipe] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_session_length_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    _, lengths = run_sql(
        folder,
        """SELECT CAST(min(event_timestamp) AS DATE), (epoch_us(max(event_timestamp)) // 1000000) - (epoch_us(min(event_timestamp)) // 1000000)
        FROM website_activity GROUP BY session_id""",
    )
    by_day = {}
    for day, seconds in lengths:
        by_day.setdefault(day, []).append(seconds)
    rows = approx.approx_session_length_quantiles_job(spark, folder).collect()
    assert {r.session_date for r in rows} == set(by_day)
    for r in rows:
        values = sorted(by_day[r.session_date])
        n = len(values)
        assert r.n_sessions == n
        assert r.median_seconds <= r.p90_seconds
        for value, q in ((r.median_seconds, 0.5), (r.p90_seconds, 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, value
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_viewed_recipes_matches_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(approx.approx_top_viewed_recipes_job(spark, folder), folder, approx.APPROX_TOP_VIEWED_RECIPES_SQL)
