"""Reports over many events shuffle them as seldom as their results allow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions.times import epoch_micros
from larder.operators.numbering import count_strictly_earlier
from larder.plans import activity, discovery
from larder.sources.tables import SCHEMAS

START = dt.datetime(2025, 9, 1)


@pytest.fixture
def events(spark):
    # Made-up site events for the test: two searches and a view for each session, a copy of each, and an unusable text.
    texts = ['{"event":"search","query":"Pie"}', '{"event":"search"}', '{"event":"view_recipe","recipe_id":"7"}', "{broken"]
    rows = [(f"s{n}", START + dt.timedelta(minutes=n + i), text) for n in range(50) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows * 2, SCHEMAS["website_activity"])


def _plan_after(df):
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_only_unusable_rows_are_shuffled_for_the_quarantine(events):
    valid, quarantined = activity.ingest_events(events)
    assert (valid.count(), quarantined.count()) == (150, 50)
    plan = quarantined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Generate")


def test_earlier_searches_are_counted_on_the_rows_of_one_shuffle(events):
    distinct = activity.distinct_typed_events(events).withColumn("_at", epoch_micros(F.col("event_timestamp")))
    hour = activity.hour_bucket(F.col("event_timestamp"))
    counted = count_strictly_earlier(distinct, ["session_id"], "_at", F.col("event_type") == "search", hour, "n")
    rows, plan = _plan_after(counted.where("event_type = 'view_recipe'"))
    assert [r.n for r in rows] == [2] * 50
    assert "ReusedExchange" in plan


def test_searches_before_views_and_their_bucket_totals_share_the_dealt_rows(events):
    rows, plan = _plan_after(activity.search_view_pairs(events))
    assert [r.search_count for r in rows] == [2] * 50
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert len(reused) == 1 and "REPARTITION_BY_COL" in reused[0]


def test_events_before_a_view_are_numbered_on_the_rows_of_one_shuffle(events):
    rows, plan = _plan_after(activity.searches_before_view(events))
    assert sorted(r.search_count for r in rows) == [4] * 50 + [5] * 50
    assert "ReusedExchange" in plan


def test_search_outcomes_parse_and_shuffle_events_once(events):
    rows, plan = _plan_after(discovery.search_term_outcomes(events))
    assert [(r.search_text, r.search_count, r.answered_count) for r in rows] == [("pie", 50, 0)]
    assert "ReusedExchange" in plan and plan.count("Scan ") == 1


def test_related_recipes_parse_and_shuffle_views_once(spark):
    # Made-up views for the test: every session views three recipes, and one session views twelve.
    views = [(f"s{n}", START, n + i) for n in range(10) for i in range(3)] + [("long", START, i) for i in range(12)]
    rows = [(s, at, f'{{"event":"view_recipe","recipe_id":"{r}"}}') for s, at, r in views]
    related, plan = _plan_after(discovery.related_recipes(spark.createDataFrame(rows, SCHEMAS["website_activity"]), long_session=5))
    assert len(related) == 12 * 10
    assert plan.count("Scan ") == 1
