"""Search outcomes and related recipes: reference SQL, and hand-made sessions against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder.operators.neighbours import with_neighbour
from larder.plans import discovery
from larder.sources.tables import SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

START = dt.datetime(2025, 9, 1, 0, 59, 58)
REPORTS = [
    (discovery.search_term_outcomes_job, discovery.SEARCH_TERM_OUTCOMES_SQL),
    (discovery.related_recipes_job, discovery.RELATED_RECIPES_SQL),
    (discovery.chef_leaderboard_job, discovery.CHEF_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", REPORTS, ids=lambda v: getattr(v, "__name__", ""))
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), data_dir(scale), sql)


def activity(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["website_activity"])


def view(recipe):
    return f'{{"event":"view_recipe","recipe_id":"{recipe}"}}'


@pytest.mark.parametrize("later, same", [(False, False), (False, True), (True, False), (True, True)])
def test_neighbour_equals_brute_force(spark, later, same):
    rng = random.Random(later + 2 * same)
    rows = [(g, rng.randrange(120), rng.choice(["a", "b"]), i) for i, g in enumerate(["hot"] * 150 + list("xyz") * 9)]
    df = spark.createDataFrame(rows, "g string, t bigint, kind string, id bigint")
    got = with_neighbour(df, ["g"], "t", {"near": F.when(F.col("kind") == "a", F.col("id"))}, F.floor(F.col("t") / 10), later, same)
    for g, t, _, i, near in map(tuple, got.collect()):
        found = [(u, j) for h, u, k, j in rows if h == g and k == "a" and ((u > t) if later else (u < t)) | (same and u == t)]
        best = min(found, key=lambda f: (f[0], -f[1]))[1] if later and found else max(found)[1] if found else None
        assert near == best, (g, t, i)


def test_search_outcomes_across_hours_and_at_one_instant(spark):
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    search = lambda text: f'{{"event":"search","query":"{text}"}}'
    rows = [
        ("a", at(0), search("Pie")), ("a", at(0), search(" pie ")), ("a", at(7200), view(1)),  # both answered, two hours later
        ("b", at(0), search("soup")), ("b", at(5), search("pie")), ("b", at(5), view(2)),  # the view is as late as the next search
        ("c", at(0), search("soup")), ("c", at(0), view(3)),  # no later view
        ("d", at(0), search("soup")), ("d", at(1), '{"event":"search"}'), ("d", at(2), view(4)),  # a search without text in between
        ("e", at(0), search("")), ("e", at(0), search("")), ("e", at(1), '{"event":"search","query":7}'),
    ]
    got = {r.search_text: (r.search_count, r.answered_count, r.answered_share) for r in discovery.search_term_outcomes(activity(spark, rows)).collect()}
    assert got == {"pie": (3, 2, 2 / 3), "soup": (3, 1, 1 / 3), "": (1, 0, 0.0)}


@pytest.mark.parametrize("long_session", [3, 8, 10_000])
def test_related_recipes_equal_brute_force_with_sessions_of_any_length(spark, long_session):
    rng = random.Random(long_session)
    sessions = {f"s{i}": rng.sample(range(60), rng.randrange(1, 7)) for i in range(120)}
    sessions |= {"bot": range(2500), "bot2": range(0, 2500, 3), "bot3": rng.sample(range(2500), 900)} if long_session < 10 else {"long": range(40)}
    rows = [(s, START, view(r)) for s, recipes in sessions.items() for r in recipes] + [("alone", START, view("only")), ("s1", START, '{"event":"view_recipe"}')]
    shared = defaultdict(Counter)
    for recipes in sessions.values():
        for a in recipes:
            if a % 50 < 12:  # some recipes are enough to compare
                shared[str(a)].update(str(b) for b in recipes if a != b)
    got = defaultdict(list)
    for r in discovery.related_recipes(activity(spark, rows), long_session=long_session).orderBy("related_rank").collect():
        got[r.recipe_id].append((r.related_recipe_id, r.shared_sessions))
    for a, counts in shared.items():
        assert got[a] == sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
    assert "only" not in got


@pytest.mark.parametrize("long_session", [1, 3, 200])
def test_views_without_a_session_id_count_as_one_session_of_any_length(spark, long_session):
    views = [(None, r) for r in "abcde"] + [("s", "a"), ("s", "b"), ("s", "b"), ("t", "a"), ("t", "b"), ("t", "c"), ("t", "d"), ("u", "f")]
    got = discovery.related_recipes(activity(spark, [(s, START, view(r)) for s, r in views]), long_session=long_session).collect()
    assert [(r.related_rank, r.related_recipe_id, r.shared_sessions) for r in sorted(got) if r.recipe_id == "a"] == [(1, "b", 3), (2, "c", 2), (3, "d", 2), (4, "e", 1)]
    assert sorted({r.recipe_id for r in got}) == list("abcde")


def test_text_that_closes_the_parser_s_own_brackets_is_not_an_event(spark):
    # Made-up details that are no JSON documents by themselves.
    bad = ['{"event":"search","query":"x"}],"x":[1', '{"event":"search","query":"x"},"y":{}', '{"event":"search","query":"x"} 1', '[{"event":"search","query":"x"}]']
    good = ['{"event":"search","query":"[x]"}', '{"event":"search","query":"x","tags":[1,2]}']
    rows = [(f"s{i}", START, text) for i, text in enumerate(bad + good)]
    got = discovery.search_term_outcomes(activity(spark, rows)).collect()
    assert sorted((r.search_text, r.search_count) for r in got) == [("[x]", 1), ("x", 1)]


def test_equal_chefs_share_a_rank_and_leave_a_gap(spark):
    recipes = [(r, chef, "dish", *[None] * 7) for r, chef in enumerate(["a", "a", "b", "c", "d"])]
    seen = {"s1": [0, 1, 2, 3], "s2": [0, 2, 3], "s3": [0], "s4": [4], "s5": [99]}
    rows = [(s, START, view(r)) for s, viewed in seen.items() for r in viewed] + [("s1", START, view(0)), ("s6", START, view(" 4"))]
    chefs = spark.createDataFrame([("a", "Ann", None), ("b", "Bo", None), ("c", "Cy", None)], SCHEMAS["chef_profile"])
    got = discovery.chef_leaderboard(activity(spark, rows), spark.createDataFrame(recipes, SCHEMAS["recipe"]), chefs).collect()
    assert sorted((r.chef_rank, r.chef_id, r.chef_name, r.viewer_sessions) for r in got) == [(1, "a", "Ann", 3), (2, "b", "Bo", 2), (2, "c", "Cy", 2), (4, "d", None, 1)]
