"""Frequent view paths against every path that short made-up sessions hold."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import pytest

from larder.plans.paths import recipe_view_paths, recipe_view_paths_job
from larder.sources.tables import SCHEMAS
from tests.conftest import data_dir

START = dt.datetime(2025, 9, 1)


def follows(views, path):
    at = START - dt.timedelta(1)
    for recipe in path:
        at = min((t for t, r in views if r == recipe and t > at), default=None)
        if at is None:
            return False
    return True


def test_equals_brute_force(spark):
    rng = random.Random(12)
    sessions = {f"s{i}": [(START + dt.timedelta(seconds=rng.randint(0, 8)), rng.choice("aabcde")) for _ in range(rng.randint(1, 7))] for i in range(60)}
    rows = [(s, t, f'{{"event":"view_recipe","recipe_id":"{r}"}}') for s, views in sessions.items() for t, r in views]
    other = [("s1", START, None), ("s1", START, '{"event":"search"}'), ("s2", START, '{"event":"view_recipe"}'), (None, START, rows[0][2])]
    fields = SCHEMAS["website_activity"].fieldNames()
    made = [{"session_id": s, "event_timestamp": t, "event_details": d} for s, t, d in rows + rows[:9] + other]
    activity = spark.createDataFrame([tuple(m.get(f) for f in fields) for m in made], SCHEMAS["website_activity"])
    want = Counter(p for v in sessions.values() for n in range(2, 6) for p in permutations("abcde", n) if follows(v, p))
    for share, least in ((0.005, 2), (0.1, 6)):
        got = {tuple(r.path): r.session_count for r in recipe_view_paths(activity, min_share=share).collect()}
        assert got == {p: n for p, n in want.items() if n >= least}
    assert recipe_view_paths(activity.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parts_of_a_path_are_listed_with_at_least_its_sessions(spark, scale):
    found = {tuple(r.path): r.session_count for r in recipe_view_paths_job(spark, data_dir(scale)).collect()}
    for path, n in found.items():
        assert n >= 2 and len(set(path)) == len(path)
        assert len(path) == 2 or all(found[path[:i] + path[i + 1 :]] >= n for i in range(len(path)))
