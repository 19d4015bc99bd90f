"""Small hand-built inputs for the rules each report must get right.

All names, ids, emails and places below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M, great_circle_metres, great_circle_miles
from larder.functions.times import whole_seconds_between
from larder.operators.nearest import with_best_site
from larder.operators.places import clean_city_lookup, geocode
from larder.plans import activity, fulfilment, grocery, places, preferences, recipes
from larder.sources.tables import SCHEMAS

DEG_PER_MILE = 1609 / (EARTH_RADIUS_M * 3.141592653589793 / 180)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def ts(seconds, micros=0):
    return dt.datetime(2025, 9, 1, 12, 0, 0) + dt.timedelta(seconds=seconds, microseconds=micros)


def test_distance_constants(spark):
    df = spark.createDataFrame(
        [((0.0, 0.0), (0.0, 1.0)), ((10.0, 20.0), (10.0, 20.0)), ((0.0, 0.0), None)],
        "a struct<lat:double,lon:double>, b struct<lat:double,lon:double>",
    )
    rows = df.select(great_circle_metres(F.col("a"), F.col("b")).alias("m"), great_circle_miles(F.col("a"), F.col("b")).alias("mi")).collect()
    assert round(rows[0].m, 2) == 111195.08
    assert round(rows[0].mi, 2) == 69.11
    assert rows[1].m == 0.0
    assert rows[2].m is None


def test_rounding_before_ranking_changes_the_winner(spark):
    sites = spark.createDataFrame(
        [(1, (0.0, 10.004 * DEG_PER_MILE)), (2, (0.0, 10.001 * DEG_PER_MILE)), (3, None)],
        "site_id bigint, p struct<lat:double,lon:double>",
    )
    points = spark.createDataFrame([((0.0, 0.0),)], "p struct<lat:double,lon:double>")
    raw = with_best_site(points, "p", sites, "site_id", "p", "miles", None).first()
    rounded = with_best_site(points, "p", sites, "site_id", "p", "miles", 2).first()
    assert raw.site_id == 2
    assert rounded.site_id == 1 and rounded.distance == 10.0


def test_lookup_keeps_lowest_id_and_matches_trimmed_text(spark):
    cities = table(spark, "us_cities", [(7, "Gary", "IN", (41.6, -87.3)), (3, "Gary", "IN", (41.5, -87.4))])
    lookup = clean_city_lookup(cities)
    assert [(r.city_id, r.match_city) for r in lookup.collect()] == [(3, "gary")]
    rows = spark.createDataFrame([(1, " gary ", "in ")], "id bigint, city string, state string")
    assert [r.city_id for r in geocode(rows, "city", "state", lookup).collect()] == [3]


def _stores(spark):
    return table(spark, "grocery_stores", [(1, "North", (41.0, -88.0)), (2, "South", (40.0, -88.0)), (3, "Shut", None)])


def test_home_away_shares(spark):
    customers = table(spark, "grocery_customers", [(10, (41.0, -88.0)), (11, (41.0, -88.0))])
    purchases = table(
        spark,
        "grocery_purchases",
        [
            (1, 10, 1, Decimal("100.00"), Decimal("20.00"), ts(0)),
            (2, 10, None, Decimal("100.00"), Decimal("30.00"), ts(1)),
            (3, 11, 1, Decimal("0.00"), Decimal("0.00"), ts(2)),
        ],
    )
    rows = {r.customer_id: r for r in grocery.home_away_spend(customers, _stores(spark), purchases).collect()}
    assert (rows[10].home_store_specialty_percent, rows[10].away_store_specialty_percent, rows[10].non_specialty_spend_percent) == (10.0, 15.0, 75.0)
    assert rows[11].home_store_specialty_percent is None and rows[11].non_specialty_spend_percent is None


def test_reconciliation_shows_spend_of_unknown_customer(spark):
    customers = table(spark, "grocery_customers", [(10, (41.0, -88.0))])
    purchases = table(
        spark,
        "grocery_purchases",
        [(1, 10, 1, Decimal("5.00"), None, ts(0)), (2, 99, 1, Decimal("7.00"), None, ts(1))],
    )
    report = grocery.home_away_spend(customers, _stores(spark), purchases)
    assert sorted(r.total_spend for r in grocery.spend_reconciliation(purchases, report).collect()) == [Decimal("5.00"), Decimal("12.00")]


def test_three_tags_ranks_inactive_rows_unless_asked_not_to(spark):
    tags = table(spark, "recipe_tags", [(1, "a"), (2, "b"), (3, "c"), (4, "d")])
    survey = table(spark, "customer_survey", [(5, 1, False), (5, 2, True), (5, 3, True), (5, 4, True)])
    assert preferences.exact_three_tags(survey, tags).first()[1:] == ("a", "b", "c")
    assert preferences.exact_three_active_tags(survey, tags).first()[1:] == ("b", "c", "d")


def _customers(spark, rows):
    return table(spark, "customer_data", [(cid, "Ana", "Lee", f"c{cid}@example.test", city, state, ts(0)) for cid, city, state in rows])


def test_suggested_recipe_once_per_customer_and_only_for_the_first_preference(spark):
    cities = table(spark, "us_cities", [(1, "Springfield", "IL", (39.8, -89.6)), (2, "springfield", "IL", (39.7, -89.7))])
    customers = _customers(spark, [(1, "Springfield", "IL"), (2, "Springfield", "IL")])
    tags = table(spark, "recipe_tags", [(1, " Z"), (2, "a"), (4, "Bread")])
    survey = table(spark, "customer_survey", [(1, 1, True), (1, 2, True), (2, 4, True), (2, 2, True)])
    recipe_rows = [
        (100, "chef", "Zesty Soup", 10, 1, 1, [], [], ['"z"'], None),
        (101, "chef", "Apple Pie", 10, 1, 1, [], [], ["a"], None),
    ]
    recipe_df = table(spark, "recipe", recipe_rows)
    rows = preferences.suggested_recipe(customers, cities, survey, tags, recipe_df).collect()
    assert [(r.customer_id, r.food_pref_1, r.food_pref_2, r.food_pref_3, r.suggested_recipe) for r in rows] == [
        (1, "z", "a", None, "Zesty Soup")
    ]


def test_recipe_search_step_tests(spark):
    chefs = table(spark, "chef_profile", [("c1", "One", "Chef01@Recipes.Example")])
    base = dict(minutes=30, step_count=2, ingredient_count=3, ingredients=["Cheddar Cheese"], description=None)
    rows = [
        (1, "c1", "boil then bake", base["minutes"], 2, 3, base["ingredients"], ["boil then bake", "serve"], ["main-ingredient"], None),
        (2, "c1", "water then bake", base["minutes"], 2, 3, base["ingredients"], ["boil water", "bake"], ["main-ingredient", ' "main-ingredient" '], None),
        (3, "c1", "no list", base["minutes"], 2, 3, base["ingredients"], None, ["main-ingredient"], None),
        (4, "c1", "wrong case tag", base["minutes"], 2, 3, base["ingredients"], ["bake"], ["Main-Ingredient"], None),
    ]
    recipe_df = table(spark, "recipe", rows)
    assert sorted(r.recipe_id for r in recipes.recipe_search_any_step(recipe_df, chefs).collect()) == [1, 2]
    assert sorted(r.recipe_id for r in recipes.recipe_search_same_step(recipe_df, chefs).collect()) == [2]


def test_list_elements_skip_empty_and_null_lists(spark):
    recipe_df = table(spark, "recipe", [(1, "c", "r", 1, 1, 1, [], None, ["x", None], None)])
    rows = sorted((r.list_name, r.element_index, r.element) for r in recipes.recipe_list_elements(recipe_df).collect())
    assert rows == [("tag_list", 0, "x"), ("tag_list", 1, None)]


def test_landmark_contains_matches_substring_of_the_matched_city(spark):
    cities = table(
        spark,
        "us_cities",
        [(1, "NEW FENWICK", "KY", (37.0, -85.0)), (2, "BRACKENRIDGE", "IL", (40.0, -88.0)), (3, "PORT ALDER", "IN", (41.0, -86.0))],
    )
    customers = _customers(spark, [(1, "new fenwick", "KY")])
    survey = table(spark, "customer_survey", [(1, 9, True), (1, 9, True)])
    assert places.landmark_report(customers, survey, cities).count() == 0
    rows = places.landmark_report_contains(customers, survey, cities).collect()
    assert [(r.customer_id, r.food_pref_count) for r in rows] == [(1, 2)]
    assert rows[0].brackenridge_distance_miles > 0


def _events(spark, rows):
    return table(spark, "website_activity", [(sid, t, details) for sid, t, details in rows])


SEARCH = '{"event":"search"}'


def view(recipe_id):
    return '{"event":"view_recipe","recipe_id":"%s"}' % recipe_id


def test_session_search_measures_by_position_and_by_pairs(spark):
    events = _events(spark, [("s", ts(0), SEARCH), ("s", ts(1), view("r1")), ("s", ts(2), SEARCH), ("s", ts(3), view("r2"))])
    by_position = activity.daily_sessions_by_position(events).first()
    by_pairs = activity.daily_sessions_by_pairs(events).first()
    assert (by_position.session_count, by_position.avg_searches_before_recipe, by_position.most_viewed_recipe) == (1, 2.0, "r1, r2")
    assert (by_pairs.session_count, by_pairs.avg_search_count, by_pairs.most_viewed_recipe_id) == (1, 3.0, "r2")


def test_day_without_views(spark):
    events = _events(spark, [("s", ts(0), SEARCH), ("s", ts(5), SEARCH)])
    row = activity.daily_sessions_by_position(events).first()
    assert row.session_count == 1 and row.avg_searches_before_recipe is None and row.most_viewed_recipe is None
    assert activity.daily_sessions_by_pairs(events).count() == 0


def test_search_at_the_same_instant_is_not_earlier(spark):
    events = _events(spark, [("s", ts(0), SEARCH), ("s", ts(0), view("r1"))])
    assert activity.search_view_pairs(events).count() == 0


def test_whole_seconds_cut_both_ends(spark):
    df = spark.createDataFrame([(ts(0, 900000), ts(1, 100000))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_seconds_between(F.col("a"), F.col("b"))).first()[0] == 1


def test_unusable_json_goes_to_quarantine(spark):
    # Deliberately broken event texts, made up for the test.
    events = _events(spark, [("s", ts(0), '{"event":"sear'), ("s", ts(1), '{"Event":"search"}'), ("s", ts(2), '{"event":5}'), ("s", ts(3), SEARCH), ("s", ts(3), SEARCH)])
    valid, quarantine = activity.ingest_events(events)
    assert valid.count() == 1
    assert sorted(r.reason for r in quarantine.collect()) == ["no_event_string", "no_event_string", "unparsable_json"]


def _tpch(spark, lines):
    customer = table(spark, "customer", [(1, "c1", 0, 0.0, "AUTOMOBILE")])
    order_rows = sorted({o: price for o, _, price in lines}.items())
    orders_df = table(spark, "orders", [(o, 1, "O", float(price), dt.datetime(2024, 1, o), "1-URGENT") for o, price in order_rows])
    lineitem = table(spark, "lineitem", [(o, p, 0, 1, 1.0, float(v)) for o, p, v in lines])
    part = table(spark, "part", [(p, "p", "b", "t", 1, 1.0) for p in range(1, 10)])
    return customer, orders_df, lineitem, part


def test_queue_positions_before_and_after_locating(spark):
    cities = table(spark, "us_cities", [(1, "Springfield", "IL", (39.8, -89.6))])
    customers = _customers(spark, [(1, "Nowhere", "IL"), (2, "Springfield", "IL")])
    suppliers = table(spark, "supplier_info", [(7, "Sup", "springfield", "il")])
    lost = table(spark, "customer_lost_orders", [(10, 1, 3, ts(0)), (11, 2, 3, ts(60))])
    workload = fulfilment.supplier_workload(lost, customers, cities, suppliers).collect()
    located = fulfilment.supplier_workload_located(lost, customers, cities, suppliers).collect()
    assert [(r.supplier_id, r.fulfill_order, r.order_count) for r in workload] == [(7, 2, 1)]
    assert [(r.supplier_id, r.fulfill_order, r.order_count) for r in located] == [(7, 1, 1)]


def test_queue_copies_take_consecutive_places_and_untimed_go_last(spark):
    lost = table(spark, "customer_lost_orders", [(1, 1, 3, ts(5)), (1, 1, 3, ts(5)), (2, 1, 3, None), (3, 1, 3, ts(1))])
    rows = sorted((r.fulfill_order, r.order_id) for r in fulfilment.fulfilment_queue(lost).collect())
    assert rows == [(1, 3), (2, 1), (3, 1), (4, 2)]


def test_current_record_is_the_newest_version(spark):
    rows = [
        (1, "Ana", "Lee", "old@example.test", "A", "KY", ts(0)),
        (1, "Ana", "Lee", "new@example.test", "B", "KY", ts(10)),
        (1, "Ana", "Lee", "new@example.test", "B", "KY", ts(10)),
    ]
    current = places.current_customers(table(spark, "customer_data", rows)).collect()
    assert [(r.email, r.customer_city) for r in current] == [("new@example.test", "B")]


def test_funnel_counts_steps_only_in_order(spark):
    save = '{"event":"save_recipe","recipe_id":"r1"}'
    events = _events(
        spark,
        [
            ("a", ts(0), SEARCH), ("a", ts(1), view("r1")), ("a", ts(2), save),
            ("b", ts(0), view("r1")), ("b", ts(1), SEARCH), ("b", ts(2), save),
            ("c", ts(0), SEARCH), ("c", ts(0), view("r1")),
            ("d", ts(0), save),
        ],
    )
    row = activity.session_funnel_by_day(events).first()
    assert (row.sessions, row.searched, row.viewed_after_search, row.saved_after_view) == (4, 3, 1, 1)
    rates = {r.recipe_id: (r.viewer_sessions, r.saver_sessions, r.save_rate) for r in activity.recipe_save_rate(events).collect()}
    assert rates == {"r1": (3, 3, 2 / 3)}


def test_time_arithmetic_ignores_the_session_zone(spark):
    from larder.functions.times import epoch_micros, from_epoch_micros

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2025-11-02 is a daylight-saving change in New York; ntz values must not notice it.
        df = spark.createDataFrame(
            [(dt.datetime(2025, 11, 2, 0, 30, 0, 500000), dt.datetime(2025, 11, 2, 3, 30, 1))], "a timestamp_ntz, b timestamp_ntz"
        )
        row = df.select(
            epoch_micros(F.col("a")).alias("us"),
            whole_seconds_between(F.col("a"), F.col("b")).alias("s"),
            from_epoch_micros(epoch_micros(F.col("a"))).alias("back"),
        ).first()
        assert row.us == int((dt.datetime(2025, 11, 2, 0, 30, 0, 500000) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
        assert row.s == 3 * 3600 + 1
        assert row.back == dt.datetime(2025, 11, 2, 0, 30, 0, 500000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_after_the_json_object_makes_a_row_unusable(spark):
    # Made-up details: only the first two are JSON objects and nothing else.
    details = [SEARCH, f" {SEARCH} ", SEARCH + " junk", SEARCH + "," + SEARCH, SEARCH + "]", SEARCH + "}", SEARCH[:-1], None]
    good, bad = activity.ingest_events(_events(spark, [(str(i), ts(i), d) for i, d in enumerate(details)]))
    assert sorted(r.session_id for r in good.collect()) == ["0", "1"]
    assert {r.reason for r in bad.collect()} == {"unparsable_json"} and bad.count() == 6


def test_customers_with_unknown_tags_keep_their_row(spark):
    survey = table(spark, "customer_survey", [(1, 901, True), (1, 902, True), (1, 903, True), (2, 1, True), (2, 901, True), (2, 902, True), (3, 1, True)])
    tags = table(spark, "recipe_tags", [(1, "vegan")])
    rows = sorted(map(tuple, preferences.exact_three_tags(survey, tags).collect()))
    assert rows == [(1, None, None, None), (2, "vegan", None, None)]


def test_popularity_ranks_ties_and_weeks_without_views(spark):
    week = 7 * 86_400
    rows = [("a", ts(0), view("r1")), ("a", ts(1), view("r1")), ("b", ts(0), view("r1")), ("a", ts(0), view("r2")), ("b", ts(0), view("r3")),
            ("a", ts(week), view("r2")), ("a", ts(3 * week), view("r2"))]
    got = {(r.session_change, r.recipe_id, r.viewer_sessions, r.popularity_rank) for r in activity.recipe_popularity_trend(_events(spark, rows)).collect()}
    assert got == {(None, "r1", 2, 1), (None, "r2", 1, 2), (None, "r3", 1, 2), (0, "r2", 1, 1), (None, "r2", 1, 1)}
