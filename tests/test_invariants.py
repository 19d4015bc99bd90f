"""Relations between reports that must hold on any input, checked on the odd-rows tables and sf0.01."""

import pytest
from pyspark.sql import functions as F

from larder.plans import activity, fulfilment, grocery, places, recipes
from larder.sources.tables import read_table
from tests.conftest import data_dir

SCALES = ["odd", "sf0.01"]


def _tables(spark, scale, *names):
    return [read_table(spark, data_dir(scale), n) for n in names]


@pytest.mark.parametrize("scale", SCALES)
def test_spend_shares_sum_to_100(spark, scale):
    report = grocery.home_away_spend(*_tables(spark, scale, "grocery_customers", "grocery_stores", "grocery_purchases"))
    shares = report.where(
        F.col("home_store_specialty_percent").isNotNull() & F.col("away_store_specialty_percent").isNotNull()
    ).select(
        (F.col("home_store_specialty_percent") + F.col("away_store_specialty_percent") + F.col("non_specialty_spend_percent")).alias("s")
    )
    assert shares.count() > 0
    assert shares.where(F.abs(F.col("s") - 100) > 1e-6).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_same_step_search_is_a_subset_of_any_step(spark, scale):
    recipe_df, chefs = _tables(spark, scale, "recipe", "chef_profile")
    same = recipes.recipe_search_same_step(recipe_df, chefs).select("recipe_id")
    any_step = recipes.recipe_search_any_step(recipe_df, chefs).select("recipe_id")
    assert same.subtract(any_step).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_workload_counts_every_located_queue_row_once(spark, scale):
    lost, customers, cities, suppliers = _tables(spark, scale, "customer_lost_orders", "customer_data", "us_cities", "supplier_info")
    workload = fulfilment.supplier_workload(lost, customers, cities, suppliers)
    picks = fulfilment.order_supplier_pick(lost, fulfilment.customer_supplier_pick(customers, cities, suppliers))
    located_rows = lost.join(picks.where("supplier_id IS NOT NULL").select("order_id"), "order_id", "left_semi").count()
    assert workload.agg(F.sum("order_count")).first()[0] == located_rows


@pytest.mark.parametrize("scale", SCALES)
def test_supplier_customer_counts_add_up_to_nearest_supplier(spark, scale):
    customers, cities, suppliers = _tables(spark, scale, "customer_data", "us_cities", "supplier_info")
    counts = places.supplier_customer_counts(customers, cities, suppliers).agg(F.sum("customer_count")).first()[0]
    assert counts == places.nearest_supplier(customers, cities, suppliers).count()


@pytest.mark.parametrize("scale", SCALES)
def test_daily_sessions_add_up_to_distinct_sessions(spark, scale):
    (events,) = _tables(spark, scale, "website_activity")
    total = activity.daily_unique_sessions(events).agg(F.sum("unique_sessions")).first()[0]
    assert total == events.select("session_id").distinct().count()


@pytest.mark.parametrize("scale", SCALES)
def test_located_and_unlocated_add_up(spark, scale):
    customers, cities = _tables(spark, scale, "customer_data", "us_cities")
    rates = places.geocode_match_rate(customers, cities).where(F.col("located") + F.col("unlocated") != F.col("customers"))
    assert rates.count() == 0
    unlocated = places.unlocatable_customers(customers, cities).count()
    located = places.geocode_customers(customers, cities).select("customer_id").distinct().count()
    assert unlocated + located == places.current_customers(customers).count()


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_input_partitioning(spark, parts):
    lost, customers, cities, suppliers, events = _tables(
        spark, "odd", "customer_lost_orders", "customer_data", "us_cities", "supplier_info", "website_activity"
    )
    queue = fulfilment.fulfilment_queue(lost)
    nearest = places.nearest_supplier(customers, cities, suppliers)
    positions = activity.searches_before_view(events)
    assert _rows(fulfilment.fulfilment_queue(lost.repartition(parts))) == _rows(queue)
    assert _rows(places.nearest_supplier(customers.repartition(parts), cities.repartition(parts), suppliers)) == _rows(nearest)
    assert _rows(activity.searches_before_view(events.repartition(parts))) == _rows(positions)
