"""Supplier coverage, address repair, and the cell index, against reference SQL and brute force."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M
from larder.operators.cells import pairs_within
from larder.operators.nearest import with_best_site, with_nearest_by_cell
from larder.plans import addresses, coverage, grocery
from larder.sources.tables import SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

REPORTS = [
    (coverage.new_supplier_cities_job, coverage.NEW_SUPPLIER_CITIES_SQL),
    (addresses.address_corrections_job, addresses.ADDRESS_CORRECTIONS_SQL),
    (addresses.lost_order_addresses_job, addresses.LOST_ORDER_ADDRESSES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", REPORTS, ids=lambda v: getattr(v, "__name__", ""))
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), data_dir(scale), sql)


def metres(a, b):
    (la, lo), (mb, mo) = [(math.radians(p[0]), math.radians(p[1])) for p in (a, b)]
    h = math.sin((mb - la) / 2) ** 2 + math.cos(la) * math.cos(mb) * math.sin((mo - lo) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def points(rng, n, spread=1.0):
    """Points everywhere, at the poles, along the date line, and close together."""
    edges = [(90.0, 0.0), (90.0, 77.0), (-90.0, 10.0), (89.9, -179.9), (0.0, 180.0), (0.0, -180.0), (0.001, 179.999), (-0.001, -179.999)]
    return edges + [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n)] + [(40 + rng.gauss(0, spread), -88 + rng.gauss(0, spread)) for _ in range(n)]


@pytest.mark.parametrize("size", [2_000_000.0, 150_000.0, 30_000_000.0])
def test_pairs_within_equal_brute_force(spark, size):
    rng = random.Random(int(size))
    rows = [(i, p, rng.choice([0.0, 5e3, 3e5, 2e6])) for i, p in enumerate(points(rng, 60))]
    sites = [(i, p) for i, p in enumerate(points(rng, 80))]
    made = pairs_within(
        spark.createDataFrame([*rows, (-1, None, 1.0), (-2, (None, 1.0), 1.0)], "row int, p struct<lat: double, lon: double>, reach double"), "p", F.col("reach"),
        spark.createDataFrame([*sites, (-1, None)], "site int, q struct<lat: double, lon: double>"), "q", size,
    )
    got = {(r.row, r.site) for r in made.collect()}
    apart = {(i, j): metres(p, s) - reach for i, p, reach in rows for j, s in sites}
    sure = {pair for pair, over in apart.items() if over < -0.01}
    assert sure <= got <= {pair for pair, over in apart.items() if over < 0.01}


@pytest.mark.parametrize("limit", [10_000, 25])
def test_nearest_by_cell_equals_nearest_of_all(spark, limit, monkeypatch):
    monkeypatch.setattr("larder.operators.nearest.SITE_LIST_ROWS", limit)
    rng = random.Random(limit)
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(points(rng, 300, 0.05))] + [(-1, None), (-2, (1.0, None))], "row int, p struct<lat: double, lon: double>")
    sites = spark.createDataFrame([(i, p) for i, p in enumerate(points(rng, 30, 0.05) * 2)] + [(-1, None)], "site int, q struct<lat: double, lon: double>")
    ordered = lambda df: sorted(map(tuple, df.select("row", "site", "distance").collect()))
    assert ordered(with_nearest_by_cell(rows, "p", sites, "site", "q")) == ordered(with_best_site(rows, "p", sites, "site", "q"))
    assert {r.site for r in with_nearest_by_cell(rows, "p", sites.limit(0), "site", "q").collect()} == {None}


def test_closest_store_breaks_ties_by_id_and_skips_missing_points(spark):
    home, there = (41.0, -88.0), (41.0, -88.01)
    customers = spark.createDataFrame([(1, home), (2, there), (3, None)], SCHEMAS["grocery_customers"])
    stores = spark.createDataFrame([(9, "a", home), (7, "b", home), (1, "no point", None), (8, "far", (45.0, -88.0))], SCHEMAS["grocery_stores"])
    got = {r[0]: r[1:] for r in grocery.closest_store(customers, stores).collect()}
    assert got == {1: (7, 0.0), 2: (7, pytest.approx(metres(home, there) / 1609))}


def test_new_supplier_gains_the_customers_it_is_nearer_to(spark):
    cities = [(1, "Arden", "TX", (30.0, -97.0)), (2, "Bell", "TX", (30.0, -98.0)), (3, "Cove", "TX", (30.0, -98.1)), (4, "Nowhere", "TX", None), (5, "arden ", "tx", (30.0, -97.9))]
    time = dt.datetime(2025, 9, 1)
    people = [(1, "A", None, None, "bell", "TX", time), (2, "B", None, None, "BELL ", "tx", time), (3, "C", None, None, "arden", "TX", time), (4, "D", None, None, "?", "TX", time)]
    customers, lookup = spark.createDataFrame(people, SCHEMAS["customer_data"]), spark.createDataFrame(cities, SCHEMAS["us_cities"])
    suppliers = spark.createDataFrame([(1, "S", "Cove", "TX")], SCHEMAS["supplier_info"])
    got = {r.city_id: (r.customers_gained, r.miles_saved) for r in coverage.new_supplier_cities(customers, lookup, suppliers).collect()}
    mile = lambda a, b: round(metres(a, b) / 1609, 2)
    bell, arden = mile((30.0, -98.0), (30.0, -98.1)), mile((30.0, -97.9), (30.0, -98.1))
    assert got[2] == (3, pytest.approx(2 * bell + arden - mile((30.0, -97.9), (30.0, -98.0)))) and got[3] == (0, 0.0)
    assert got[1] == (1, pytest.approx(arden)) and set(got) == {1, 2, 3, 5}


def test_close_spellings(spark):
    names = ["springfield", "springdale", "ash", "élan", "aa", ""]
    texts = ["sprngfield", "psringfield", "springfeild", "springfie", "as", "sah", "elan", "b", "bb", "x" * 5000, "springgdael"]
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]
    frame = lambda column, values: spark.createDataFrame([(area, v) for area in ("tx", "ca") for v in values] + [(None, "ash")], f"area string, {column} string")
    got = {(r.text, r.name, r.edits) for r in addresses.closest_spellings(frame("text", texts), frame("name", names)).collect()}
    assert got == {(t, n, edits(t, n)) for t in texts for n in names if edits(t[:99], n) <= 2}


def test_order_before_a_move_uses_the_old_address(spark):
    day = lambda n, hour=0: dt.datetime(2025, 9, n, hour)
    people = [(1, "A", None, None, "Old", "TX", day(1)), (1, "A", None, None, "New", "TX", day(5)), (2, "B", None, None, "Home", "TX", day(2)), (2, "B", None, "new mail", " home", "tx", day(9))]
    orders = [(1, 1, 7, day(4)), (2, 1, 7, day(5)), (3, 1, 7, day(20)), (4, 2, 7, day(1)), (5, 2, 7, day(3)), (6, 3, 7, day(3)), (7, 1, 7, None), (1, 1, 7, day(4))]
    got = addresses.lost_order_addresses(spark.createDataFrame(orders, SCHEMAS["customer_lost_orders"]), spark.createDataFrame(people, SCHEMAS["customer_data"]))
    assert sorted((r.order_id, r.customer_city, r.address_changed) for r in got.collect()) == [
        (1, "Old", True), (2, "New", False), (3, "New", False), (4, None, None), (5, "Home", False), (6, None, None), (7, None, None)
    ]
