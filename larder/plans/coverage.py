"""How well suppliers cover the customers: where a new one would help most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import METRES_PER_MILE, has_point
from larder.operators.cells import pairs_within
from larder.operators.places import clean_city_lookup, geocode
from larder.plans import places
from larder.session import use_utc
from larder.sources.tables import read_table

# Height of the cells in which candidate cities are looked up, in metres.
CITY_CELL_M = 60_000.0


def _customer_places(customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Customers counted by their matched places and present miles: as many rows as the lookup has places, or little more."""
    served = places.served_places(cities, suppliers)
    located = geocode(places.current_customers(customer_data), "customer_city", "customer_state", served, carry=["distance"])
    customers = located.groupBy("customer_id").agg(F.sort_array(F.collect_set("city_id")).alias("places"), F.min("distance").alias("present"))
    return customers.where("present IS NOT NULL").groupBy("places", "present").agg(F.count(F.lit(1)).alias("customers"))


def new_supplier_cities(customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """For each place in the cleaned lookup: customers who would have a new supplier there nearer than their present one, and the miles saved.

    Miles are rounded to 2 places, as for the nearest supplier, and measured
    from the nearest of a customer's places. Only places within the present
    distance of a customer are compared with it.
    """
    lookup = clean_city_lookup(cities).where(has_point(F.col("geo_location"))).select("city_id", "city_name", "state_abbr", "geo_location")
    points = lookup.select(F.col("city_id").alias("place"), F.col("geo_location").alias("home"))
    homes = _customer_places(customer_data, cities, suppliers).withColumn("place", F.explode("places")).join(points, "place")
    met = pairs_within(homes, "home", F.col("present") * METRES_PER_MILE, lookup.select("city_id", "geo_location"), "geo_location", CITY_CELL_M)
    miles = F.round(F.min("apart") / METRES_PER_MILE, 2)
    nearer = met.groupBy("city_id", "places", "present").agg(miles.alias("miles"), F.first("customers").alias("customers")).where("miles < present")
    # Hundredths of miles add up exactly.
    saved = F.round((F.col("present") - F.col("miles")) * 100).cast("bigint") * F.col("customers")
    gains = nearer.groupBy("city_id").agg(F.sum("customers").alias("customers_gained"), F.sum(saved).alias("saved"))
    return lookup.join(gains, "city_id", "left").select(
        "city_id", "city_name", "state_abbr", F.coalesce("customers_gained", F.lit(0)).alias("customers_gained"), (F.coalesce("saved", F.lit(0)) / 100).alias("miles_saved")
    )


def new_supplier_cities_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return new_supplier_cities(*[read_table(spark, root, name) for name in ("customer_data", "us_cities", "supplier_info")])


# Reference SQL (DuckDB), over views named like the input tables.

NEW_SUPPLIER_CITIES_SQL = f"""WITH {places.CUSTOMER_SUPPLIER_PAIRS},
candidates AS (SELECT city_id, city_name, state_abbr, geo_location FROM clean_cities WHERE geo_location.lat IS NOT NULL AND geo_location.lon IS NOT NULL),
homes AS (
  SELECT h.places, n.distance_miles AS present, count(*) AS customers
  FROM nearest n JOIN (SELECT customer_id, list_sort(list(DISTINCT city_id)) AS places FROM located GROUP BY 1) h USING (customer_id) GROUP BY 1, 2
),
home_points AS (SELECT homes.*, k.geo_location AS home FROM homes, unnest(homes.places) p(city_id) JOIN clean_cities k USING (city_id)),
met AS (
  SELECT c.city_id, h.places, h.present, any_value(h.customers) AS customers, min(round({places.q.miles('h.home', 'c.geo_location')}, 2)) AS miles
  FROM home_points h, candidates c GROUP BY 1, 2, 3
),
gains AS (SELECT city_id, sum(customers) AS gained, sum(customers * (present - miles)) AS saved FROM met WHERE miles < present GROUP BY 1)
SELECT city_id, city_name, state_abbr, CAST(coalesce(gained, 0) AS BIGINT) AS customers_gained, round(coalesce(saved, 0), 2) AS miles_saved
FROM candidates LEFT JOIN gains USING (city_id)"""
