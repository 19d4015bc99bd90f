"""Customers, suppliers and the place lookup: current records, geocoding, nearest supplier, landmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import whole_miles
from larder.functions.text import full_name, lower_key, upper_key
from larder.operators.nearest import best_site_per_key, tied_sites, with_best_site
from larder.operators.places import clean_city_lookup, geocode, spread_places, ungeocoded
from larder.plans import sql_parts as q
from larder.session import use_utc
from larder.sources.sinks import latest_per_key, upsert_latest, write_table
from larder.sources.tables import read_table

# Areas of the landmark report: state and the upper-case city names in it.
AREAS = {"KY": ["FENWICK", "ASHBURY", "MARLOW"], "CA": ["OAKHAVEN", "PLEASANT COVE"], "TX": ["ARDEN", "BELLMONT"]}
# Landmarks: output column prefix, upper-case city name and state.
LANDMARKS = {"brackenridge": ("BRACKENRIDGE", "IL"), "port_alder": ("PORT ALDER", "IN")}


def current_customers(customer_data: DataFrame) -> DataFrame:
    """Each customer's current record: the version with the greatest ``updated_at``."""
    return latest_per_key(customer_data, ["customer_id"], "updated_at")


def geocode_customers(customer_data: DataFrame, cities: DataFrame) -> DataFrame:
    """Current addresses with the point of every matching place in the cleaned lookup."""
    located = geocode(current_customers(customer_data), "customer_city", "customer_state", clean_city_lookup(cities))
    return located.select("customer_id", "city_id", "geo_location")


def unlocatable_customers(customer_data: DataFrame, cities: DataFrame) -> DataFrame:
    """Current customers whose address matches no place with a point, with the raw address."""
    missing = ungeocoded(current_customers(customer_data), "customer_city", "customer_state", clean_city_lookup(cities))
    return missing.select("customer_id", "customer_city", "customer_state")


def geocode_suppliers(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    located = geocode(suppliers, "supplier_city", "supplier_state", clean_city_lookup(cities))
    return located.select("supplier_id", "supplier_name", "city_id", "geo_location")


def unlocatable_suppliers(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    return ungeocoded(suppliers, "supplier_city", "supplier_state", clean_city_lookup(cities))


def geocode_match_rate(customer_data: DataFrame, cities: DataFrame) -> DataFrame:
    """Per trimmed, upper-cased state: current customers, located and unlocated."""
    current = current_customers(customer_data).select("customer_id", "customer_city", "customer_state")
    located = geocode(current, "customer_city", "customer_state", clean_city_lookup(cities)).select("customer_id").distinct()
    flagged = current.join(located.withColumn("_located", F.lit(1)), "customer_id", "left")
    return flagged.groupBy(upper_key(F.col("customer_state")).alias("customer_state")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_located").alias("located"),
        F.count(F.when(F.col("_located").isNull(), 1)).alias("unlocated"),
    )


def duplicate_cities_report(cities: DataFrame) -> DataFrame:
    """Cleaned city and state pairs held by several lookup records."""
    return (
        cities.groupBy(lower_key(F.col("city_name")).alias("match_city"), lower_key(F.col("state_abbr")).alias("match_state"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("city_id").alias("kept_city_id"),
            F.count_distinct("geo_location").alias("distinct_points"),
        )
        .where(F.col("record_count") > 1)
    )


def served_places(cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The cleaned lookup with each place's nearest supplier, on miles rounded to 2 places (ties: lowest id)."""
    places = spread_places(clean_city_lookup(cities))
    return with_best_site(places, "geo_location", geocode_suppliers(suppliers, cities), "supplier_id", "geo_location", "miles", 2)


def _nearest_per_customer(customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame, columns: list[str]) -> DataFrame:
    served = served_places(cities, suppliers)
    located = geocode(current_customers(customer_data), "customer_city", "customer_state", served, carry=["supplier_id", "distance"])
    return best_site_per_key(located, columns, "supplier_id").where(F.col("supplier_id").isNotNull())


def nearest_supplier(customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each locatable customer's nearest supplier on miles rounded to 2 places (ties: lowest id)."""
    customer = ["customer_id", "first_name", "last_name", "email"]
    nearest = _nearest_per_customer(customer_data, cities, suppliers, customer)
    return nearest.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id").select(
        *customer, "supplier_id", "supplier_name", F.col("distance").alias("distance_miles")
    )


def nearest_supplier_ties(customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every supplier tied for nearest to each locatable customer, on miles rounded to 2 places.

    Suppliers of one city tie for all customers of another, so cities are paired
    first. A customer and a supplier name one city each and meet only once, in
    the last join: their pairs, far more than either, are never shuffled.
    """
    address = ["match_city", "match_state"]
    supplied = suppliers.select("supplier_city", "supplier_state").distinct()
    supplied = geocode(supplied, "supplier_city", "supplier_state", clean_city_lookup(cities), carry=address)
    sites = supplied.select(F.struct(*address).alias("_supplied"), "geo_location")
    served = served_places(cities, suppliers).select(*address, "geo_location", "distance")
    tied = tied_sites(served, "geo_location", sites, "_supplied", "geo_location", "miles", 2)
    # The lookup may hold several spellings of one city, each with a point of its own.
    best = tied.groupBy(*address).agg(F.min("distance").alias("_best"), F.collect_set(F.struct("distance", "_supplied")).alias("_sites"))
    nearest = F.transform(F.filter("_sites", lambda s: s["distance"] == F.col("_best")), lambda s: s["_supplied"])
    pairs = best.select(*address, F.col("_best").alias("distance_miles"), F.explode(nearest).alias("_supplied"))
    customers = current_customers(customer_data).select(
        "customer_id", lower_key(F.col("customer_city")).alias("match_city"), lower_key(F.col("customer_state")).alias("match_state")
    )
    located = customers.join(pairs, address).select("customer_id", "distance_miles", F.col("_supplied.match_city"), F.col("_supplied.match_state"))
    keyed = suppliers.select(
        "supplier_id", lower_key(F.col("supplier_city")).alias("match_city"), lower_key(F.col("supplier_state")).alias("match_state")
    )
    return located.join(keyed, address).select("customer_id", "supplier_id", "distance_miles")


def supplier_customer_counts(customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Customers per supplier, counting the customers whose nearest supplier it is."""
    nearest = _nearest_per_customer(customer_data, cities, suppliers, ["customer_id"])
    counts = nearest.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg("distance").alias("avg_distance_miles")
    )
    return counts.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id").select(
        "supplier_id", "supplier_name", "customer_count", "avg_distance_miles"
    )


def landmark_points(cities: DataFrame, landmarks: dict[str, tuple[str, str]] = LANDMARKS) -> DataFrame:
    """One row holding each landmark's point: the lowest-id record of its upper-cased name and state."""
    keyed = cities.select(
        "city_id", "geo_location", upper_key(F.col("city_name")).alias("_c"), upper_key(F.col("state_abbr")).alias("_s")
    )
    aggs = [
        F.min(F.when((F.col("_c") == city) & (F.col("_s") == state), F.struct("city_id", "geo_location")))
        .getField("geo_location")
        .alias(f"_{name}_point")
        for name, (city, state) in landmarks.items()
    ]
    return keyed.agg(*aggs)


def with_landmark_distances(df: DataFrame, cities: DataFrame, landmarks: dict[str, tuple[str, str]] = LANDMARKS) -> DataFrame:
    """Add ``<name>_distance_miles``, whole miles from ``geo_location`` to each landmark.

    The landmarks form a single row, so the cross join only appends columns.
    """
    joined = df.crossJoin(F.broadcast(landmark_points(cities, landmarks)))
    for name in landmarks:
        joined = joined.withColumn(f"{name}_distance_miles", whole_miles(F.col("geo_location"), F.col(f"_{name}_point")))
    return joined.drop(*[f"_{name}_point" for name in landmarks])


def preference_counts(survey: DataFrame) -> DataFrame:
    """Active survey rows per customer, copies included."""
    return survey.where(F.col("is_active")).groupBy("customer_id").agg(F.count(F.lit(1)).alias("food_pref_count"))


def customer_landmark_distances(customer_data: DataFrame, cities: DataFrame) -> DataFrame:
    """Whole miles from every locatable customer point to each landmark."""
    located = geocode(current_customers(customer_data), "customer_city", "customer_state", cities, "upper", require_point=False)
    names = [f"{n}_distance_miles" for n in LANDMARKS]
    return with_landmark_distances(located.select("customer_id", "city_id", "geo_location"), cities).select(
        "customer_id", "city_id", *names
    )


def _area_filter(city, state, areas) -> F.Column:
    test = F.lit(False)
    for st, names in areas.items():
        test = test | ((state == st) & city.isin(names))
    return test


def _area_contains(city, state, areas) -> F.Column:
    test = F.lit(False)
    for st, names in areas.items():
        hit = F.lit(False)
        for name in names:
            hit = hit | F.lower(city).contains(name.lower())
        test = test | ((state == st) & hit)
    return test


_LANDMARK_COLUMNS = ["customer_id", "city_id", "customer_name", "customer_city", "customer_state", "food_pref_count"] + [
    f"{n}_distance_miles" for n in LANDMARKS
]


def landmark_report(customer_data: DataFrame, survey: DataFrame, cities: DataFrame, areas: dict = AREAS) -> DataFrame:
    """Customers in the listed area cities, their active preference count and whole miles to the landmarks.

    Names are matched and returned trimmed and upper-cased; each matching city
    record gives its own row.
    """
    current = current_customers(customer_data)
    in_area = current.where(_area_filter(upper_key(F.col("customer_city")), upper_key(F.col("customer_state")), areas))
    located = geocode(in_area, "customer_city", "customer_state", cities, "upper", require_point=False)
    rows = located.join(preference_counts(survey), "customer_id").select(
        "customer_id",
        "city_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        upper_key(F.col("customer_city")).alias("customer_city"),
        upper_key(F.col("customer_state")).alias("customer_state"),
        "food_pref_count",
        "geo_location",
    )
    return with_landmark_distances(rows, cities).select(*_LANDMARK_COLUMNS)


def landmark_report_contains(customer_data: DataFrame, survey: DataFrame, cities: DataFrame, areas: dict = AREAS) -> DataFrame:
    """The landmark report, keeping matched city names that contain an area city name (any case).

    The state test uses the raw stored state, and the raw city and state are returned.
    """
    current = current_customers(customer_data)
    located = geocode(current, "customer_city", "customer_state", cities, "lower", state_case="upper", require_point=False)
    kept = located.where(_area_contains(F.trim(F.col("matched_city_name")), F.col("customer_state"), areas))
    rows = kept.join(preference_counts(survey), "customer_id").select(
        "customer_id",
        "city_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "customer_city",
        "customer_state",
        "food_pref_count",
        "geo_location",
    )
    return with_landmark_distances(rows, cities).select(*_LANDMARK_COLUMNS)


# Jobs over a folder of input tables.


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def customer_current_records_job(spark: SparkSession, root: str) -> DataFrame:
    (customers,) = _read(spark, root, "customer_data")
    return upsert_latest(spark, root, "customer_current_records", customers, ["customer_id"], "updated_at")


def clean_city_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    (cities,) = _read(spark, root, "us_cities")
    return write_table(clean_city_lookup(cities), spark, root, "clean_city_lookup")


def geocode_customers_job(spark: SparkSession, root: str) -> DataFrame:
    customers, cities = _read(spark, root, "customer_data", "us_cities")
    write_table(unlocatable_customers(customers, cities), spark, root, "geocode_customers_quarantine")
    return write_table(geocode_customers(customers, cities), spark, root, "geocode_customers")


def geocode_suppliers_job(spark: SparkSession, root: str) -> DataFrame:
    suppliers, cities = _read(spark, root, "supplier_info", "us_cities")
    write_table(unlocatable_suppliers(suppliers, cities), spark, root, "geocode_suppliers_quarantine")
    return geocode_suppliers(suppliers, cities)


def unlocatable_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return unlocatable_customers(*_read(spark, root, "customer_data", "us_cities"))


def geocode_match_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return geocode_match_rate(*_read(spark, root, "customer_data", "us_cities"))


def duplicate_cities_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_cities_report(*_read(spark, root, "us_cities"))


def nearest_supplier_job(spark: SparkSession, root: str) -> DataFrame:
    result = nearest_supplier(*_read(spark, root, "customer_data", "us_cities", "supplier_info"))
    written = write_table(result, spark, root, "nearest_supplier")
    return written.orderBy(F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last())


def nearest_supplier_ties_job(spark: SparkSession, root: str) -> DataFrame:
    return nearest_supplier_ties(*_read(spark, root, "customer_data", "us_cities", "supplier_info"))


def supplier_customer_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_customer_counts(*_read(spark, root, "customer_data", "us_cities", "supplier_info"))


def customer_landmark_distances_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_landmark_distances(*_read(spark, root, "customer_data", "us_cities"))


def landmark_report_job(spark: SparkSession, root: str) -> DataFrame:
    report = landmark_report(*_read(spark, root, "customer_data", "customer_survey", "us_cities"))
    return report.orderBy(F.col("customer_name").asc_nulls_last())


def landmark_report_contains_job(spark: SparkSession, root: str) -> DataFrame:
    return landmark_report_contains(*_read(spark, root, "customer_data", "customer_survey", "us_cities"))


# Reference SQL (DuckDB), over views named like the input tables.

CUSTOMER_CURRENT_RECORDS_SQL = f"""WITH {q.CURRENT_CUSTOMERS}
SELECT customer_id, first_name, last_name, email, customer_city, customer_state, updated_at FROM current_customers"""

CLEAN_CITY_LOOKUP_SQL = f"""WITH {q.CLEAN_CITIES}
SELECT city_id, city_name, state_abbr, geo_location, match_city, match_state FROM clean_cities"""

_LOCATED_CUSTOMERS = f"""{q.CURRENT_CUSTOMERS}, {q.CLEAN_CITIES},
located AS (
  SELECT c.customer_id, k.city_id, k.geo_location
  FROM current_customers c JOIN clean_cities k
    ON lower(trim(c.customer_city)) = k.match_city AND lower(trim(c.customer_state)) = k.match_state
  WHERE {q.has_point('k.geo_location')}
)"""

GEOCODE_CUSTOMERS_SQL = f"""WITH {_LOCATED_CUSTOMERS}
SELECT customer_id, city_id, geo_location FROM located"""

UNLOCATABLE_CUSTOMERS_SQL = f"""WITH {_LOCATED_CUSTOMERS}
SELECT customer_id, customer_city, customer_state FROM current_customers
WHERE customer_id NOT IN (SELECT customer_id FROM located)"""

GEOCODE_MATCH_RATE_SQL = f"""WITH {_LOCATED_CUSTOMERS}
SELECT upper(trim(customer_state)) AS customer_state, count(*) AS customers,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM located)) AS located,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM located)) AS unlocated
FROM current_customers GROUP BY 1"""

_LOCATED_SUPPLIERS = f"""{q.CLEAN_CITIES},
supplier_points AS (
  SELECT s.supplier_id, s.supplier_name, k.city_id, k.geo_location
  FROM supplier_info s JOIN clean_cities k
    ON lower(trim(s.supplier_city)) = k.match_city AND lower(trim(s.supplier_state)) = k.match_state
  WHERE {q.has_point('k.geo_location')}
)"""

GEOCODE_SUPPLIERS_SQL = f"""WITH {_LOCATED_SUPPLIERS}
SELECT supplier_id, supplier_name, city_id, geo_location FROM supplier_points"""

DUPLICATE_CITIES_REPORT_SQL = """SELECT lower(trim(city_name)) AS match_city, lower(trim(state_abbr)) AS match_state,
       count(*) AS record_count, min(city_id) AS kept_city_id, count(DISTINCT geo_location) AS distinct_points
FROM us_cities GROUP BY 1, 2 HAVING count(*) > 1"""

CUSTOMER_SUPPLIER_PAIRS = f"""{_LOCATED_CUSTOMERS},
supplier_points AS (
  SELECT s.supplier_id, s.supplier_name, k.geo_location
  FROM supplier_info s JOIN clean_cities k
    ON lower(trim(s.supplier_city)) = k.match_city AND lower(trim(s.supplier_state)) = k.match_state
  WHERE {q.has_point('k.geo_location')}
),
pairs AS (
  SELECT l.customer_id, p.supplier_id, p.supplier_name, round({q.miles('l.geo_location', 'p.geo_location')}, 2) AS distance_miles
  FROM located l, supplier_points p
),
nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance_miles, supplier_id) = 1
)"""

NEAREST_SUPPLIER_SQL = f"""WITH {CUSTOMER_SUPPLIER_PAIRS}
SELECT n.customer_id, c.first_name, c.last_name, c.email, n.supplier_id, n.supplier_name, n.distance_miles
FROM nearest n JOIN current_customers c USING (customer_id)
ORDER BY c.last_name, c.first_name"""

NEAREST_SUPPLIER_TIES_SQL = f"""WITH {CUSTOMER_SUPPLIER_PAIRS}
SELECT DISTINCT customer_id, supplier_id, distance_miles FROM pairs
QUALIFY distance_miles = min(distance_miles) OVER (PARTITION BY customer_id)"""

SUPPLIER_CUSTOMER_COUNTS_SQL = f"""WITH {CUSTOMER_SUPPLIER_PAIRS}
SELECT supplier_id, supplier_name, count(*) AS customer_count, avg(distance_miles) AS avg_distance_miles
FROM nearest GROUP BY 1, 2"""

_LANDMARKS = f"""landmarks AS (
  SELECT first(geo_location ORDER BY city_id) FILTER (WHERE upper(trim(city_name)) = 'BRACKENRIDGE' AND upper(trim(state_abbr)) = 'IL') AS b,
         first(geo_location ORDER BY city_id) FILTER (WHERE upper(trim(city_name)) = 'PORT ALDER' AND upper(trim(state_abbr)) = 'IN') AS p
  FROM us_cities
)"""


def _whole(a: str, b: str) -> str:
    return f"CAST(round({q.miles(a, b)}) AS BIGINT)"


CUSTOMER_LANDMARK_DISTANCES_SQL = f"""WITH {q.CURRENT_CUSTOMERS}, {_LANDMARKS}
SELECT c.customer_id, u.city_id, {_whole('u.geo_location', 'l.b')} AS brackenridge_distance_miles,
       {_whole('u.geo_location', 'l.p')} AS port_alder_distance_miles
FROM current_customers c
JOIN us_cities u ON upper(trim(c.customer_city)) = upper(trim(u.city_name)) AND upper(trim(c.customer_state)) = upper(trim(u.state_abbr))
CROSS JOIN landmarks l"""

_PREFS = """prefs AS (SELECT customer_id, count(*) AS food_pref_count FROM customer_survey WHERE is_active GROUP BY 1)"""

LANDMARK_REPORT_SQL = f"""WITH {q.CURRENT_CUSTOMERS}, {_LANDMARKS}, {_PREFS}
SELECT c.customer_id, u.city_id, c.first_name || ' ' || c.last_name AS customer_name,
       upper(trim(c.customer_city)) AS customer_city, upper(trim(c.customer_state)) AS customer_state, p.food_pref_count,
       {_whole('u.geo_location', 'l.b')} AS brackenridge_distance_miles,
       {_whole('u.geo_location', 'l.p')} AS port_alder_distance_miles
FROM current_customers c
JOIN us_cities u ON upper(trim(c.customer_city)) = upper(trim(u.city_name)) AND upper(trim(c.customer_state)) = upper(trim(u.state_abbr))
JOIN prefs p ON p.customer_id = c.customer_id
CROSS JOIN landmarks l
WHERE (upper(trim(c.customer_state)) = 'KY' AND upper(trim(c.customer_city)) IN ('FENWICK', 'ASHBURY', 'MARLOW'))
   OR (upper(trim(c.customer_state)) = 'CA' AND upper(trim(c.customer_city)) IN ('OAKHAVEN', 'PLEASANT COVE'))
   OR (upper(trim(c.customer_state)) = 'TX' AND upper(trim(c.customer_city)) IN ('ARDEN', 'BELLMONT'))
ORDER BY customer_name"""

LANDMARK_REPORT_CONTAINS_SQL = f"""WITH {q.CURRENT_CUSTOMERS}, {_LANDMARKS}, {_PREFS}
SELECT c.customer_id, u.city_id, c.first_name || ' ' || c.last_name AS customer_name,
       c.customer_city, c.customer_state, p.food_pref_count,
       {_whole('u.geo_location', 'l.b')} AS brackenridge_distance_miles,
       {_whole('u.geo_location', 'l.p')} AS port_alder_distance_miles
FROM current_customers c
JOIN us_cities u ON lower(trim(c.customer_city)) = lower(trim(u.city_name)) AND upper(trim(c.customer_state)) = upper(trim(u.state_abbr))
JOIN prefs p ON p.customer_id = c.customer_id
CROSS JOIN landmarks l
WHERE (c.customer_state = 'KY' AND (trim(u.city_name) ILIKE '%fenwick%' OR trim(u.city_name) ILIKE '%ashbury%' OR trim(u.city_name) ILIKE '%marlow%'))
   OR (c.customer_state = 'CA' AND (trim(u.city_name) ILIKE '%oakhaven%' OR trim(u.city_name) ILIKE '%pleasant cove%'))
   OR (c.customer_state = 'TX' AND (trim(u.city_name) ILIKE '%arden%' OR trim(u.city_name) ILIKE '%bellmont%'))"""
