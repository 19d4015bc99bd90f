"""Lost meal-kit orders: the re-fulfilment queue per recipe and the supplier workload it creates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import epoch_micros
from larder.operators.nearest import best_site_per_key, with_best_site
from larder.operators.numbering import number_rows
from larder.operators.places import geocode, spread_places
from larder.plans import sql_parts as q
from larder.plans.places import current_customers
from larder.session import use_utc
from larder.sources.sinks import write_table
from larder.sources.tables import read_table

_DAY_MICROS = 86_400_000_000
_ORDER_BLOCK = 1 << 20


def queue_bucket(ordered_at: Column, order_id: Column) -> Column:
    """Ordered chunks of a recipe's queue: one per day, then blocks of untimed orders by id.

    Chunks never decrease along (ordered_at nulls last, order_id), so the queue
    can be numbered chunk by chunk in parallel even for a very popular recipe.
    """
    timed = F.struct(F.lit(0).alias("untimed"), F.floor(epoch_micros(ordered_at) / F.lit(_DAY_MICROS)).cast("bigint").alias("chunk"))
    untimed = F.struct(F.lit(1).alias("untimed"), F.floor(order_id / F.lit(_ORDER_BLOCK)).cast("bigint").alias("chunk"))
    return F.when(ordered_at.isNull(), untimed).otherwise(timed)


def fulfilment_queue(lost_orders: DataFrame) -> DataFrame:
    """Number each recipe's lost-order rows 1, 2, ... oldest first (untimed last, ties by order id).

    Every row takes a place, so a repeated row takes two consecutive places.
    """
    numbered = number_rows(
        lost_orders,
        ["recipe_id"],
        [F.col("ordered_at").asc_nulls_last(), F.col("order_id").asc()],
        queue_bucket(F.col("ordered_at"), F.col("order_id")),
        "fulfill_order",
    )
    return numbered.select("recipe_id", "customer_id", "order_id", "ordered_at", "fulfill_order")


def customer_order_recency(orders: DataFrame) -> DataFrame:
    """Per customer: distinct lost orders, and days from the last one to the latest order of the whole table.

    Orders without a time count, but a customer with no other orders has NULL days.
    """
    latest = orders.select(F.max(F.to_date("ordered_at")).alias("latest"))
    per_customer = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("lost_order_count"), F.max(F.to_date("ordered_at")).alias("_last")
    )
    return per_customer.select("customer_id", "lost_order_count", F.date_diff(latest.scalar(), "_last").alias("days_since_last_order"))


def fulfilment_backlog(lost_orders: DataFrame) -> DataFrame:
    """Per recipe: queued rows, distinct orders, oldest and newest order time, untimed rows."""
    return lost_orders.groupBy("recipe_id").agg(
        F.count(F.lit(1)).alias("queued_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.min("ordered_at").alias("oldest_ordered_at"),
        F.max("ordered_at").alias("newest_ordered_at"),
        F.count(F.when(F.col("ordered_at").isNull(), 1)).alias("untimed_rows"),
    )


def _served_places(cities: DataFrame, suppliers: DataFrame, case: str, unit: str, places: int | None, farthest: bool = False) -> DataFrame:
    """Every city record with the best supplier for it, ``supplier_id``, and the ``distance``."""
    sites = geocode(suppliers, "supplier_city", "supplier_state", cities, case).select("supplier_id", "geo_location")
    return with_best_site(spread_places(cities), "geo_location", sites, "supplier_id", "geo_location", unit, places, farthest)


def customer_supplier_pick(
    customer_data: DataFrame,
    cities: DataFrame,
    suppliers: DataFrame,
    case: str = "upper",
    unit: str = "miles",
    places: int | None = 2,
    farthest: bool = False,
) -> DataFrame:
    """Per customer whose current address matches a city record: the best supplier and its distance.

    The address is matched to every record (no deduplication), and the best over
    them all wins. Without a point on any of them, the supplier is NULL.
    """
    served = _served_places(cities, suppliers, case, unit, places, farthest)
    current = current_customers(customer_data).select("customer_id", "customer_city", "customer_state")
    located = geocode(current, "customer_city", "customer_state", served, case, require_point=False, carry=["supplier_id", "distance"])
    return best_site_per_key(located, ["customer_id"], "supplier_id", farthest)


def order_supplier_pick(lost_orders: DataFrame, picks: DataFrame) -> DataFrame:
    """Each distinct order with the supplier picked for its customer; orders of unlocated customers have no row."""
    return lost_orders.select("order_id", "recipe_id", "customer_id").distinct().join(picks, "customer_id")


def _workload(queue: DataFrame, picks: DataFrame, suppliers: DataFrame) -> DataFrame:
    located = queue.select("order_id", "fulfill_order").join(picks.select("order_id", "supplier_id", "distance"), "order_id")
    return (
        located.groupBy("supplier_id", F.col("distance").alias("distance_miles"), "fulfill_order")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .select("supplier_id", "supplier_name", "distance_miles", "fulfill_order", "order_count")
    )


def supplier_workload(
    lost_orders: DataFrame, customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame, farthest: bool = False
) -> DataFrame:
    """Queue rows of located orders counted by picked supplier, rounded miles and queue position.

    Positions are numbered before locating, so an unlocated order keeps its
    place but is not counted.
    """
    picks = order_supplier_pick(lost_orders, customer_supplier_pick(customer_data, cities, suppliers, farthest=farthest))
    return _workload(fulfilment_queue(lost_orders), picks, suppliers)


def supplier_workload_located(lost_orders: DataFrame, customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Workload with positions numbered over located rows only, after matching cities.

    A located row is a lost-order row paired with one matching place record, so
    an order with two records takes two places. Each order_id makes one pick
    over all its rows: nearest rounded miles, then lowest supplier id, then
    lowest position.
    """
    current = current_customers(customer_data).select("customer_id", "customer_city", "customer_state")
    served = _served_places(cities, suppliers, "lower", "miles", 2)
    rows = geocode(
        lost_orders.join(current, "customer_id"), "customer_city", "customer_state", served, "lower", require_point=False,
        carry=["supplier_id", "distance"],
    ).select("order_id", "recipe_id", "ordered_at", "city_id", "supplier_id", "distance")
    numbered = number_rows(
        rows,
        ["recipe_id"],
        [F.col("ordered_at").asc_nulls_last(), F.col("order_id").asc(), F.col("city_id").asc()],
        queue_bucket(F.col("ordered_at"), F.col("order_id")),
        "fulfill_order",
    )
    picks = best_site_per_key(numbered, ["order_id"], "supplier_id", tie_columns=["fulfill_order"])
    return (
        picks.groupBy("supplier_id", F.col("distance").alias("distance_miles"), "fulfill_order")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .select("supplier_id", "supplier_name", "distance_miles", "fulfill_order", "order_count")
    )


def supplier_routes(lost_orders: DataFrame, customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct (supplier, unrounded metres, queue position) of each located order's nearest supplier."""
    located = customer_supplier_pick(customer_data, cities, suppliers, "lower", "metres", None).where(F.col("supplier_id").isNotNull())
    picks = order_supplier_pick(lost_orders, located)
    queue = fulfilment_queue(lost_orders).select("order_id", "fulfill_order")
    return queue.join(picks, "order_id").select("supplier_id", "distance", "fulfill_order").distinct()


def lost_order_nearest_supplier(lost_orders: DataFrame, customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each located lost order with its nearest supplier and miles rounded to 2 places.

    An order is located when its customer's current address matches any city
    record; if every matching record lacks a point, the order keeps its row
    with no supplier.
    """
    picks = order_supplier_pick(lost_orders, customer_supplier_pick(customer_data, cities, suppliers))
    return picks.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left").select(
        "order_id", "recipe_id", "customer_id", "supplier_id", "supplier_name", F.col("distance").alias("distance_miles")
    )


def unlocated_orders(lost_orders: DataFrame, customer_data: DataFrame, cities: DataFrame) -> DataFrame:
    """Lost orders whose customer is unknown, or lives where no city record matches."""
    current = current_customers(customer_data).select("customer_id", "customer_city", "customer_state")
    located = geocode(current, "customer_city", "customer_state", cities, "upper", require_point=False)
    return lost_orders.join(located.select("customer_id"), "customer_id", "left_anti").select(*lost_orders.columns)


# Distance bands of the delivery-zone report: label and upper bound in miles (the last is open).
DISTANCE_BANDS = [("0-10", 10.0), ("10-50", 50.0), ("50-200", 200.0), ("200+", None)]


def supplier_distance_bands(lost_orders: DataFrame, customer_data: DataFrame, cities: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lost orders per nearest supplier and distance band, to plan delivery zones.

    Orders and their nearest supplier as in :func:`lost_order_nearest_supplier`;
    orders without a supplier are left out. ``band_order`` sorts the bands.
    """
    picks = lost_order_nearest_supplier(lost_orders, customer_data, cities, suppliers).where(F.col("supplier_id").isNotNull())
    band = None
    order = None
    for i, (label, upper) in enumerate(DISTANCE_BANDS):
        if upper is None:
            band = band.otherwise(F.lit(label))
            order = order.otherwise(F.lit(i))
        else:
            test = F.col("distance_miles") < upper
            band = F.when(test, F.lit(label)) if band is None else band.when(test, F.lit(label))
            order = F.when(test, F.lit(i)) if order is None else order.when(test, F.lit(i))
    return picks.groupBy("supplier_id", "supplier_name", band.alias("distance_band"), order.alias("band_order")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


_LOCATING = ("customer_lost_orders", "customer_data", "us_cities", "supplier_info")


def fulfilment_queue_job(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = _read(spark, root, "customer_lost_orders")
    return write_table(fulfilment_queue(orders), spark, root, "fulfilment_queue")


def customer_order_recency_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return customer_order_recency(read_table(spark, root, "customer_lost_orders"))


def fulfilment_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment_backlog(*_read(spark, root, "customer_lost_orders"))


def supplier_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_workload(*_read(spark, root, *_LOCATING)).orderBy("supplier_id", "fulfill_order")


def supplier_workload_farthest_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_workload(*_read(spark, root, *_LOCATING), farthest=True).orderBy("supplier_id", "fulfill_order")


def supplier_workload_located_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_workload_located(*_read(spark, root, *_LOCATING))


def supplier_routes_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_routes(*_read(spark, root, *_LOCATING)).orderBy("supplier_id")


def supplier_distance_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_distance_bands(*_read(spark, root, *_LOCATING)).orderBy("supplier_id", "band_order")


def lost_order_nearest_supplier_job(spark: SparkSession, root: str) -> DataFrame:
    orders, customers, cities, suppliers = _read(spark, root, *_LOCATING)
    write_table(unlocated_orders(orders, customers, cities), spark, root, "lost_orders_unlocated")
    return lost_order_nearest_supplier(orders, customers, cities, suppliers)


# Reference SQL (DuckDB), over views named like the input tables.

_QUEUE = """queue AS (
  SELECT recipe_id, customer_id, order_id, ordered_at,
         CAST(row_number() OVER (PARTITION BY recipe_id ORDER BY ordered_at NULLS LAST, order_id) AS INTEGER) AS fulfill_order
  FROM customer_lost_orders
)"""

FULFILMENT_QUEUE_SQL = f"""WITH {_QUEUE}
SELECT recipe_id, customer_id, order_id, ordered_at, fulfill_order FROM queue"""

FULFILMENT_BACKLOG_SQL = """SELECT recipe_id, count(*) AS queued_rows, count(DISTINCT order_id) AS distinct_orders,
       min(ordered_at) AS oldest_ordered_at, max(ordered_at) AS newest_ordered_at,
       count(*) FILTER (WHERE ordered_at IS NULL) AS untimed_rows
FROM customer_lost_orders GROUP BY recipe_id"""


def _order_pairs(case: str, distance: str, order: str) -> str:
    """Per distinct order: every (order point, supplier point) pair, the winner first."""
    return f"""{q.CURRENT_CUSTOMERS},
order_points AS (
  SELECT DISTINCT o.order_id, o.recipe_id, o.customer_id, u.city_id, u.geo_location
  FROM customer_lost_orders o
  JOIN current_customers c ON c.customer_id = o.customer_id
  JOIN us_cities u ON {case}(trim(c.customer_city)) = {case}(trim(u.city_name)) AND {case}(trim(c.customer_state)) = {case}(trim(u.state_abbr))
  WHERE {q.has_point('u.geo_location')}
),
supplier_points AS (
  SELECT s.supplier_id, s.supplier_name, u.geo_location
  FROM supplier_info s
  JOIN us_cities u ON {case}(trim(s.supplier_city)) = {case}(trim(u.city_name)) AND {case}(trim(s.supplier_state)) = {case}(trim(u.state_abbr))
  WHERE {q.has_point('u.geo_location')}
),
picks AS (
  SELECT o.order_id, o.recipe_id, o.customer_id, s.supplier_id, s.supplier_name, {distance} AS distance
  FROM order_points o, supplier_points s
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY {order}, s.supplier_id) = 1
)"""


_ROUNDED = f"round({q.miles('o.geo_location', 's.geo_location')}, 2)"


def _workload_sql(order: str) -> str:
    return f"""WITH {_QUEUE}, {_order_pairs('upper', _ROUNDED, order)}
SELECT p.supplier_id, p.supplier_name, p.distance AS distance_miles, q.fulfill_order, count(*) AS order_count
FROM queue q JOIN picks p ON p.order_id = q.order_id
GROUP BY 1, 2, 3, 4 ORDER BY p.supplier_id, q.fulfill_order"""


SUPPLIER_WORKLOAD_SQL = _workload_sql("distance")
SUPPLIER_WORKLOAD_FARTHEST_SQL = _workload_sql("distance DESC")

SUPPLIER_ROUTES_SQL = f"""WITH {_QUEUE}, {_order_pairs('lower', q.metres('o.geo_location', 's.geo_location'), 'distance')}
SELECT DISTINCT p.supplier_id, p.distance, q.fulfill_order
FROM queue q JOIN picks p ON p.order_id = q.order_id
ORDER BY p.supplier_id"""

LOST_ORDER_NEAREST_SUPPLIER_SQL = f"""WITH {_order_pairs('upper', _ROUNDED, 'distance')},
matched AS (
  SELECT DISTINCT o.order_id, o.recipe_id, o.customer_id
  FROM customer_lost_orders o
  JOIN current_customers c ON c.customer_id = o.customer_id
  JOIN us_cities u ON upper(trim(c.customer_city)) = upper(trim(u.city_name)) AND upper(trim(c.customer_state)) = upper(trim(u.state_abbr))
)
SELECT m.order_id, m.recipe_id, m.customer_id, p.supplier_id, p.supplier_name, p.distance AS distance_miles
FROM matched m LEFT JOIN picks p ON p.order_id = m.order_id"""

SUPPLIER_WORKLOAD_LOCATED_SQL = f"""WITH {q.CURRENT_CUSTOMERS},
located AS (
  SELECT o.order_id, o.recipe_id, o.ordered_at, u.city_id, u.geo_location,
         row_number() OVER (PARTITION BY o.recipe_id ORDER BY o.ordered_at NULLS LAST, o.order_id, u.city_id) AS fulfill_order
  FROM customer_lost_orders o
  JOIN current_customers c ON c.customer_id = o.customer_id
  JOIN us_cities u ON lower(trim(c.customer_city)) = lower(trim(u.city_name)) AND lower(trim(c.customer_state)) = lower(trim(u.state_abbr))
),
supplier_points AS (
  SELECT s.supplier_id, s.supplier_name, u.geo_location
  FROM supplier_info s
  JOIN us_cities u ON lower(trim(s.supplier_city)) = lower(trim(u.city_name)) AND lower(trim(s.supplier_state)) = lower(trim(u.state_abbr))
  WHERE {q.has_point('u.geo_location')}
),
picks AS (
  SELECT l.order_id, s.supplier_id, s.supplier_name, round({q.miles('l.geo_location', 's.geo_location')}, 2) AS distance_miles,
         CAST(l.fulfill_order AS INTEGER) AS fulfill_order
  FROM located l, supplier_points s
  WHERE {q.has_point('l.geo_location')}
  QUALIFY row_number() OVER (PARTITION BY l.order_id ORDER BY distance_miles, s.supplier_id, l.fulfill_order) = 1
)
SELECT supplier_id, supplier_name, distance_miles, fulfill_order, count(*) AS order_count FROM picks GROUP BY 1, 2, 3, 4"""

SUPPLIER_DISTANCE_BANDS_SQL = f"""WITH {_order_pairs('upper', _ROUNDED, 'distance')}
SELECT supplier_id, supplier_name,
       CASE WHEN distance < 10 THEN '0-10' WHEN distance < 50 THEN '10-50' WHEN distance < 200 THEN '50-200' ELSE '200+' END AS distance_band,
       CASE WHEN distance < 10 THEN 0 WHEN distance < 50 THEN 1 WHEN distance < 200 THEN 2 ELSE 3 END AS band_order,
       count(*) AS order_count
FROM picks GROUP BY 1, 2, 3, 4 ORDER BY supplier_id, band_order"""

CUSTOMER_ORDER_RECENCY_SQL = """SELECT customer_id, count(DISTINCT order_id) AS lost_order_count,
       (SELECT max(CAST(ordered_at AS DATE)) FROM customer_lost_orders) - max(CAST(ordered_at AS DATE)) AS days_since_last_order
FROM customer_lost_orders GROUP BY 1"""
