"""Repairing and dating customer addresses: likely places of misspelt ones, and the address an order was sent to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import has_point
from larder.functions.text import lower_key
from larder.functions.times import day_of, epoch_micros
from larder.operators.neighbours import with_neighbour
from larder.operators.places import clean_city_lookup
from larder.plans import sql_parts as q
from larder.plans.places import UNLOCATABLE_CUSTOMERS_SQL, current_customers, unlocatable_customers
from larder.session import use_utc
from larder.sources.tables import read_table

MOST_EDITS = 2


def _with_deletions(text: Column, edits: int) -> Column:
    """The text and what is left of it after deleting up to ``edits`` characters."""
    one_less = lambda t: F.transform(F.sequence(F.lit(1), F.char_length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))
    found = F.array(text)
    for _ in range(edits):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, lambda t: F.when(F.char_length(t) > 0, one_less(t)).otherwise(F.array(t))))))
    return found


def closest_spellings(texts: DataFrame, names: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """Pairs of a text and a name in the same ``area`` that differ by at most ``edits`` inserted, deleted or replaced characters.

    ``texts`` has area and text, ``names`` area and name. If two texts are that
    close, some deletions of as many characters make them equal, so both sides
    are indexed by what deletions leave of them and only texts that meet there
    are compared. Texts too long for any name are left out first.
    """
    longest = names.agg(F.max(F.char_length("name"))).scalar()
    texts = texts.distinct().where(F.char_length("text") <= longest + edits).withColumn("left", F.explode(_with_deletions(F.col("text"), edits)))
    names = names.distinct().withColumn("left", F.explode(_with_deletions(F.col("name"), edits)))
    met = texts.join(names, ["area", "left"]).select("area", "text", "name").distinct()
    return met.withColumn("edits", F.levenshtein("text", "name")).where(F.col("edits") <= edits)


def address_corrections(customer_data: DataFrame, cities: DataFrame) -> DataFrame:
    """Each customer whose address matches no place, with the place of the same state whose name is closest in spelling.

    Texts are compared trimmed and lower-cased. The fewest edits win, then the
    lowest city id; beyond two edits there is no suggestion.
    """
    missing = unlocatable_customers(customer_data, cities).withColumn("area", lower_key(F.col("customer_state"))).withColumn("text", lower_key(F.col("customer_city")))
    lookup = clean_city_lookup(cities).where(has_point(F.col("geo_location"))).select("city_id", "city_name", "state_abbr", F.col("match_state").alias("area"), F.col("match_city").alias("name"))
    close = closest_spellings(missing.select("area", "text"), lookup.select("area", "name")).join(lookup, ["area", "name"])
    best = close.groupBy("area", "text").agg(F.min(F.struct("edits", "city_id", "city_name", "state_abbr")).alias("best"))
    return missing.join(best, ["area", "text"], "left").select(
        "customer_id", "customer_city", "customer_state", F.col("best.city_id").alias("suggested_city_id"),
        F.col("best.city_name").alias("suggested_city"), F.col("best.state_abbr").alias("suggested_state"), "best.edits",
    )


def lost_order_addresses(lost_orders: DataFrame, customer_data: DataFrame) -> DataFrame:
    """Each lost order with the customer's address when ordering, and whether it differs from the current one.

    The record version made last, up to and including the moment of the order,
    holds. City and state count as changed by their trimmed, lower-cased text.
    Without such a version, all three columns are NULL.
    """
    orders = lost_orders.select("order_id", "customer_id", "ordered_at").distinct()
    address = ("customer_city", "customer_state")
    versions = customer_data.select("customer_id", F.col("updated_at").alias("_time"), F.struct(*address).alias("_address"))
    dated = orders.where("ordered_at IS NOT NULL").withColumn("_time", F.col("ordered_at"))
    both = versions.unionByName(dated, allowMissingColumns=True).withColumn("_micros", epoch_micros(F.col("_time")))
    held = with_neighbour(both, ["customer_id"], "_micros", {"_held": F.col("_address")}, F.unix_date(day_of(F.col("_time"))), same=True).where("order_id IS NOT NULL")
    held = held.select("order_id", "customer_id", "ordered_at", "_held").unionByName(orders.where("ordered_at IS NULL"), allowMissingColumns=True)
    now = current_customers(customer_data).select("customer_id", F.struct(*address).alias("_now"))
    same = [lower_key(F.col("_held")[c]).eqNullSafe(lower_key(F.col("_now")[c])) for c in address]
    return held.join(now, "customer_id", "left").select(
        "order_id", "customer_id", "ordered_at", *[F.col("_held")[c].alias(c) for c in address], F.when(F.col("_held").isNotNull(), ~(same[0] & same[1])).alias("address_changed")
    )


def address_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return address_corrections(read_table(spark, root, "customer_data"), read_table(spark, root, "us_cities"))


def lost_order_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return lost_order_addresses(read_table(spark, root, "customer_lost_orders"), read_table(spark, root, "customer_data"))


# Reference SQL (DuckDB), over views named like the input tables.

ADDRESS_CORRECTIONS_SQL = f"""WITH {q.CLEAN_CITIES},
missing AS ({UNLOCATABLE_CUSTOMERS_SQL}),
close AS (
  SELECT m.customer_id, k.city_id, k.city_name, k.state_abbr, CAST(levenshtein(lower(trim(m.customer_city)), k.match_city) AS INTEGER) AS edits
  FROM missing m JOIN clean_cities k ON lower(trim(m.customer_state)) = k.match_state
  WHERE {q.has_point('k.geo_location')} AND levenshtein(lower(trim(m.customer_city)), k.match_city) <= 2
  QUALIFY row_number() OVER (PARTITION BY m.customer_id ORDER BY edits, k.city_id) = 1
)
SELECT m.customer_id, m.customer_city, m.customer_state, c.city_id AS suggested_city_id, c.city_name AS suggested_city, c.state_abbr AS suggested_state, c.edits
FROM missing m LEFT JOIN close c USING (customer_id)"""

LOST_ORDER_ADDRESSES_SQL = f"""WITH {q.CURRENT_CUSTOMERS},
orders_once AS (SELECT DISTINCT order_id, customer_id, ordered_at FROM customer_lost_orders),
versions AS (SELECT DISTINCT customer_id, updated_at, customer_city, customer_state, true AS known FROM customer_data),
held AS (
  SELECT o.order_id, o.customer_id, o.ordered_at, v.customer_city, v.customer_state, v.known
  FROM orders_once o ASOF LEFT JOIN versions v ON o.customer_id = v.customer_id AND o.ordered_at >= v.updated_at
)
SELECT h.order_id, h.customer_id, h.ordered_at, h.customer_city, h.customer_state,
       CASE WHEN h.known THEN lower(trim(h.customer_city)) IS DISTINCT FROM lower(trim(c.customer_city))
                           OR lower(trim(h.customer_state)) IS DISTINCT FROM lower(trim(c.customer_state)) END AS address_changed
FROM held h LEFT JOIN current_customers c USING (customer_id)"""
