"""Pieces of reference SQL (DuckDB) shared by several reports' SQL constants."""

# Mean earth radius in metres and the metres-per-mile divisor, as in larder.functions.geo.
EARTH_RADIUS_M = 6371008.8
METRES_PER_MILE = 1609


def metres(a: str, b: str) -> str:
    """Haversine metres between two point struct expressions."""
    h = (
        f"(pow(sin((radians({b}.lat) - radians({a}.lat)) / 2), 2) + "
        f"cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin((radians({b}.lon) - radians({a}.lon)) / 2), 2))"
    )
    return f"({2 * EARTH_RADIUS_M} * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


def miles(a: str, b: str) -> str:
    return f"({metres(a, b)} / {METRES_PER_MILE})"


def has_point(p: str) -> str:
    return f"({p} IS NOT NULL AND {p}.lat IS NOT NULL AND {p}.lon IS NOT NULL)"


CURRENT_CUSTOMERS = """current_customers AS (
  SELECT * FROM customer_data
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, first_name, last_name, email, customer_city, customer_state) = 1
)"""

CLEAN_CITIES = """clean_cities AS (
  SELECT min(city_id) AS city_id, city_name, state_abbr, first(geo_location ORDER BY city_id) AS geo_location,
         lower(trim(city_name)) AS match_city, lower(trim(state_abbr)) AS match_state
  FROM us_cities GROUP BY city_name, state_abbr
)"""
