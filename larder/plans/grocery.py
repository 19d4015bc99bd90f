"""Grocery chain: each shopper's home (nearest) store and how spend splits between home and away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.bounded import broadcast_checked
from larder.operators.nearest import best_site_per_key, with_nearest_by_cell
from larder.plans import sql_parts as q
from larder.session import use_utc
from larder.sources.sinks import write_table
from larder.sources.tables import read_table

MONEY_SUM = "decimal(28,2)"


def closest_store(customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Nearest store with a point for each customer with a point, on unrounded miles (ties: lowest id)."""
    placed = with_nearest_by_cell(customers, "address_geo_location", stores, "store_id", "geo_location").where(F.col("store_id").isNotNull())
    return best_site_per_key(placed, ["customer_id"], "store_id").select("customer_id", F.col("store_id").alias("closest_store_id"), F.col("distance").alias("distance_to_store_miles"))


def _spend_by_store(purchases: DataFrame) -> DataFrame:
    """Total and specialty spend per customer and store, summed before any join.

    Summing first (combined on the map side) means a customer with a huge
    share of the purchases reaches the join as one row per store, so no join
    task inherits the skew. A group's specialty sum is NULL only when all of
    its rows are NULL, so the per-customer sums keep the row-level meaning.
    """
    return purchases.groupBy("customer_id", "store_id").agg(
        F.sum("total_spend").alias("total_spend"), F.sum("specialty_spend").alias("specialty_spend")
    )


def _percent(part, total):
    return F.when(total != 0, part.cast("double") / total.cast("double") * F.lit(100.0))


def home_away_spend(customers: DataFrame, stores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer with purchases: specialty spend at the home store, elsewhere, and the rest, as amounts and percents.

    Every purchase row counts, copies included; a purchase with no store counts
    as away. Percents are NULL when the total is 0.
    """
    home = closest_store(customers, stores).select("customer_id", "closest_store_id")
    zero = F.lit(0).cast("decimal(28,2)")
    at_home = F.col("store_id") == F.col("closest_store_id")
    spend = (
        _spend_by_store(purchases)
        .join(home, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(at_home, F.col("specialty_spend")).otherwise(zero)).cast(MONEY_SUM).alias("home_store_specialty_spend"),
            F.sum(F.when(at_home, zero).otherwise(F.col("specialty_spend"))).cast(MONEY_SUM).alias("away_store_specialty_spend"),
            F.sum("total_spend").cast(MONEY_SUM).alias("total_spend"),
        )
    )
    home_c, away_c, total_c = F.col("home_store_specialty_spend"), F.col("away_store_specialty_spend"), F.col("total_spend")
    return spend.select(
        "customer_id",
        _percent(home_c, total_c).alias("home_store_specialty_percent"),
        _percent(away_c, total_c).alias("away_store_specialty_percent"),
        _percent(total_c - home_c - away_c, total_c).alias("non_specialty_spend_percent"),
        "home_store_specialty_spend",
        "away_store_specialty_spend",
        "total_spend",
    )


def spend_reconciliation(purchases: DataFrame, report: DataFrame) -> DataFrame:
    """The distinct values among the source total and the report total: one row when they agree."""
    source = purchases.agg(F.sum("total_spend").cast(MONEY_SUM).alias("total_spend"))
    kept = report.agg(F.sum("total_spend").cast(MONEY_SUM).alias("total_spend"))
    return source.union(kept).distinct()


def store_home_customers(customers: DataFrame, stores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per store: customers whose home it is, and their spend there (0 when none)."""
    home = closest_store(customers, stores).select("customer_id", F.col("closest_store_id").alias("store_id"))
    counts = home.groupBy("store_id").agg(F.count(F.lit(1)).alias("home_customers"))
    spend = (
        _spend_by_store(purchases)
        .join(home, ["customer_id", "store_id"])
        .groupBy("store_id")
        .agg(F.sum("total_spend").alias("home_spend"))
    )
    return counts.join(spend, "store_id", "left").select(
        "store_id", "home_customers", F.coalesce(F.col("home_spend"), F.lit(0)).cast(MONEY_SUM).alias("home_spend")
    )


def shopper_retention(purchases: DataFrame) -> DataFrame:
    """Per week of first purchase: how many of its customers bought in that and each later week, and their share.

    Weeks begin on Monday (UTC). Only rows with a customer, a time and a total
    above 0 are purchases. A customer counts once a week, so no task holds more
    of a customer than the weeks in which it bought.
    """
    bought = purchases.where(F.col("customer_id").isNotNull() & F.col("purchased_at").isNotNull() & (F.col("total_spend") > 0))
    weeks = bought.select("customer_id", F.trunc(F.to_date("purchased_at"), "week").alias("week")).distinct()
    firsts = weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("customer_id")))
    since = F.floor(F.date_diff("week", "first_week") / 7).cast("int")
    active = firsts.groupBy("first_week", since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first_week"))
    return active.select(
        "first_week", "weeks_since", sizes.alias("cohort_size"), "active_customers", (F.col("active_customers") / sizes).alias("retention_share")
    )


# Reasons a purchase row would be dropped or miscounted by the spend reports.
REASONS = [
    "null_customer",
    "unknown_customer",
    "null_store",
    "unknown_store",
    "zero_total",
    "negative_total",
    "null_specialty",
    "specialty_over_total",
    "repeated_row",
]


def purchase_quality_check(purchases: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per purchase_id and reason that applies to any of its rows."""
    known_stores, _ = broadcast_checked(stores.select("store_id").distinct().withColumn("_known_store", F.lit(True)))
    known_customers = customers.select("customer_id").distinct().withColumn("_known_customer", F.lit(True))
    repeats = purchases.groupBy("purchase_id").agg((F.count(F.lit(1)) > 1).alias("_repeated"))
    # Purchases without a customer could all meet in one task of the join, so they don't take part in it.
    named = purchases.where(F.col("customer_id").isNotNull()).join(known_customers, "customer_id", "left")
    unnamed = purchases.where(F.col("customer_id").isNull()).withColumn("_known_customer", F.lit(None).cast("boolean"))
    flagged = (
        named.unionByName(unnamed)
        .join(known_stores, "store_id", "left")
        .join(repeats, "purchase_id")
    )
    tests = {
        "null_customer": F.col("customer_id").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("_known_customer").isNull(),
        "null_store": F.col("store_id").isNull(),
        "unknown_store": F.col("store_id").isNotNull() & F.col("_known_store").isNull(),
        "zero_total": F.col("total_spend") == 0,
        "negative_total": F.col("total_spend") < 0,
        "null_specialty": F.col("specialty_spend").isNull(),
        "specialty_over_total": F.col("specialty_spend") > F.col("total_spend"),
        "repeated_row": F.col("_repeated"),
    }
    reasons = F.array(*[F.when(tests[r], F.lit(r)) for r in REASONS])
    return (
        flagged.select("purchase_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
        .distinct()
    )


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def shopper_retention_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return shopper_retention(read_table(spark, root, "grocery_purchases"))


def closest_store_job(spark: SparkSession, root: str) -> DataFrame:
    return closest_store(*_read(spark, root, "grocery_customers", "grocery_stores"))


def home_away_spend_job(spark: SparkSession, root: str) -> DataFrame:
    report = home_away_spend(*_read(spark, root, "grocery_customers", "grocery_stores", "grocery_purchases"))
    return report.orderBy(F.col("non_specialty_spend_percent").asc_nulls_last())


def spend_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    customers, stores, purchases = _read(spark, root, "grocery_customers", "grocery_stores", "grocery_purchases")
    return spend_reconciliation(purchases, home_away_spend(customers, stores, purchases))


def store_home_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return store_home_customers(*_read(spark, root, "grocery_customers", "grocery_stores", "grocery_purchases"))


def purchase_quality_check_job(spark: SparkSession, root: str) -> DataFrame:
    purchases, customers, stores = _read(spark, root, "grocery_purchases", "grocery_customers", "grocery_stores")
    return write_table(purchase_quality_check(purchases, customers, stores), spark, root, "purchase_quality_quarantine")


# Reference SQL (DuckDB), over views named like the input tables.

_HOME = f"""home AS (
  SELECT c.customer_id, s.store_id AS closest_store_id,
         {q.miles('c.address_geo_location', 's.geo_location')} AS distance_to_store_miles
  FROM grocery_customers c, grocery_stores s
  WHERE {q.has_point('c.address_geo_location')} AND {q.has_point('s.geo_location')}
  QUALIFY row_number() OVER (PARTITION BY c.customer_id ORDER BY distance_to_store_miles, s.store_id) = 1
)"""

CLOSEST_STORE_SQL = f"""WITH {_HOME}
SELECT customer_id, closest_store_id, distance_to_store_miles FROM home"""

_HOME_AWAY = f"""{_HOME},
spend AS (
  SELECT p.customer_id,
         CAST(sum(CASE WHEN p.store_id = h.closest_store_id THEN p.specialty_spend ELSE 0 END) AS DECIMAL(28,2)) AS home_store_specialty_spend,
         CAST(sum(CASE WHEN p.store_id = h.closest_store_id THEN 0 ELSE p.specialty_spend END) AS DECIMAL(28,2)) AS away_store_specialty_spend,
         CAST(sum(p.total_spend) AS DECIMAL(28,2)) AS total_spend
  FROM grocery_purchases p JOIN home h ON h.customer_id = p.customer_id
  GROUP BY p.customer_id
),
report AS (
  SELECT customer_id,
         CASE WHEN total_spend <> 0 THEN CAST(home_store_specialty_spend AS DOUBLE) / CAST(total_spend AS DOUBLE) * 100 END AS home_store_specialty_percent,
         CASE WHEN total_spend <> 0 THEN CAST(away_store_specialty_spend AS DOUBLE) / CAST(total_spend AS DOUBLE) * 100 END AS away_store_specialty_percent,
         CASE WHEN total_spend <> 0 THEN CAST(total_spend - home_store_specialty_spend - away_store_specialty_spend AS DOUBLE) / CAST(total_spend AS DOUBLE) * 100 END AS non_specialty_spend_percent,
         home_store_specialty_spend, away_store_specialty_spend, total_spend
  FROM spend
)"""

HOME_AWAY_SPEND_SQL = f"""WITH {_HOME_AWAY}
SELECT * FROM report ORDER BY non_specialty_spend_percent"""

SPEND_RECONCILIATION_SQL = f"""WITH {_HOME_AWAY}
SELECT CAST(sum(total_spend) AS DECIMAL(28,2)) AS total_spend FROM grocery_purchases
UNION
SELECT CAST(sum(total_spend) AS DECIMAL(28,2)) FROM report"""

STORE_HOME_CUSTOMERS_SQL = f"""WITH {_HOME}
SELECT h.closest_store_id AS store_id, count(DISTINCT h.customer_id) AS home_customers,
       CAST(coalesce(sum(p.total_spend), 0) AS DECIMAL(28,2)) AS home_spend
FROM home h LEFT JOIN grocery_purchases p ON p.customer_id = h.customer_id AND p.store_id = h.closest_store_id
GROUP BY 1"""

PURCHASE_QUALITY_CHECK_SQL = """WITH flagged AS (
  SELECT p.purchase_id, [
    CASE WHEN p.customer_id IS NULL THEN 'null_customer' END,
    CASE WHEN p.customer_id IS NOT NULL AND p.customer_id NOT IN (SELECT customer_id FROM grocery_customers) THEN 'unknown_customer' END,
    CASE WHEN p.store_id IS NULL THEN 'null_store' END,
    CASE WHEN p.store_id IS NOT NULL AND p.store_id NOT IN (SELECT store_id FROM grocery_stores) THEN 'unknown_store' END,
    CASE WHEN p.total_spend = 0 THEN 'zero_total' END,
    CASE WHEN p.total_spend < 0 THEN 'negative_total' END,
    CASE WHEN p.specialty_spend IS NULL THEN 'null_specialty' END,
    CASE WHEN p.specialty_spend > p.total_spend THEN 'specialty_over_total' END,
    CASE WHEN count(*) OVER (PARTITION BY p.purchase_id) > 1 THEN 'repeated_row' END
  ] AS reasons
  FROM grocery_purchases p
)
SELECT DISTINCT purchase_id, reason FROM (SELECT purchase_id, unnest(reasons) AS reason FROM flagged) WHERE reason IS NOT NULL"""

SHOPPER_RETENTION_SQL = """WITH weeks AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', purchased_at) AS DATE) AS week
  FROM grocery_purchases WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL AND total_spend > 0
),
firsts AS (SELECT customer_id, min(week) AS first_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT first_week, count(*) AS cohort_size FROM firsts GROUP BY first_week)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention_share
FROM weeks JOIN firsts USING (customer_id) JOIN sizes USING (first_week) GROUP BY first_week, week, cohort_size"""
