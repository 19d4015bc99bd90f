import pytest

from larder.plans import places
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (places.customer_current_records_job, places.CUSTOMER_CURRENT_RECORDS_SQL),
    (places.clean_city_lookup_job, places.CLEAN_CITY_LOOKUP_SQL),
    (places.geocode_customers_job, places.GEOCODE_CUSTOMERS_SQL),
    (places.geocode_suppliers_job, places.GEOCODE_SUPPLIERS_SQL),
    (places.unlocatable_customers_job, places.UNLOCATABLE_CUSTOMERS_SQL),
    (places.geocode_match_rate_job, places.GEOCODE_MATCH_RATE_SQL),
    (places.duplicate_cities_report_job, places.DUPLICATE_CITIES_REPORT_SQL),
    (places.nearest_supplier_job, places.NEAREST_SUPPLIER_SQL),
    (places.nearest_supplier_ties_job, places.NEAREST_SUPPLIER_TIES_SQL),
    (places.supplier_customer_counts_job, places.SUPPLIER_CUSTOMER_COUNTS_SQL),
    (places.customer_landmark_distances_job, places.CUSTOMER_LANDMARK_DISTANCES_SQL),
    (places.landmark_report_job, places.LANDMARK_REPORT_SQL),
    (places.landmark_report_contains_job, places.LANDMARK_REPORT_CONTAINS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_upsert_rerun_and_older_batches_leave_the_newest_versions(spark):
    import datetime as dt
    import tempfile

    from larder.sources.sinks import upsert_latest
    from larder.sources.tables import SCHEMAS

    spark.conf.set("larder.warehouse.dir", tempfile.mkdtemp(prefix="upsert-"))
    try:
        def batch(rows):
            return spark.createDataFrame(rows, SCHEMAS["customer_data"])

        # Made-up customer versions for the test.
        new = batch([(1, "Ana", "Lee", "new@example.test", "B", "KY", dt.datetime(2025, 10, 1)), (2, "Bo", None, None, "C", "TX", dt.datetime(2025, 9, 5))])
        old = batch([(1, "Ana", "Lee", "old@example.test", "A", "KY", dt.datetime(2025, 9, 1))])
        first = upsert_latest(spark, "/inputs", "customers", new, ["customer_id"], "updated_at")
        expected = sorted(tuple(r) for r in first.collect())
        again = upsert_latest(spark, "/inputs", "customers", new, ["customer_id"], "updated_at")
        older = upsert_latest(spark, "/inputs", "customers", old, ["customer_id"], "updated_at")
        assert sorted(tuple(r) for r in again.collect()) == expected
        assert sorted(tuple(r) for r in older.collect()) == expected
        assert [r.email for r in older.where("customer_id = 1").collect()] == ["new@example.test"]
    finally:
        spark.conf.unset("larder.warehouse.dir")


def test_tied_suppliers_of_one_city_meet_their_customers_only_once(spark):
    import datetime as dt

    from larder.sources.tables import SCHEMAS

    # Made-up customers, places and suppliers for the test.
    cities = [(1, "Arden", "TX", (30.0, -97.0)), (2, "arden ", "TX", (30.0, -97.0)), (3, "Bell", "TX", (31.0, -97.0)), (4, "Cove", "TX", None)]
    people = [(i, "Ana", None, None, city, "TX", dt.datetime(2025, 9, 1)) for i, city in enumerate(["Arden", " ARDEN", "Bell", "Cove", None])]
    sellers = [(i, "Farm", " ardEN", "tx") for i in range(10, 13)]
    customers, places_, suppliers = (
        spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in ((people, "customer_data"), (cities, "us_cities"), (sellers, "supplier_info"))
    )
    ties = places.nearest_supplier_ties(customers, places_, suppliers)
    got = [(r.customer_id, r.supplier_id) for r in ties.collect()]
    assert sorted(got) == [(c, s) for c in (0, 1, 2) for s in (10, 11, 12)]
    # Nothing groups or shuffles the pairs once the last join has made them.
    after_last_join = ties._jdf.queryExecution().optimizedPlan().toString().split("Join ")[0]
    assert "Aggregate" not in after_last_join and "Repartition" not in after_last_join
