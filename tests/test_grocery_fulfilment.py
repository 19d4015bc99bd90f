import pytest

from larder.plans import fulfilment, grocery
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (grocery.closest_store_job, grocery.CLOSEST_STORE_SQL),
    (grocery.home_away_spend_job, grocery.HOME_AWAY_SPEND_SQL),
    (grocery.spend_reconciliation_job, grocery.SPEND_RECONCILIATION_SQL),
    (grocery.store_home_customers_job, grocery.STORE_HOME_CUSTOMERS_SQL),
    (grocery.purchase_quality_check_job, grocery.PURCHASE_QUALITY_CHECK_SQL),
    (grocery.shopper_retention_job, grocery.SHOPPER_RETENTION_SQL),
    (fulfilment.fulfilment_queue_job, fulfilment.FULFILMENT_QUEUE_SQL),
    (fulfilment.customer_order_recency_job, fulfilment.CUSTOMER_ORDER_RECENCY_SQL),
    (fulfilment.fulfilment_backlog_job, fulfilment.FULFILMENT_BACKLOG_SQL),
    (fulfilment.supplier_workload_job, fulfilment.SUPPLIER_WORKLOAD_SQL),
    (fulfilment.supplier_workload_farthest_job, fulfilment.SUPPLIER_WORKLOAD_FARTHEST_SQL),
    (fulfilment.supplier_workload_located_job, fulfilment.SUPPLIER_WORKLOAD_LOCATED_SQL),
    (fulfilment.supplier_routes_job, fulfilment.SUPPLIER_ROUTES_SQL),
    (fulfilment.lost_order_nearest_supplier_job, fulfilment.LOST_ORDER_NEAREST_SUPPLIER_SQL),
    (fulfilment.supplier_distance_bands_job, fulfilment.SUPPLIER_DISTANCE_BANDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)
