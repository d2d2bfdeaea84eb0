"""Idempotency tests for every load type: rerunning a job on the same warehouse leaves its tables unchanged."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from strongroom import Warehouse
from strongroom.shop.jobs import JOBS
from tests.hostile_landing import write_landing
from tests.support import to_multiset

TABLES = {
    "definition_driven_load": [
        "hub_product",
        "sat_product",
        "dim_product",
        "fact_sales",
    ],
    "stream_event_time_satellite_load": ["live_sat_stock", "live_sat_supply"],
    "warehouse_end_to_end_load": [
        "hist_order",
        "hub_placed_order",
        "sat_order_total",
        "fact_order_total",
    ],
    "load_audit_counts": ["hub", "history", "fact_upsert", "fact_replace"],
    "raw_vault_load": ["hub_customer", "link_line", "sat_line"],
    "late_arriving_dimension": ["dim_buyer", "fact_line_delivery"],
    "stage_inferred_members_load": ["dim_product"],
    "stage_request_load": ["request_log"],
    "surrogate_key_assignment": ["dim_session"],
    "record_tracking_load": ["sat_product_tracking"],
    "vault_mart_load": ["sat_sale_line", "fact_priced_line"],
    "business_vault_load": ["link_sale", "sat_sale"],
    "satellite_schema_change_load": ["sat_line_state"],
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_landing(landing_dir, seed=4, rows_per_table=80)

    def run_and_snapshot(job):
        warehouse = Warehouse(spark.newSession(), str(landing_dir / job))
        result_df = JOBS[job](warehouse.spark, str(landing_dir), warehouse.folder.path)
        tables = {name: to_multiset(warehouse.read(name)) for name in TABLES[job]}
        # The audit table grows with each run, but the audit report must list only the current run's loads.
        return tables | (
            {"loads listed": result_df.count()} if job == "load_audit_counts" else {}
        )

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        job: pool.submit(
            lambda job: (run_and_snapshot(job), run_and_snapshot(job)), job
        )
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", TABLES)
def test_job_is_idempotent(outcomes, job):
    first_run, second_run = outcomes[job].result()
    assert all(first_run.values())
    assert second_run == first_run
