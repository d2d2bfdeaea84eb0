"""Test shop jobs against their reference SQL, on sample data and on adversarial data with hot-key slicing."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from strongroom.shop import plain_sql
from strongroom.shop.jobs import JOBS
from tests.hostile_landing import write_landing
from tests.support import (
    assert_matches_sql,
    create_landing_database,
    create_slicing_session,
)

STATEMENTS = plain_sql.load_statements()

# Jobs whose surrogate key values are unspecified, mapped to (surrogate key column, business key columns).
NONDETERMINISTIC_KEYS = {
    "dimension_load": ("dim_product_key", ["shop_code", "sku"]),
    "late_arriving_dimension": ("dim_customer_key", ["customer_id"]),
    "stage_inferred_members_load": ("dim_product_key", ["shop_code", "sku"]),
    "stream_star_load": ("dim_customer_key", ["customer_id"]),
    "surrogate_key_assignment": ("dim_session_key", ["shop_code", "sid"]),
}
APPROXIMATE_JOBS = [
    "approx_hot_keys",
    "approx_key_counts",
    "approx_load_delay_percentiles",
]
TESTED_ELSEWHERE = ["definition_driven_load", "stream_event_time_satellite_load"]

pytestmark = pytest.mark.parametrize("tables", ["sample", "hostile"])


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    adversarial_dir = tmp_path_factory.mktemp("hostile")
    write_landing(adversarial_dir, seed=1, rows_per_table=300)
    return {"sample": data_dir / "sf0.001", "hostile": adversarial_dir}


def assert_efficient_plan(df):
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDFs, and return the DataFrame."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan
    ), plan
    return df


@pytest.fixture(scope="module")
def checked_writes():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "write",
            property(lambda df: DataFrameWriter(assert_efficient_plan(df))),
        )
        yield


@pytest.fixture(scope="module")
def results(request, spark, folders, checked_writes):
    """Yield futures for the jobs that the selected tests need. Small jobs mostly wait, so they run concurrently."""

    def run_job(job, tables):
        session = (
            create_slicing_session(spark) if tables == "hostile" else spark.newSession()
        )
        return assert_efficient_plan(JOBS[job](session, str(folders[tables]))).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["job"], params["tables"])
        for params in selected_params
        if "job" in params
    )
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, job, tables):
    return results[job, tables].result()


@pytest.fixture
def ask(folders, tables):
    return (
        lambda name: create_landing_database(folders[tables])
        .sql(STATEMENTS[name])
        .fetchall()
    )


@pytest.mark.parametrize("job", NONDETERMINISTIC_KEYS)
def test_job_matches_sql_with_one_surrogate_key_per_member(
    result, folders, job, tables
):
    surrogate_key, business_key = NONDETERMINISTIC_KEYS[job]
    assert_matches_sql(
        result,
        STATEMENTS[f"{job}_without_keys"],
        folders[tables],
        open_columns=(surrogate_key,),
    )
    key_pairs = {
        (row[surrogate_key], tuple(row[name] for name in business_key))
        for row in result.to_pylist()
        if row[surrogate_key] != -1
    }
    assert (
        len(key_pairs)
        == len({sk for sk, _ in key_pairs})
        == len({bk for _, bk in key_pairs})
    )
    assert min(sk for sk, _ in key_pairs) > 0


@pytest.mark.parametrize("job", ["surrogate_key_assignment"])
def test_session_keys_have_no_gaps_after_either_run(result):
    for run_no in (1, 2):
        keys = sorted(
            row["dim_session_key"]
            for row in result.to_pylist()
            if row["run_no"] == run_no
        )
        assert keys == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("job", ["approx_key_counts"])
def test_approx_key_counts_are_within_tolerance(result, ask):
    exact = sorted(ask("exact_key_counts"))
    estimated = sorted(tuple(row.values()) for row in result.to_pylist())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("job", ["approx_hot_keys"])
def test_detects_all_hot_keys(result, ask):
    exact = ask("exact_rows_per_key")
    reported = {
        (row["table_name"], row["business_key"]): row for row in result.to_pylist()
    }
    for table, key, count, total in exact:
        if row := reported.pop((table, key), None):
            assert count >= 0.005 * total
            assert row["table_rows"] == total
            assert abs(row["estimated_rows"] - count) <= 0.0025 * total
        else:
            assert count < 0.01 * total
    assert not reported


@pytest.mark.parametrize("job", ["approx_load_delay_percentiles"])
def test_delay_percentiles_are_within_rank_tolerance(result, ask):
    exact = ask("exact_load_delays")
    rows = {
        (row["table_name"], row["dss_record_source"]): row for row in result.to_pylist()
    }
    assert len(rows) == len(exact)
    for table, source, delays in exact:
        row = rows[table, source]
        assert (row["row_count"], row["max_delay"]) == (len(delays), max(delays))
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}"]
            assert value in delays
            assert (
                sum(delay < value for delay in delays) / len(delays)
                <= percentile / 100 + 0.001
            )
            assert (
                sum(delay <= value for delay in delays) / len(delays)
                >= percentile / 100 - 0.001
            )
