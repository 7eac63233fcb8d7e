"""Tests that every job with an exact result matches its SQL definition on typical and edge-case inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.catalog import all_jobs
from shelfcast.definitions import definition_texts, build_sql_query
from shelfcast.errors import InputError
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

JOBS = {name: job for name, job in all_jobs().items() if name in definition_texts()}

# Three weeks of data is too short to fill any window, which only affects the weekly jobs.
WEEKLY_JOBS = [name for name in JOBS if "demand_calendar" in build_sql_query(name)]

CASES = [
    *[(shop, name) for shop in ("ordinary", "messy", "without_sales") for name in JOBS],
    *[("three_weeks", name) for name in WEEKLY_JOBS],
]

# These datasets have too few weeks of history, so the job must raise an error.
EXPECTED_ERROR_CASES = {
    (shop, "reorder_policy_simulation") for shop in ("without_sales", "three_weeks")
}


@pytest.fixture(scope="module")
def folders(small_chain, messy_shop, tmp_path_factory):
    master_tables = {
        name: rows
        for name, rows in shops.make_messy_tables().items()
        if not name.startswith("sales_")
    }
    return {
        "ordinary": small_chain,
        "messy": messy_shop,
        "three_weeks": shops.write_inputs(
            tmp_path_factory.mktemp("short"), **shops.make_messy_tables(3, 400)
        ),
        "without_sales": shops.write_inputs(
            tmp_path_factory.mktemp("unopened"), **master_tables
        ),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, cluster_like, folders):
    """Yield a future per selected case. The jobs run concurrently, as one small job leaves most cores idle."""

    def run_job(shop, name):
        return JOBS[name](
            cluster_like if shop == "messy" else spark, folders[shop]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["shop"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_job_matches_sql_definition(outcomes, folders, shop, name):
    if (shop, name) in EXPECTED_ERROR_CASES:
        with pytest.raises(InputError, match="needs at least 10 weeks"):
            outcomes[shop, name].result()
    else:
        assert_same_rows(
            outcomes[shop, name].result(), run_sql_definition(folders[shop], name)
        )
