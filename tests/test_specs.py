"""Test that every entry point with a SQL spec returns the same result as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hcplens.catalog import entry_points
from hcplens.specs import spec_files
from tests.support import assert_matches_spec

ENTRY_POINTS_WITH_SPECS = sorted(set(entry_points()) & set(spec_files()))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare_to_spec(name, data_dir):
        assert_matches_spec(entry_points()[name](spark, data_dir), name, data_dir)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, data_fixture): pool.submit(
            compare_to_spec, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SPECS)
def test_result_matches_sql_spec(comparisons, name, data):
    comparisons[name, data].result()
