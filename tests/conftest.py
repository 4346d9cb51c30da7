"""Shared fixtures for the Spark session and input tables."""

import pytest

from milewright.schema import TABLE_SCHEMAS
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    LOW_THRESHOLD_SETTINGS,
    configured,
    build_local_session,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables with nulls, ties, duplicates, malformed data and hot keys in a third of the rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory containing an empty version of every input table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends rows to the test's input tables and runs a job on them."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


@pytest.fixture
def tight_limits(spark):
    """Lower the thresholds to force the query plans used for large tables."""
    with configured(spark, LOW_THRESHOLD_SETTINGS):
        yield


@pytest.fixture(
    params=[{}, LOW_THRESHOLD_SETTINGS], ids=["usual_limits", "tight_limits"]
)
def either_limits(spark, request):
    """Run a test with default and low thresholds to cover both small-table and large-table plans."""
    with configured(spark, request.param):
        yield
