"""Every job that has a plain SQL statement returns what that statement does."""

import pytest

from milewright.jobs import JOBS
from milewright.sql_specs import load_statements
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    configured,
    collect_rows,
    run_sql,
    get_sample_dir,
    write_tables,
)

STATEMENTS = load_statements()
EXACT_JOBS = [name for name in JOBS if name in STATEMENTS]

# No result may depend on these settings. The zone skips an hour in which the odd tables have rows.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.jsonGenerator.ignoreNullFields": "false",
}


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_on_the_sample_tables(spark, name):
    tables_dir = get_sample_dir("sf0.001")
    assert_same_rows(
        collect_rows(JOBS[name](spark, tables_dir)),
        run_sql(STATEMENTS[name], tables_dir),
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_on_odd_rows_with_the_plans_for_huge_tables(spark, odd_dir, tight_limits, name):
    with configured(spark, NON_DEFAULT_SETTINGS):
        actual = collect_rows(JOBS[name](spark, odd_dir))
    assert_same_rows(actual, run_sql(STATEMENTS[name], odd_dir))


@pytest.fixture(scope="module")
def deduplicated_dir(spark, tmp_path_factory):
    tables_dir = write_tables(
        tmp_path_factory.mktemp("deduplicated"), **make_edge_case_tables()
    )
    JOBS["dedup_transactions"](spark, tables_dir).write.parquet(
        f"{tables_dir}/current_txns.parquet"
    )
    return tables_dir


@pytest.mark.parametrize(
    "name",
    [name for name in EXACT_JOBS if "read_current" in JOBS[name].__code__.co_names],
)
def test_with_a_saved_table_of_current_rows(spark, deduplicated_dir, name):
    assert_same_rows(
        collect_rows(JOBS[name](spark, deduplicated_dir)),
        run_sql(STATEMENTS[name], deduplicated_dir),
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
