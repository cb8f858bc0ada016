"""Check every query expressible in plain SQL against its reference SQL statement."""

import pytest

from spendwright.cli import QUERIES
from spendwright.crosscheck import has_statement
from spendwright.plans import queries as plans
from spendwright.streaming import queries as streaming
from tests.compare import assert_tables_equal, run_reference_query

QUERIES_WITH_SQL = sorted(filter(has_statement, QUERIES))
JOBS = {
    name: job
    for module in (plans, streaming)
    for name, job in vars(module).items()
    if has_statement(name)
}


def make_query_runner(spark, location: str, queries: dict = QUERIES):
    return lambda name: queries[name](spark, location).toArrow()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_warehouse(
    spark, sample_store, sample_data, side_by_side, name
):
    assert_tables_equal(
        side_by_side(make_query_runner(spark, sample_store.root)),
        run_reference_query(sample_data, name),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_warehouse(
    spark, tangled_store, tangled_data, side_by_side, name
):
    assert_tables_equal(
        side_by_side(make_query_runner(spark, tangled_store.root)),
        run_reference_query(tangled_data, name),
    )


@pytest.mark.parametrize(
    "name", ["category_monthly_metrics", "executive_kpis_by_month"]
)
def test_query_matches_sql_on_raw_input_tables(spark, tangled_data, side_by_side, name):
    assert_tables_equal(
        side_by_side(make_query_runner(spark, tangled_data)),
        run_reference_query(tangled_data, name),
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_input(spark, tangled_data, side_by_side, name):
    assert_tables_equal(
        side_by_side(make_query_runner(spark, tangled_data, JOBS)),
        run_reference_query(tangled_data, name),
    )
