"""Check that results stay correct under data skew, task failures and executor loss."""

import pytest
from pyspark import TaskContext

from spendwright.analysis.queries import largest_award_sensitivity
from spendwright.identity.queries import (
    recipient_parent_history,
    recipient_ultimate_parent,
)
from spendwright.models.queries import (
    category_monthly_metrics,
    dim_contract,
    fact_transactions,
)
from spendwright.plans import ingest
from spendwright.plans.ingest import RAW_TABLE, RULES
from spendwright.sources import archives
from spendwright.streaming.queries import stream_extension_alerts, stream_late_arrivals
from tests import plain_loading as plain
from tests import tangled
from tests.builders import make_arrow_table, make_input_df, read_input, write_inputs
from tests.compare import assert_tables_equal, run_reference_query


@pytest.fixture(scope="module")
def lopsided_data(large_data, tmp_path_factory) -> str:
    """Write skewed inputs: a third of the rows share one award and day, and a third share one transaction key."""
    hot_award = {
        "contract_award_unique_key": "hot",
        "action_date": "2024-03-05",
        "product_or_service_code": "1510",
        "recipient_uei": "hot",
    }
    overrides = [hot_award, {"contract_transaction_unique_key": "hot"}, {}]
    rows = [
        row | overrides[i % 3] | {"_source_file": f"{i}.zip"}
        for i, row in enumerate(read_input(large_data, RAW_TABLE))
    ]
    tables = {RAW_TABLE: rows, RULES: read_input(large_data, RULES)}
    return write_inputs(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.mark.parametrize(
    "query",
    [
        fact_transactions,
        dim_contract,
        largest_award_sensitivity,
        recipient_parent_history,
        stream_extension_alerts,
        stream_late_arrivals,
    ],
)
def test_query_matches_reference_on_skewed_data(spark, lopsided_data, query):
    assert_tables_equal(
        query(spark, lopsided_data), run_reference_query(lopsided_data, query.__name__)
    )


def test_task_retries_do_not_write_duplicate_rows(spark, store, monkeypatch):
    if "," not in spark.sparkContext.master:
        pytest.skip("this session does not retry tasks")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    def flaky_unpack(*args, unpack=archives.unpack, **kwargs):
        records_df = unpack(*args, **kwargs)
        return records_df.mapInArrow(fail_first_attempt, records_df.schema)

    monkeypatch.setattr(archives, "unpack", flaky_unpack)
    ingest.load_deliveries(
        store, make_input_df(spark, "source_archives", tangled.archives())
    )
    expected = plain.reload_files([], plain.parse_deliveries(tangled.archives()))
    assert_tables_equal(store[RAW_TABLE], make_arrow_table(RAW_TABLE, expected))


@pytest.mark.parametrize("query", [category_monthly_metrics, recipient_ultimate_parent])
def test_intermediate_results_survive_executor_loss(spark, tangled_data, query):
    result_df = query(spark, tangled_data)

    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    assert_tables_equal(result_df, run_reference_query(tangled_data, query.__name__))
