"""Tests that builds and merges avoid unnecessary shuffles, writes and rewrites."""

from collections.abc import Iterator
from unittest.mock import Mock

import pytest

from spendwright.operators.positions import (
    POSITION_COLUMNS,
    filter_by_positions,
    located,
)
from spendwright.plans import build, incremental, queries
from spendwright.plans.build import FACT, STAGED
from spendwright.quality import checks
from tests.builders import (
    make_df,
    utc_timestamp,
    make_record,
    make_warehouse,
    write_inputs,
)
from tests.compare import assert_tables_equal, values

LATER_LOAD = {"file": "later.zip", "loaded": utc_timestamp("2025-01-01")}


def shuffled_columns(plan) -> Iterator[set[str]]:
    """Yield the column names of each shuffle exchange in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    if plan.nodeName() == "Exchange":
        yield set(plan.schema().fieldNames())
    for i in range(plan.children().size()):
        yield from shuffled_columns(plan.children().apply(i))


@pytest.fixture
def shuffles(spark, monkeypatch) -> list[set[str]]:
    """Capture the columns of each shuffle in the DataFrames the test writes or checkpoints."""
    captured = []

    def capture_shuffles(action):
        def wrapper(df):
            captured.extend(shuffled_columns(df._jdf.queryExecution().executedPlan()))
            return action(df)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(df_class, "checkpoint", capture_shuffles(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(capture_shuffles(df_class.write.fget))
    )
    return captured


def full_transaction_shuffles(shuffles: list[set[str]]) -> list[set[str]]:
    """Return the shuffles that carry full transaction rows.

    Shuffles with ``_content`` and position columns are excluded, as they carry only null-key records.
    """
    wide_shuffles = [
        columns for columns in shuffles if "transaction_description" in columns
    ]
    return [
        columns
        for columns in wide_shuffles
        if not {"_content", *POSITION_COLUMNS} <= columns
    ]


@pytest.mark.parametrize("broadcast", [1000, 0])
def test_filter_by_positions_returns_selected_rows(spark, monkeypatch, broadcast):
    monkeypatch.setattr("spendwright.operators.joins.MAX_BROADCAST_ROWS", broadcast)
    df = located(spark.range(4000, numPartitions=3))
    selected_df = df.filter("id % 7 = 0 OR id > 3000")
    expected = [(i,) for i in range(4000) if i % 7 == 0 or i > 3000]
    assert (
        values(filter_by_positions(df, selected_df.union(selected_df)), "id")
        == expected
    )


def test_staging_shuffles_full_transaction_rows_once(spark, store, shuffles):
    updated_record = make_record("a", amount="7", **LATER_LOAD)
    warehouse = make_warehouse(
        spark,
        [
            make_record("a"),
            updated_record,
            updated_record,
            make_record("b"),
            *[make_record(None)] * 2,
        ],
    )
    build.build_tables(store, warehouse, [STAGED])
    assert len(full_transaction_shuffles(shuffles)) == 1
    assert values(store[STAGED], "transaction_key", "obligation_amount") == [
        ("a", 7),
        ("b", 100),
    ]
    assert_tables_equal(store[build.QUARANTINE], warehouse[build.QUARANTINE])


def test_merge_rewrites_only_affected_files_in_month_partition(spark, store, shuffles):
    initial_records = [
        make_record("kept", file="other.zip"),
        make_record("corrected"),
        make_record("beside"),
    ]
    build.build_tables(store, make_warehouse(spark, initial_records), [STAGED])
    files_before = set(store[STAGED].inputFiles())
    shuffles.clear()
    warehouse = make_warehouse(
        spark, [*initial_records, make_record("corrected", amount="7", **LATER_LOAD)]
    )
    incremental.merge_new_loads(store, warehouse)

    (unchanged_file,) = files_before.intersection(store[STAGED].inputFiles())
    assert values(spark.read.parquet(unchanged_file), "transaction_key") == [("kept",)]
    # One shuffle for incoming rows, and one for rows that shared a file with a superseded row.
    assert len(full_transaction_shuffles(shuffles)) == 2
    assert_tables_equal(store[STAGED], warehouse[STAGED])


def test_merge_supports_staging_written_without_file_grouping(
    spark, store, monkeypatch
):
    initial_records = [make_record("kept"), make_record("corrected")]
    with monkeypatch.context() as patch:
        patch.setattr(build, "_STAGED_LOT", None)
        build.build_tables(store, make_warehouse(spark, initial_records), [STAGED])
    warehouse = make_warehouse(
        spark, [*initial_records, make_record("corrected", amount="7", **LATER_LOAD)]
    )
    incremental.merge_new_loads(store, warehouse)
    assert_tables_equal(store[STAGED], warehouse[STAGED])


def test_affected_awards_scratch_table_omits_unused_text_columns(
    spark, store, monkeypatch
):
    build.build_tables(store, make_warehouse(spark, [make_record("a")]), [STAGED, FACT])
    warehouse = make_warehouse(
        spark, [make_record("a"), make_record("b", **LATER_LOAD)]
    )
    monkeypatch.setattr(
        incremental,
        "scratch_table",
        scratch_table_spy := Mock(wraps=incremental.scratch_table),
    )
    incremental.merge_new_loads(store, warehouse)
    assert not {"transaction_description", "permalink"} & set(
        scratch_table_spy.call_args.args[0].columns
    )
    assert_tables_equal(store[FACT], warehouse[FACT])


def test_store_compresses_text_better_than_default_codec(spark, store, tmp_path):
    df = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    df.write.parquet(str(tmp_path / "plain"))
    with store.change() as change:
        change.replace("live", "keys", df)
    (default_codec_file,) = tmp_path.glob("plain/*.parquet")
    assert store.stored_bytes("keys") < 0.7 * default_codec_file.stat().st_size
    assert_tables_equal(store["keys"], df)


def test_supplier_mart_does_not_shuffle_hashed_keys(spark, store, shuffles):
    warehouse = make_warehouse(
        spark, [make_record("a"), make_record("b", day="2024-03-01", amount="7")]
    )
    mart_df = build.build_tables(store, warehouse, [build.SUPPLIER_METRICS])[
        build.SUPPLIER_METRICS
    ]
    assert shuffles and not any("supplier_key" in columns for columns in shuffles)
    key_matches_hash = "supplier_key = md5(supplier_name)"
    assert values(mart_df, "trailing_12m_obligation", key_matches_hash) == [
        (100, True),
        (107, True),
    ]


def test_year_partitioned_tables_are_written_without_extra_shuffle(
    spark, store, shuffles
):
    old_record = make_record("b", day="2019-03-01", contract_award_unique_key="old")
    warehouse = make_warehouse(spark, [make_record("a"), old_record])
    yearly_tables = "dim_contract", build.AWARD_MART, build.ACTIVITY
    build.build_tables(store, warehouse, [STAGED, *yearly_tables])
    assert shuffles and not any("period" in columns for columns in shuffles)
    for name in yearly_tables:
        assert [path.rpartition("=")[2] for path in store.entries[name].folders] == [
            "2019",
            "2024",
        ]
        assert_tables_equal(store[name], warehouse[name])


@pytest.mark.parametrize("colliding", [False, True])
def test_null_or_duplicate_keys_are_found_by_hash_and_verified_by_value(
    spark, shuffles, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(checks.F, "xxhash64", lambda name, _: checks.F.length(name))
    rows = [("a", "1"), ("a", "1"), ("a", "2"), ("b", "2"), ("b", None)]
    invalid_keys_df = checks.find_null_or_duplicate_keys(
        make_df(spark, "key_name string, key_value string", rows)
    )
    assert shuffles and not any("key_value" in columns for columns in shuffles)
    assert values(invalid_keys_df) == [("a", "1", 2), ("b", None, 1)]


def test_fact_merge_diffs_only_rewritten_month_partitions(spark, tmp_path, monkeypatch):
    old_record = make_record("far", day="2019-03-01", contract_award_unique_key="old")
    records = [
        old_record,
        make_record("beside"),
        make_record("a"),
        make_record("a", amount="7", **LATER_LOAD),
    ]
    input_dir = write_inputs(tmp_path, contract_transactions=records)
    monkeypatch.setattr(
        queries, "row_changes", row_changes_spy := Mock(wraps=queries.row_changes)
    )
    changes_df = queries.merge_fact_increment(spark, input_dir, LATER_LOAD["loaded"])
    expected = [("a", "update"), ("beside", "same"), ("far", "same")]
    assert values(changes_df, "transaction_key", "change") == expected
    for compared_df in row_changes_spy.call_args.args[:2]:
        assert values(compared_df, "transaction_key") == [("a",), ("beside",)]
