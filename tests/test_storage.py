from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from spendwright.operators.key_sets import KeySet
from spendwright.session import get_shared_folder
from spendwright.sources.csv_tables import (
    CsvExport,
    export_csv,
    read_lookups,
    list_unused_exports,
)
from spendwright.sources.filesystem import RefusedInputError
from spendwright.sources.store import Store
from tests.builders import make_df
from tests.compare import assert_tables_equal, values


def test_interrupted_job_commits_nothing(spark, store):
    with store.change() as change:
        change.replace("marts", "numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.change() as change:
        change.replace("marts", "numbers", spark.range(5))
        change.note("finished", True)
        raise InterruptedError

    reopened_store = Store(spark, store.root)
    assert (reopened_store["numbers"].count(), reopened_store.notes) == (2, {})
    orphaned_folder = change.entries["numbers"].folders[0]
    assert reopened_store.unused_folders() == [store.files.absolute(orphaned_folder)]


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, store):
    stale_store = Store(spark, store.root)
    with store.change() as change:
        change.note("writer", "first")
    with pytest.raises(FileExistsError), stale_store.change() as change:
        change.note("writer", "second")
    assert Store(spark, store.root).notes == {"writer": "first"}


@pytest.mark.parametrize("split_by", [None, "value", "value % 2"])
def test_merge_result_is_independent_of_partitioning(spark, store, split_by):
    expected = {}
    for step, value in enumerate([0, 1, None, 1]):
        edits = [(step, value, False), (9, value, False), (step - 2, None, True)]
        with store.change() as change:
            edits_df = make_df(spark, "key int, value int, _removed boolean", edits)
            change.merge("live", "pairs", edits_df, ["key"], split_by)
        expected |= {step: value, 9: value}
        expected.pop(step - 2, None)
        assert values(store["pairs"]) == sorted(expected.items())


def test_merge_reads_only_key_columns_from_untouched_partitions(spark, store):
    schema = "key int, month int, value int"
    with store.change() as change:
        initial_df = make_df(spark, schema, [(1, 1, 10), (2, 2, 20), (3, 2, 30)])
        change.replace("live", "pairs", initial_df, "month")
    untouched_folder, touched_folder = store.entries["pairs"].folders
    # Corrupt this partition on purpose so that any read of its value column fails.
    corrupt_df = make_df(spark, "key int, value string", [(1, "no number")])
    corrupt_df.write.parquet(store.files.absolute(untouched_folder), "append")

    with store.change() as change:
        edits_df = make_df(spark, f"{schema}, _removed boolean", [(2, 3, 21, False)])
        change.merge("live", "pairs", edits_df, ["key"])
    assert untouched_folder in store.entries["pairs"].folders
    assert store.unused_folders() == [store.files.absolute(touched_folder)]
    matched_df = store.lookup("pairs")(KeySet.of(initial_df.filter("key > 1"), "key"))
    assert values(matched_df) == [(2, 3, 21), (3, 2, 30)]


def test_latest_successful_export_is_readable_at_stable_path(spark, tmp_path):
    for df in (spark.range(8, numPartitions=4), spark.range(100, 101, numPartitions=1)):
        export_csv(spark, {"numbers": df}, str(tmp_path))
    failing_df = df.selectExpr("int(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        export_csv(spark, {"numbers": failing_df}, str(tmp_path))
    (part_file,) = (tmp_path / "current/numbers.csv").glob("*.csv")
    assert (part_file.name, part_file.read_text()) == ("part-00000.csv", "id\n100\n")
    assert any(
        "_replaced" in folder for folder in list_unused_exports(spark, str(tmp_path))
    )


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        "015",
        "a,b",
        'say "x"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\\",
        " é ",
        "#1",
        "",
        None,
    ]
    amount = Decimal("-99999999999999999999.01")
    rows = [(text, amount, 0.1 + 0.2, date(1, 1, 1), None) for text in texts]
    schema = "text string, net decimal(28,2), share double, day date, flag boolean"
    df = make_df(spark, schema, rows)

    export_csv(spark, {"outdated": df}, str(tmp_path))
    export_csv(spark, {"full": df, "empty": df.limit(0)}, str(tmp_path))
    latest_export = CsvExport(spark, str(tmp_path))
    assert list(latest_export) == ["full", "empty"]
    assert_tables_equal(latest_export["full"], df)
    assert latest_export["empty"].count() == 0


def test_lookups_keep_codes_as_strings_and_require_valid_header(spark, tmp_path):
    (tmp_path / "psc_group_names.csv").write_bytes(
        b'psc_group,category_name\r\n05,"A, b"\r\n'
    )
    (tmp_path / "price_index_map.csv").write_text("psc_group,series_id,basis\n")
    header = "\ufeffreported_parent_name,valid_from,valid_to,supplier_name,reason"
    (tmp_path / "supplier_ownership.csv").write_text(header)
    lookups = read_lookups(spark, str(tmp_path))
    assert values(lookups["psc_group_names"]) == [("05", "A, b")]
    assert lookups["price_index_map"].isEmpty()

    for content in ("series_id,psc_group,basis\nS1,15,\n", "15,S1,\n", "\n\n", ""):
        (tmp_path / "price_index_map.csv").write_text(content)
        with pytest.raises(RefusedInputError, match="header"):
            read_lookups(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
