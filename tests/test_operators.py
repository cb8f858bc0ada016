"""Compare the operators with naive reference implementations."""

from datetime import date
from random import Random

import pytest

from spendwright.operators import graphs, sequences, trailing
from spendwright.operators.changes import to_merge_edits, row_changes
from spendwright.operators.key_sets import KeySet
from tests.builders import make_df
from tests.compare import assert_tables_equal, values


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events in which half of the rows share one key and one day."""
    rng = Random(1)
    rows = [
        (
            ("hot", 0, i, rng.choice([None, 1, 2]), rng.randrange(-3, 9))
            if i % 2
            else (f"k{rng.randrange(40)}", rng.choice([None, 1, 2]), i, i, 1)
        )
        for i in range(1200)
    ]
    return make_df(spark, "key string, day int, id int, value int, amount int", rows)


@pytest.mark.parametrize("segment_rows", [1, 25, 10**9])
def test_previous_value_is_independent_of_segment_size(events, segment_rows):
    actual_df = sequences.with_previous_value(
        events, ["key"], ["day", "id"], "value", "last", segment_rows
    )
    expected_df = events.selectExpr(
        "*", "lag(value) OVER (PARTITION BY key ORDER BY day, id) AS last"
    )
    assert_tables_equal(actual_df, expected_df)


@pytest.mark.parametrize("segment_rows", [1, 25, 10**9])
def test_running_totals_are_independent_of_segment_size(events, segment_rows):
    totals = {"place": "1", "so_far": "amount"}
    actual_df = sequences.with_running_totals(
        events, ["key"], ["day", "id"], totals, segment_rows
    )
    over = "OVER (PARTITION BY key ORDER BY day, id)"
    expected_df = events.selectExpr(
        "*", f"count(*) {over} AS place", f"sum(amount) {over} AS so_far"
    )
    assert_tables_equal(actual_df, expected_df)


@pytest.mark.parametrize("segment_rows", [1, 25, 10**9])
def test_preceding_max_is_independent_of_segment_size(events, segment_rows):
    actual_df = sequences.with_preceding_max(
        events, ["key"], ["id"], "value * id", "top", segment_rows
    )
    over = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert_tables_equal(
        actual_df, events.selectExpr("*", f"max(value * id) {over} AS top")
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "'hot' AS key", "id", "md5(string(id)) AS value"
    )
    partitioned_df = df.repartition(8, "key")
    lagged_df = sequences.with_previous_value(
        partitioned_df, ["key"], ["id"], "value", "last", 1000
    )
    by_partition = lagged_df.selectExpr("spark_partition_id() AS task", "last").groupBy(
        "task"
    )
    partition_sizes = [
        count for _, count in by_partition.agg({"last": "count"}).collect()
    ]
    assert sum(partition_sizes) == 399_999
    assert max(partition_sizes) < 400_000 / 3


def test_trailing_spans_match_rolling_12_month_sums(spark):
    rng = Random(2)
    rows = [
        (f"k{rng.randrange(12)}", rng.randrange(60), rng.randrange(-2, 3))
        for _ in range(90)
    ]

    def to_month(offset: int) -> date:
        return date(2020 + offset // 12, offset % 12 + 1, 1)

    window_sums: dict[tuple, int] = {}
    for key, offset, amount in rows:
        for window_end in range(offset, offset + 12):
            window_sums[key, to_month(window_end)] = (
                window_sums.get((key, to_month(window_end)), 0) + amount
            )

    dated_rows = [(key, to_month(offset), amount) for key, offset, amount in rows]
    monthly_df = make_df(
        spark, "key string, month_start date, amount bigint", dated_rows
    )
    exploded_df = trailing.explode_spans_to_months(
        trailing.compute_trailing_spans(monthly_df, ["key"], "amount")
    )
    expected = sorted((*window, net) for window, net in window_sums.items())
    assert values(exploded_df, "key", "month_start", "net") == expected


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    rng = Random(3)
    edges = [(i, i + 1) for i in range(300)]
    edges += [(1000, leaf) for leaf in range(1001, 1400)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ]
    edges += [(5000, 5000), *edges[:20]]

    component_by_node: dict[int, frozenset] = {}
    for src, dst in edges:
        members = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(members, members))

    actual: dict[int, set] = {}
    for node, label in graphs.find_connected_components(
        make_df(spark, "one int, other int", edges)
    ).collect():
        actual.setdefault(label, set()).add(node)
    expected = {members for members in component_by_node.values() if len(members) > 1}
    assert set(map(frozenset, actual.values())) == expected


def test_find_roots_handles_long_chains_cycles_and_paths_into_cycles(spark):
    rng = Random(4)
    parents = {i: i + 1 for i in range(150)}
    parents |= {500 + step: 500 + (step + 1) % 37 for step in range(37)}
    parents |= {i: i + 1 for i in range(200, 240)} | {240: 520, 900: 900}
    parents |= {i: rng.randrange(1000, 1210) for i in range(1000, 1200)}

    def walk_to_root(node: int) -> tuple:
        path = [node]
        while parents.get(path[-1], path[-1]) not in path:
            path.append(parents[path[-1]])
        root_candidates = path[path.index(parents.get(path[-1], path[-1])) :]
        return (
            node,
            min(root_candidates),
            path.index(min(root_candidates)),
            len(root_candidates) > 1,
        )

    roots_df = graphs.find_roots(
        make_df(spark, "node int, parent int", parents.items())
    )
    assert values(roots_df, "node", "root", "depth", "in_loop") == sorted(
        map(walk_to_root, parents)
    )


def test_merging_row_changes_produces_target_state(spark, store):
    before_df = make_df(
        spark, "key int, value string", [(1, None), (2, None), (3, "c"), (4, "d")]
    )
    after_df = make_df(
        spark, "key int, value string", [(1, None), (2, "b"), (3, None), (5, "e")]
    )
    changes_df = row_changes(before_df, after_df, ["key"])
    expected = [(1, "same"), (2, "update"), (3, "update"), (4, "delete"), (5, "insert")]
    assert values(changes_df, "coalesce(after.key, before.key)", "change") == expected
    with store.change() as change:
        change.replace("live", "pairs", before_df)
        change.merge("live", "pairs", to_merge_edits(changes_df), ["key"])
    assert_tables_equal(store["pairs"], after_df)


@pytest.mark.parametrize("broadcast", [10, 9])
def test_key_set_filters_same_rows_with_and_without_broadcast(
    events, monkeypatch, broadcast
):
    monkeypatch.setattr("spendwright.operators.key_sets.MAX_BROADCAST_ROWS", broadcast)
    keys = KeySet.of(events.filter("id < 10"), "key", "id")
    matched_df = keys.pick(events)
    assert_tables_equal(matched_df, events.filter("id < 10"))
    assert_tables_equal(keys.omit(events), events.filter("id >= 10"))
    assert ("broadcast" in matched_df._jdf.queryExecution().analyzed().toString()) == (
        broadcast == 10
    )
