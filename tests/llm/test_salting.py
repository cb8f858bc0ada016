"""Test that salting spreads hot keys across tasks without changing results. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendwright.llm import salting
from spendwright.llm.components import find_connected_components
from spendwright.llm.decontamination import compute_benchmark_overlap
from spendwright.llm.embedding_dedup import cluster_embeddings
from spendwright.llm.frames import deduplicate_by_key
from spendwright.llm.lm_scoring import compute_unigram_scores
from spendwright.llm.simhash import cluster_near_duplicates
from tests.llm.corpora import index_by_id, make_documents, random_text


@pytest.fixture(autouse=True)
def few_rows_make_a_key_hot(monkeypatch):
    monkeypatch.setattr(salting, "LEAST_SHARE_ROWS", 10)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(300).selectExpr("id", key_expr)
    lookup_df = spark.range(100).selectExpr("nullif(id % 50, 0) AS key", "id AS value")
    result_df = salting.salted_join(skewed_df, lookup_df, ["key"], "id", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert result_df.columns == expected_df.columns
    assert Counter(result_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("key", ["0L", "bigint(NULL)"])
def test_salted_join_spreads_hot_key_across_partitions(spark, key):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(3000).selectExpr("id", f"if(id >= 0, {key}, id) AS key")
    joined_df = salting.salted_join(
        skewed_df, spark.range(5).toDF("key"), ["key"], "id", "left"
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 750


def test_simhash_clustering_handles_many_duplicates(spark):
    texts = dict.fromkeys(range(5, 60), random_text(1, 50)) | {1: random_text(2, 50)}
    actual = index_by_id(
        cluster_near_duplicates(make_documents(spark, texts)), "component_id"
    )
    assert actual == dict.fromkeys(range(5, 60), 5) | {1: 1}


def test_embedding_clustering_handles_many_duplicates(spark):
    duplicate_rows = [
        (vec_id, [1.0, -0.0 if vec_id % 2 else 0.0], 0) for vec_id in range(5, 45)
    ]
    rows = [*duplicate_rows, (1, [1.0, 0.01], 0), (2, [0.0, 1.0], 0)]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    actual = index_by_id(cluster_embeddings(embeddings_df), "n_links", "component_id")
    assert actual == dict.fromkeys([1, *range(5, 45)], (40, 1)) | {2: (0, 2)}


def test_connected_components_handles_high_degree_node(spark):
    star_edges_df = spark.range(1, 200).selectExpr("id", "500L AS center")
    actual = index_by_id(
        find_connected_components(star_edges_df, links_per_task=80), "component_id"
    )
    assert actual == dict.fromkeys([*range(1, 200), 500], 1)


def test_unigram_scoring_handles_frequent_word_too_long_to_broadcast(spark):
    docs_df = make_documents(
        spark, dict.fromkeys(range(40), f"{'w' * 80} a {'w' * 80}")
    )
    assert set(
        index_by_id(
            compute_unigram_scores(docs_df, docs_df), "n_tokens", "n_known"
        ).values()
    ) == {(4, 4)}


def test_benchmark_overlap_handles_frequent_passage_without_broadcast(spark):
    question = "a b c d e f g h i j k l"
    texts = dict.fromkeys(range(40), f"so {question}") | dict.fromkeys(range(40, 80))
    benchmark_df = spark.createDataFrame([(1, question)], "item_id long, text string")
    result_df = compute_benchmark_overlap(
        make_documents(spark, texts), benchmark_df, broadcast_bytes=0
    )
    expected = {
        doc_id: list(range(1, 13)) if text else [] for doc_id, text in texts.items()
    }
    assert index_by_id(result_df, "hit_words") == expected


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    for sources in (["a", "c", "b"], ["c", "b", "a"], ["b", "a", "c"]):
        docs_df = make_documents(spark, [(1, "same")] * 3, source=sources).coalesce(1)
        assert [row.source for row in deduplicate_by_key(docs_df).collect()] == ["c"]
