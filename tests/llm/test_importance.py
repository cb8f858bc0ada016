"""Test importance weights on held-out labels and the sampler against its expected distribution."""

from statistics import fmean

import pytest

from spendwright.llm import importance, queries
from tests.builders import make_df
from tests.llm.corpora import (
    index_by_id,
    make_documents,
    edge_case_texts,
    random_text,
    read_sample_table,
    with_null_and_duplicate_ids,
)


def test_documents_are_sampled_in_proportion_to_weight(spark):
    weights_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "id % 2 * ln(3) AS log_weight"
    )
    sample = importance.gumbel_top_k(weights_df, 2000).toPandas().sort_values("rank")
    assert sample["rank"].tolist() == list(range(1, 200_001))
    assert sample.sample_key.is_monotonic_decreasing and sample.kept.sum() == 2000
    assert (sample.doc_id[sample.kept] % 2).mean() == pytest.approx(0.75, abs=0.03)

    repartitioned_sample = (
        importance.gumbel_top_k(weights_df.repartition(3), 2000)
        .where("kept")
        .toPandas()
    )
    assert set(repartitioned_sample.doc_id) == set(sample.doc_id[sample.kept])


def test_resample_handles_edge_cases_and_rejects_noise(spark):
    # Deliberately corrupted text.
    noisy_texts = {
        20 + i: random_text(i, 3000).upper().replace(" ", "!! ") for i in range(3)
    }
    texts = edge_case_texts() | noisy_texts
    target_df = make_df(spark, "doc_id long", [(6,), (6,), (None,), (999,)])
    docs_df = make_documents(spark, with_null_and_duplicate_ids(texts))
    actual = index_by_id(importance.resample(docs_df, target_df), "log_weight", "kept")
    assert actual.keys() == texts.keys()
    assert actual[-3][0] == actual[0][0] == actual[1][0] == 0
    assert actual[7] == actual[-(2**63)] and actual[7][1] and actual[2**63 - 1][1]
    assert not any(actual[doc_id][1] for doc_id in (4, *noisy_texts))


def test_empty_target_produces_uniform_weights(spark):
    docs_df = make_documents(spark, {1: "a", 2: "b b", 3: "c"})
    empty_target_df = make_df(spark, "doc_id long", [])
    actual = index_by_id(
        importance.resample(docs_df, empty_target_df), "log_weight", "kept"
    )
    assert set(actual.values()) == {(0, True)}
    assert importance.resample(docs_df, empty_target_df, k=2).where("kept").count() == 2


def test_resample_agrees_with_held_out_labels(spark, sample_data):
    target_df = queries.good_documents(spark, sample_data).where("doc_id % 2 = 0")
    docs_df = queries.table(spark, sample_data, "documents")
    kept_by_id = index_by_id(importance.resample(docs_df, target_df), "kept")
    held_out = [
        row for row in read_sample_table(sample_data, "labels") if row["doc_id"] % 2
    ]
    assert (
        fmean(kept_by_id[row["doc_id"]] for row in held_out if row["quality"] == 1)
        > 0.98
    )
    assert (
        fmean(kept_by_id[row["doc_id"]] for row in held_out if row["quality"] == 0)
        < 0.1
    )
