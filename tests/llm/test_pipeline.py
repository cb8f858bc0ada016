"""Test the pipeline on injected cases and every query on empty tables. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spendwright.llm import queries
from spendwright.llm.frames import materialize
from tests.builders import make_df
from tests.llm.corpora import (
    index_by_id,
    make_documents,
    random_text,
    with_null_and_duplicate_ids,
)

PASSAGE = random_text(100, 60)
QUESTION = random_text(101, 12)


def simulate_executor_loss(spark) -> None:
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.fixture(scope="module")
def empty_data(sample_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_name in ("documents", "labels", "benchmark", "embeddings"):
        filename = f"{table_name}.parquet"
        pq.write_table(
            pq.read_table(f"{sample_data}/{filename}")[:0], data_dir / filename
        )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = {doc_id: random_text(doc_id, 1500) for doc_id in range(20)} | {20: None}
    texts |= {
        30: random_text(30, 900).upper().replace(" ", "!! "),
        31: texts[3],
        32: texts[4] + " kalo",
        33: f"{random_text(33, 300)} {PASSAGE}.",
        34: f"{random_text(34, 300)}\n{PASSAGE}\n{random_text(35, 50)}",
        35: f"{random_text(36, 300)} {QUESTION} {random_text(37, 300)}",
    }
    labels = {"doc_id": [*range(10), 30, None, 11], "quality": [*[1] * 10, 0, 1, None]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )

    docs_df = make_documents(spark, with_null_and_duplicate_ids(texts)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    expected_dtypes, (*filter_stages, (_, pack)) = (
        docs_df.dtypes,
        corpus_pipeline.STAGES,
    )
    expected_changes = [
        ({30}, {}),
        ({31, 32}, {}),
        ((), {34: texts[34].replace(PASSAGE, "")}),
        ({35}, {}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        filter_stages, expected_changes, strict=True
    ):
        result_df = stage(spark, docs_df, str(tmp_path))
        simulate_executor_loss(spark)
        docs_df = materialize(result_df, name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        actual = index_by_id(
            docs_df.select("doc_id", "text", "n_chars"), "text", "n_chars"
        )
        assert docs_df.dtypes == expected_dtypes
        assert actual == {
            doc_id: (text, text and len(text)) for doc_id, text in texts.items()
        }, name
    assert {
        row.doc_id for row in pack(spark, docs_df, str(tmp_path)).collect()
    } == texts.keys()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.context_mixing_scores,
        queries.repeated_passages,
        queries.embedding_near_copies,
        queries.predicted_languages,
        queries.importance_resampling,
        queries.compressed_token_files,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_chat_digests_returns_no_rows_for_empty_input(spark):
    records_df = make_df(spark, "conv_id long, part long, record string", [])
    assert queries.chat_digests(records_df).collect() == []
