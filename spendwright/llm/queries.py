"""Queries that run the corpus operators on Parquet tables with production parameters.

The input directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). Large outputs are
summarized as sizes and checksums so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwright.llm.chat_digests import digest_chats
from spendwright.llm.chat_layouts import normalize_chat_records
from spendwright.llm.chat_template import format_chats
from spendwright.llm.decontamination import compute_benchmark_overlap
from spendwright.llm.embedding_dedup import cluster_embeddings
from spendwright.llm.frames import materialize
from spendwright.llm.importance import resample
from spendwright.llm.language_id import LanguageModel
from spendwright.llm.lm_scoring import ContextMixingModel, compute_unigram_scores
from spendwright.llm.packing import pack, tokenize_into_pieces
from spendwright.llm.repeats import split_repeats
from spendwright.llm.simhash import cluster_near_duplicates
from spendwright.llm.token_files import read_token_files, write_token_files
from spendwright.llm.tokens import Vocabulary
from spendwright.session import new_scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document labelled as high quality."""
    return table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def _load_vocabulary(
    filename: str, end_id: int, tokenizer_dir: str | None
) -> Vocabulary:
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(os.path.join(base_dir, filename), end_id, word_local=True)


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercasing BPE used for sequence packing, by default from ``TOKENIZER_DIR``."""
    return _load_vocabulary("word_bpe_49k.json", 1, tokenizer_dir)


def byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE used for token files, by default from ``TOKENIZER_DIR``."""
    return _load_vocabulary("byte_bpe_50k.json", 2, tokenizer_dir)


def _is_held_out(n_folds: int) -> Column:
    return F.expr(f"crc32(binary(string(doc_id))) % {n_folds} = 2").alias("held_out")


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence and offset."""
    pieces = tokenize_into_pieces(table(spark, sf_dir, "documents"), word_vocabulary())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def context_mixing_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute context-mixing and unigram log10 probabilities, with a 1/7 holdout."""
    docs = table(spark, sf_dir, "documents")
    train_docs = docs.filter(~_is_held_out(7))
    baseline = compute_unigram_scores(docs, train_docs)
    scores = baseline.join(ContextMixingModel.fit(train_docs).score(docs), "doc_id")
    return scores.select(
        "doc_id", _is_held_out(7), *baseline.columns[1:], "score", "bits_per_byte"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's duplicate spans of 100+ bytes and hash the retained bytes."""
    return split_repeats(table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``part``, JSON ``record``) and return output digests."""
    turns = normalize_chat_records(records, keys=["conv_id", "part"])
    return digest_chats(materialize(format_chats(turns), "formatted-chats"))


def embedding_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each vector's same-label matches (cosine similarity >= 0.98) and its cluster."""
    return cluster_embeddings(table(spark, sf_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = table(spark, sf_dir, "documents")
    benchmark = table(spark, sf_dir, "benchmark")
    return compute_benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using word-first backoff, with a 1/4 holdout."""
    docs = table(spark, sf_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~_is_held_out(4))).predict(docs)
    return predictions.select("doc_id", _is_held_out(4), "lang_pred", "score")


def importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return importance weights and sampling flags, using high-quality documents as the target."""
    return resample(table(spark, sf_dir, "documents"), good_documents(spark, sf_dir))


def compressed_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all documents through token files in shared storage and return checksums."""
    path = new_scratch_path(spark, "token-files")
    write_token_files(table(spark, sf_dir, "documents"), byte_vocabulary(), path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
