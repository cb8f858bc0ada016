"""Store a corpus as a token ID stream, sorted by ``doc_id``, in grammar-compressed shards.

A directory holds two Parquet tables. Binary columns are little-endian unsigned 32-bit integers.

``shards``
    One row per shard of whole documents: ``doc_ids`` and ``doc_lengths``; the grammar in
    ``first_rule``, ``rules``, ``lengths`` and ``symbols`` (see ``grammar.Grammar``); ``n_tokens``;
    its partition ``part``, identified by its first ``doc_id``; and its ``offset`` in the partition.
``parts``
    One row per write task: the ``part`` and its ``part_start`` offset in the stream. This table is
    written last, so a directory without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendwright.llm.arrays import lengths_to_offsets
from spendwright.llm.frames import (
    Batches,
    Columns,
    prepare_corpus,
    frugally,
    map_batches,
)
from spendwright.llm.grammar import Grammar
from spendwright.llm.text import MEGABYTE, to_binary_array, split_text_batches
from spendwright.llm.tokens import ID_TYPE, Vocabulary

SHARD_BYTES = 4 * MEGABYTE
_SHARD_SCHEMA = """part long, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    first_rule long, rules binary, lengths binary, symbols binary"""
_PART_SCHEMA = "part long, part_start long"
# Rows are megabytes in size, so the writer must check its buffer size after every row.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * MEGABYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, path: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Tokenize documents and write compressed shards of about ``shard_bytes`` of text each.

    A null or empty text is stored as just the end-of-document token, and a very long text produces
    an oversized shard. Empty input produces a valid directory with no shards. Existing tables are
    never overwritten.
    """
    spark = docs.sparkSession
    encode = vocabulary.encoder(docs.sparkSession)

    def compress_partition(batches: Batches) -> Iterator[Columns]:
        part_id, part_offset = None, 0
        for batch in split_text_batches(batches, shard_bytes):
            doc_ids = batch["doc_id"].to_numpy()
            part_id = doc_ids[0] if part_id is None else part_id
            token_ids, doc_offsets = encode(batch["text"])
            grammar = Grammar.of(token_ids)
            yield {
                "part": [part_id],
                "offset": [part_offset],
                "n_tokens": [len(token_ids)],
                "doc_ids": [doc_ids],
                "doc_lengths": [np.diff(doc_offsets)],
                "first_rule": [grammar.first_rule],
                "rules": [grammar.rules.tobytes()],
                "lengths": [grammar.lengths.tobytes()],
                "symbols": [grammar.symbols.tobytes()],
            }
            part_offset += len(token_ids)

    shards = map_batches(
        prepare_corpus(docs).orderBy("doc_id"), compress_partition, _SHARD_SCHEMA
    )
    with frugally(spark):
        shards.write.options(**_WRITER_OPTIONS).parquet(f"{path}/shards")
    written_shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    part_sizes = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the compressed shards and add each shard's ``start`` offset in the token stream."""
    parts = F.broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"))
    shards = (
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").join(parts, "part")
    )
    return shards.withColumn("start", F.expr("part_start + offset")).drop("part_start")


def _iter_shard_grammars(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            rules, lengths, symbols = (
                np.frombuffer(shard[name], ID_TYPE)
                for name in ("rules", "lengths", "symbols")
            )
            yield shard, Grammar(
                shard["first_rule"], rules.reshape(-1, 2), lengths, symbols
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``."""

    def decompress_shards(batches: Batches) -> Iterator[Columns]:
        for shard, grammar in _iter_shard_grammars(batches):
            doc_offsets = lengths_to_offsets(np.array(shard["doc_lengths"]))
            yield {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + doc_offsets[:-1],
                "n_tokens": shard["doc_lengths"],
                "ids": to_binary_array(grammar.ids(), doc_offsets),
            }

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(read_shards(spark, path), decompress_shards, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)``, returning ``start`` and ``ids`` per overlapping shard.

    Shards are located using only their metadata columns, so files of other partitions are skipped.
    Within a shard, only the symbols in the range are decompressed.
    """

    def decompress_range(batches: Batches) -> Iterator[Columns]:
        for shard, grammar in _iter_shard_grammars(batches):
            overlap_start = max(start, shard["start"])
            token_ids = grammar.ids(
                overlap_start - shard["start"], stop - shard["start"]
            )
            yield {"start": [overlap_start], "ids": [token_ids.tobytes()]}

    overlapping = read_shards(spark, path).filter(
        f"start < {stop:d} AND start + n_tokens > {start:d}"
    )
    part_range = overlapping.agg(F.min("part"), F.max("part")).first()
    return map_batches(
        overlapping.filter(F.col("part").between(*part_range)),
        decompress_range,
        "start long, ids binary",
    )
