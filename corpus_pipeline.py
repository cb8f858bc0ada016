"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. Every stage drops rows with a null ``doc_id``,
treats rows with the same ``doc_id`` as a single document, treats null text as an empty string, and
returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwright.llm.decontamination import drop_contaminated
from spendwright.llm.frames import materialize
from spendwright.llm.importance import filter_by_importance
from spendwright.llm.packing import pack, tokenize_into_pieces
from spendwright.llm.queries import good_documents, table, word_vocabulary
from spendwright.llm.repeats import remove_repeats
from spendwright.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled good as the target."""
    return filter_by_importance(docs, good_documents(spark, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 4), keeping each cluster's lowest ID."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first, and update ``n_chars``."""
    deduplicated = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ``ids``, their checksum and position in a 4,096-token sequence."""
    chunks = tokenize_into_pieces(docs, word_vocabulary())
    packed = pack(chunks.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
