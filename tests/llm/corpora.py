"""Small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Texts = Mapping[int, str | None]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ten",
    "Ur",
    "sé",
    "ßa",
    "von",
    "qu",
    "ix",
    "日",
    "42",
    "o'",
    "e,",
]

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "spans",
    "runs",
    "row",
    "part",
    "side",
    "group",
    "kept",
    "rank",
    "length",
    "a.b `c`",
)


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, short, repetitive, long and duplicate texts with edge-case IDs."""
    return {
        -(2**63): random_text(1, 40),
        -3: None,
        0: "",
        1: " \t\r\n\x0b\x0c ",
        2: "One",
        3: "ÄB  c\x00d     e \U0001f600. <|endoftext|>, İ́ we'll\n\n\nΟΔΟΣ 1.5,",
        4: "ab " * 300,
        5: "x" * 3000,
        6: random_text(2, 30_000),
        7: random_text(1, 40),
        2**63 - 1: random_text(3, 200) + " " + random_text(2, 90),
    }


def make_documents(
    spark: SparkSession, rows: Texts | Iterable[tuple], **extra_columns: list
) -> DataFrame:
    """Build a documents DataFrame from IDs and texts, including all ``COLLIDING_COLUMNS``."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    columns = {
        "text": pa.array([text for _, text in rows], pa.string()),
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in COLLIDING_COLUMNS
        },
        **{
            name: pa.array(column, pa.string())
            for name, column in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


def with_null_and_duplicate_ids(texts: Texts) -> list[tuple]:
    """Return the documents plus a null-ID row, a duplicate row and a duplicate ID with null text."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    return [*texts.items(), (None, "no id"), (doc_id, text), (doc_id, None)]


def read_sample_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_sample_texts(folder: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_sample_table(folder, "documents")
    }


def reference_words(
    text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+"
) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def index_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
