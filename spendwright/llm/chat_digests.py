"""Compute sizes and digests of conversations parsed from their formatted text."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from spendwright.llm.chat_template import ChatTemplate, parse_chats
from spendwright.llm.frames import Batches, Columns, map_batches

_DIGEST_COLUMN_TYPES = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}
_ROWS_PER_BATCH = 1000


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["n_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_batches(batches: Batches) -> Iterator[Columns]:
    digests = (
        _digest_conversation(*chat)
        for chat in groupby(_rows(batches), itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _ROWS_PER_BATCH)):
        yield dict(zip(_DIGEST_COLUMN_TYPES, zip(*chunk)))


def digest_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests of the turns and loss text of each ``conv_id``, ordered by ``part``.

    Hashing is sequential, but parts are streamed, so a conversation never has to fit in memory.
    Parts without text contribute nothing. Ties on ``part`` are broken by the content of the turns.
    """
    lines_sql = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    parts_df = parse_chats(formatted_df, template).selectExpr(
        "bigint(conv_id) AS conv_id",
        "part",
        f"coalesce(array_join({lines_sql}, ''), '') AS lines",
        "coalesce(loss_text, '') AS loss_text",
        "coalesce(array_size(turns), 0) AS n_turns",
        "coalesce(length(text), 0) AS n_chars",
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "lines"
    )
    return map_batches(
        sorted_df,
        _digest_batches,
        ", ".join(map(" ".join, _DIGEST_COLUMN_TYPES.items())),
    )
