"""Normalize conversations from different JSON layouts using schema fingerprinting.

A record's *fingerprint* is a hash of all its field paths, such as ``messages[].role``.
The fingerprint selects a ``Layout``, which declares where records of that kind store their turns.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import DataFrame

from spendwright.llm.frames import Batches, Columns, map_batches
from spendwright.llm.text import MEGABYTE, split_text_batches
from spendwright.sources.store import to_schema_ddl

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_FINGERPRINT_CACHE_SIZE = 100_000


def field_paths(value: object, path: str = "") -> set[str]:
    """Return the paths of all fields and list elements in a JSON value, ignoring order and types."""
    if isinstance(value, dict):
        child_paths = [
            field_paths(item, f"{path}.{key}" if path else key)
            for key, item in value.items()
        ]
    elif isinstance(value, list):
        child_paths = [field_paths(item, f"{path}[]") for item in value]
    else:
        child_paths = []
    return {path}.union(*child_paths) - {""}


def fingerprint(paths: set[str]) -> str:
    """Hash a set of field paths to a 16-character hex digest."""
    return xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())


def _extract_values(value: object, path: str) -> list:
    """Return all non-null values at ``path``."""
    matches = [value]
    for segment in path.replace("[]", ".[]").split("."):
        if segment == "[]":
            matches = [
                item for items in matches if isinstance(items, list) for item in items
            ]
        else:
            matches = [item.get(segment) for item in matches if isinstance(item, dict)]
    return [item for item in matches if item is not None]


def _extract_texts(value: object, path: str) -> list[str]:
    texts = (
        item if isinstance(item, str) else json.dumps(item)
        for item in _extract_values(value, path)
    )
    return [text.encode(errors="replace").decode() for text in texts]


@dataclass(frozen=True)
class TurnSpec:
    """Extracts a turn by joining the non-empty values at the ``text`` paths with ``separator``.

    The role is read from the ``role_at`` path if set, and is ``role`` otherwise. An ``optional``
    turn is skipped if it has no text.
    """

    text: Sequence[str]
    role: str = ""
    role_at: str | None = None
    separator: str = "\n\n"
    optional: bool = False

    def read(self, value: object) -> Iterator[tuple[str, str]]:
        text = self.separator.join(
            part for path in self.text for part in _extract_texts(value, path) if part
        )
        if text or not self.optional:
            yield (
                "".join(_extract_texts(value, self.role_at))
                if self.role_at
                else self.role
            ), text


@dataclass(frozen=True)
class TurnListSpec:
    """Extracts ``turns`` from each element of the list at ``path``, using element-relative paths."""

    path: str
    turns: Sequence[TurnSpec]

    def read(self, value: object) -> Iterator[tuple[str, str]]:
        for element in _extract_values(value, f"{self.path}[]"):
            for spec in self.turns:
                yield from spec.read(element)


@dataclass(frozen=True)
class Layout:
    """Extraction rules for records that have all ``required`` paths. ``roles`` remaps role names."""

    name: str
    required: Sequence[str]
    parts: Sequence[TurnSpec | TurnListSpec]
    roles: Mapping[str, str] | None = None

    def read(self, record: object) -> list[tuple[str, str]]:
        turns = (turn for spec in self.parts for turn in spec.read(record))
        return [((self.roles or {}).get(role, role), text) for role, text in turns]


_SYSTEM_TURN = TurnSpec(["system"], "system", optional=True)
# Common layouts of public instruction and chat datasets. The first matching layout is used.
LAYOUTS = (
    Layout(
        "message parts",
        ["messages[].role", "messages[].content[].text"],
        [
            _SYSTEM_TURN,
            TurnListSpec(
                "messages", [TurnSpec(["content[].text"], role_at="role", separator="")]
            ),
        ],
    ),
    Layout(
        "messages",
        ["messages[].role", "messages[].content"],
        [
            _SYSTEM_TURN,
            TurnListSpec("messages", [TurnSpec(["content"], role_at="role")]),
        ],
    ),
    Layout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        [
            _SYSTEM_TURN,
            TurnListSpec("conversations", [TurnSpec(["value"], role_at="from")]),
        ],
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "exchanges",
        ["history[].prompt", "history[].response"],
        [
            _SYSTEM_TURN,
            TurnListSpec(
                "history",
                [TurnSpec(["prompt"], "user"), TurnSpec(["response"], "assistant")],
            ),
        ],
    ),
    Layout(
        "instruction",
        ["instruction", "output"],
        [
            _SYSTEM_TURN,
            TurnSpec(["instruction", "input"], "user"),
            TurnSpec(["output"], "assistant"),
        ],
    ),
    Layout(
        "prompt",
        ["prompt", "completion"],
        [
            _SYSTEM_TURN,
            TurnSpec(["prompt"], "user"),
            TurnSpec(["completion"], "assistant"),
        ],
    ),
    Layout(
        "question",
        ["question", "answer"],
        [
            _SYSTEM_TURN,
            TurnSpec(["context", "question"], "user"),
            TurnSpec(["answer"], "assistant"),
        ],
    ),
)


def normalize_chat_records(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Parse each JSON ``record`` into ``fingerprint``, ``layout`` and ``turns`` columns.

    A record uses the layout ``pinned`` to its fingerprint, falling back to the first layout whose
    required paths are all present. Null records and invalid JSON get a null fingerprint. These
    and any unmatched records are kept with a null layout and null turns, so they can be counted
    by fingerprint and assigned a layout. Null roles and texts become empty strings. Rows are
    converted independently, so null and duplicate ids pass through. A long conversation can be
    split across several records, distinguished by additional ``keys``. Other columns are not read.
    """

    def normalize_record(text: bytes, layout_cache: dict[str, Layout | None]) -> tuple:
        try:
            paths = field_paths(record := json.loads(text))
        except (ValueError, RecursionError):
            return None, None, None
        if (schema_hash := fingerprint(paths)) not in layout_cache:
            if len(layout_cache) > _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            matching_layouts = (
                layout for layout in layouts if paths.issuperset(layout.required)
            )
            layout_cache[schema_hash] = (pinned or {}).get(schema_hash) or next(
                matching_layouts, None
            )
        layout = layout_cache[schema_hash]
        return schema_hash, layout and layout.name, layout and layout.read(record)

    def normalize_batches(batches: Batches) -> Iterator[Columns]:
        layout_cache: dict[str, Layout | None] = {}
        for batch in split_text_batches(batches, MEGABYTE):
            normalized = (
                normalize_record(text, layout_cache)
                for text in batch["text"].to_pylist()
            )
            columns = dict(zip(("fingerprint", "layout", "turns"), zip(*normalized)))
            yield {key: batch[key] for key in keys} | columns

    input_df = records_df.selectExpr(
        *keys, "binary(coalesce(string(record), '')) AS text"
    )
    schema = f"{to_schema_ddl(input_df.drop('text'))}, fingerprint string, layout string, turns {TURNS_SCHEMA}"
    return map_batches(input_df, normalize_batches, schema)
