"""Render normalized turns as training text with a loss mask, and parse that text back."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.llm.chat_layouts import TURNS_SCHEMA

_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_TURN_TYPE = pa.struct([("role", pa.string()), ("text", pa.string())])


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn of a conversation as ``opening``, role, ``closing``, text and ``end``.

    Roles and texts are escaped to prevent control token injection: backslashes are doubled, and a
    backslash is inserted after the first character of every delimiter and ``reserved`` string, so
    ``</s>`` becomes ``<\\/s>``.
    """

    opening: str = "<|"
    closing: str = "|>"
    end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self._controls):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )

    @property
    def _controls(self) -> list[str]:
        return [self.opening, self.closing, self.end, *self.reserved]

    def escape(self, text: str) -> str:
        """Escape control tokens, including trailing partial ones that a delimiter would complete."""
        text = text.replace("\\", "\\\\")
        for token in self._controls:
            lookaheads = [re.escape(token[1:])]
            lookaheads += [
                re.escape(token[1:prefix_len]) + r"\Z"
                for prefix_len in range(2, len(token))
                if self.end.startswith(token[prefix_len:])
                or self.closing.startswith(token[prefix_len:])
            ]
            text = re.sub(
                f"({re.escape(token[0])})(?={'|'.join(lookaheads)})", r"\1\\", text
            )
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the code point spans of content from ``trained_roles``."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.opening}{self.escape(role)}{self.closing}\n"
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(f"{header}{body}{self.end}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse text produced by :meth:`render` back into turns."""
        turns = text.split(f"{self.end}\n")[:-1]
        pairs = (
            turn.removeprefix(self.opening).split(f"{self.closing}\n", 1)
            for turn in turns
        )
        return [(self.unescape(role), self.unescape(body)) for role, body in pairs]


def format_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace ``turns`` with the rendered ``text`` and its ``loss_spans`` (``start``, ``stop``).

    Null ``turns`` produce nulls, an empty array produces empty text, and a null role or text is
    treated as empty. Concatenating the texts of a conversation's parts gives its full text.
    Other columns are preserved, except that any with an output column's name are overwritten.
    """
    result_type = pa.struct(
        [("text", pa.string()), ("loss_spans", pa.list_(_SPAN_TYPE))]
    )

    def render_row(turns: list[dict | None] | None) -> tuple | None:
        if turns is None:
            return None
        return template.render(
            (turn["role"] or "", turn["text"] or "") for turn in turns if turn
        )

    def render_batch(turns: pa.Array) -> pa.Array:
        return pa.array([render_row(row.as_py()) for row in turns], result_type)

    rendered = F.arrow_udf(
        render_batch, f"struct<text: string, loss_spans: {_SPANS_SCHEMA}>"
    )("turns")
    return chats_df.withColumns(
        {"text": rendered["text"], "loss_spans": rendered["loss_spans"]}
    ).drop("turns")


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns`` parsed from ``text``, and the unescaped ``loss_text`` within ``loss_spans``."""
    result_type = pa.struct(
        [("turns", pa.list_(_TURN_TYPE)), ("loss_text", pa.string())]
    )

    def parse_row(text: str | None, spans: list[dict] | None) -> tuple | None:
        if text is None:
            return None
        loss_segments = (text[span["start"] : span["stop"]] for span in spans or ())
        return template.parse(text), "".join(map(template.unescape, loss_segments))

    def parse_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                parse_row(text.as_py(), spans.as_py())
                for text, spans in zip(texts, span_lists)
            ],
            result_type,
        )

    parsed = F.arrow_udf(
        parse_batch, f"struct<turns: {TURNS_SCHEMA}, loss_text: string>"
    )("text", "loss_spans")
    return formatted_df.withColumns(
        {"turns": parsed["turns"], "loss_text": parsed["loss_text"]}
    )
