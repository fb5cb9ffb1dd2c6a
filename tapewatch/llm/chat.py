"""Format conversations as training transcripts, validated by a render/parse round trip.

With the default template, the grammar is::

    transcript = { "### " field ":\\n" field "</turn>" "\\n" }

A field ends at the first unescaped control string. Backslashes are special only directly before a control string:
each pair represents one literal backslash, and an unpaired one escapes the control string. Every turn is rendered,
parsed and compared with its source, and the escape level is raised only while the two differ. Text that does not
conflict with the grammar is therefore written verbatim.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.llm.arrays import chunks, to_record_batches
from tapewatch.llm.columns import limit_arrow_batch_bytes, or_empty

ESCAPE = "\\"

_PART_SCHEMA = (
    "section BIGINT, part INT, transcript STRING, loss_spans ARRAY<STRUCT<start: INT, end: INT>>, "
    "n_turns INT, escaped_turns INT"
)


class Turn(NamedTuple):
    role: str
    text: str


class EscapeLevel(IntEnum):
    """Escaping applied to a turn, from least to most."""

    NOTHING = 0
    CONTROL_STRINGS = 1
    BACKSLASHES_TOO = 2


class MalformedTranscript(ValueError):
    """Raised when a transcript violates the grammar or does not parse back to its source turns."""


@dataclass(frozen=True)
class ChatTemplate:
    """Renders and parses turns delimited by configurable control strings."""

    turn_start: str = "### "
    role_end: str = ":\n"
    turn_end: str = "</turn>"

    def __post_init__(self):
        if not all(
            control and ESCAPE not in control for control in self._role_controls
        ):
            raise ValueError(
                "Control strings may neither be empty nor hold a backslash"
            )

    def render(self, turn: Turn) -> tuple[str, str, str, EscapeLevel]:
        """Return a turn's header, body, footer and escape level, using the lowest level that round-trips."""
        for level in EscapeLevel:
            header = (
                self.turn_start
                + _escape_field(turn.role, self._role_controls, level)
                + self.role_end
            )
            body = _escape_field(turn.text, self._text_controls, level)
            footer = self.turn_end + "\n"
            if self.reads_as(header + body + footer, [turn]):
                return header, body, footer, level
        raise MalformedTranscript(
            "The control strings of the template overlap, so a turn cannot be written"
        )

    def parse(self, transcript: str) -> list[Turn]:
        turns, pos = [], 0
        while pos < len(transcript):
            role, pos = _read_field(
                transcript,
                _expect(transcript, pos, self.turn_start),
                self._role_controls,
            )
            text, pos = _read_field(
                transcript, _expect(transcript, pos, self.role_end), self._text_controls
            )
            pos = _expect(transcript, pos, self.turn_end + "\n")
            turns.append(Turn(role, text))
        return turns

    def reads_as(self, transcript: str, expected_turns: list[Turn]) -> bool:
        try:
            return self.parse(transcript) == expected_turns
        except MalformedTranscript:
            return False

    def unescape(self, body: str) -> str:
        """Recover a turn's original text from its rendered body."""
        return _read_field(body + self.turn_end, 0, self._text_controls)[0]

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return *self._text_controls, self.role_end


@dataclass(frozen=True)
class ChatFormatter:
    """Renders rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts with a loss mask.

    A conversation normally produces one row. Very long conversations are partitioned into sections of
    ``section_turns`` turn numbers, and each section is split at turn boundaries into parts of about ``part_chars``.
    Each part is a valid transcript; concatenating them by ``section`` and ``part`` gives the full conversation.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows are all rendered. Other columns are ignored.
    """

    template: ChatTemplate = ChatTemplate()
    trained_roles: Sequence[str] = ("assistant",)
    section_turns: int = 1024
    part_chars: int = 1024 * 1024

    def section(self) -> Column:
        """Return the section index for a row's turn number."""
        return F.coalesce(
            F.floor(F.col("turn") / self.section_turns), F.lit(2**63 - 1)
        ).alias("section")

    def format(self, turns: DataFrame) -> DataFrame:
        """Return one row per part, with its ``transcript``, turn counts and ``loss_spans``.

        Loss spans are the [start, end) code point ranges covering the text of the trained roles. A single task emits
        all parts of a section, contiguously and in order.
        """
        content_cols = or_empty("role").alias("role"), or_empty("text").alias("text")
        turns = limit_arrow_batch_bytes(turns).select(
            "conv_id", self.section(), "turn", *content_cols
        )
        schema = StructType([turns.schema[0], *StructType.fromDDL(_PART_SCHEMA)])
        arrow_schema = to_arrow_schema(schema)
        writer = _PartWriter(self.template, self.trained_roles, self.part_chars)

        def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = writer.parts(row for batch in batches for row in batch.to_pylist())
            return to_record_batches(
                parts, arrow_schema, size=lambda part: len(part["transcript"])
            )

        sorted_turns = turns.repartition("conv_id", "section").sortWithinPartitions(
            *turns.columns
        )
        return sorted_turns.mapInArrow(render_parts, schema)


@dataclass(frozen=True)
class _PartWriter:
    """Renders a partition's sorted turns as transcript parts, buffering one part at a time."""

    template: ChatTemplate
    trained_roles: Sequence[str]
    part_chars: int

    def parts(self, rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            turns = (Turn(row["role"], row["text"]) for row in section_rows)
            for part, chunk in enumerate(
                chunks(
                    turns, lambda turn: len(turn.role) + len(turn.text), self.part_chars
                )
            ):
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part,
                    **self._render(chunk),
                }

    def _render(self, turns: list[Turn]) -> dict:
        rendered_turns = []
        spans = []
        offset = 0
        n_escaped = 0
        for turn in turns:
            header, body, footer, level = self.template.render(turn)
            if turn.role in self.trained_roles:
                spans.append(
                    {
                        "start": offset + len(header),
                        "end": offset + len(header) + len(body),
                    }
                )
            rendered_turns.append(header + body + footer)
            offset += len(rendered_turns[-1])
            n_escaped += level > EscapeLevel.NOTHING
        transcript = "".join(rendered_turns)
        if not self.template.reads_as(transcript, turns):
            raise MalformedTranscript(
                "The control strings of the template run into each other between turns"
            )
        return {
            "transcript": transcript,
            "loss_spans": spans,
            "n_turns": len(turns),
            "escaped_turns": n_escaped,
        }


def _compile_control_pattern(controls: Sequence[str]) -> re.Pattern:
    return re.compile(f"({'|'.join(map(re.escape, controls))})")


def _count_trailing_escapes(text: str) -> int:
    return len(text) - len(text.rstrip(ESCAPE))


def _escape_field(field: str, controls: Sequence[str], level: EscapeLevel) -> str:
    if level is EscapeLevel.NOTHING:
        return field
    segments = _compile_control_pattern(controls).split(field)
    segments[1::2] = [ESCAPE + control for control in segments[1::2]]
    if level is EscapeLevel.BACKSLASHES_TOO:
        segments[::2] = [
            text + ESCAPE * _count_trailing_escapes(text) for text in segments[::2]
        ]
    return "".join(segments)


def _read_field(transcript: str, pos: int, controls: Sequence[str]) -> tuple[str, int]:
    """Return the unescaped field starting at ``pos`` and the position of its terminating control string."""
    segments = []
    for match in _compile_control_pattern(controls).finditer(transcript, pos):
        text = transcript[pos : match.start()]
        n_pairs, escaped = divmod(_count_trailing_escapes(text), 2)
        segments.append(text[: len(text) - n_pairs - escaped])
        if not escaped:
            return "".join(segments), match.start()
        segments.append(match[0])
        pos = match.end()
    raise MalformedTranscript(f"The field at {pos} does not end")


def _expect(transcript: str, pos: int, literal: str) -> int:
    if not transcript.startswith(literal, pos):
        raise MalformedTranscript(f"Expected {literal!r} at {pos}")
    return pos + len(literal)
