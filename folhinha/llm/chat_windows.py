"""Split conversations into training windows within a token budget.

Window boundaries fall between turns and are chosen from prefix sums of token counts. Every window
after a conversation's first repeats its system turn and recent history. Repeated turns are masked
from the loss, so each assistant response is a training target exactly once.
"""

from __future__ import annotations

import itertools
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    struct,
    try_add,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folhinha.llm.chat_template import render_turn
from folhinha.plans.partitioning import repartition_for_explode

DEFAULT_TOKENIZER = "piece_bpe_32k.model"

_WINDOW_COLUMNS = """
    section BIGINT, window INT, text STRING, loss_spans ARRAY<STRUCT<start: INT, end: INT>>,
    repeated_turns INT, n_tokens BIGINT, over_budget BOOLEAN"""
# Values of the ``part`` column, which orders the input rows within a section.
_SYSTEM, _HISTORY, _OWN = range(3)
_WINDOWS_PER_BATCH = 256


class _Turn(NamedTuple):
    part: int
    role: str
    pieces: tuple[str, str, str]
    tokens: int


@dataclass(frozen=True)
class ChatFormatter:
    """Splits conversations into windows of at most ``budget`` tokens.

    A window repeats up to ``history_turns`` earlier turns, totalling at most ``history_tokens``
    tokens. Each rendered turn is tokenized separately by the SentencePiece model at
    ``tokenizer_path``, which defaults to ``DEFAULT_TOKENIZER`` in the directory set by the
    TOKENIZER_DIR environment variable.

    A new section, and therefore a new window, starts every ``section_turns`` turn numbers.
    Sections are formatted independently, so very long conversations are distributed across tasks.
    """

    budget: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    section_turns: int = 4096
    tokenizer_path: str | None = None

    def __post_init__(self) -> None:
        if self.budget < 1 or not 0 <= self.history_turns <= self.section_turns:
            raise ValueError(
                "the budget must be positive, and the history fit in a section"
            )

    def windows(self, turns: DataFrame) -> DataFrame:
        """Format ``(conv_id, turn, role, text)`` rows as training windows.

        ``section`` and ``window`` define the window order. Each window has its ``text``,
        ``loss_spans`` as code point offsets, the number of leading ``repeated_turns``, and
        ``n_tokens``. Turns are never split: one that does not fit alongside the system turn gets
        its own window, flagged ``over_budget``.

        Null texts and roles become empty strings. Rows are ordered by turn, nulls last, with ties
        broken by role and text. Duplicate rows are kept as separate turns, and rows with a null
        ``conv_id`` form one conversation. Other columns are ignored, and empty input produces
        empty output.
        """
        path = self.tokenizer_path or Path(
            os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
        )
        broadcast_model = turns.sparkSession.sparkContext.broadcast(
            Path(path).read_bytes()
        )
        schema = StructType(
            [turns.schema["conv_id"], *StructType.fromDDL(_WINDOW_COLUMNS)]
        )
        arrow_schema = to_arrow_schema(schema)

        def format_sections(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizer = sentencepiece.SentencePieceProcessor(
                model_proto=broadcast_model.value
            )
            rows = (row for batch in batches for row in batch.to_pylist())
            for windows in _chunks(self._format(rows, tokenizer), _WINDOWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(windows, arrow_schema)

        return (
            repartition_for_explode(self._sections(turns), "conv_id", "section")
            .sortWithinPartitions("conv_id", "section", "part", "turn", "role", "text")
            .mapInArrow(format_sections, schema)
        )

    def _sections(self, turns: DataFrame) -> DataFrame:
        """Assign turns to sections, replicating the system turn and preceding turns into each."""
        offset = pmod("turn", lit(self.section_turns))
        section_start = coalesce(
            try_subtract(col("turn").cast("long"), offset), col("turn")
        )
        sectioned_turns = turns.select(
            "conv_id",
            coalesce(section_start, lit(2**63 - 1)).alias("section"),
            "turn",
            *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        )
        history = sectioned_turns.where(
            offset >= self.section_turns - self.history_turns
        ).withColumn("section", try_add("section", lit(self.section_turns)))
        parts = {
            _OWN: sectioned_turns,
            _HISTORY: history,
            _SYSTEM: _replicate_system_turns(sectioned_turns),
        }
        originals, *replicas = (
            df.withColumn("part", lit(part)) for part, df in parts.items()
        )
        return originals.unionByName(replicas[0]).unionByName(replicas[1])

    def _format(
        self, rows: Iterable[dict], tokenizer: sentencepiece.SentencePieceProcessor
    ) -> Iterator[dict]:
        def build_turn(row: dict) -> _Turn:
            pieces = render_turn(row["role"], row["text"])
            return _Turn(
                row["part"], row["role"], pieces, len(tokenizer.encode("".join(pieces)))
            )

        for key, section in itertools.groupby(
            rows, lambda row: (row["conv_id"], row["section"])
        ):
            for window_index, (repeated_turns, new_turns) in enumerate(
                self._spans(map(build_turn, section))
            ):
                num_tokens = sum(turn.tokens for turn in (*repeated_turns, *new_turns))
                yield {
                    "conv_id": key[0],
                    "section": key[1],
                    "window": window_index,
                    "text": "".join(
                        piece
                        for turn in (*repeated_turns, *new_turns)
                        for piece in turn.pieces
                    ),
                    "loss_spans": _loss_spans(repeated_turns, new_turns),
                    "repeated_turns": len(repeated_turns),
                    "n_tokens": num_tokens,
                    "over_budget": num_tokens > self.budget,
                }

    def _spans(
        self, section: Iterator[_Turn]
    ) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
        """Yield each window's repeated and new turns, reading in chunks to bound memory use."""
        first_turn = next(section)
        system_turns = (
            [first_turn]
            if first_turn.role == "system" and first_turn.part != _HISTORY
            else []
        )
        pending_system = system_turns if first_turn.part == _OWN else []
        remaining_turns = (
            section if system_turns else itertools.chain([first_turn], section)
        )
        turns: list[_Turn] = []
        for chunk in _chunks(remaining_turns, self.section_turns + self.history_turns):
            turns = turns[len(turns) - self.history_turns :]
            turns += [
                turn
                for turn in chunk
                if turn.part == _HISTORY and turn.role != "system"
            ]
            start = len(turns)
            turns += [turn for turn in chunk if turn.part == _OWN]
            token_offsets = [0, *itertools.accumulate(turn.tokens for turn in turns)]
            available_tokens = self.budget - sum(turn.tokens for turn in system_turns)
            while start < len(turns):
                history_budget = max(
                    min(self.history_tokens, available_tokens - turns[start].tokens), 0
                )
                history_start = max(
                    bisect_left(token_offsets, token_offsets[start] - history_budget),
                    start - self.history_turns,
                )
                stop = max(
                    bisect_right(
                        token_offsets, token_offsets[history_start] + available_tokens
                    )
                    - 1,
                    start + 1,
                )
                repeated_turns = (
                    []
                    if pending_system
                    else [*system_turns, *turns[history_start:start]]
                )
                yield repeated_turns, [*pending_system, *turns[start:stop]]
                start, pending_system = stop, []
        if pending_system:
            yield [], pending_system


def _replicate_system_turns(turns: DataFrame) -> DataFrame:
    """Replicate each conversation's first turn to all later sections if it is a system turn."""
    conversation_key = struct("conv_id").alias("conversation")
    system_text = when(col("role") == "system", col("text")).alias("text")
    system_turns = (
        turns.groupBy(conversation_key)
        .agg(F.min(struct("section", "turn", "role", system_text)).alias("opening"))
        .where(col("opening.role") == "system")
    )
    return (
        turns.select(conversation_key, "section")
        .distinct()
        .join(system_turns, "conversation")
        .where(col("section") > col("opening.section"))
        .select(
            "conversation.conv_id",
            "section",
            "opening.turn",
            "opening.role",
            "opening.text",
        )
    )


def _loss_spans(
    repeated_turns: Sequence[_Turn], new_turns: Sequence[_Turn]
) -> list[tuple[int, int]]:
    offset = sum(len(piece) for turn in repeated_turns for piece in turn.pieces)
    spans = []
    for turn in new_turns:
        prefix_len, text_len, suffix_len = map(len, turn.pieces)
        if turn.role == "assistant":
            spans.append((offset + prefix_len, offset + prefix_len + text_len))
        offset += prefix_len + text_len + suffix_len
    return spans


def _chunks(items: Iterator, size: int) -> Iterator[list]:
    return iter(lambda: list(itertools.islice(items, size)), [])
