"""Format conversations as training text with a loss mask, using only DataFrame operations."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
)

from cardsieve.llm.corpus import sanitize_text

_CONVERSATION_KEYS = ["conv_id", "branch"]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``begin``, its role, ``body``, its text and ``end``.

    If a role or text contains one of these control tokens, or a ``reserved`` one, a backslash is
    inserted after the token's first character. A token that already has backslashes there gets one
    more, so escaping is always reversible and no text can inject a turn.
    """

    begin: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        special_chars = {token[:1] for token in self._controls} | {"\\"}
        if any(
            len(t) < 2 or t[0] == "\\" or special_chars & set(t[1:])
            for t in self._controls
        ):
            raise ValueError(
                "a control string needs an opening character that none has inside"
            )

    def format(self, turns: DataFrame) -> DataFrame:
        """Render ``turn``, ``role`` and ``text`` rows into one row per ``conv_id`` and ``branch``.

        ``formatted`` is the rendered conversation. ``loss_mask`` lists the zero-based ``start`` and
        ``length`` of each training target, in code points. Null roles and texts become empty.
        """
        header = concat(
            lit(self.begin), self.escape(sanitize_text("role")), lit(self.body)
        )
        rendered_turns = turns.select(
            *_CONVERSATION_KEYS,
            "turn",
            header.alias("head"),
            self.escape(sanitize_text()).alias("text"),
            col("role").eqNullSafe(self.trained_role).alias("trained"),
        ).withColumn("piece", concat("head", "text", lit(self.end)))
        window = Window.partitionBy(*_CONVERSATION_KEYS).orderBy("turn", "piece")
        offset = F.sum(length("piece")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span = expr(
            "struct(at + length(head) AS start, bigint(length(text)) AS length)"
        )
        with_spans = rendered_turns.withColumn(
            "at", coalesce(offset, lit(0))
        ).withColumn("span", span)
        return (
            with_spans.groupBy(*_CONVERSATION_KEYS)
            .agg(
                expr(
                    "sort_array(collect_list(struct(at, piece, trained, span))) AS turns"
                )
            )
            .selectExpr(
                *_CONVERSATION_KEYS,
                "array_join(turns.piece, '') AS formatted",
                "filter(turns, turn -> turn.trained).span AS loss_mask",
            )
        )

    def parse(self, formatted: str | Column = "formatted") -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, self.body, 1)
            text = substring_index(substring_index(turn, self.body, -1), self.end, 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.begin)), ""), parse_turn
        )

    def trained_texts(
        self, formatted: str = "formatted", mask: str = "loss_mask"
    ) -> Column:
        """Return the unescaped text of each span in the loss mask."""
        return transform(
            mask,
            lambda span: self.unescape(
                substring(formatted, span["start"] + 1, span["length"])
            ),
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, "(" + self._openings(r"\\+") + r")\\", "$1")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.body, self.end, *self.reserved

    def _openings(self, escape_pattern: str) -> str:
        """A pattern for the first character of a control string with backslashes after it."""
        return "|".join(
            f"{re.escape(token[0])}(?={escape_pattern}{re.escape(token[1:])})"
            for token in self._controls
        )
