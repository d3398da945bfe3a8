"""Format conversations as training texts with a loss mask, and parse them back, using native DataFrame operations."""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from keyfold.llm.documents import text_or_empty
from keyfold.llm.reply_trees import best_paths, link_turns, turn_message_id
from keyfold.operators.screening import among
from keyfold.sources.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``role_mark``, role, ``text_mark``, text and ``end_mark``.

    To prevent injection, markers and ``reserved`` strings inside a role or text are escaped with a backslash after the
    first character, as in ``<\\/s>``, in addition to any backslashes already there. All other text is unchanged.
    """

    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    end_mark: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = set(self.openers)
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and openers that occur nowhere else"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that are escaped inside roles and texts."""
        return (self.role_mark, self.text_mark, self.end_mark, *self.reserved)

    @property
    def openers(self) -> list[str]:
        """The distinct first characters of the control strings."""
        return sorted({control[:1] for control in self.controls})

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return _replace_if_contains(self.openers, text, self._opener(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore escaped control strings; the inverse of ``escape``."""
        return _replace_if_contains(["\\"], text, self._opener(r"\\+") + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                split_part(turn, lit(self.text_mark), lit(part)) for part in (1, 2)
            )
            role = substr(role, lit(len(self.role_mark) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end_mark)), ""), parse_turn
        )

    def read_learned(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each loss span in a formatted conversation, as an array."""

        def extract_spans(data: Column) -> Column:
            return transform(
                spans,
                lambda span: F.substring(data, span.start + 1, span.length).cast(
                    "string"
                ),
            )

        # Wrapping the text in a single-element array makes Spark cast it to binary once instead of once per span.
        texts = transform(array(formatted.cast("binary")), extract_spans)[0]
        return transform(texts, lambda text: self.unescape(text))

    def _opener(self, backslashes: str) -> str:
        """Build a regex capturing a control string's first character when ``backslashes`` and the remainder follow."""
        patterns = (
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_paths(
    paths: DataFrame, messages: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Return one row per path from ``best_paths``, with ``conv_id``, ``branch``, ``formatted`` and ``loss_spans``.

    The spans give the ``start`` and ``length``, in UTF-8 bytes, of each text from ``learned_role``. Every row of
    ``messages`` on the path becomes a turn; rows that share a ``message_id``, including duplicates, are ordered by role
    and text. Null roles and texts are treated as empty. Each path is a single value, so Spark's 2 GB limit applies.

    Each message is shuffled once, by conversation, so filter out messages that are not on any path beforehand.
    """
    tree_key = struct("conv_id").alias("tree")
    message_rows = messages.select(
        tree_key,
        "message_id",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    path_rows = paths.select(
        tree_key, "message_id", struct("branch", "position").alias("place")
    )
    # A join would add a shuffle of the texts by message. A window reuses the partitioning by conversation.
    combined = message_rows.unionByName(
        path_rows, allowMissingColumns=True
    ).repartition("tree")
    with_positions = combined.withColumn(
        "places", collect_list("place").over(Window.partitionBy("tree", "message_id"))
    )
    turns = with_positions.filter(col("place").isNull()).select(
        "tree", "role", "text", inline("places")
    )

    header = concat(
        lit(template.role_mark), template.escape(col("role")), lit(template.text_mark)
    )
    turns = turns.withColumns({"head": header, "body": template.escape(col("text"))})
    turn_size = (
        octet_length("head") + octet_length("body") + len(template.end_mark.encode())
    )
    path_window = Window.partitionBy("tree", "branch").orderBy(
        "position", "role", "text"
    )
    start = (
        F.sum(turn_size).over(path_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_size
    ).cast("int")
    formatted_turn = struct(
        "start", concat("head", "body", lit(template.end_mark)).alias("text")
    )
    span = struct(
        (col("start") + octet_length("head")).alias("start"),
        octet_length("body").alias("length"),
    )
    conversations = turns.withColumn("start", start).groupBy("tree", "branch")
    return conversations.agg(
        array_join(sort_array(collect_list(formatted_turn))["text"], "").alias(
            "formatted"
        ),
        sort_array(
            collect_list(when(col("role") == template.learned_role, span))
        ).alias("loss_spans"),
    ).select("tree.conv_id", "branch", "formatted", "loss_spans")


def format_reply_trees(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the best paths of each reply tree. ``messages`` needs the reply link columns, ``role`` and ``text``.

    Messages outside the selected paths are dropped first, by a join that distributes even a huge tree across all tasks.
    """
    paths = materialize(best_paths(messages, branches))
    join_keys = struct("conv_id").alias("tree"), "message_id"
    path_messages = among(
        messages.select(*join_keys, "conv_id", "role", "text"),
        paths.select(*join_keys),
        ["tree", "message_id"],
    )
    return format_paths(paths, path_messages, template)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a linear log of ``conv_id``, ``turn``, ``role`` and ``text``, with each conversation as a single path.

    All rows are preserved: null turns sort last, and ties are ordered by role and text. Other columns are ignored, and
    empty input produces empty output.
    """
    messages = turns.select("conv_id", turn_message_id(), "role", "text")
    return format_paths(best_paths(link_turns(turns)), messages, template)


def _replace_if_contains(
    substrings: list[str], text: Column, pattern: str, replacement: str
) -> Column:
    """Run the slow regex replacement only on texts containing one of ``substrings``. Every match must contain one."""
    may_match = reduce(
        operator.or_, (text.contains(substring) for substring in substrings)
    )
    return when(may_match, regexp_replace(text, pattern, replacement)).otherwise(text)
