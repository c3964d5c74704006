r"""Format canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as ``### Assistant: its text</turn>`` followed by a newline. Escaping prevents
turn injection: backslashes are doubled, and one is inserted after the first character of every
``###`` and ``</turn>``. Removing the escape backslashes restores the exact original text. This
module uses only built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.evaluation import bind_value
from landfall.functions.names import quoted
from landfall.llm.chat_layouts import ASSISTANT, SYSTEM, USER

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"
# Roles not listed here are escaped and prefixed with OTHER_ROLE_PREFIX.
ROLE_LABELS = {SYSTEM: "System", USER: "User", ASSISTANT: "Assistant"}
OTHER_ROLE_PREFIX = "@"

ESCAPE_PATTERN = r"\\|#(?=##)|<(?=/turn>)"
POSITIONS_PER_PART = 256


def format_chats(
    df: DataFrame,
    *,
    id_column: str = "conv_id",
    position_column: str | None = None,
    turns_column: str = "turns",
    positions_per_part: int = POSITIONS_PER_PART,
) -> DataFrame:
    """Format each conversation, returning its id, ``part``, ``formatted`` and ``loss_spans``.

    A conversation with multiple records is ordered by the integer in ``position_column``. It is
    split into parts of ``positions_per_part`` positions to distribute very large conversations
    across tasks; concatenating the parts in ascending order gives the full conversation. Loss spans
    cover the assistant's texts, as ``start, end`` UTF-8 byte offsets within their part.

    Null positions sort last, ties are ordered by their turns, and duplicate records are kept. Null
    ids form one conversation. A null role or text is treated as empty, and records without turns
    are skipped. Other columns are ignored.
    """
    position = (
        F.col(quoted(position_column)).cast("bigint") if position_column else F.lit(0)
    )
    positioned_df = df.select(
        F.col(quoted(id_column)).alias("id"),
        F.coalesce(position, F.lit(2**63 - 1)).alias("position"),
        F.col(quoted(turns_column)).alias("turns"),
    ).filter(F.isnotnull("turns"))
    part = F.call_function("div", "position", F.lit(positions_per_part)).alias("part")
    sorted_turns = F.flatten(
        F.sort_array(F.collect_list(F.struct("position", "turns")))["turns"]
    )
    turns_df = positioned_df.groupBy("id", part).agg(sorted_turns.alias("turns"))
    turns_df = turns_df.select(
        "id", "part", F.posexplode("turns").alias("number", "turn")
    )

    role, text = (
        F.coalesce(F.col("turn")[name], F.lit("")) for name in ("role", "text")
    )
    body = F.col("body")
    formatted_turn = F.col("written")
    body_end = F.col("reached") - len(TURN_END)
    cumulative_window = Window.partitionBy("id", "part").orderBy("number")
    span = F.struct(
        (body_end - F.octet_length(body)).alias("start"), body_end.alias("end")
    )
    return (
        turns_df.withColumn("body", _escape(text))
        .withColumn("written", F.concat(_format_header(role), body, F.lit(TURN_END)))
        .withColumn(
            "reached", F.sum(F.octet_length(formatted_turn)).over(cumulative_window)
        )
        .groupBy("id", "part")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("number", formatted_turn)))[
                    "written"
                ],
                "",
            ),
            F.sort_array(F.collect_list(F.when(role == ASSISTANT, span))),
        )
        .toDF(id_column, "part", "formatted", "loss_spans")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse ``formatted`` back into an array of ``role, text`` turns."""

    def parse_turn(formatted_turn: Column) -> Column:
        header = F.substring_index(formatted_turn, ROLE_END, 1)
        label = F.substr(header, F.lit(len(TURN_START) + 1))
        role_cases = [
            F.when(label == known_label, role)
            for role, known_label in ROLE_LABELS.items()
        ]
        role = F.coalesce(
            *role_cases, _unescape(F.substr(label, F.lit(len(OTHER_ROLE_PREFIX) + 1)))
        )
        body = F.substr(formatted_turn, F.length(header) + len(ROLE_END) + 1)
        return F.struct(role.alias("role"), _unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each span in ``spans``."""

    def extract_spans(data: Column) -> Column:
        byte_slices = F.transform(
            spans, lambda s: F.substr(data, s["start"] + 1, s["end"] - s["start"])
        )
        return F.transform(
            byte_slices, lambda byte_slice: _unescape(byte_slice.cast("string"))
        )

    return bind_value(formatted.cast("binary"), extract_spans)


def _format_header(role: Column) -> Column:
    label_cases = [
        F.when(role == known_role, label) for known_role, label in ROLE_LABELS.items()
    ]
    fallback_label = F.concat(
        F.lit(OTHER_ROLE_PREFIX), _escape(role, f"{ESCAPE_PATTERN}|:(?= )")
    )
    return F.concat(
        F.lit(TURN_START), F.coalesce(*label_cases, fallback_label), F.lit(ROLE_END)
    )


def _escape(text: Column, pattern: str = ESCAPE_PATTERN) -> Column:
    return F.regexp_replace(text, pattern, r"$0\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")
