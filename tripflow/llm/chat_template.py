"""Format and parse the chat template, which renders each turn as `<|role|>user<|text|>Hello</s>`.

Control strings in roles and texts are escaped so that a speaker cannot inject a turn. Escaping inserts one backslash
after a control string's first character, in addition to any already there. All other text is unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName

ROLE_MARK = "<|role|>"
TEXT_MARK = "<|text|>"
END_MARK = "</s>"
# The template's delimiters, plus strings that common tokenizers and chat models treat as control tokens.
CONTROL_STRINGS = (
    *(ROLE_MARK, TEXT_MARK, END_MARK),
    *(
        "<s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    ),
)

_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)


def escape_control_strings(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, rf"(?=[<\[])({_CONTROL_START_PATTERN})", r"$1\\")


def unescaped(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, rf"(?=[<\[])({_CONTROL_START_PATTERN})\\", "$1")


def format_turn_header(role: ColumnOrName) -> Column:
    return F.concat(F.lit(ROLE_MARK), escape_control_strings(role), F.lit(TEXT_MARK))


def format_turn(role: ColumnOrName, text: ColumnOrName) -> Column:
    return F.concat(
        format_turn_header(role), escape_control_strings(text), F.lit(END_MARK)
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted string into an array of turns, each with a `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_MARK, 1), F.lit(len(ROLE_MARK) + 1)
        )
        return F.struct(
            unescaped(role).alias("role"),
            unescaped(F.substring_index(turn, TEXT_MARK, -1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(END_MARK)), ""), parse_turn
    )
