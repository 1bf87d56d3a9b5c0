"""Split conversations at turn boundaries into training windows that fit a token budget.

Greedy packing would be sequential. Instead, cumulative token counts are bucketed into fixed-stride cells, so each
turn is assigned to a window independently and no task needs a whole conversation. The stride leaves room for the
system turn and for history. A turn belongs to the window of the cell in which it ends.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.chat_template import END_MARK, format_turn, format_turn_header
from tripflow.llm.staging import stage, text_or_empty
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordered import with_running_total

SYSTEM, ASSISTANT = "system", "assistant"

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "tie", "row")
_TIEBREAK_CHARS = 16


def build_chat_windows(
    conversations: DataFrame,
    count_tokens: Callable[[Column], Column],
    budget: int = 2048,
    history_tokens: int = 512,
) -> DataFrame:
    """Build training windows from rows of `conv_id`, `turn`, `role` and `text`.

    Each window has a `conv_id`, a `first_token` (the offset of its new turns in the conversation, which orders the
    windows), the `formatted` text and `n_tokens`, summed over turns. It starts with `n_repeated` context turns: the
    conversation's leading system turn, if any, and as many trailing turns of the previous window as fit
    `history_tokens` and the budget. `loss_spans` holds the `start` and `stop` offsets, in code points, of the new
    assistant texts, so each contributes to the loss exactly once.

    Turns are never truncated or dropped: one that cannot fit alongside the system turn gets an `over_budget` window.
    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Turns with a null
    `turn` sort last. Ties are broken by role, text prefix and then text hash. Duplicate rows are kept as separate
    turns, and other columns are ignored.
    """
    if budget < 1 or history_tokens < 0:
        raise ValueError("the budget must be positive, and history_tokens not negative")
    turns = _with_token_counts(conversations, count_tokens)
    assignments = stage(
        _assign_turns_to_windows(turns.drop("content"), budget, history_tokens)
    ).rows
    turn_struct = F.struct("position", "is_repeated", "tokens", "role", "content")
    turns_by_window = assignments.join(turns.drop("chat"), "row").groupBy(
        "chat", "first_token"
    )
    return _render_windows(
        turns_by_window.agg(F.sort_array(F.collect_list(turn_struct)).alias("turns")),
        budget,
    )


def _with_token_counts(
    conversations: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each turn with a `row` id, its formatted `content` and its token count in `tokens`.

    `chat` wraps `conv_id` in a struct to make it a null-safe join key.
    """
    role = F.coalesce("role", F.lit(""))
    turns = conversations.select(
        F.struct("conv_id").alias("chat"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        F.struct(
            F.substring(text_or_empty(), 1, _TIEBREAK_CHARS),
            F.xxhash64(text_or_empty()),
        ).alias("tie"),
        format_turn(role, text_or_empty()).alias("content"),
    )
    token_count = F.greatest(count_tokens(F.col("content")), F.lit(1)).cast("long")
    return stage(
        turns.withColumns(
            {"tokens": token_count, "row": F.monotonically_increasing_id()}
        )
    ).rows


def _assign_turns_to_windows(
    turns: DataFrame, budget: int, history_tokens: int
) -> DataFrame:
    """Return the `row` id and `is_repeated` flag for each `position` of each window. Turn text is not required."""
    totals = with_running_total(
        turns, ["chat"], _TURN_SORT_COLUMNS, F.col("tokens"), "stop"
    ).drop("unnumbered", "turn", "tie")
    turn_offsets = stage(
        totals.withColumn("start", F.col("stop") - F.col("tokens"))
    ).rows
    is_first = F.col("start") == 0
    system_turns = turn_offsets.filter(is_first & (F.col("role") == SYSTEM)).select(
        "chat", "row", "tokens"
    )
    turn_offsets = lookup_join(
        turn_offsets,
        system_turns.toDF("chat", "system_row", "reserved"),
        ["chat"],
        "left",
    )
    spans = stage(
        _compute_window_spans(
            turn_offsets.fillna({"reserved": 0}), budget, history_tokens
        )
    ).rows

    # A span's trailing turns become the history of the next span, whose `start` equals this span's `stop`.
    recent = F.filter(
        "turns",
        lambda turn: turn["start"]
        >= F.greatest(F.col("stop") - history_tokens, "reserved"),
    )
    history = spans.filter("continues").select(
        "chat", F.col("stop").alias("start"), recent.alias("recent")
    )
    history_in_budget = F.filter(
        "recent",
        lambda turn: turn["start"] >= F.col("stop") - budget + F.col("reserved"),
    )
    system_rows = F.array_compact(F.array(F.when(~is_first, F.col("system_row"))))
    repeated_rows = F.concat(
        system_rows, F.coalesce(history_in_budget["row"], F.array())
    )
    return (
        spans.join(history, ["chat", "start"], "left")
        .withColumn("repeated", repeated_rows)
        .select(
            "*",
            F.posexplode(F.concat("repeated", "turns.row")).alias("position", "row"),
        )
        .withColumns(
            {
                "first_token": F.col("start"),
                "is_repeated": F.col("position") < F.size("repeated"),
            }
        )
        .select("chat", "first_token", "position", "row", "is_repeated")
    )


def _compute_window_spans(
    turns: DataFrame, budget: int, history_tokens: int
) -> DataFrame:
    """Return each window's new `turns`, its `start` and `stop` offsets, and whether the conversation `continues`."""
    capacity = F.greatest(budget - F.col("reserved"), F.lit(1))
    overlap = F.least(F.lit(history_tokens), F.floor(capacity / 2))
    stride = capacity - overlap
    origin = F.col("reserved") + overlap
    # The first window has no history, so its cell is extended by the overlap.
    cell = F.greatest(F.ceil((F.col("stop") - origin) / stride) - 1, F.lit(0))
    # The overlap also absorbs a turn that starts in an earlier cell. If that turn does not fit, it gets its own window.
    is_isolated = (cell > 0) & (F.col("start") < origin + cell * stride - overlap)
    return turns.groupBy(
        "chat",
        "system_row",
        "reserved",
        cell.alias("cell"),
        is_isolated.alias("stands_alone"),
    ).agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        (F.max("stop") < F.max("group_total")).alias("continues"),
        F.sort_array(F.collect_list(F.struct("start", "row"))).alias("turns"),
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start, stop = (
            acc["at"] + F.length(part)
            for part in (format_turn_header(turn["role"]), turn["content"])
        )
        loss_span = F.struct(start.alias("start"), (stop - len(END_MARK)).alias("stop"))
        is_target = (turn["role"] == ASSISTANT) & ~turn["is_repeated"]
        spans = F.when(is_target, F.array_append(acc["spans"], loss_span)).otherwise(
            acc["spans"]
        )
        return F.struct(stop.alias("at"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, stop: int>>").alias("spans"),
    )
    n_tokens = F.aggregate(
        "turns.tokens", F.lit(0).cast("long"), lambda total, tokens: total + tokens
    )
    return windows.select(
        "chat.conv_id",
        "first_token",
        F.array_join("turns.content", "").alias("formatted"),
        n_tokens.alias("n_tokens"),
        F.size(F.array_remove("turns.is_repeated", False)).alias("n_repeated"),
        F.aggregate("turns", initial, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
        (n_tokens > budget).alias("over_budget"),
    )
