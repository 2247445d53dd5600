"""Format conversations as training texts within a token budget, using only DataFrame functions.

Prefix sums of the token counts give each turn an offset in its conversation. Context windows cover
these offsets at a fixed stride, and each turn is new in the first window that contains its end.
Window assignment does not depend on earlier windows, so a long conversation can be split by many
tasks in parallel.

Each window starts with the conversation's system turn. Where it overlaps the previous window, it
repeats complete exchanges as history. The loss mask covers only its new assistant texts.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName, as_column, let
from channelmill.skew.joins import find_hot_keys, with_group_totals
from channelmill.skew.windows import (
    RunningAggregate,
    lead_non_null,
    plain_window,
    lag_non_null,
    row_number,
    running_sum,
    sliced_window,
)
from channelmill.sources.scratch import stage

# Token overhead per turn: three markers and the role.
MARKER_TOKENS = 4

_SYSTEM_SPAN = -1
# Sort keys are broadcast when splitting a long conversation, so they include only a text prefix.
_TIE_BREAK_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as `role_start`, role, `text_start`, text and `turn_end`.

    These markers and the `reserved` strings are control strings, which must be escaped in roles and
    texts. Escaping inserts a backslash after the control string's first character, even if there
    are already backslashes there. The rest of the text is unchanged.
    """

    role_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self._controls
        first_chars = {control[:1] for control in controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars.intersection(c[1:]) for c in controls
        ):
            raise ValueError(
                "control strings must open with a character that none has further on"
            )
        if any(longer.startswith(shorter) for shorter, longer in pairwise(controls)):
            raise ValueError("no control string may begin with another")

    def escape(self, text: ColumnOrName) -> Column:
        """The text without any control string."""
        return F.regexp_replace(text, self._control_opening, r"$1\\")

    def unescape(self, text: ColumnOrName) -> Column:
        """Reverse `escape`."""
        return F.regexp_replace(text, rf"{self._control_opening}\\", "$1")

    def head(self, role: ColumnOrName) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(
            F.lit(self.role_start), self.escape(role), F.lit(self.text_start)
        )

    def parse(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into an array of turns, each a struct of `role` and `text`."""

        def parse_turn(parts: Column) -> Column:
            role = F.replace(parts[0], F.lit(self.role_start))
            role = self.unescape(role)
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(
            turns, lambda t: let(F.split(t, re.escape(self.text_start)), parse_turn)
        )

    def targets(self, formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
        """Extract and unescape the texts covered by the loss mask."""

        def extract_text(span: Column) -> Column:
            start, length = (span[name].cast("int") for name in ("start", "length"))
            return self.unescape(F.substring(formatted, start + 1, length))

        return F.transform(loss_spans, extract_text)

    def segments(self, formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
        """Split formatted text into consecutive segments, each a struct of `text` and `is_target`.

        Tokenizing the segments separately ensures that no token crosses a loss mask boundary.
        Targets include their `turn_end` so that the model learns to stop. Empty replies, such as
        those inserted by conversation repair, are not targets.
        """

        def get_boundaries(span: Column) -> Column:
            return F.array(
                span["start"], span["start"] + span["length"] + len(self.turn_end)
            )

        def split_at_offsets(offsets: Column) -> Column:
            def build_segment(start: Column, index: Column) -> Column:
                end = F.coalesce(F.get(offsets, index + 1), F.length(formatted))
                text = F.substring(formatted, start + 1, end - start)
                return F.struct(text.alias("text"), (index % 2 == 1).alias("is_target"))

            return F.filter(
                F.transform(offsets, build_segment),
                lambda segment: segment["text"] != "",
            )

        reply_spans = F.filter(loss_spans, lambda span: span["length"] > 0)
        boundaries = F.flatten(F.transform(reply_spans, get_boundaries)).cast(
            "array<int>"
        )
        return let(F.array_prepend(boundaries, 0), split_at_offsets)

    @property
    def _controls(self) -> list[str]:
        markers = [self.role_start, self.text_start, self.turn_end]
        return sorted([*markers, *set(self.reserved).difference(markers)])

    @property
    def _control_opening(self) -> str:
        """A pattern for the first character of a control string, escaped or not."""
        patterns = (
            rf"{re.escape(first_char)}(?=\\*+(?:{'|'.join(re.escape(c[1:]) for c in controls)}))"
            for first_char, controls in groupby(
                self._controls, key=lambda control: control[0]
            )
        )
        return f"({'|'.join(patterns)})"


def estimate_tokens(text: ColumnOrName) -> Column:
    """Estimate one token per 1-4 ASCII letters or 1-3 digits, and one per remaining character."""
    return F.length(F.regexp_replace(text, " ?(?:[A-Za-z]{1,4}|[0-9]{1,3})", "."))


def format_conversations(
    conversations: DataFrame,
    budget: int = 2048,
    history: int = 512,
    template: ChatTemplate = ChatTemplate(),
    tokens: ColumnOrName | None = None,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one row per context window.

    Each output row has `conv_id`, the formatted `text`, `n_tokens`, and `loss_spans`, which gives
    the `start` and `length` of each new assistant text in code points. The first `n_repeated` turns
    are repeated from earlier windows. The next `n_turns` are new, starting at the zero-based index
    `first_turn`. `tokens` supplies each text's token count and defaults to `estimate_tokens`.

    At most `history` tokens are repeated, excluding the system turn (a first turn with the system
    role). A reply stays with its prompt if both fit in one window. Text is never truncated or
    dropped: a turn too long for the `budget` gets its own window, and at least a quarter of the
    budget is reserved for other turns regardless of the system turn's length. `n_tokens` can exceed
    the budget only in these two cases.

    A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by
    role, text prefix and hash. Duplicate rows are kept as separate turns. Rows with a null `conv_id`
    are dropped, other columns are ignored, and empty input produces no windows.
    """
    if budget < 4 or history < 0:
        raise ValueError("the budget must be at least 4 and the history at least 0")
    token_cols = [] if tokens is None else [as_column(tokens).alias("tokens")]
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
        *token_cols,
    )

    def build_windows(
        rows: DataFrame, apply_window: Callable, totals: Callable
    ) -> DataFrame:
        offsets_df = _add_token_offsets(_render_turns(rows, template), apply_window)
        return _prepend_system_turn(
            _aggregate_spans(_assign_spans(offsets_df, budget, history)), totals
        )

    hot_keys = stage(find_hot_keys(turns, ["conv_id"]), "giant_conversations")
    non_skewed_df = turns.join(
        F.broadcast(hot_keys), "conv_id", "left_anti"
    ).repartition("conv_id")
    windows = build_windows(non_skewed_df, plain_window, _add_window_totals)
    if hot_keys.isEmpty():
        return windows
    skewed_df = turns.join(F.broadcast(hot_keys), "conv_id", "left_semi")
    return windows.union(
        build_windows(skewed_df, _apply_staged_window, _add_staged_totals)
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn and compute its sort key, character counts and token count."""
    header = template.head("role")
    text = template.escape("text")
    tokens = F.col("tokens") if "tokens" in turns.columns else estimate_tokens("text")
    sort_prefix = F.left(F.concat_ws("\n", "role", "text"), F.lit(_TIE_BREAK_CHARS))
    return turns.select(
        "conv_id",
        F.struct("turn", sort_prefix, F.xxhash64("role", "text")).alias("order"),
        (F.col("role") == "system").alias("is_system"),
        (F.col("role") == "assistant").alias("is_reply"),
        F.concat(header, text, F.lit(template.turn_end)).alias("rendered"),
        F.length(header).alias("head_chars"),
        F.length(text).alias("text_chars"),
        (F.greatest(tokens.cast("bigint"), F.lit(0)) + MARKER_TOKENS).alias("tokens"),
    )


def _add_token_offsets(
    turns: DataFrame, apply_window: Callable[..., DataFrame]
) -> DataFrame:
    """Add prefix sums and the token counts of the preceding `prompt` and following `reply`."""
    tokens = F.col("tokens")
    is_reply = F.col("is_reply")
    is_system = F.col("is_system") & (F.col("position") == 1)
    offset_aggs = {
        "position": row_number(),
        "end_token": running_sum(tokens),
        "end_char": running_sum(F.length("rendered")),
        "prompt": lag_non_null(F.when(is_reply, 0).otherwise(tokens)),
    }
    system_aggs = {"system_tokens": running_sum(F.when(is_system, tokens))}
    offsets_df = apply_window(
        turns, ["conv_id"], ["order"], offset_aggs, system_aggs
    ).drop("order")
    reply_aggs = {"reply": lead_non_null(F.when(is_reply, tokens).otherwise(0))}
    return apply_window(
        offsets_df.withColumn("is_system", is_system),
        ["conv_id"],
        ["position"],
        reply_aggs,
    )


def _assign_spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Assign each turn to the `span` where it `is_new`, and copy it to any span that repeats it.

    Window n covers token offsets from n * stride to n * stride + capacity and is span 2n + 1. An
    exchange that ends in that window but starts before it gets its own span, 2n.
    """
    tokens = F.col("tokens")
    is_reply = F.col("is_reply")
    is_system = F.col("is_system")
    capacity = F.greatest(budget - F.col("system_tokens"), F.lit(budget // 4))
    overlap = F.least(F.lit(history), F.shiftright(capacity, 1))
    stride = capacity - overlap

    paired_tokens = F.when(is_reply, F.col("prompt")).otherwise(F.col("reply"))
    paired_tokens = F.when(tokens + paired_tokens <= capacity, paired_tokens).otherwise(
        0
    )
    end = (
        F.col("end_token")
        - F.col("system_tokens")
        + F.when(is_reply, 0).otherwise(paired_tokens)
    )
    start = F.greatest(end - tokens - paired_tokens, F.lit(0))
    window_index = F.call_function(
        "div", F.greatest(end - 1 - overlap, F.lit(0)), stride
    )
    offset = F.col("start") - F.col("window") * F.col("stride")

    primary_span = F.when(is_system, _SYSTEM_SPAN).otherwise(
        2 * F.col("window") + (offset >= 0).cast("int")
    )
    history_span = F.when(
        ~is_system & (offset >= F.col("stride")), 2 * F.col("window") + 3
    )
    return (
        turns.withColumns({"start": start, "window": window_index, "stride": stride})
        .select(
            "*",
            F.posexplode(F.array_compact(F.array(primary_span, history_span))).alias(
                "copy", "span"
            ),
        )
        .withColumn("is_new", F.col("copy") == 0)
    )


def _aggregate_spans(turns: DataFrame) -> DataFrame:
    """Aggregate each span's turns into one row. The token budget bounds the group size."""
    is_new = F.col("is_new")
    start_char = F.col("end_char") - F.length("rendered")
    target = F.struct(
        (start_char + F.col("head_chars")).alias("start"),
        F.col("text_chars").cast("bigint").alias("length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "rendered")))[
        "rendered"
    ]
    spans = turns.groupBy("conv_id", "span").agg(
        (F.min(F.when(is_new, F.col("position"))) - 1).alias("first_turn"),
        F.count_if(is_new).alias("n_turns"),
        F.count_if(~is_new).alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
        F.max("system_tokens").alias("system_tokens"),
        F.array_join(sorted_turns, "").alias("text"),
        F.min(start_char).alias("start_char"),
        F.sort_array(F.collect_list(F.when(is_new & F.col("is_reply"), target))).alias(
            "targets"
        ),
    )
    return spans.filter(F.col("n_turns") > 0)


def _prepend_system_turn(
    spans: DataFrame, totals: Callable[..., DataFrame]
) -> DataFrame:
    """Prepend the system turn to every span. It keeps its own row only if no turn follows it."""
    is_system = F.col("span") == _SYSTEM_SPAN
    system_agg = F.max, F.when(is_system, F.col("text")).otherwise("")
    spans = totals(spans, ["conv_id"], system=system_agg, last_span=(F.max, "span"))

    prefix = F.when(is_system, "").otherwise(F.col("system"))
    n_prepended = (prefix != "").cast("int")
    n_new = F.when(F.col("first_turn") == 1, n_prepended).otherwise(0)
    shift = F.length(prefix) - F.col("start_char")
    loss_spans = F.transform(
        "targets", lambda span: span.withField("start", span["start"] + shift)
    )
    return spans.filter(~is_system | (F.col("last_span") == _SYSTEM_SPAN)).select(
        "conv_id",
        (F.col("first_turn") - n_new).alias("first_turn"),
        (F.col("n_turns") + n_new).alias("n_turns"),
        (F.col("n_repeated") + n_prepended - n_new).alias("n_repeated"),
        (F.col("n_tokens") + n_prepended * F.col("system_tokens")).alias("n_tokens"),
        F.concat(prefix, "text").alias("text"),
        loss_spans.alias("loss_spans"),
    )


def _add_window_totals(
    rows: DataFrame, keys: Sequence[str], **totals: tuple
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: agg(col).over(window) for name, (agg, col) in totals.items()}
    )


def _add_staged_totals(
    rows: DataFrame, keys: Sequence[str], **totals: tuple
) -> DataFrame:
    return with_group_totals(stage(rows, "spans"), keys, **totals)


def _apply_staged_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
) -> DataFrame:
    return sliced_window(stage(rows, "turns"), keys, order, *steps)
