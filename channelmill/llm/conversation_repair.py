"""Find the minimum-cost edits that make each conversation structurally valid.

A valid conversation is either empty, or an optional system turn followed by alternating user and
assistant turns, ending with an assistant turn. These rules form a four-state automaton, and dynamic
programming over the rows finds the minimum-cost path through it.

Rows are partitioned by conversation, sorted by turn and streamed through Python, which carries only
the four state costs between batches. A conversation that ends within a batch is backtracked
immediately. If it continues into the next batch, its rows are emitted with four one-byte
backpointers each, one per possible end state of their block. These rows spill to the shared scratch
table and are joined to their block's actual end state once the conversation has ended.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelmill.functions.columns import json_literal
from channelmill.llm.workers import map_batches, prepare_workers
from channelmill.skew.windows import row_number, sliced_window
from channelmill.sources.scratch import stage

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".", "!", "?"
_VALID_ROLE_PAIRS = "su", "ua", "au"

# Indexed by state: transitions by role initial, the expected role, and the roles needed to finish.
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_NEXT_STATE = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_EXPECTED_ROLE = "user", "user", "assistant", "user"
_MISSING_ROLES = (), ("user", "assistant"), ("assistant",), ()

_NONE = -1

# Candidate states as (state, cost above the minimum) pairs, ordered by their edit sequences.
type _Frontier = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class EditCosts:
    """Costs per edit type, plus a penalty for retaining a truncated row. `KEEP` has no base cost."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and nothing may cost less than 0"
            )

    def of(self, edit: str, fault: str | None) -> int:
        """Return the cost of applying an edit to a row with the given fault."""
        base_cost = {
            KEEP: 0,
            REROLE: self.rerole,
            DELETE: self.delete,
            INSERT: self.insert,
        }[edit]
        return base_cost + self.truncated * (
            fault == TRUNCATED and edit in (KEEP, REROLE)
        )


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text`, returning one row per edit.

    `step` orders a conversation's edits, `edit` is K(eep), R(erole), D(elete) or I(nsert), and
    `cost` is its cost. `role` and `text` hold the repaired values; inserted turns have empty text.
    Other edits also describe their source row: its `turn`, the count of missing turn numbers before
    it (`gaps`), whether the transition from the previous role is invalid (`illegal`), and its first
    matching `fault`. A row is blank if it is empty or all ASCII whitespace, a duplicate if its role
    and text appeared earlier in the conversation, and truncated if it lacks sentence-ending
    punctuation. Blank and duplicate rows are always deleted.

    Roles are compared by initial. Cost ties are broken by the lexicographic order of the edit codes.
    A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by
    role and text, so a repeated row is flagged as a duplicate. Rows with a null `conv_id` are
    dropped, other columns are ignored, and empty input produces no edits. A task holds one batch or
    one very long text in memory, regardless of conversation length.
    """
    prepare_workers(conversations.sparkSession)
    turns = _detect_faults(conversations)
    trace_fields = StructType.fromDDL("moves int, block bigint, block_state int")
    schema = StructType([*turns.schema.toNullable(), *trace_fields])

    def choose_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _choose_moves(batches, costs)

    traced_df = stage(turns.mapInPandas(choose_edits, schema), "traced_turns")
    return _build_edits(_resolve_moves(traced_df), costs)


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired turns, renumbered from 0 within each conversation."""
    retained_df = edits.where(F.col("edit") != DELETE).select(
        "conv_id", "step", "role", "text"
    )
    numbered_df = sliced_window(
        retained_df, ["conv_id"], ["step"], {"turn": row_number()}
    )
    return numbered_df.select(
        "conv_id", (F.col("turn") - 1).alias("turn"), "role", "text"
    )


def audit_repairs(edits: DataFrame) -> DataFrame:
    """Return each conversation's `COUNT_COLUMNS`, edit codes (`audit`) and `repaired_sha256`.

    The digest covers the repaired turns, formatted as `role:text` and joined by newlines. Edits are
    streamed, so a conversation uses one byte of memory per edit.
    """
    counts_ddl = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    key_type = edits.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key_type}, {counts_ddl}, audit string, repaired_sha256 string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            _audit_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        for audit_batch in batched(audits, 1024):
            yield pa.RecordBatch.from_pylist(audit_batch, arrow_schema)

    line = F.when(
        F.col("edit") != DELETE, F.concat_ws(":", "role", "text").cast("binary")
    )
    lines = edits.withColumn("line", line).drop("turn", "role", "text")
    sorted_df = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return map_batches(sorted_df, audit_partition, schema)


def _audit_conversation(conv_id: object, edits: Iterable[dict]) -> dict:
    counts = Counter()
    edit_codes = bytearray()
    digest = hashlib.sha256()
    separator = b""
    for edit in edits:
        edit_codes += edit["edit"].encode()
        counts[edit["fault"]] += 1
        for name in ("gaps", "illegal", "cost"):
            counts[name] += edit[name] or 0
        if edit["edit"] != DELETE:
            digest.update(separator + edit["line"])
            separator = b"\n"
    record = {
        "conv_id": conv_id,
        "audit": edit_codes.decode(),
        "repaired_sha256": digest.hexdigest(),
    }
    return record | {name: counts[name] for name in COUNT_COLUMNS}


def _detect_faults(conversations: DataFrame) -> DataFrame:
    """Flag faults and sort the turns within partitions. Both window sorts share one shuffle."""
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").cast("bigint"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    sort_cols = "turn", "role", "text", "occurrence"
    turn_window = Window.partitionBy("conv_id").orderBy(*sort_cols)

    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("occurrence") > 1, DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_ENDS), TRUNCATED)
    )
    role_pair = F.concat(F.lag("initial").over(turn_window), "initial")
    turn_delta = F.try_subtract("turn", F.lag("turn").over(turn_window))
    return (
        turns.repartition("conv_id")
        .withColumn("occurrence", F.row_number().over(dedup_window))
        .withColumn("initial", F.regexp_extract("role", "^[sua]?", 0))
        .withColumns(
            {
                "position": F.count("*").over(
                    turn_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "is_last": F.lead("initial").over(turn_window).isNull(),
                "gaps": F.greatest(turn_delta - 1, F.lit(0)),
                "illegal": F.coalesce(
                    ~role_pair.isin(*_VALID_ROLE_PAIRS), F.lit(False)
                ),
                "fault": F.coalesce(fault, F.lit("")),
            }
        )
        .sortWithinPartitions("conv_id", *sort_cols)
        # Cast to string because pandas loses precision on large integers in a column with nulls.
        .withColumn("turn", F.col("turn").cast("string"))
        .drop("occurrence")
    )


class _Move(NamedTuple):
    """A state transition for one row: its edit, any surrounding insertions, and the assigned roles.

    The transition for a conversation's last row resets to the start state for the next conversation.
    """

    letters: str
    roles: tuple[str, ...]
    source: int
    target: int
    kept_initial: str
    is_last: bool

    def suits(self, initial: str, fault: str, is_last: bool) -> bool:
        if fault in (BLANK, DUPLICATE) and DELETE not in self.letters:
            return False
        return self.is_last == is_last and self.kept_initial in ("", initial)


def _moves_from(source: int) -> Iterator[_Move]:
    """Yield the candidate moves from a state.

    Two cases are omitted: inserting twice before a row is never optimal, and inserting before a
    deletion loses the tie-break to inserting after it.
    """
    next_role = _EXPECTED_ROLE[source]
    moves = [_Move(DELETE, ("",), source, source, "", False)]
    for edit_codes, roles, state in (
        ("", (), source),
        (INSERT, (next_role,), _NEXT_STATE[source][next_role[0]]),
    ):
        for initial, target in _NEXT_STATE[state].items():
            moves.append(
                _Move(edit_codes + KEEP, (*roles, ""), source, target, initial, False)
            )
        target = _NEXT_STATE[state][_EXPECTED_ROLE[state][0]]
        moves.append(
            _Move(
                edit_codes + REROLE,
                (*roles, _EXPECTED_ROLE[state]),
                source,
                target,
                "",
                False,
            )
        )
    for move in moves:
        missing_roles = _MISSING_ROLES[move.target]
        edit_codes = move.letters + INSERT * len(missing_roles)
        roles = move.roles + missing_roles
        yield move
        yield move._replace(
            letters=edit_codes, roles=roles, target=_START, is_last=True
        )


# Sorted by edit codes. A move's index fits in one byte and serves as a backpointer.
_MOVES = sorted(move for state in _STATES for move in _moves_from(state))


def _advance_frontier(
    costs: EditCosts, frontier: _Frontier, row: tuple[str, str, bool]
) -> tuple[_Frontier, bytes]:
    """Return the frontier after a row, and the best move into each state.

    Any state can follow another's remaining path for at most two extra insertions and a deletion.
    States that exceed the minimum cost by more than that are pruned, which leaves few distinct
    frontiers and makes this function worth caching.
    """
    candidates = [
        (
            path_cost + sum(costs.of(edit, row[1]) for edit in move.letters),
            rank,
            move_index,
        )
        for rank, (state, path_cost) in enumerate(frontier)
        for move_index, move in enumerate(_MOVES)
        if move.source == state and move.suits(*row)
    ]
    min_cost, best = min(candidates)[0], {}
    for cost, rank, move_index in sorted(candidates):
        if cost - min_cost <= 2 * costs.insert + costs.delete:
            best.setdefault(
                _MOVES[move_index].target, (rank, move_index, cost - min_cost)
            )
    backpointers = bytes(best[state][1] if state in best else 0 for state in _STATES)
    return (
        tuple((state, best[state][2]) for state in sorted(best, key=best.get)),
        backpointers,
    )


def _backtrack(backpointers: list[bytes], state: int) -> tuple[np.ndarray, int]:
    """Follow backpointers from an end state, returning the path's moves and its start state."""
    moves = bytearray(len(backpointers))
    for i in reversed(range(len(backpointers))):
        moves[i] = backpointers[i][state]
        state = _MOVES[moves[i]].source
    return np.frombuffer(moves, np.uint8), state


def _choose_moves(
    batches: Iterable[pd.DataFrame], costs: EditCosts
) -> Iterator[pd.DataFrame]:
    """Add `moves` to each row, and emit an extra `block_state` row for each spilled `block`."""
    advance = cache(partial(_advance_frontier, costs))
    frontier, pending_blocks = ((_START, 0),), {}
    for batch in batches:
        backpointers = []
        for row in zip(
            *(batch[name].tolist() for name in ("initial", "fault", "is_last"))
        ):
            frontier, best_moves = advance(frontier, row)
            backpointers.append(best_moves)

        n_complete = np.flatnonzero(batch["is_last"]).max(initial=-1) + 1
        moves = np.zeros((len(batch), len(_STATES)), np.uint8)
        blocks = np.full(len(batch), _NONE)
        moves[:n_complete, 0], state = _backtrack(backpointers[:n_complete], _START)
        if n_complete and pending_blocks:
            end_states = {}
            while pending_blocks:
                block, start_states = pending_blocks.popitem()
                end_states[block], state = state, start_states[state]
            state_rows = batch[:1].assign(role="", text="").iloc[[0] * len(end_states)]
            yield state_rows.assign(
                moves=0, block=list(end_states), block_state=list(end_states.values())
            )
        if n_complete < len(batch):
            paths, start_states = zip(
                *(_backtrack(backpointers[n_complete:], state) for state in _STATES)
            )
            moves[n_complete:], blocks[n_complete:] = (
                np.transpose(paths),
                batch["position"].iloc[n_complete],
            )
            pending_blocks[blocks[n_complete]] = bytes(start_states)
        yield batch.assign(
            moves=moves.view("<i4")[:, 0], block=blocks, block_state=_NONE
        )


def _resolve_moves(traced_df: DataFrame) -> DataFrame:
    """Resolve each row's `move`. Only spilled rows are joined, at most one batch per join key."""
    join_keys = ["conv_id", "block"]
    state = F.col("block_state")
    block_states = traced_df.where(state != _NONE).select(*join_keys, state)
    spilled_df = traced_df.where((state == _NONE) & (F.col("block") != _NONE)).drop(
        "block_state"
    )
    resolved_df = traced_df.where(F.col("block") == _NONE).withColumn(
        "block_state", F.lit(0)
    )
    move = F.call_function("shiftright", F.col("moves"), 8 * state).bitwiseAND(0xFF)
    return resolved_df.unionByName(spilled_df.join(block_states, join_keys)).withColumn(
        "move", move
    )


def _build_edits(resolved_df: DataFrame, costs: EditCosts) -> DataFrame:
    def build_entry(edit: str, role: str) -> dict:
        base_cost = costs.of(edit, None)
        truncated_cost = costs.of(edit, TRUNCATED)
        return {
            "edit": edit,
            "new_role": role,
            "whole": base_cost,
            "cut": truncated_cost,
        }

    edits_by_move = json_literal(
        [list(map(build_entry, move.letters, move.roles)) for move in _MOVES],
        "array<array<struct<edit: string, new_role: string, whole: bigint, cut: bigint>>>",
    )
    max_edits_per_move = max(len(move.letters) for move in _MOVES)
    edits = resolved_df.select("*", F.posexplode(edits_by_move[F.col("move")])).select(
        "*", "col.*"
    )
    has_source_row = F.col("edit") != INSERT
    fault = F.col("fault")
    return edits.select(
        "conv_id",
        (max_edits_per_move * F.col("position") + F.col("pos")).alias("step"),
        "edit",
        F.when(fault == TRUNCATED, F.col("cut"))
        .otherwise(F.col("whole"))
        .alias("cost"),
        F.coalesce(F.nullif("new_role", F.lit("")), "role").alias("role"),
        F.when(has_source_row, F.col("text")).otherwise("").alias("text"),
        F.when(has_source_row, F.col("turn").cast("bigint")).alias("turn"),
        F.when(has_source_row, F.col("gaps")).alias("gaps"),
        F.when(has_source_row, F.col("illegal")).alias("illegal"),
        F.when(has_source_row & (fault != ""), fault).alias("fault"),
    )
