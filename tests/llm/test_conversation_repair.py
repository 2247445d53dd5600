"""Conversation repair. All turns here are made up, and damaged on purpose."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from channelmill.llm.conversation_repair import (
    EditCosts,
    audit_repairs,
    repair_conversations,
    get_repaired_turns,
)
from channelmill.session import settings
from tests.llm.support import (
    CONVERSATIONS_SCHEMA,
    EDGE_CASE_TEXTS,
    group_turns_by_conversation,
)
from tests.support import make_df, collect_sorted_rows

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
SOUND = re.compile("(s?(ua)+)?")
SOUND_SO_FAR = re.compile("s?(ua)*u?")


def detect_turn_defects(rows):
    seen = set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        if not last_char:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if last_char in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(rows, costs):
    """Return the cheapest (cost, edit codes, turns), trying every edit and up to two insertions per position."""

    def extend_repairs(repairs, options):
        best_by_state = {}
        for (state, (cost, audit, turns)), (
            edit_cost,
            edit_codes,
            added_turns,
        ) in product(repairs, options):
            state += "".join(role[:1] or "?" for role, _ in added_turns)
            if SOUND_SO_FAR.fullmatch(state):
                # Collapse role prefixes that allow the same continuations into one state.
                state = re.sub("s?(ua)+", "ua", state)
                repair = cost + edit_cost, audit + edit_codes, turns + added_turns
                best_by_state[state] = min(best_by_state.get(state, repair), repair)
        return list(best_by_state.items())

    roles = "user", "assistant"
    placeholders = [
        [(role, "") for role in new_roles]
        for n in range(3)
        for new_roles in product(roles, repeat=n)
    ]
    insertions = [
        (costs.insert * len(new_turns), "I" * len(new_turns), new_turns)
        for new_turns in placeholders
    ]
    repairs = extend_repairs([("", (0, "", []))], insertions)
    for (_, role, text), defect in zip(rows, detect_turn_defects(rows)):
        options, penalty = [(costs.delete, "D", [])], costs.truncated * (
            defect == "truncated"
        )
        if defect in (None, "truncated"):
            options.append((penalty, "K", [(role, text)]))
            options += [
                (costs.rerole + penalty, "R", [(new_role, text)]) for new_role in roles
            ]
        repairs = extend_repairs(extend_repairs(repairs, options), insertions)
    return min(repair for state, repair in repairs if SOUND.fullmatch(state))


def audit_by_brute_force(rows, costs=EditCosts()):
    cost, audit, turns = find_min_cost_repair(rows, costs)
    turn_numbers = {turn for turn, *_ in rows} - {None}
    defects = list(detect_turn_defects(rows))
    role_transitions = [a[1][:1] + b[1][:1] for a, b in pairwise(rows)]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )


def assert_matches_brute_force(spark, rows, costs=EditCosts()):
    edits_df = repair_conversations(
        make_df(spark, CONVERSATIONS_SCHEMA, rows).repartition(3), costs
    )
    expected = [
        (conv_id, *audit_by_brute_force(turns, costs))
        for conv_id, turns in group_turns_by_conversation(rows).items()
    ]
    assert collect_sorted_rows(audit_repairs(edits_df)) == sorted(expected)


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello"),
        (1, 1, "user", "Hello"),
    ]
    rows += [
        (1, 4, "assistant", "Hi."),
        (1, 5, "user", " "),
        (1, 6, "assistant", "Well?"),
    ]
    rows += [(1, 7, "tool", "Bye!"), (1, 8, "assistant", "Bye!")]
    edits_df = repair_conversations(make_df(spark, CONVERSATIONS_SCHEMA, rows))
    columns = "step", "edit", "cost", "turn", "gaps", "illegal", "fault"
    assert [row[1:] for row in collect_sorted_rows(edits_df, *columns)] == [
        ("K", 0, 0, 0, False, None),
        ("K", 1, 1, 0, False, "truncated"),
        ("D", 3, 1, 0, True, "duplicate"),
        ("K", 0, 4, 2, False, None),
        ("D", 3, 5, 0, False, "blank"),
        ("I", 2, None, None, None, None),
        ("K", 0, 6, 0, False, None),
        ("R", 2, 7, 0, True, None),
        ("K", 0, 8, 0, True, None),
    ]
    assert collect_sorted_rows(get_repaired_turns(edits_df)) == [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello"),
        (1, 2, "assistant", "Hi."),
        (1, 3, "user", ""),
        (1, 4, "assistant", "Well?"),
        (1, 5, "user", "Bye!"),
        (1, 6, "assistant", "Bye!"),
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(5, delete=1, insert=1, truncated=3)]
)
def test_all_short_conversations_match_brute_force_across_batch_boundaries(
    spark, costs
):
    turn_types = list(
        product(["system", "user", "assistant", "tool"], ["{}.", "{}"])
    ) + [("user", "")]
    conversations = [
        turns for length in range(1, 5) for turns in product(turn_types, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, turns in enumerate(conversations)
        for turn, (role, text) in enumerate(turns)
    ]
    with settings(spark, {ARROW_BATCH_SIZE_KEY: "101"}):
        assert_matches_brute_force(spark, rows, costs)


def test_repairs_long_conversations_where_early_edits_depend_on_final_turns(spark):
    rng = Random(1)
    roles = ["user", "assistant"] * 3 + ["system", None]
    texts = ["{}.", "{}?", "{}", "", "ok."]
    rows = [(n, turn, "user", f"{turn}.") for n in (-300, -301) for turn in range(-n)]
    rows += [(-1, turn, "user", " ") for turn in range(100)] + [
        (-1, 100, "system", "Late.")
    ]
    rows += [
        (n, rng.randrange(150), rng.choice(roles), rng.choice(texts).format(turn))
        for n in range(20)
        for turn in range(rng.randrange(200))
    ]
    with settings(spark, {ARROW_BATCH_SIZE_KEY: "7"}):
        assert_matches_brute_force(spark, rows)


def test_handles_edge_cases_and_duplicate_rows(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [
        (2, None, None, "b."),
        (2, None, "user", "a.\n"),
        (None, 0, "user", "Lost."),
    ]
    rows += [
        (3, None, "supervisor", "a."),
        (3, -5, "user", "b."),
        (3, 2**60 + 1, "ai", "c."),
    ]
    assert_matches_brute_force(spark, rows)


def test_handles_string_ids_and_column_name_collisions(spark):
    turns_df = make_df(
        spark,
        "conv_id string, turn int, role string, text string",
        [("c", 7, "", "A.")],
    )
    edits_df = repair_conversations(
        turns_df.withColumns({name: F.lit(1) for name in ("edit", "moves", "col")})
    )
    assert collect_sorted_rows(audit_repairs(edits_df), "conv_id", "audit") == [
        ("c", "D")
    ]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])
