"""Tests that skew-safe operators match reference results and distribute hot keys across tasks."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from channelmill.session import settings
from channelmill.skew import windows
from channelmill.skew.components import connected_components
from channelmill.skew.joins import join_large_lookup, join_lookup, with_group_totals
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

SCHEMA = "key string, tie string, id int, value bigint"


def generate_skewed_rows(count=3000):
    """Generate rows with about one third hot keys, one third null keys and mostly null values."""
    rng = Random(1)
    return [
        (
            rng.choice(["hot", None, str(rng.randrange(300))]),
            rng.choice([None, "a", "a", "a", "é"]),
            n,
            rng.randrange(-9, 9) if rng.random() < 0.01 else None,
        )
        for n in range(count)
    ]


def compute_expected_window_results(rows, partition_by_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or "", row[2])):
        groups[partition_by_key and row[0]].append(row)
    for group in groups.values():
        non_null_values = [
            (index, row[3]) for index, row in enumerate(group) if row[3] is not None
        ]
        forward_filled_sum = 0
        for index, row in enumerate(group):
            preceding = [None, *(value for i, value in non_null_values if i < index)]
            following = [*(value for i, value in non_null_values if i > index), None]
            forward_filled, backward_filled = (
                (preceding[-1], following[0]) if row[3] is None else (row[3], row[3])
            )
            forward_filled_sum += forward_filled or 0
            running_sum = sum(preceding[1:]) + (row[3] or 0)
            row_numbers = (index + 1, len(group) - index)
            yield *row, *row_numbers, running_sum, forward_filled, preceding[
                -1
            ], backward_filled, following[0], forward_filled_sum


def get_largest_task_share(df):
    """Return the fraction of rows processed by the largest of the final stage's 32 tasks."""
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(df.sparkSession, spark_conf):
        partition_ids = (
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole table"])
def test_sliced_window_matches_reference_implementation(spark, either_size, keys):
    rows = generate_skewed_rows()
    first_step = {
        "place": windows.row_number(),
        "from_end": windows.row_number(backward=True),
        "total": windows.running_sum("value"),
        "latest": windows.forward_fill("value"),
        "previous": windows.lag_non_null("value"),
        "upcoming": windows.backward_fill("value"),
        "following": windows.lead_non_null("value"),
    }
    second_step = {"sum_of_latest": windows.running_sum("latest")}
    duplicated_df = make_df(spark, SCHEMA, rows + rows[:500] + rows[:1] * 500)
    windowed_df = windows.sliced_window(
        duplicated_df.distinct(), keys, ["tie", "id"], first_step, second_step
    )
    assert_same_rows(
        collect_sorted_rows(windowed_df),
        compute_expected_window_results(rows, bool(keys)),
    )


@pytest.mark.parametrize("count", [0, 1])
def test_row_number_handles_input_too_small_to_slice(spark, as_if_large, count):
    df = make_df(spark, SCHEMA, generate_skewed_rows(count))
    numbered_df = windows.sliced_window(df, [], ["id"], {"place": windows.row_number()})
    assert collect_sorted_rows(numbered_df, "place") == [(1,)] * count


def test_sliced_window_distributes_hot_key_with_tied_sort_values(spark, as_if_large):
    df = spark.range(20_000).select(
        "id", (F.col("id") < 0).alias("key"), F.lit(0).alias("tie")
    )
    numbered_df = windows.sliced_window(
        df, ["key"], ["tie", "id"], {"place": windows.row_number()}
    )
    assert get_largest_task_share(numbered_df) < 0.1


def test_group_totals_aggregate_entire_groups_including_null_key(spark, either_size):
    rows = generate_skewed_rows()
    group_sizes = Counter(row[0] for row in rows)
    min_ids = {row[0]: row[2] for row in reversed(rows)}
    totals_df = with_group_totals(
        make_df(spark, SCHEMA, rows),
        ["key"],
        size=(F.sum, F.lit(1)),
        lowest=(F.min, "id"),
    )
    assert_same_rows(
        collect_sorted_rows(totals_df),
        [(*row, group_sizes[row[0]], min_ids[row[0]]) for row in rows],
    )


def test_group_totals_distribute_hot_key(spark, as_if_large):
    totals_df = with_group_totals(
        make_df(spark, SCHEMA, generate_skewed_rows()), ["key"], low=(F.min, "id")
    )
    assert get_largest_task_share(totals_df) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_salts_large_lookup_and_matches_standard_join(
    spark, as_if_large, how
):
    df = make_df(spark, SCHEMA, generate_skewed_rows())
    lookup_df = make_df(
        spark, "key string, label string", [("hot", "a"), ("7", "b"), (None, "c")]
    )
    joined_df = join_lookup(df, lookup_df, "key", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert get_largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_large_lookup_salts_hot_keys_and_matches_standard_join(
    spark, as_if_large, how
):
    df = make_df(spark, SCHEMA, generate_skewed_rows(30_000))
    lookup_df = make_df(
        spark, "key string, label string", [("hot", "a"), ("7", "b"), (None, "c")]
    )
    joined_df = join_large_lookup(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert get_largest_task_share(joined_df) < 0.35


def test_join_lookup_broadcasts_small_lookup_without_shuffle(spark):
    lookup_df = make_df(spark, "key string", [("hot",)])
    plan = get_physical_plan(
        join_lookup(make_df(spark, SCHEMA, generate_skewed_rows()), lookup_df, "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_connected_components_on_chain_star_and_cycle_graphs(spark, as_if_large):
    chain = [(n, n + 1) for n in range(-40, 60)]
    star = [(n, 1000) for n in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2002, 2002)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [*chain, *star, *cycle, (3000, 3000), (3001, None)]
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    expected = [range(-40, 61), range(1000, 1200), range(2000, 2003)]
    assert sorted(nodes_by_component.values()) == list(map(list, expected))
    assert all(component in nodes for component, nodes in nodes_by_component.items())
