"""Tests for change batch tables and their compaction."""

from datetime import date, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from channelmill.jobs.change_batches import (
    compact_changes,
    store_hourly_changes,
    read_changes,
)
from channelmill.sources import schemas
from channelmill.sources.batches import BatchTable
from tests.builders import CRM, NOON, REGISTRY, update
from tests.support import get_file_mtimes, make_df, collect_sorted_rows

COUNTERS_SCHEMA = "bucket int, total bigint"
HOUR = timedelta(hours=1)


def add_up(changes):
    return changes.groupBy("bucket").agg(F.sum("total").alias("total"))


def read_change_summaries(spark, path):
    rows = collect_sorted_rows(read_changes(spark, str(path)))
    assert {row[1:3] for row in rows} == {("p1", date(2025, 1, 15))}
    return [((batch_end - NOON) / HOUR, *values) for batch_end, _, _, *values in rows]


@pytest.fixture(scope="module")
def hourly(spark, tmp_path_factory):
    updates = [
        *[update(1, 0, revenue="1.5")] * 2,
        update(2, 0.5, source_medium=CRM),
        update(3, 1, sessions="7", revenue="1.5"),
        update(4, 1.5, sessions="10", revenue="1.5"),
        update(5, 1.2, sessions="99", received_ts=NOON + 2 * HOUR),
        update(6, 2, sessions="0", source_medium=CRM),
        update(7, 3, sessions="?"),
        update(8, 3, property_id="unregistered"),
        update(9, 4, sessions="10", revenue="1.50"),
        update(10, 5, sessions="4"),
    ]
    path = tmp_path_factory.mktemp("changes") / "hourly"
    registry = make_df(spark, schemas.REGISTRY, REGISTRY)
    store_hourly_changes(
        make_df(spark, schemas.REPORT_UPDATES, updates), registry, str(path)
    )
    return path


def test_hourly_batches_contain_net_changes(spark, hourly):
    assert len(list(hourly.glob("batch_id=*"))) == 4
    assert read_change_summaries(spark, hourly) == [
        (1, "CRM", 1, 3, 0, 0),
        (1, "Paid", 1, 3, 0, 1.5),
        (2, "Paid", 0, 7, 0, 0),
        (3, "CRM", -1, -3, 0, 0),
        (6, "Paid", 0, -6, 0, -1.5),
    ]


@pytest.mark.parametrize("hours", [3, 5.5])
def test_compaction_merges_batches_up_to_cutoff_and_is_idempotent(
    spark, hourly, tmp_path, hours
):
    original_mtimes = get_file_mtimes(hourly)
    first_output = tmp_path / "once"
    second_output = tmp_path / "twice"
    compact_changes(spark, str(hourly), str(first_output), NOON + hours * HOUR)
    compact_changes(spark, str(first_output), str(second_output), NOON + hours * HOUR)
    expected = [(hours, "Paid", 1, 10, 0, 1.5), (6, "Paid", 0, -6, 0, -1.5)]
    assert (
        read_change_summaries(spark, first_output)
        == read_change_summaries(spark, second_output)
        == expected
    )
    assert get_file_mtimes(hourly) == original_mtimes
    assert duckdb.sql(
        f"SELECT sum(sessions) FROM '{first_output}/**/*.parquet'"
    ).fetchall() == [(4,)]


def test_compaction_rejects_overlapping_paths_and_missing_source(
    spark, hourly, tmp_path
):
    with pytest.raises(ValueError, match="overlaps"):
        compact_changes(spark, str(hourly), str(hourly), NOON)
    with pytest.raises(FileNotFoundError):
        compact_changes(spark, str(tmp_path / "absent"), str(hourly), NOON)


def test_compaction_is_not_published_if_totals_change(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "counters"), COUNTERS_SCHEMA)
    table.append(make_df(spark, COUNTERS_SCHEMA, [(1, 5), (None, 7)]), 0)
    with pytest.raises(ValueError, match="would change its totals"):
        table.compact(str(tmp_path / "new"), 0, lambda df: add_up(df.union(df)))
    assert [entry.name for entry in tmp_path.iterdir()] == ["counters"]


def test_batch_replays_are_idempotent_and_table_is_readable_as_plain_parquet(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path / "counters"), COUNTERS_SCHEMA)
    assert table.read().isEmpty()
    for batch_id in sorted([*range(20), 0, 7, 19]):
        table.append(
            make_df(spark, COUNTERS_SCHEMA, [(1, 2**batch_id)]).coalesce(1), batch_id
        )
    compacted = table.compact(str(tmp_path / "compacted"), 17, add_up)
    assert collect_sorted_rows(compacted.read(), "batch_id") == [(17,), (18,), (19,)]
    for path in (table.path, compacted.path):
        for df in (
            spark.read.parquet(path),
            spark.read.parquet(path, recursiveFileLookup=True),
        ):
            assert (
                collect_sorted_rows(add_up(df))
                == collect_sorted_rows(add_up(table.read()))
                == [(1, 2**20 - 1)]
            )


def test_incremental_compaction_does_not_require_already_compacted_batches(
    spark, tmp_path
):
    earlier_table, later_table = (
        BatchTable(spark, str(tmp_path / name), COUNTERS_SCHEMA)
        for name in ("early", "late")
    )
    for table, batch_id in (
        (earlier_table, 0),
        (earlier_table, 1),
        (later_table, 1),
        (later_table, 2),
    ):
        table.append(make_df(spark, COUNTERS_SCHEMA, [(1, 10**batch_id)]), batch_id)
    path = earlier_table.compact(str(tmp_path / "compacted"), 1, add_up).path
    assert collect_sorted_rows(
        later_table.compact(path, 2, add_up, compacted=path).read()
    ) == [(1, 111, 2)]
