"""Tests for incrementally updated tables: refreshes, merges and recovery from failure at any step."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from channelmill.jobs.daily_report import DailyReport
from channelmill.jobs.restated_report import RestatedReport
from channelmill.sources import files, schemas
from channelmill.sources.partitioned import PartitionedTable
from channelmill.sources.scratch import stage, workspace
from tests.builders import REGISTRY, make_hit, make_report_row, update
from tests.support import make_df, collect_sorted_rows

COUNTERS_SCHEMA = "bucket int, total int"


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def counters(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "counters"), COUNTERS_SCHEMA, "bucket"
    )
    table.overwrite(make_df(spark, COUNTERS_SCHEMA, [(1, 10), (2, 20), (3, 30)]))
    return table


def add_one(rows):
    return rows.withColumn("total", F.col("total") + 1)


def snapshot_mtimes(directory: Path):
    return {file: file.stat().st_mtime_ns for file in directory.iterdir()}


def test_stage_writes_to_session_checkpoint_dir(spark):
    staged_df = stage(spark.range(5), "numbers")
    assert staged_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )


def test_workspace_deletes_staged_tables_on_exit(spark):
    with workspace(spark) as stage_table:
        [file] = stage_table(spark.range(5, numPartitions=1), "numbers").inputFiles()
        assert files.exists(spark, file)
    assert not files.exists(spark, file)


def test_batch_replay_is_idempotent(counters):
    for batch_id in (0, 0, 1):
        counters.update([1, 2], add_one, batch_id)
    assert collect_sorted_rows(counters.read()) == [(1, 12), (2, 22), (3, 30)]


@pytest.mark.parametrize("marker", ["plan", "done"])
def test_interrupted_update_is_applied_exactly_once(counters, monkeypatch, marker):
    original_write_text = files.write_text

    def fail_on_marker_write(spark, path, text):
        original_write_text(spark, path, "" if path.endswith(marker) else text)
        if path.endswith(marker):
            raise SimulatedJobFailure

    counters.update([1], add_one, batch_id=0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(files, "write_text", fail_on_marker_write)
        counters.update([1, 2], add_one, batch_id=1)
    counters.update([1, 2], add_one, batch_id=1)
    assert collect_sorted_rows(counters.read()) == [(1, 12), (2, 21), (3, 30)]


def test_table_is_readable_as_parquet_after_emptying_partition(spark, counters):
    counters.update([1, 2, 4], lambda rows: rows.filter("bucket = 2"))
    assert collect_sorted_rows(
        spark.read.parquet(counters.path), "bucket", "total"
    ) == [(2, 20), (3, 30)]


def test_update_rejects_rows_outside_target_partitions(counters):
    with pytest.raises(ValueError, match="outside the partitions"):
        counters.update([1], lambda rows: rows.withColumn("bucket", F.lit(3)))
    assert collect_sorted_rows(counters.read([3])) == [(3, 30)]


def test_refresh_overwrites_only_partitions_in_date_range(spark, tmp_path):
    days = [date(2025, 3, n) for n in (1, 2, 3, 4)]
    initial_hits = [
        make_hit(n, buys="5", session_id=None, event_date=day)
        for n, day in enumerate(days[:3])
    ]
    late_hits = [
        make_hit(10, buys="1", event_date=days[0]),
        make_hit(11, buys="-5", session_id=None, event_date=days[1]),
        make_hit(12, buys="2", event_date=days[2]),
        make_hit(13, event_date=days[3]),
    ]
    registry_df = make_df(spark, schemas.REGISTRY, REGISTRY)
    report = DailyReport(spark, str(tmp_path))
    report.load(make_df(spark, schemas.HITS, initial_hits), registry_df)
    original_mtimes = snapshot_mtimes(tmp_path / "event_date=2025-03-01")

    for _ in range(2):
        report.refresh(
            make_df(spark, schemas.HITS, initial_hits + late_hits),
            registry_df,
            days[1],
            days[3],
        )
        revenue_by_day = collect_sorted_rows(report.read(), "event_date", "revenue")
        assert revenue_by_day == [(days[0], 5), (days[2], 7), (days[3], 0)]
    assert snapshot_mtimes(tmp_path / "event_date=2025-03-01") == original_mtimes


@pytest.mark.parametrize("seed", [1, 2])
def test_merge_is_independent_of_batching_order_and_duplicates(spark, tmp_path, seed):
    rows = [
        make_report_row(1, campaign="kept"),
        make_report_row(2, campaign="kept"),
        make_report_row(3, campaign="kept", sessions="0"),
        make_report_row(900, campaign=None),
        make_report_row(901, campaign="", raw_date="(other)"),
    ]
    older_updates = [
        update(21, 1, campaign=None),
        update(22, 1, campaign="", raw_date="(other)"),
    ]
    newer_updates = [
        update(11, 2, campaign=None),
        update(12, 2, campaign=None),
        update(13, 2, campaign="", raw_date="(other)", sessions="0"),
        update(14, 9, campaign="kept", revenue="?"),
        update(15, 1, campaign="new", raw_date=None),
    ]
    Random(seed).shuffle(newer_updates)
    report = RestatedReport(spark, str(tmp_path))
    report.start(make_df(spark, schemas.REPORT_ROWS, rows))
    for batch_name, batch in [
        ("a", newer_updates[:3] * 2),
        ("b", newer_updates[3:] + older_updates),
        ("a", newer_updates[:3]),
    ]:
        report.merge(make_df(spark, schemas.REPORT_UPDATES, batch), batch_name)

    assert collect_sorted_rows(report.read(), "origin", "origin_id") == [
        ("report", 2),
        ("update", 12),
        ("update", 15),
    ]
    assert collect_sorted_rows(report.quarantined(), "update_id", "revenue") == [
        (14, "?")
    ]
