"""Tests for erasing the identifiers of expired visitors. All IDs and addresses are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from channelmill.jobs.retention import (
    IDENTIFIER_COLUMNS,
    expire_stored_hits,
    load_retained_hits,
    read_retained_hits,
)
from channelmill.sources import schemas
from tests.builders import NOON, make_hit
from tests.support import failing_renames, make_df, collect_sorted_rows

PII_VALUES = {"account_id": 777_777} | dict.fromkeys(IDENTIFIER_COLUMNS[2:], "private")
HITS = [
    make_hit(1, -9, "5", visitor_id=777_777, **PII_VALUES),
    make_hit(2, -9, visitor_id=2, page_url=""),
    make_hit(3, 0, visitor_id=2, property_id="p2"),
    make_hit(4, -0.01, visitor_id=None, **PII_VALUES),
    make_hit(
        5, -9, visitor_id=None, received_ts=NOON + timedelta(days=2), account_id=5
    ),
    *(
        make_hit(n, -9, session_id=9, visitor_id=777_777, **PII_VALUES)
        for n in range(100, 201)
    ),
]


@pytest.fixture
def hits(spark):
    return make_df(spark, schemas.HITS, HITS)


def read_hit_identifiers(spark, path):
    return collect_sorted_rows(
        read_retained_hits(spark, str(path)), "hit_id", "expired", *IDENTIFIER_COLUMNS
    )


def test_erased_pii_is_absent_from_output_and_checkpoint_files(
    spark, hits, tmp_path, as_if_large
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    path = tmp_path / "hits"
    assert load_retained_hits(hits, str(path), NOON) == []
    assert read_hit_identifiers(spark, path) == [
        (1, True, None, None, None, None, None),
        (2, False, 2, None, None, "", None),
        (3, False, 2, None, None, None, None),
        (4, True, None, None, None, None, None),
        (5, False, None, 5, None, None, None),
    ]
    purchases_df = read_retained_hits(spark, str(path)).filter("is_purchase")
    assert collect_sorted_rows(purchases_df, "session_id", "amount") == [(1, 5)]
    for file in {
        *checkpoint_dir.rglob("*.parquet"),
        *tmp_path.rglob("*.parquet"),
    } - existing_files:
        content = str(pq.read_table(file).to_pylist())
        assert "private" not in content and "777777" not in content


def test_expiry_with_later_cutoff_recovers_from_failure_and_returns_stale_paths(
    spark, hits, tmp_path
):
    path = str(tmp_path / "hits")
    later_cutoff = NOON + timedelta(days=1)
    load_retained_hits(hits, path, NOON)
    with failing_renames(lambda rename_index: rename_index > 0):
        expire_stored_hits(spark, path, later_cutoff)

    [stale_path] = expire_stored_hits(spark, path, later_cutoff)
    assert [row[1] for row in read_hit_identifiers(spark, stale_path)] == [
        True,
        False,
        False,
        True,
        False,
    ]
    assert [row[1] for row in read_hit_identifiers(spark, path)] == [
        True,
        True,
        True,
        True,
        False,
    ]

    stored_rows = collect_sorted_rows(read_retained_hits(spark, path))
    for cutoff in (later_cutoff, NOON):
        expire_stored_hits(spark, path, cutoff)
        assert collect_sorted_rows(read_retained_hits(spark, path)) == stored_rows
