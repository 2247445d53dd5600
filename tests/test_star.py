"""Tests for star schema surrogate keys and for interrupted or replayed loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from channelmill.jobs.star import CAMPAIGNS, SOURCES, DashboardStar
from channelmill.operators.facts import build_facts_with_row_id
from channelmill.plans import sql_parts
from channelmill.plans.loads import load_dashboard_star
from channelmill.sources import schemas
from tests.builders import CRM, PAID, REGISTRY, make_report_row
from tests.support import (
    assert_matches_sql,
    failing_renames,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
)

FACTS_WITH_FIRST_LOADS_SQL = f"""
WITH {sql_parts.FACTS}
SELECT row_id, property_id, report_date, source_medium, channel_group,
    min(load_no) OVER (PARTITION BY source_medium) AS source_load, campaign,
    min(load_no) OVER (PARTITION BY campaign) AS campaign_load, sessions, transactions, revenue
FROM (SELECT *, if(report_date < DATE '2025-06-01', 1, 2) AS load_no FROM facts)
"""


def make_facts_df(spark, rows):
    registry_df = make_df(spark, schemas.REGISTRY, REGISTRY)
    return build_facts_with_row_id(
        make_df(spark, schemas.REPORT_ROWS, rows), registry_df
    )


def assert_one_key_per_member(report):
    for dimension in (SOURCES, CAMPAIGNS):
        surrogate_keys, natural_keys = zip(
            *set(collect_sorted_rows(report, dimension.key, dimension.text))
        )
        assert None not in surrogate_keys and len(set(surrogate_keys)) == len(
            set(natural_keys)
        ) == len(surrogate_keys)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_joined_star_schema_matches_source_facts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = load_dashboard_star(spark, data_dir)
    assert_matches_sql(
        report_df.drop("source_id", "campaign_id"), FACTS_WITH_FIRST_LOADS_SQL, data_dir
    )
    assert_one_key_per_member(report_df)


def test_interrupted_or_replayed_load_is_idempotent_and_preserves_earlier_loads(
    spark, tmp_path
):
    star = DashboardStar(spark, str(tmp_path))
    first_df = make_facts_df(
        spark, [make_report_row(1), make_report_row(2, sessions="0")]
    )
    second_df = make_facts_df(
        spark,
        [make_report_row(3), make_report_row(4, source_medium=CRM, campaign=None)],
    )
    with pytest.raises(ValueError, match="load 1 has not finished"):
        star.load(second_df, 2)
    star.load(first_df, 1)
    first_load_mtimes = get_file_mtimes(tmp_path)
    with failing_renames(lambda rename_index: rename_index == 2):
        star.load(second_df, 2)
    for facts_df, load_no in ((second_df, 2), (second_df, 2), (first_df, 1)):
        star.load(facts_df, load_no)

    assert first_load_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert collect_sorted_rows(star.report().drop("source_id", "campaign_id")) == [
        (1, "p1", date(2025, 1, 15), PAID, "Paid", 1, "brand", 1, 3, 0, 0),
        (3, "p1", date(2025, 1, 15), PAID, "Paid", 1, "brand", 1, 3, 0, 0),
        (4, "p1", date(2025, 1, 15), CRM, "CRM", 2, "(not set)", 2, 3, 0, 0),
    ]
    assert "campaign" not in spark.read.parquet(f"{tmp_path}/facts").columns


def test_surrogate_keys_are_unique_despite_hash_collisions(
    spark, tmp_path, as_if_large
):
    def colliding_hash(text, attempt):
        return F.when(attempt == 0, F.length(text)).otherwise(F.xxhash64(text, attempt))

    star = DashboardStar(spark, str(tmp_path), colliding_hash)
    campaigns = ["m", "n", "a", "n", "long"]
    rows = [make_report_row(n, campaign=name) for n, name in enumerate(campaigns)]
    star.load(make_facts_df(spark, rows[:2]), 1)
    existing_members = collect_sorted_rows(star.members(CAMPAIGNS))
    star.load(make_facts_df(spark, rows[2:]), 2)
    assert (1, "m", 1) in existing_members and set(existing_members) < set(
        collect_sorted_rows(star.members(CAMPAIGNS))
    )
    report = star.report().toArrow()
    assert collect_sorted_rows(report, "row_id", "campaign") == list(
        enumerate(campaigns)
    )
    assert_one_key_per_member(report)
