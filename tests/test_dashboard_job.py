"""End-to-end tests for the dashboard export job."""

from pathlib import Path

import pytest

from channelmill.jobs import dashboard
from channelmill.operators.properties import build_registry
from channelmill.plans.exports import EXPORT_ORDERED_CSV_SQL
from channelmill.plans.inputs import read_tables
from channelmill.sources import schemas
from channelmill.sources.page_files import read_report_pages, write_report_pages
from channelmill.sources.tables import read_table
from tests.builders import make_page_row, make_hit, make_report_page
from tests.support import make_df, collect_sorted_rows, run_sql

PAGE_ROW = make_page_row(["20250115", "Search / CPC", ""], ["12", "2", "199.90"])


@pytest.fixture
def registry(spark):
    return build_registry(spark, {"Site": "p2", "App": "p1"})


def records(path):
    return Path(path).read_bytes().decode().split("\r\n")[1:-1]


def test_exports_pages_to_single_file_in_registry_order_with_audit(
    spark, tmp_path, registry
):
    trailing_row = make_page_row(["20250101", None, "x"], ["0", "", "5"])
    pages = [
        make_report_page(1, 0, [PAGE_ROW, trailing_row]),
        make_report_page(2, 2, None, error="503"),
        make_report_page(3, 2, [trailing_row], property_id="p2"),
        make_report_page(
            4, 0, [PAGE_ROW, make_page_row([], ["0", "0", "0"])], property_id="p2"
        ),
    ]
    pages_path = str(tmp_path / "pages")
    output_path = str(tmp_path / "report.csv")
    write_report_pages(make_df(spark, schemas.REPORT_PAGES, pages), pages_path)

    status_counts = dashboard.export_from_pages(
        spark, pages_path, registry, output_path, single_file=True
    )

    assert status_counts == {"complete": 1, "request_failed": 1}
    assert records(output_path) == [
        "Site,2025-01-15,Search / CPC,(not set),12,2,199.90,Paid",
        "Site,2025-01-01,(not set),x,0,,5,Not Set",
        "App,2025-01-15,Search / CPC,(not set),12,2,199.90,Paid",
        "App,2025-01-01,(not set),x,0,,5,Not Set",
    ]
    audit_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_path}_audit/pages"),
        "request_id",
        "row_count",
        "error",
    )
    assert audit_rows == [(1, 2, None), (2, None, "503"), (3, 1, None), (4, 2, None)]


# Synthetic, intentionally malformed lines.
@pytest.mark.parametrize(
    "line",
    [
        '{"request_id":1,"property_id":"p1","page_offset":0,"page_limit":2,"rows":[{"dimens',
        '{"request_id":1,"property_id":"unlisted","page_offset":0,"page_limit":2,"rows":"none"}',
        '{"request_id":1,"page_offset":0,"page_limit":2,"rows":[]}',
    ],
    ids=["cut off", "mistyped", "no property"],
)
def test_corrupt_line_fails_before_modifying_output(spark, tmp_path, registry, line):
    pages_path = tmp_path / "pages.jsonl"
    output_path = tmp_path / "report"
    pages_path.write_text(line)
    dashboard.export_report(
        make_df(spark, schemas.REPORT_ROWS, []), registry, str(output_path)
    )
    (output_path / "part-0").write_text("previous")
    with pytest.raises(Exception, match="pages.jsonl|a saved page lacks"):
        dashboard.export_from_pages(spark, str(pages_path), registry, str(output_path))
    assert (output_path / "part-0").read_text() == "previous"


def test_preserves_previous_export_when_hits_are_unreadable(spark, tmp_path, registry):
    hits_path = tmp_path / "hits"
    output_path = tmp_path / "report"
    make_df(spark, schemas.HITS, [make_hit(1, buys="12345678.90")]).write.parquet(
        str(hits_path)
    )
    dashboard.export_from_hits(spark, str(hits_path), registry, str(output_path))

    with pytest.raises(dashboard.InputUnavailable):
        dashboard.export_from_hits(
            spark, str(tmp_path / "absent"), registry, str(output_path)
        )
    (hits_path / "part-damaged.parquet").write_text("no Parquet")
    with pytest.raises(Exception, match="part-damaged"):
        dashboard.export_from_hits(spark, str(hits_path), registry, str(output_path))

    assert [
        record
        for part_file in output_path.glob("*.csv")
        for record in records(part_file)
    ] == ["App,2025-03-05,search / cpc,(not set),1,1,12345678.90,Paid"]


def test_ordered_csv_matches_reference_sql(spark, tmp_path, awkward_dir):
    output_path = tmp_path / "report.csv"
    tables = read_tables(spark, awkward_dir, "report_rows", "registry")
    dashboard.export_report(*tables, str(output_path), order_by=["row_id"])
    expected_rows = collect_sorted_rows(run_sql(EXPORT_ORDERED_CSV_SQL, awkward_dir))
    assert (
        output_path.read_bytes()
        == "".join(f"{record}\r\n" for _, record in expected_rows).encode()
    )


def test_report_pages_round_trip(spark, tmp_path, awkward_dir):
    pages_df = read_table(spark, awkward_dir, "report_pages")
    write_report_pages(pages_df, str(tmp_path))
    assert collect_sorted_rows(
        read_report_pages(spark, str(tmp_path))
    ) == collect_sorted_rows(pages_df)
