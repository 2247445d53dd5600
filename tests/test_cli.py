"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

from datetime import date

import pytest

from channelmill.cli import EXIT_FAILED, EXIT_PARTIAL, main
from channelmill.jobs import fact_load, ingest, resumable_load
from channelmill.jobs.daily_report import DailyReport
from channelmill.jobs.restated_report import RestatedReport
from channelmill.sources import schemas
from channelmill.sources.page_files import read_report_pages, write_report_pages
from channelmill.streaming.channel_report import ChannelReportStream
from tests.builders import (
    REGISTRY,
    make_page_row,
    make_hit,
    make_report_page,
    make_report_row,
    update,
)
from tests.support import make_df, collect_sorted_rows, write_tables

MINUTES_PER_DAY = 24 * 60
PAGE_ROW = make_page_row(["20250115", "a / cpc", "c"], ["1", "0", "0"])


@pytest.fixture
def run(spark, tmp_path):
    """Write the input tables and return a CLI runner that expands `@name` to `tmp_path/name`."""
    write_tables(
        tmp_path,
        {
            "registry": REGISTRY,
            "hits": [
                make_hit(1, buys="5"),
                make_hit(2, MINUTES_PER_DAY, property_id="p2"),
                make_hit(3, 2 * MINUTES_PER_DAY),
            ],
            "report_rows": [
                make_report_row(1),
                make_report_row(2, sessions="0", campaign="idle"),
            ],
            "report_updates": [update(9, 1, sessions="8")],
            "channel_rules": [(1, "draft", 1, "any", ["CPC"], "Search Ads")],
        },
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def records(path):
    return path.read_text().splitlines()[1:]


def test_export_hits_with_named_properties_and_dates(run, tmp_path):
    options = "--property App p2 --property Site p1 --end 2025-03-06 --single-file"
    assert run(f"export-hits --input @hits.parquet --output @out.csv {options}") == 0
    assert (
        run(f"export-hits --input @absent --output @out.csv {options}") == EXIT_FAILED
    )
    assert records(tmp_path / "out.csv") == [
        "App,2025-03-06,search / cpc,(not set),1,0,0.00,Paid",
        "Site,2025-03-05,search / cpc,(not set),1,1,5.00,Paid",
    ]


def test_restore_rolls_back_to_previous_export(run, tmp_path, capsys):
    export_cmd = (
        "export-hits --input @hits.parquet --output @out --end 2025-03-05 --property"
    )
    assert run(f"{export_cmd} Site p1") == 0
    assert run("restore --output @out") == EXIT_FAILED
    assert run(f"{export_cmd} Mistyped p1") == 0 and run("versions --output @out") == 0
    (version,) = capsys.readouterr().out.split()
    assert run(f"restore --output @out --version {version}") == 0
    (part_file,) = tmp_path.glob("out/*.csv")
    assert records(part_file) == [
        "Site,2025-03-05,search / cpc,(not set),1,1,5.00,Paid"
    ]


def test_export_rows_with_stored_rule_set(run, tmp_path):
    export_cmd = (
        "export-rows --input @report_rows.parquet --output @out.csv --single-file"
    )
    assert run(export_cmd) == EXIT_FAILED
    export_cmd += " --registry @registry.parquet --rules @channel_rules.parquet"
    assert run(f"{export_cmd} unknown") == EXIT_FAILED
    assert run(f"{export_cmd} draft") == 0
    assert records(tmp_path / "out.csv") == [
        "Site,2025-01-15,search / cpc,brand,3,0,0,Search Ads"
    ]


def test_fetch_and_export_exit_codes_distinguish_partial_from_complete(
    spark, run, tmp_path
):
    # Stub the service with local files so the test needs no network access.
    response_body = """{"rows": [{
        "dimensionValues": [{"value": "20250115"}, {"value": "a / cpc"}, {"value": ""}],
        "metricValues": [{"value": "2"}, {"value": "1"}, {"value": "9.9"}]}]}"""
    fetch_cmd = "fetch --url file://@{property_id}.json --registry @registry.parquet --output @pages"
    export_cmd = "export-pages --input @pages --registry @registry.parquet --output @out --single-file"

    (tmp_path / "p1.json").write_text(response_body)
    assert run(fetch_cmd) == EXIT_PARTIAL and run(export_cmd) == EXIT_PARTIAL
    assert records(tmp_path / "out") == [
        "Site,2025-01-15,a / cpc,(not set),2,1,9.9,Paid"
    ]

    (tmp_path / "p2.json").write_text(response_body)
    assert (
        run(f"{fetch_cmd} --remaining") == 0 and run(f"{export_cmd} --use-retries") == 0
    )
    assert len(records(tmp_path / "out")) == 2

    assert run(f"{fetch_cmd} --token-file @absent") == EXIT_FAILED
    assert read_report_pages(spark, str(tmp_path / "pages")).count() == 3


def test_fetch_preserves_saved_pages_when_all_requests_fail(spark, run, tmp_path):
    pages_path = str(tmp_path / "pages")
    write_report_pages(
        make_df(spark, schemas.REPORT_PAGES, [make_report_page(1, 0, [PAGE_ROW])]),
        pages_path,
    )
    assert (
        run("fetch --url file://@{property_id} --property A p1 --output @pages")
        == EXIT_FAILED
    )
    assert collect_sorted_rows(read_report_pages(spark, pages_path), "rows") == [
        ([PAGE_ROW],)
    ]


def read_file_contents(path):
    return {
        file: file.read_bytes() for file in (path, *path.rglob("*")) if file.is_file()
    }


@pytest.mark.parametrize(
    "command",
    ["export-rows --property Site p1", "load-facts --property Site p1", "ingest-lines"],
)
def test_corrupt_input_leaves_previous_output_unchanged(spark, run, tmp_path, command):
    writer = make_df(spark, schemas.REPORT_ROWS, [make_report_row(1)]).write
    writer.save(
        str(tmp_path / "in"), "json" if command == "ingest-lines" else "parquet"
    )
    assert run(f"{command} --input @in --output @out") == 0
    original_contents = read_file_contents(tmp_path / "out")
    # Synthetic corrupt file: neither valid Parquet nor valid gzip.
    (tmp_path / "in" / "damaged.gz").write_text("damaged on purpose")
    assert run(f"{command} --input @in --output @out") == EXIT_FAILED
    assert read_file_contents(tmp_path / "out") == original_contents and not list(
        tmp_path.glob(".draft*")
    )


@pytest.mark.parametrize("output", ["in", "in/out", ".", "foreign", "registry.parquet"])
@pytest.mark.parametrize(
    "command", ["export-hits", "export-hits --single-file", "daily-report"]
)
def test_rejects_output_path_overlapping_input_or_unrelated_table(
    spark, run, tmp_path, command, output
):
    for table in ("in", "foreign"):
        make_df(spark, schemas.HITS, [make_hit(1)]).write.parquet(str(tmp_path / table))
    original_contents = read_file_contents(tmp_path)
    assert (
        run(f"{command} --input @in --property Site p1 --output @{output}")
        == EXIT_FAILED
    )
    assert read_file_contents(tmp_path) == original_contents


def test_load_commands_write_expected_tables(spark, run, tmp_path):
    pages_df = make_df(
        spark, schemas.REPORT_PAGES, [make_report_page(1, 0, [PAGE_ROW])]
    )
    write_report_pages(pages_df, str(tmp_path / "pages"))
    registry_option = "--registry @registry.parquet"
    assert run("ingest-lines --input @pages --output @ingested") == 0
    assert run(f"load-pages --input @pages --output @loaded {registry_option}") == 0
    assert (
        run(
            f"load-facts --input @report_rows.parquet --output @facts {registry_option}"
        )
        == 0
    )
    assert run("store-report --input @report_rows.parquet --output @stored") == 0
    assert (
        run(
            "merge-updates --input @report_updates.parquet --output @stored --load july"
        )
        == 0
    )

    assert collect_sorted_rows(
        ingest.read_ingested_pages(spark, f"{tmp_path}/ingested"), "rows"
    ) == [([PAGE_ROW],)]
    assert resumable_load.read_loaded_rows(spark, f"{tmp_path}/loaded").count() == 1
    assert collect_sorted_rows(
        fact_load.read_facts(spark, f"{tmp_path}/facts"), "row_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        RestatedReport(spark, f"{tmp_path}/stored").read(), "sessions"
    ) == [("8",)]


def test_daily_report_with_last_days_option(spark, run, tmp_path):
    options = "--registry @registry.parquet --end 2025-03-07 --last-days 2"
    assert run(f"daily-report --input @hits.parquet --output @daily {options}") == 0
    report_df = DailyReport(spark, f"{tmp_path}/daily").read()
    assert collect_sorted_rows(report_df, "event_date") == [
        (date(2025, 3, 6),),
        (date(2025, 3, 7),),
    ]


def test_stream_processes_available_input_and_exits(spark, run, tmp_path):
    make_df(spark, schemas.REPORT_ROWS, [make_report_row(7)]).write.parquet(
        str(tmp_path / "landing")
    )
    assert (
        run("stream channel-report --input @landing --output @live --property Site p1")
        == 0
    )
    assert collect_sorted_rows(
        ChannelReportStream(spark, f"{tmp_path}/live").read(), "row_id"
    ) == [(7,)]


def test_named_query_accepts_date_range_only_if_supported(spark, run, tmp_path):
    assert (
        run("query channel_report @ --start 2025-03-06 --end 2025-03-06 --output @day")
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/day"), "report_date"
    ) == [("2025-03-06",)]
    assert run("query classify_channels @ --end today") == EXIT_FAILED


def test_named_query_prints_or_writes_result(spark, run, tmp_path, capsys):
    assert run("query classify_channels @") == 0
    assert "search / cpc" in capsys.readouterr().out
    assert run("query classify_channels @ --output @classified") == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/classified")) == [
        ("search / cpc", 6, "Paid", 2)
    ]


def test_load_star(spark, run, tmp_path):
    load_cmd = "load-star --input @report_rows.parquet --registry @registry.parquet --output @star"
    assert [run(f"{load_cmd} --load-no {load_no}") for load_no in (2, 1)] == [
        EXIT_FAILED,
        0,
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/star/facts"), "row_id", "load_no"
    ) == [(1, 1)]


def test_expire_visitors_exits_partial_while_previous_version_remains(
    spark, run, tmp_path
):
    assert run("clean-hits --input @hits.parquet --output @clean") == 0
    expire_cmd = "expire-visitors --output @kept --cut-off"
    assert run(f"{expire_cmd} 2025-03-07T12:00 --input @clean/outlet=clean") == 0
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/kept"), "visitor_id")
        == [(1,)] * 3
    )
    assert run(f"{expire_cmd} 2025-03-08") == EXIT_PARTIAL
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/kept"), "visitor_id")
        == [(None,)] * 3
    )


def test_batch_and_streaming_changes_compact_to_same_totals(spark, run, tmp_path):
    options = "--input @report_updates.parquet* --registry @registry.parquet"
    assert run(f"store-changes {options} --output @hourly") == 0
    assert (
        run("compact-changes --input @hourly --output @from-hours --cut-off 2025-03-06")
        == 0
    )
    assert run(f"stream restated-totals {options} --output @stream") == 0
    assert (
        run("compact-stream restated-totals --input @stream --output @from-stream") == 0
    )
    for output_name in ("from-hours", "from-stream"):
        totals_df = spark.read.parquet(f"{tmp_path}/{output_name}")
        assert collect_sorted_rows(totals_df, "report_date", "sessions") == [
            (date(2025, 1, 15), 8)
        ]
