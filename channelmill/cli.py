"""Marketing-channel reporting on site and app traffic."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from channelmill.functions.channels import DEFAULT_RULES, Rule
from channelmill.functions.dates import REPORT_START, TODAY, resolve_date
from channelmill.jobs import (
    change_batches,
    clean_hits,
    dashboard,
    fact_load,
    ingest,
    resumable_load,
    retention,
)
from channelmill.jobs.daily_report import DailyReport
from channelmill.jobs.fetch import ReportFetcher
from channelmill.jobs.restated_report import RestatedReport
from channelmill.jobs.star import DashboardStar
from channelmill.operators.extraction import COMPLETE
from channelmill.operators.facts import build_facts_with_row_id
from channelmill.operators.properties import build_registry
from channelmill.operators.rule_sets import load_rule_set
from channelmill.operators.traffic import PAGE_SIZE
from channelmill.plans.catalog import get_named_queries
from channelmill.session import build_session
from channelmill.sources.outputs import (
    check_no_overlap,
    list_restorable_versions,
    restore_version,
)
from channelmill.sources.page_files import read_page_lines, read_report_pages
from channelmill.sources.report_service import HttpReportService
from channelmill.sources.schemas import SCHEMAS_BY_TABLE
from channelmill.sources.tables import (
    read_input,
    replace_table,
    stream_input,
    table_path,
)
from channelmill.streaming.channel_report import ChannelReportStream
from channelmill.streaming.daily_traffic import DailyTrafficStream
from channelmill.streaming.landings import LandingPurchaseStream
from channelmill.streaming.page_progress import PageProgressStream
from channelmill.streaming.restated_totals import RestatedTotalsStream
from channelmill.streaming.running import ChangeStream
from channelmill.streaming.visits import VisitStream

log = logging.getLogger(__name__)

EXIT_FAILED = 1
EXIT_PARTIAL = 3

# Streaming job name -> (job class, source table, whether it needs the registry).
_STREAMS = {
    "channel-report": (ChannelReportStream, "report_rows", True),
    "page-progress": (PageProgressStream, "report_pages", False),
    "daily-traffic": (DailyTrafficStream, "hits", True),
    "restated-totals": (RestatedTotalsStream, "report_updates", True),
    "visits": (VisitStream, "hits", False),
    "landing-purchases": (LandingPurchaseStream, "hits", False),
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, `EXIT_FAILED`, or `EXIT_PARTIAL` for an incomplete result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("channelmill").setLevel(logging.INFO)
    try:
        spark = build_session(args.master)
        if args.output:
            check_no_overlap(spark, args.output, _get_input_paths(args))
        return args.run(spark, args) or 0
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        log.error("%s failed: %s", args.command, error)
        return EXIT_FAILED


def _fetch(spark: SparkSession, args: Arguments) -> int:
    """Fetch every property's report from the service, and save the pages as JSON Lines."""
    read_token = Path(args.token_file).read_text if args.token_file else None
    if read_token and not read_token().strip():
        raise ValueError(f"{args.token_file} holds no token")
    service = HttpReportService(args.url, read_token)
    fetcher = ReportFetcher(
        service, args.start, args.end, args.page_size, args.parallel_requests
    )
    fetch = fetcher.fetch_remaining if args.remaining else fetcher.fetch
    return EXIT_PARTIAL if fetch(_registry_from_args(spark, args), args.output) else 0


def _export_pages(spark: SparkSession, args: Arguments) -> int:
    """Export the dashboard CSV from saved report pages."""
    status_counts = dashboard.export_from_pages(
        spark,
        args.input,
        _registry_from_args(spark, args),
        args.output,
        audit_path=args.audit,
        single_file=args.single_file,
        use_retries=args.use_retries,
        rules=_rules(spark, args),
    )
    return 0 if set(status_counts) <= {COMPLETE} else EXIT_PARTIAL


def _export_hits(spark: SparkSession, args: Arguments) -> None:
    """Export the dashboard CSV from raw events."""
    dashboard.export_from_hits(
        spark,
        args.input,
        _registry_from_args(spark, args),
        args.output,
        args.start,
        args.end,
        single_file=args.single_file,
        rules=_rules(spark, args),
    )


def _export_rows(spark: SparkSession, args: Arguments) -> None:
    """Export the dashboard CSV from decoded report rows."""
    report_rows = read_input(spark, args.input, "report_rows")
    order_by = ["row_id"] if args.single_file else []
    rules = _rules(spark, args)
    dashboard.export_report(
        report_rows, _registry_from_args(spark, args), args.output, order_by, rules
    )


def _ingest_lines(spark: SparkSession, args: Arguments) -> None:
    """Load JSON Lines responses into a page table, and quarantine the corrupt lines."""
    ingest.ingest_lines(read_page_lines(spark, args.input), args.output)


def _load_pages(spark: SparkSession, args: Arguments) -> None:
    """Load rows from saved pages; subsequent loads resume from the failed requests."""
    pages = read_report_pages(spark, args.input)
    if args.load_no == 1:
        resumable_load.first_load(pages, _registry_from_args(spark, args), args.output)
    else:
        resumable_load.resume_load(pages, args.output, args.load_no)


def _load_facts(spark: SparkSession, args: Arguments) -> None:
    """Load valid report rows into the typed fact table, and quarantine invalid rows."""
    report_rows = read_input(spark, args.input, "report_rows")
    fact_load.load_facts(
        report_rows, _registry_from_args(spark, args), args.output, _rules(spark, args)
    )


def _load_star(spark: SparkSession, args: Arguments) -> None:
    """Append report rows to a star schema with source and campaign dimensions."""
    report_rows = read_input(spark, args.input, "report_rows")
    facts = build_facts_with_row_id(
        report_rows, _registry_from_args(spark, args), _rules(spark, args)
    )
    DashboardStar(spark, args.output).load(facts, args.load_no)


def _clean_hits(spark: SparkSession, args: Arguments) -> None:
    """Load raw events into a clean table, and quarantine crawler events."""
    clean_hits.load_clean_hits(read_input(spark, args.input, "hits"), args.output)


def _expire_visitors(spark: SparkSession, args: Arguments) -> int:
    """Store clean events with the identifiers of inactive visitors erased."""
    if args.input:
        hits = read_input(spark, args.input, "hits")
        stale_paths = retention.load_retained_hits(hits, args.output, args.cut_off)
    else:
        stale_paths = retention.expire_stored_hits(spark, args.output, args.cut_off)
    for path in stale_paths:
        log.warning(
            "the erasure is not complete until you delete the earlier table %s", path
        )
    return EXIT_PARTIAL if stale_paths else 0


def _daily_report(spark: SparkSession, args: Arguments) -> None:
    """Build the daily report from raw events, as a full load or a refresh of the last N days."""
    report = DailyReport(spark, args.output, _rules(spark, args))
    hits = read_input(spark, args.input, "hits")
    registry = _registry_from_args(spark, args)
    start = resolve_date(spark, args.start)
    end = resolve_date(spark, args.end)
    if args.last_days is None:
        report.load(hits, registry, start, end)
    else:
        report.refresh(
            hits, registry, max(start, end - timedelta(args.last_days - 1)), end
        )


def _store_report(spark: SparkSession, args: Arguments) -> None:
    """Store a full extraction's rows as the baseline report for merging updates."""
    RestatedReport(spark, args.output).start(
        read_input(spark, args.input, "report_rows")
    )


def _merge_updates(spark: SparkSession, args: Arguments) -> None:
    """Merge restated rows into a stored report."""
    updates = read_input(spark, args.input, "report_updates")
    RestatedReport(spark, args.output).merge(updates, args.load)


def _store_changes(spark: SparkSession, args: Arguments) -> None:
    """Store the deltas that restated rows apply to daily totals, in hourly batches."""
    updates = read_input(spark, args.input, "report_updates")
    change_batches.store_hourly_changes(
        updates, _registry_from_args(spark, args), args.output
    )


def _compact_changes(spark: SparkSession, args: Arguments) -> None:
    """Compact stored hourly deltas up to a cut-off into a new table with the same totals."""
    change_batches.compact_changes(spark, args.input, args.output, args.cut_off)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over a directory of Parquet files."""
    job_class, table, needs_registry = _STREAMS[args.job]
    inputs = [stream_input(spark, args.input, table, args.files_per_batch)]
    if needs_registry:
        inputs.append(_registry_from_args(spark, args))
    job = job_class(spark, args.output, args.interval, args.state_partitions)
    job.start(*inputs).awaitTermination()


def _compact_stream(spark: SparkSession, args: Arguments) -> None:
    """Compact a streaming job's output batches into a new table with the same result."""
    _STREAMS[args.job][0](spark, args.input).compact(
        args.output, args.up_to, args.compacted
    )


def _list_versions(spark: SparkSession, args: Arguments) -> None:
    """List the previous versions of an output directory, oldest first."""
    for version in list_restorable_versions(spark, args.output):
        print(version)


def _restore_version(spark: SparkSession, args: Arguments) -> None:
    """Roll back an output directory to a previous version, retaining the current one."""
    log.info("restored version %s", restore_version(spark, args.output, args.version))


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a directory of tables, and show or store its result."""
    query = get_named_queries()[args.name]
    date_args = {"start": args.start, "end": args.end}
    options = {name: resolve_date(spark, day) for name, day in date_args.items() if day}
    options |= {
        name: vars(args)[name]
        for name in ("cut_off", "errors_path")
        if vars(args)[name]
    }
    if unsupported := options.keys() - inspect.signature(query).parameters:
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    result = query(spark, args.data_dir, **options)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show()


def _get_input_paths(args: Arguments) -> list[str]:
    if args.command == "query":
        return [table_path(args.data_dir, table) for table in SCHEMAS_BY_TABLE]
    options = vars(args)
    paths = (
        options.get("input"),
        options.get("registry"),
        *(options.get("rules") or [])[:1],
    )
    return [path for path in paths if path]


def _registry_from_args(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.registry:
        return read_input(spark, args.registry, "registry")
    if not args.property:
        raise ValueError("give --registry, or --property for each site and app")
    return build_registry(spark, dict(args.property))


def _rules(spark: SparkSession, args: Arguments) -> Sequence[Rule]:
    if not args.rules:
        return DEFAULT_RULES
    path, rule_set_name = args.rules
    return load_rule_set(read_input(spark, path, "channel_rules"), rule_set_name)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    source, target, registry, dates, rules, csv, cut_off = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    source.add_argument("--input", required=True, help="file or folder to read")
    target.add_argument("--output", required=True, help="where the result goes")
    registry_group = registry.add_mutually_exclusive_group()
    registry_group.add_argument(
        "--registry", help="Parquet table of the properties to report on"
    )
    registry_group.add_argument(
        "--property",
        nargs=2,
        action="append",
        metavar=("LABEL", "ID"),
        help="one such property",
    )
    dates.add_argument(
        "--start", default=REPORT_START, help="first day (default: %(default)s)"
    )
    dates.add_argument("--end", default=TODAY, help="last day (default: %(default)s)")
    rules.add_argument(
        "--rules",
        nargs=2,
        metavar=("TABLE", "RULE_SET"),
        help="replaces the standard rules",
    )
    csv.add_argument(
        "--single-file", action="store_true", help="one ordered file, not a folder"
    )
    cut_off.add_argument(
        "--cut-off", type=_parse_timestamp, required=True, help="a day or time, in UTC"
    )

    parser = argparse.ArgumentParser(prog="channelmill", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    add_arg = add_command("fetch", _fetch, target, registry, dates)
    add_arg(
        "--url", required=True, help="the report's address, with {property_id} in it"
    )
    add_arg("--token-file", help="file with a bearer token, readable on every executor")
    add_arg("--page-size", type=int, default=PAGE_SIZE)
    add_arg("--parallel-requests", type=int, default=ReportFetcher.parallel_requests)
    add_arg(
        "--remaining", action="store_true", help="go on from the saved failed requests"
    )

    add_arg = add_command(
        "export-pages", _export_pages, source, target, registry, rules, csv
    )
    add_arg("--audit", help="where the page audit goes (default: OUTPUT_audit)")
    add_arg(
        "--use-retries",
        action="store_true",
        help="let a retry stand in for a failed request",
    )

    add_command(
        "export-hits", _export_hits, source, target, registry, dates, rules, csv
    )
    add_command("export-rows", _export_rows, source, target, registry, rules, csv)
    add_command("ingest-lines", _ingest_lines, source, target)

    add_arg = add_command("load-pages", _load_pages, source, target, registry)
    add_arg(
        "--load-no", type=int, default=1, help="2 or more to go on from the load before"
    )

    add_command("load-facts", _load_facts, source, target, registry, rules)

    add_arg = add_command("load-star", _load_star, source, target, registry, rules)
    add_arg(
        "--load-no",
        type=int,
        required=True,
        help="from 1; a finished load is not repeated",
    )

    add_command("clean-hits", _clean_hits, source, target)

    add_arg = add_command("expire-visitors", _expire_visitors, target, cut_off)
    add_arg(
        "--input",
        help="raw events to load; leave out to apply the cut-off to the stored ones",
    )

    add_arg = add_command(
        "daily-report", _daily_report, source, target, registry, dates, rules
    )
    add_arg("--last-days", type=int, help="refresh only this many days up to --end")

    add_command("store-report", _store_report, source, target)

    add_arg = add_command("merge-updates", _merge_updates, source, target)
    add_arg("--load", required=True, help="a name for this load of updates")

    add_command("store-changes", _store_changes, source, target, registry)
    add_command("compact-changes", _compact_changes, source, target, cut_off)

    add_arg = add_command("stream", _run_stream, source, target, registry)
    add_arg("job", choices=_STREAMS)
    add_arg(
        "--interval",
        help='such as "1 minute"; without it the job ends once it has caught up',
    )
    add_arg("--files-per-batch", type=int)
    add_arg(
        "--state-partitions", type=int, help="cannot be changed after the first start"
    )

    add_arg = add_command("compact-stream", _compact_stream, source, target)
    add_arg(
        "job",
        choices=[
            n for n, (job, *_) in _STREAMS.items() if issubclass(job, ChangeStream)
        ],
    )
    add_arg("--up-to", type=int, help="the last batch to fold (default: all)")
    add_arg(
        "--compacted", help="an earlier such table to build on; it may be the output"
    )

    add_command("versions", _list_versions, target)

    add_arg = add_command("restore", _restore_version, target)
    add_arg("--version", help="a name that `versions` lists (default: the last)")

    add_arg = add_command("query", _run_query)
    add_arg(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    add_arg("data_dir", help="folder that holds <table>.parquet for each input")
    add_arg("--output", help="store the result here as Parquet")
    add_arg("--start", help="first day, for a query that covers a period")
    add_arg("--end", help="last day, or today")
    add_arg(
        "--cut-off",
        type=_parse_timestamp,
        help="a day or time in UTC, for a query that takes one",
    )
    add_arg("--errors-path", help="where a forecast stores its errors")
    return parser
