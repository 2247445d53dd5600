"""Tests for line-by-line ingestion of saved responses, checked against Python's JSON parser."""

import json

import pytest

from channelmill.jobs import ingest
from channelmill.operators.extraction import Extraction
from channelmill.operators.page_lines import parse_page_lines
from channelmill.operators.properties import build_registry
from channelmill.plans.loads import ingest_page_lines
from channelmill.sources import schemas
from channelmill.sources.page_files import read_page_lines
from channelmill.sources.tables import read_table
from tests.builders import make_page_row
from tests.support import make_df, collect_sorted_rows

JSON_PREFIX = '{"property_id":"p1","page_offset":0'

# Synthetic lines mapped to their expected parse status. Most are intentionally malformed.
STATUSES = {
    **dict.fromkeys([None, "", "   "], "blank"),
    **dict.fromkeys(
        [
            JSON_PREFIX + "}",
            JSON_PREFIX + ',"rows":null,"error":null}',
            JSON_PREFIX
            + ',"value":1,"rows":[null,{"metric_values":[null,{},{"value":null}]}]}',
            JSON_PREFIX
            + ',"rows":[null,{},{"metric_values":[null,{},{"value":null}]}]}',
            JSON_PREFIX + ',"unparsed":"x","items":[{"deep":{}}]}',
            ' { "page_offset" : -3 , "property_\\u0069d" : "" }\t',
        ],
        "ok",
    ),
    **dict.fromkeys(
        [
            JSON_PREFIX + ',"error":""}',
            JSON_PREFIX + ',"error":{"code":503},"rows":[]}',
        ],
        "failed",
    ),
    **dict.fromkeys(
        [
            *(
                "\t",
                "null",
                '"text"',
                "<html>",
                "{}",
                JSON_PREFIX,
                f"[{JSON_PREFIX}}}]",
            ),
            *(
                JSON_PREFIX + "} x",
                JSON_PREFIX + "}}",
                JSON_PREFIX + "}" + JSON_PREFIX + "}",
                JSON_PREFIX + ",}",
                JSON_PREFIX + '},"x":1',
            ),
            *(
                JSON_PREFIX + "}," + JSON_PREFIX + "}",
                '{}],"items":[{},' + JSON_PREFIX + "}",
                JSON_PREFIX + "},{}]}",
            ),
            JSON_PREFIX.replace('"', "'") + "}",
            *(
                '{"property_id":1,"page_offset":0}',
                '{"property_id":null,"page_offset":0}',
            ),
            *(
                '{"property_id":"p1","page_offset":"0"}',
                '{"Property_Id":"p1","page_offset":0}',
            ),
            *(
                JSON_PREFIX + ".0}",
                JSON_PREFIX + ',"x":NaN}',
                JSON_PREFIX + ',"error":"e","rows":"none"}',
            ),
            *(
                JSON_PREFIX + ',"rows":""}',
                JSON_PREFIX + ',"rows":{}}',
                JSON_PREFIX + ',"rows":[1]}',
            ),
            JSON_PREFIX + ',"rows":[{"metric_values":["1"]}]}',
            JSON_PREFIX + ',"rows":[{"metric_values":[{"value":1}]}]}',
            JSON_PREFIX + ',"rows":[{"metric_values":[{"v\\u0061lue" : true}]}]}',
            JSON_PREFIX + ',"rows":[null,{"dimension_values":[null,{"value":{}}]}]}',
        ],
        "corrupt",
    ),
}


def compute_expected_parse_result(line):
    """Return (status, property ID, offset, row count, active row count) for a line.

    Assumes the line's cells have valid types.
    """
    if not (line or "").strip(" "):
        return "blank", None, None, None, None
    try:
        page = json.loads(line)
        fields = page["property_id"], page["page_offset"], page.get("rows")
    except (ValueError, TypeError, KeyError):
        fields = None
    match fields:
        case str(property_id), int(offset), list() | None if (
            page.get("error") is not None
        ):
            return "failed", property_id, offset, None, None
        case str(property_id), int(offset), list() | None as rows:
            return (
                "ok",
                property_id,
                offset,
                len(rows or []),
                sum(map(is_active, rows or [])),
            )
    return "corrupt", None, None, None, None


def is_active(row):
    try:
        sessions, _, revenue = (cell.get("value") for cell in row["metric_values"][:3])
        # Python accepts underscores, signed NaN and unbounded integers; the metric parsers don't.
        if "_" in sessions + revenue or revenue == "-nan" or int(sessions) >= 2**63:
            return False
        return any([int(sessions) > 0, float(revenue) > 0])
    except (ValueError, TypeError):
        return False


def test_page_line_must_be_single_json_object_matching_schema(spark):
    lines_df = make_df(
        spark,
        schemas.PAGE_LINES,
        [(line_id, "f", text) for line_id, text in enumerate(STATUSES)],
    )
    assert (
        dict(collect_sorted_rows(parse_page_lines(lines_df), "line_text", "status"))
        == STATUSES
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_parse_results_match_python_json_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = collect_sorted_rows(
        read_table(spark, data_dir, "page_lines"), "line_id", "line_text"
    )
    assert collect_sorted_rows(ingest_page_lines(spark, data_dir)) == [
        (line_id, *compute_expected_parse_result(text)) for line_id, text in lines
    ]


def test_ingest_preserves_page_rows_and_quarantines_corrupt_lines(spark, tmp_path):
    rows = [make_page_row(["20250115", "ação", None], ["1", "0", "9.90"]), None]
    valid_line = json.dumps({"rows": rows, "page_offset": 0, "property_id": "p1"})
    (tmp_path / "run.jsonl").write_text(
        "\n".join([valid_line, "", JSON_PREFIX, JSON_PREFIX + ',"error":"503"}'])
    )
    output_path = str(tmp_path / "ingested")
    ingest.ingest_lines(
        read_page_lines(spark, str(tmp_path / "run.jsonl")), output_path
    )
    pages_df = ingest.read_ingested_pages(spark, output_path, page_size=2)
    assert collect_sorted_rows(pages_df, "error", "rows") == [
        (None, rows),
        ("503", None),
    ]
    status_df = Extraction.of(pages_df, build_registry(spark, {"Site": "p1"})).status()
    assert collect_sorted_rows(status_df) == [("p1", "missing_page", 2, 2, 1)]
    assert collect_sorted_rows(ingest.read_quarantined_lines(spark, output_path)) == [
        (2, "run.jsonl", JSON_PREFIX)
    ]
