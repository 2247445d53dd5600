"""Strict parsing of saved responses, one JSON object per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.sources.schemas import page_rows_type

OK = "ok"
FAILED = "failed"
BLANK = "blank"
CORRUPT = "corrupt"

# Spark coerces any JSON value into a string field, so fields that need a type check use variant.
_PAGE_SCHEMA = f"property_id: variant, page_offset: bigint, error: string, rows: {page_rows_type()}"
_ENVELOPE_SCHEMA = f"items array<struct<{_PAGE_SCHEMA}>>, unparsed string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Matches a key that may be "value" (possibly Unicode-escaped) with a non-string, non-null value.
_SUSPECT_CELL_PATTERN = r'(?:value|\\u00\w++)"\s*+:\s*+[^"n]'


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding its `status` and, for `ok` or `failed` lines, the page fields.

    A line is `corrupt` unless it is exactly one JSON object with a string `property_id`, an integer
    `page_offset` and rows, if any, that match the schema. Unknown fields are ignored.
    """
    text = F.col("line_text")
    # The parser stops after the first value and ignores trailing text. To detect it, wrap the line
    # in an array between two sentinels. They contain the line's hash, so it cannot spoof them.
    line_hash = F.xxhash64(text)
    sentinel = F.format_string('{"page_offset":%s}', line_hash)
    envelope = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, text, sentinel), F.lit("]}")
    )
    parsed = lines.withColumn(
        "parsed", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )

    start_sentinel, page, end_sentinel = (
        F.get("parsed.items", index) for index in range(3)
    )
    is_well_formed = (
        F.col("parsed.unparsed").isNull()
        & (start_sentinel["page_offset"] == line_hash)
        & (end_sentinel["page_offset"] == line_hash)
        & (F.schema_of_variant(page["property_id"]) == "STRING")
        & page["page_offset"].isNotNull()
        & ~_has_mistyped_cell(text)
    )
    status = (
        F.when(text.isNull() | (F.trim(text) == ""), BLANK)
        .when(is_well_formed, F.when(page["error"].isNull(), OK).otherwise(FAILED))
        .otherwise(CORRUPT)
    )
    valid_page = F.when(F.col("status").isin(OK, FAILED), page)
    return parsed.withColumn("status", status).select(
        *lines.columns,
        "status",
        valid_page["property_id"].cast("string").alias("property_id"),
        *(valid_page[name].alias(name) for name in ("page_offset", "error", "rows")),
    )


def _has_mistyped_cell(text: Column) -> Column:
    """Check whether any cell value is neither a string nor null.

    This needs a second parse, so it only runs on lines matching `_SUSPECT_CELL_PATTERN`.
    """

    def is_mistyped(cell: Column) -> Column:
        return ~F.schema_of_variant(cell["value"]).isin("STRING", "VOID")

    def any_mistyped(row: Column) -> Column:
        has_mistyped_dimension = F.exists(row["dimension_values"], is_mistyped)
        return has_mistyped_dimension | F.exists(row["metric_values"], is_mistyped)

    suspect_text = F.when(text.rlike(_SUSPECT_CELL_PATTERN), text)
    rows = F.from_json(suspect_text, f"rows {page_rows_type('variant')}")["rows"]
    return F.exists(rows, any_mistyped).eqNullSafe(True)
