"""Report pages: one row per request, with its report rows nested as arrays of cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName
from channelmill.functions.numbers import has_activity_from_text
from channelmill.skew.windows import row_number, sliced_window
from channelmill.sources.schemas import DIMENSIONS, METRICS


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into report rows, with `row_index` in the page and `row_pos` in the report."""
    page_cols = ["request_id", "property_id", "page_offset"]
    return pages.select(
        *page_cols, F.posexplode("rows").alias("row_index", "row")
    ).select(
        *page_cols,
        "row_index",
        (F.col("page_offset") + F.col("row_index")).alias("row_pos"),
        "row.dimension_values",
        "row.metric_values",
    )


def decode_rows(
    rows: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Extract the cells of flattened rows into named string columns, leaving values unchanged.

    Missing cells become null. `dimension_cells` and `metric_cells` count the cells present, which
    distinguishes a missing cell from a null value.
    """
    columns = {
        name: _get_cell_value("dimension_values", i)
        for i, name in enumerate(dimensions)
    }
    columns |= {
        name: _get_cell_value("metric_values", i) for i, name in enumerate(metrics)
    }
    columns["dimension_cells"] = _array_size_or_zero("dimension_values")
    columns["metric_cells"] = _array_size_or_zero("metric_values")
    return rows.withColumns(columns).drop("dimension_values", "metric_values")


def page_row_count() -> Column:
    """Return a page's unfiltered row count, or null if its request failed."""
    return F.when(F.col("error").isNull(), _array_size_or_zero("rows")).cast("bigint")


def count_active(rows: ColumnOrName) -> Column:
    """Count the active rows in a page's nested array."""
    return _array_size_or_zero(F.filter(rows, _is_active)).cast("bigint")


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's rows with summary statistics, so pagination logic never shuffles them.

    `bad_row` is the index of the first active row that lacks a dimension or its date.
    `readable_rows` counts the rows before that one, and `active_rows` the active ones among them.
    """
    bad_row_pos = F.array_position(F.transform("rows", _is_bad_row), True)
    num_readable = F.when(
        F.col("error").isNull(), F.coalesce("bad_row", "row_count")
    ).otherwise(0)
    return (
        pages.withColumns(
            {"row_count": page_row_count(), "bad_row": F.nullifzero(bad_row_pos) - 1}
        )
        .withColumn("readable_rows", num_readable)
        .withColumn(
            "active_rows", count_active(F.slice("rows", 1, F.col("readable_rows")))
        )
        .drop("rows")
    )


def page_audit(pages: DataFrame) -> DataFrame:
    """List every request with its attempt number, row count before filtering, and outcome."""
    return audit_summaries(summarize_pages(pages))


def audit_summaries(summaries: DataFrame) -> DataFrame:
    """Build the `page_audit` output from precomputed page summaries."""
    outcome = (
        F.when(F.col("error").isNotNull(), "failed")
        .when(F.col("row_count") == 0, "empty")
        .when(F.col("row_count") < F.col("page_limit"), "short")
        .otherwise("full")
    )
    page_key = ["property_id", "page_offset"]
    return sliced_window(
        summaries, page_key, ["request_id"], {"attempt": row_number()}
    ).select(
        "request_id",
        *page_key,
        F.col("attempt").cast("int"),
        "row_count",
        outcome.alias("outcome"),
        "error",
    )


def _is_active(row: Column) -> Column:
    cells = row["metric_values"]
    return has_activity_from_text(
        *(
            _get_cell_value(cells, METRICS.index(name))
            for name in ("sessions", "revenue")
        )
    )


def _is_bad_row(row: Column) -> Column:
    cells = row["dimension_values"]
    is_date_missing = _get_cell_value(cells, DIMENSIONS.index("raw_date")).isNull()
    return (
        (_array_size_or_zero(cells) < len(DIMENSIONS)) | is_date_missing
    ) & _is_active(row)


def _get_cell_value(cells: ColumnOrName, index: int) -> Column:
    return F.get(cells, index)["value"]


def _array_size_or_zero(items: ColumnOrName) -> Column:
    return F.zeroifnull(F.array_size(items))
