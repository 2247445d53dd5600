"""Build the report from saved pages, falling back to raw events for incomplete extractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.dates import REPORT_START, TODAY, DateLike
from channelmill.operators.extraction import COMPLETE, Extraction
from channelmill.operators.properties import label_properties, union_properties
from channelmill.operators.report_rows import channel_report, keep_active_rows
from channelmill.operators.traffic import build_daily_report_rows
from channelmill.sources.schemas import METRICS
from channelmill.sources.scratch import stage


def report_with_fallback(
    pages: DataFrame,
    hits: DataFrame,
    registry: DataFrame,
    start: DateLike = REPORT_START,
    end: DateLike = TODAY,
) -> DataFrame:
    """Build the channel report from exactly one source per property, recorded in `origin`.

    The source is `pages` if the extraction is complete, and `hits` otherwise. An incomplete
    property with no active events keeps its extracted rows as `partial`. All metrics are strings.
    """
    extraction = Extraction.of(pages, registry)
    is_complete = F.col("status") == COMPLETE
    incomplete = extraction.status().filter(~is_complete)
    rebuilt = stage(
        keep_active_rows(build_daily_report_rows(hits, incomplete, start, end)),
        "rebuilt",
    )
    from_hits = rebuilt.withColumns(
        {
            "origin": F.lit("hits"),
            **{name: F.col(name).cast("string") for name in METRICS},
        }
    )

    origins = (
        extraction.status()
        .join(rebuilt.select("property_id").distinct(), "property_id", "left_anti")
        .withColumn("origin", F.when(is_complete, "pages").otherwise("partial"))
    )
    from_pages = label_properties(extraction.rows(), origins, ["origin"])
    rows = union_properties([from_hits, from_pages.select(*from_hits.columns)])
    return channel_report(rows, registry, keep=["property_id", "origin"])
