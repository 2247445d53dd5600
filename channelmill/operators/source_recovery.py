"""Recover missing traffic sources from the landing page URL and the referrer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.channels import channel_group
from channelmill.functions.text import fill_not_set
from channelmill.functions.urls import (
    extract_query_param,
    url_host,
    extract_query_string,
)


def recover_sources(hits: DataFrame) -> DataFrame:
    """Infer the source/medium, campaign and channel of each landing hit in the Not Set channel.

    UTM parameters in the URL take precedence, followed by an external referrer. A landing hit
    with neither is treated as direct traffic.
    """
    needs_recovery = F.col("page_url").isNotNull() & (
        channel_group("source_medium") == "Not Set"
    )
    utm_params = {
        name: extract_query_param("query", name)
        for name in ("utm_source", "utm_medium", "utm_campaign")
    }
    landing_hits = (
        hits.filter(needs_recovery)
        .select("hit_id", "page_url", "referrer")
        .distinct()
        .withColumns(
            {
                "query": extract_query_string("page_url"),
                "came_from": url_host("referrer"),
            }
        )
        .withColumns(utm_params)
    )
    is_external_referrer = ~F.col("came_from").eqNullSafe(url_host("page_url"))
    source_medium = F.coalesce(
        F.concat("utm_source", F.lit(" / "), F.coalesce("utm_medium", F.lit("(none)"))),
        F.when(is_external_referrer, F.concat("came_from", F.lit(" / referral"))),
        F.lit("(direct) / (none)"),
    )
    return landing_hits.withColumn("source_medium", source_medium).select(
        "hit_id",
        "source_medium",
        fill_not_set("utm_campaign").alias("campaign"),
        channel_group("source_medium").alias("channel_group"),
    )
