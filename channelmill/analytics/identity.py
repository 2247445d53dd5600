"""Identity resolution for browsers and app installations that share a login."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.skew.components import connected_components
from channelmill.skew.joins import join_lookup, with_group_totals
from channelmill.sources.scratch import stage


def stitch_visitors(
    hits: DataFrame, registry: DataFrame, max_accounts: int = 20
) -> DataFrame:
    """Map each visitor to a person, with their visitor count and a flag for both site and app use.

    Visitors are linked transitively through shared accounts, and the lowest linked visitor ID
    becomes the person ID. A visitor with more than `max_accounts` accounts is treated as a shared
    device and left unlinked.
    """
    visitor_accounts = hits.filter(F.col("visitor_id").isNotNull())
    visitor_accounts = visitor_accounts.select(
        "visitor_id", "account_id", "property_id"
    ).distinct()
    platforms = registry.select("property_id", "platform")
    logins = stage(
        join_lookup(visitor_accounts, platforms, "property_id", "left")
        .groupBy("visitor_id", "account_id")
        .agg(
            F.bool_or(F.col("platform").eqNullSafe("Site")).alias("on_site"),
            F.bool_or(F.col("platform").eqNullSafe("App")).alias("in_app"),
        ),
        "logins",
    )
    account_count = F.count("account_id")
    visitors = stage(
        logins.groupBy("visitor_id").agg(
            account_count.alias("accounts"),
            F.when(account_count <= max_accounts, F.min("account_id")).alias(
                "main_account"
            ),
            F.bool_or("on_site").alias("on_site"),
            F.bool_or("in_app").alias("in_app"),
        ),
        "visitors",
    )
    linked = visitors.filter(F.col("main_account").isNotNull())
    unlinked = visitors.filter(F.col("main_account").isNull())

    # Use accounts as nodes, so only multi-account devices create edges. This graph is much
    # smaller than the visitor graph, and an account with many devices is a single node.
    multi_account_visitors = linked.filter(F.col("accounts") > 1).select(
        "visitor_id", "main_account"
    )
    edges = (
        logins.join(multi_account_visitors, "visitor_id")
        .select("main_account", "account_id")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("main_account", "circle")
    stitched = with_group_totals(
        linked.join(components, "main_account", "left").withColumn(
            "circle", F.coalesce("circle", "main_account")
        ),
        ["circle"],
        person_id=(F.min, "visitor_id"),
        visitor_count=(F.sum, F.lit(1)),
        person_on_site=(F.bool_or, "on_site"),
        person_in_app=(F.bool_or, "in_app"),
    )
    return stitched.select(
        "visitor_id",
        "person_id",
        "visitor_count",
        (F.col("person_on_site") & F.col("person_in_app")).alias("uses_both"),
    ).union(
        unlinked.select(
            "visitor_id", "visitor_id", F.lit(1), F.col("on_site") & F.col("in_app")
        )
    )
