"""Filter, label and union the properties (sites and apps) that a report covers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.skew.joins import join_lookup


def build_registry(spark: SparkSession, ids_by_label: Mapping[str, str]) -> DataFrame:
    """Build a registry from an ordered mapping such as `{"Site": "p1", "App": "p2"}`.

    Each label serves as both point of sale and platform.
    """
    if not ids_by_label:
        raise ValueError("a registry needs at least one property")
    entries = [
        F.struct(
            F.lit(property_id).alias("property_id"),
            F.lit(label).alias("point_of_sale"),
            F.lit(label).alias("platform"),
            F.lit(position).cast("bigint").alias("list_pos"),
        )
        for position, (label, property_id) in enumerate(ids_by_label.items(), start=1)
    ]
    return spark.tvf.inline(F.array(*entries))


def select_properties(
    rows: DataFrame, properties: DataFrame | Sequence[str]
) -> DataFrame:
    """Filter rows to `properties`, given as ids or as a DataFrame with `property_id`."""
    if isinstance(properties, DataFrame):
        property_ids = properties.select("property_id")
        return join_lookup(rows, property_ids, "property_id", "left_semi").select(
            *rows.columns
        )
    return rows.filter(F.col("property_id").isin(list(properties)))


def label_properties(
    rows: DataFrame, registry: DataFrame, labels: Sequence[str] = ("point_of_sale",)
) -> DataFrame:
    """Add registry columns to each row, and drop the rows of unregistered properties."""
    return join_lookup(rows, registry.select("property_id", *labels), "property_id")


def union_properties(reports: Iterable[DataFrame]) -> DataFrame:
    """Union the reports of different properties by column name, keeping duplicate rows."""
    return reduce(lambda acc, report: acc.unionByName(report), reports)
