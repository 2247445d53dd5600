"""Connected components by graph contraction.

Each iteration relabels every node with the minimum of itself and its neighbours. Nodes are first
compared by value, which contracts a star centred on its minimum node in one iteration. Once that
fails to halve the edge count, they are compared by a hash with a new seed per iteration, as in
Bögeholz et al., "In-database connected component analysis" (2020). This is expected to remove a
quarter of the nodes regardless of topology, so even a long chain converges in O(log n) iterations,
each cheaper than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.sources.scratch import Stager, stage, workspace


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a `component` to each connected `node`, given edges between bigints `a` and `b`.

    A component is identified by one of its nodes. Every iteration is staged, so losing an
    executor costs at most one iteration, and joins between materialized tables let adaptive
    query execution (AQE) split the skewed partition of a high-degree node.
    """
    with workspace(edges_df.sparkSession) as stager:
        label_mappings, use_hash = [], False
        edges_df, edge_count = _stage_edges(edges_df, stager)
        while edge_count or not label_mappings:
            seed = len(label_mappings) if use_hash else None
            label_mappings.append(
                stager(_find_min_neighbours(edges_df, seed), "renaming")
            )
            edges_df, remaining_count = _stage_edges(
                _relabel_edges(edges_df, label_mappings[-1]), stager
            )
            use_hash, edge_count = (
                use_hash or 2 * remaining_count > edge_count,
                remaining_count,
            )

        components_df = label_mappings.pop().toDF("node", "component")
        for mapping_df in reversed(label_mappings):
            joined_df = mapping_df.join(
                components_df.toDF("name", "component"), "name", "left"
            )
            components_df = joined_df.select(
                "node", F.coalesce("component", "name").alias("component")
            )
        return stage(components_df, "components")


def _stage_edges(edges_df: DataFrame, stager: Stager) -> tuple[DataFrame, int]:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    staged_df = stager(
        edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct(), "edges"
    )
    return staged_df, staged_df.count()


def _relabel_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = edges_df.join(
            mapping_df.toDF(endpoint, "name"), endpoint
        ).withColumn(endpoint, F.col("name"))
        edges_df = edges_df.drop("name")
    return edges_df


def _find_min_neighbours(edges_df: DataFrame, seed: int | None) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, compared by hash if seeded."""

    def sort_key(node_col: str) -> Column:
        return F.col(node_col) if seed is None else F.xxhash64(F.lit(seed), node_col)

    min_endpoint = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("name")
        )
        .groupBy("node")
        .agg(F.min_by("name", sort_key("name")).alias("name"))
    )
