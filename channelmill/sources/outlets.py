"""Write accepted and rejected rows in a single pass and commit to keep them consistent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.sources.outputs import replacing

QUARANTINE = "quarantine"


def write_routed_tables(df: DataFrame, route: Column, path: str) -> None:
    """Overwrite `path` with one partition per value of `route`, at `path/outlet=<value>`."""
    with replacing(
        df.sparkSession, path, f"outlets of {', '.join(df.columns)}"
    ) as staging_path:
        df.withColumn("outlet", route).write.parquet(staging_path, partitionBy="outlet")


def read_routed_table(
    spark: SparkSession, path: str, route: str, schema: str
) -> DataFrame:
    """Read the `schema` columns of one route's partition; empty if no rows were routed there."""
    df = spark.read.schema(f"{schema}, outlet string").parquet(path)
    return df.filter(F.col("outlet") == route).drop("outlet")
