"""Plain Parquet table I/O: batch and streaming reads of inputs, and full overwrites of results."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.sources import schemas
from channelmill.sources.outputs import replacing


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at `path` with the declared schema of `table`."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from the directory that contains all input tables."""
    return read_input(spark, table_path(data_dir, table), table)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def stream_input(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving at `path` as a stream with the schema of `table`."""
    reader = spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, replacing any table with the same columns, and read it back."""
    with replacing(
        df.sparkSession, path, f"table of {', '.join(df.columns)}"
    ) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
