"""Dashboard CSV format: UTF-8 without BOM, CRLF line endings, minimal quoting, doubled quotes.

Records are encoded with Column expressions and written as text, because Spark's CSV writer would
convert a line feed inside a value to CRLF.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.sources import files
from channelmill.sources.outputs import resolve_readable_path, replacing
from channelmill.sources.single_file import (
    row_index_in_partition,
    write_part_files,
    write_single_file,
)

# Report columns mapped to the headers the dashboard expects, in the dashboard's column order.
CSV_HEADERS = {
    "point_of_sale": "Ponto de Venda",
    "report_date": "Data",
    "source_medium": "Origem / mídia da sessão",
    "campaign": "Campanha da sessão",
    "sessions": "Sessões",
    "transactions": "Transações",
    "revenue": "Receita",
    "channel_group": "Origem Agrupada",
}
LINE_TERMINATOR = "\r\n"


def export_columns(report: DataFrame) -> DataFrame:
    """Select the channel report's eight columns in order, aliased to the dashboard's headers."""
    return report.select(
        *(F.col(name).alias(header) for name, header in CSV_HEADERS.items())
    )


def format_csv_record(*values: Column) -> Column:
    """Format values as a CSV record with no terminator. Null and empty values give empty fields."""
    return F.concat_ws(",", *map(_format_csv_field, values))


def write_report_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite `path` with `df` as CSV, including a header even if there are no rows.

    By default `path` is a directory of part files, each a complete CSV. With `single_file` it is
    one file that preserves row order. In both cases the output is staged and then published in one
    rename, so a failure at any point leaves either the complete old output or the complete new one.
    """
    if single_file:
        write_ordered_csv(df, path)
        return
    spark = df.sparkSession
    header = format_csv_record(*map(F.lit, df.columns))
    with replacing(spark, path, f"CSV of {', '.join(df.columns)}") as staging_path:
        write_part_files(
            _prepend_partition_headers(_to_csv_records(df), header),
            staging_path,
            LINE_TERMINATOR,
        )
        if not any(entry.size for entry in files.list_folder(spark, staging_path)):
            write_part_files(
                spark.range(1, numPartitions=1).select(header),
                staging_path,
                LINE_TERMINATOR,
            )
        _rename_part_files(spark, staging_path)
        files.write_text(spark, f"{staging_path}/_SUCCESS", "")


def write_ordered_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as one file and return its `record_no` and `record_text` rows; 0 is the header."""
    header = (
        df.sparkSession.range(1)
        .select(format_csv_record(*map(F.lit, df.columns)))
        .first()[0]
    )
    written_lines = write_single_file(
        _to_csv_records(df), path, header, LINE_TERMINATOR
    )
    return written_lines.toDF("record_no", "record_text")


def read_report_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read an exported channel report from a directory or file, using the internal column names.

    Columns are strings unless overridden in `column_types`. Empty fields are read as null.
    """
    return spark.read.csv(
        resolve_readable_path(spark, path),
        schema=", ".join(
            f"{name} {(column_types or {}).get(name, 'string')}" for name in CSV_HEADERS
        ),
        header=True,
        multiLine=True,
        escape='"',
        lineSep=LINE_TERMINATOR,
        mode="FAILFAST",
    )


def _rename_part_files(spark: SparkSession, folder: str) -> None:
    """Give part files a `.csv` extension, and hide empty ones with an underscore prefix."""
    renames = {
        name: f"{name.removesuffix('.txt')}.csv" if size else f"_{name}"
        for name, size in files.list_folder(spark, folder)
        if name.startswith("part-")
    }
    files.move_all(
        spark, {f"{folder}/{old}": f"{folder}/{new}" for old, new in renames.items()}
    )


def _to_csv_records(df: DataFrame) -> DataFrame:
    fields = [f"field_{i}" for i in range(len(df.columns))]
    return df.toDF(*fields).select(
        format_csv_record(*map(F.col, fields)).alias("record")
    )


def _format_csv_field(value: Column) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(""))
    needs_quotes = F.greatest(*(text.contains(char) for char in ',"\r\n'))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def _prepend_partition_headers(records: DataFrame, header: Column) -> DataFrame:
    # The explode forces row IDs to be assigned in the tasks. Otherwise Spark would assign them for
    # a local relation at planning time, before it is split into partitions.
    exploded_df = records.select(F.explode(F.array("record")).alias("record"))
    is_first = row_index_in_partition() == 0
    return exploded_df.select(
        F.concat_ws(LINE_TERMINATOR, F.when(is_first, header), "record")
    )
