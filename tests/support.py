"""Helpers for building test tables and comparing results with Python values or DuckDB."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelmill.session import settings
from channelmill.sources import files, schemas

# Makes every table count as too large to broadcast or to sort in one task.
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Omitted columns default to null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(
    directory: Path, tables: Mapping[str, Iterable[dict | Sequence]]
) -> str:
    """Write every input table as Parquet, empty if no rows are given, and return the directory."""
    for table, schema in schemas.SCHEMAS_BY_TABLE.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(table, ())),
            directory / f"{table}.parquet",
        )
    return str(directory)


def evaluate_column_function(
    spark: SparkSession, function: Callable[[str], Column], values: Sequence
) -> list:
    """Apply a Column function to string values and return the results in input order."""
    input_df = make_df(spark, "place int, text string", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(input_df.select("place", function("text")))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the `explain` output, raising the metadata length limit to avoid truncation."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


@contextmanager
def failing_renames(fails: Callable[[int], bool]) -> Iterator[None]:
    """Fail renames whose zero-based call index satisfies `fails`, and expect the OSError."""
    original_move, call_counter = files.move, count()

    def move_or_fail(*args):
        if fails(next(call_counter)):
            raise OSError("failed on purpose")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="on purpose"
    ):
        patch.setattr(files, "move", move_or_fail)
        yield


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under the directory."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, selecting only `columns` if given."""
    if columns:
        table = table.select(list(columns))
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first, using floats only to break ties."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if v is None else (1,) if isinstance(v, float) else (1, v) for v in row
        ]
        return non_float_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in schemas.SCHEMAS_BY_TABLE:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{source}')")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
