"""Running NumPy code on Arrow batches inside Spark's tasks."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelmill.functions.columns import ColumnOrName
from channelmill.sources import files
from channelmill.sources.scratch import new_scratch_path

# A task's working memory is some tens of times its batch, so larger batches are worked on in parts.
MAX_BATCH_BYTES = 3 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def prepare_workers(spark: SparkSession) -> None:
    """Let executors import this library."""
    # A library that was imported from an archive came with --py-files, so they have it already.
    if _PACKAGE_DIR.is_dir():
        _distribute_package(spark)


def compute_batch_columns(
    spark: SparkSession,
    function: Callable[..., Sequence[pa.Array | np.ndarray]],
    inputs: Sequence[ColumnOrName],
    schema: str,
) -> dict[str, Column]:
    """The columns of `schema`, which one call of `function` computes for each batch of inputs."""
    prepare_workers(spark)
    row_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(row_type))

    def rows_for(batch: pa.RecordBatch) -> pa.Array:
        results = function(*batch.columns)
        typed = [
            pc.cast(values, field.type)
            for values, field in zip(results, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed, fields=fields)

    def compute(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        columns = (
            list(batch) if isinstance(batch, tuple) else [batch] for batch in batches
        )
        yield from map(
            rows_for,
            _split_oversized_batches(
                pa.record_batch(c, [""] * len(c)) for c in columns
            ),
        )
        _release_memory()

    compute.__name__ = function.__name__
    result = F.arrow_udf(compute, row_type)(*inputs)
    return {name: result[name] for name in row_type.names}


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """The rows of `schema`, which one call of `function` yields for each partition's batches."""
    prepare_workers(rows.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(_split_oversized_batches(batches))
        _release_memory()

    compute.__name__ = function.__name__
    return rows.mapInArrow(compute, schema)


def _split_oversized_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The batches, halved until each is within `BATCH_BYTES` or a single row."""
    for batch in batches:
        if batch.nbytes > MAX_BATCH_BYTES and (half := len(batch) // 2):
            yield from _split_oversized_batches([batch[:half], batch[half:]])
        else:
            yield batch


def _release_memory() -> None:
    """Hand freed memory back to the system.

    Spark keeps idle workers alive, and allocators keep what they once needed. An executor would
    otherwise hold the peaks of all its earlier steps at the same time.
    """
    pa.default_memory_pool().release_unused()
    if trim := _load_malloc_trim():
        trim(0)


@cache
def _load_malloc_trim() -> Callable[[int], int] | None:
    """The C library's `malloc_trim`, where it has one."""
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )


@cache
def _distribute_package(spark: SparkSession) -> None:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    files.write_bytes(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)
