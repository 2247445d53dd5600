"""Materialize intermediate tables in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from channelmill.session import SMALL_ARROW_BATCH_CONFIG, settings
from channelmill.sources import files

Stager = Callable[[DataFrame, str], DataFrame]

# A staged result's shuffle files are never read again, so they can be cleaned up immediately.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to a scratch table and read them back.

    Use this for a result shared by several branches of a query plan. It also truncates the
    lineage and gives the optimizer accurate size statistics.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, name))


def stage_in_order(rows: DataFrame) -> DataFrame:
    """Like `stage`, but use a checkpoint to preserve partitions and the row order within them."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(new_scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like `stage`, whose tables are deleted when the block exits."""
    workspace_dir = new_scratch_path(spark, "workspace")
    try:
        yield lambda rows, name: _store(
            rows, f"{workspace_dir}/{name}-{uuid.uuid4().hex[:12]}"
        )
    finally:
        file_system, hadoop_path = files.resolve_path(spark, workspace_dir)
        file_system.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path under `spark.checkpoint.dir` that lasts until the application ends."""
    return f"{_create_run_dir(spark, _get_checkpoint_dir(spark))}/{name}-{uuid.uuid4().hex[:12]}"


def _store(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    batch_config = {
        key: spark.conf.get(key, value)
        for key, value in SMALL_ARROW_BATCH_CONFIG.items()
    }
    with settings(spark, _FREE_SHUFFLES | batch_config):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _create_run_dir(spark: SparkSession, shared_folder: str) -> str:
    """Create a subdirectory for this run. Only that subdirectory is deleted on exit."""
    run_dir = f"{shared_folder}/channelmill-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_path(spark, run_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return run_dir
