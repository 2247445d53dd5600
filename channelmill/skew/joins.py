"""Skew-resistant joins that use broadcasting or salting to spread hot keys across tasks."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName
from channelmill.skew.sizes import fits_broadcast, get_shuffle_partitions

# Salt counts scale with the number of shuffle partitions. Below these minimums, hash collisions
# would put many of the salts in the same partition.
_MIN_LOOKUP_COPIES, _MIN_GROUP_SALTS = 32, 128
# A key with fewer rows than this is never worth salting.
_MIN_ROWS_PER_SALT = 1000
# Enough hash buckets per shuffle partition that only a hot key makes its bucket oversized.
_BUCKETS_PER_PARTITION = 64

_SALT_COLUMN = "_salt"
_GROUP_COLUMN = "_group"
_JOIN_SALT_COLUMNS = ("_left_part", "_right_part")


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a much smaller lookup table, such as the registry.

    A lookup within the broadcast threshold is broadcast, so `rows` is not shuffled. A larger one
    is replicated with one salt per three shuffle partitions, so even a key with a third of the
    rows is evenly distributed. No downstream step can reuse that partitioning, so adaptive query
    execution (AQE) is free to split skewed partitions further. `how` is `inner`, `left`,
    `left_semi` or `left_anti`.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), join_keys, how)
    num_salts = max(get_shuffle_partitions(rows) // 3, _MIN_LOOKUP_COPIES)
    salted_df = rows.withColumn(_SALT_COLUMN, _deterministic_salt(rows, num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def join_large_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_lookup`, for a lookup that grows with the data and is too large to fully replicate.

    Rows are counted per hash bucket of the join key, at the cost of an extra scan and a minimal
    shuffle. Only rows in skewed buckets are salted, and only those lookup buckets are replicated.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(join_keys), how)
    num_partitions = get_shuffle_partitions(rows)
    bucket = F.pmod(
        F.xxhash64(*join_keys), F.lit(_BUCKETS_PER_PARTITION * num_partitions)
    )
    bucket_ids, row_counts = map(np.array, rows.groupBy(bucket).count().toArrow())
    salt_counts = np.ceil(
        row_counts / _rows_per_salt(row_counts.sum(), num_partitions)
    ).astype(np.int64)
    if not (salt_counts > 1).any():
        return rows.join(lookup_df, list(join_keys), how)
    skewed_buckets = pa.table(
        {_GROUP_COLUMN: bucket_ids, _SALT_COLUMN: salt_counts}
    ).filter(salt_counts > 1)
    skewed_buckets = F.broadcast(rows.sparkSession.createDataFrame(skewed_buckets))
    num_salts = F.coalesce(_SALT_COLUMN, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn(_GROUP_COLUMN, bucket)
            .join(skewed_buckets, _GROUP_COLUMN, "left")
            .withColumn(_SALT_COLUMN, salt)
        )

    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted_df = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_salts))
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], how).drop(
        _GROUP_COLUMN, _SALT_COLUMN
    )


def join_salted(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join two large tables, either of which may be skewed.

    For a hot key, each side is salted and then replicated across the other side's salts.
    Other keys are not replicated. Each side has at most four hot keys per shuffle partition,
    which bounds the broadcast size.
    """
    hot_key_dfs = [
        find_hot_keys(df, join_keys, name)
        for df, name in zip((left_df, right_df), _JOIN_SALT_COLUMNS)
    ]
    salt_counts_df = F.broadcast(
        hot_key_dfs[0].join(hot_key_dfs[1], list(join_keys), "full")
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            df.join(salt_counts_df, list(join_keys), "left")
            .fillna(1, _JOIN_SALT_COLUMNS)
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), salt_col))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
        )

    joined_df = salt_and_replicate(left_df, *_JOIN_SALT_COLUMNS).join(
        salt_and_replicate(right_df, *reversed(_JOIN_SALT_COLUMNS)),
        [*join_keys, *_JOIN_SALT_COLUMNS],
    )
    return joined_df.drop(*_JOIN_SALT_COLUMNS)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], output_col: str = "parts"
) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salts each needs.

    There are at most four hot keys per shuffle partition.
    """
    rows_per_salt = _rows_per_salt(rows.count(), get_shuffle_partitions(rows))
    salt_counts_df = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias(output_col)
    )
    return salt_counts_df.filter(F.col(output_col) > 1)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    **aggregations: tuple[Callable[[ColumnOrName], Column], ColumnOrName],
) -> DataFrame:
    """Add group-level aggregates to each row, as an unordered window would.

    Each aggregation is a pair such as `(F.sum, "revenue")`. The function is applied twice, per
    salt and then to the partial results, so it must support re-aggregation, like sum, min or max.
    """
    salted_keys = [_GROUP_COLUMN, _SALT_COLUMN]
    num_salts = max(get_shuffle_partitions(rows), _MIN_GROUP_SALTS)
    salted_df = rows.withColumns(
        {
            _GROUP_COLUMN: F.struct(*keys),
            _SALT_COLUMN: _deterministic_salt(rows, num_salts),
        }
    )
    partials_df = salted_df.groupBy(*salted_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    group_window = Window.partitionBy(_GROUP_COLUMN)
    totals_df = partials_df.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(totals_df, salted_keys).drop(*salted_keys)


def _rows_per_salt(rows: int, num_partitions: int) -> float:
    return max(rows / (4 * num_partitions), _MIN_ROWS_PER_SALT)


def _deterministic_salt(rows: DataFrame, num_salts: int) -> Column:
    """Derive a salt from the row's hash, so a retried task sends each row to the same partition."""
    return F.pmod(F.xxhash64(*rows.columns), F.lit(num_salts)).cast("int")
