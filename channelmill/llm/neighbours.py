"""Approximate nearest neighbour search by inner product, with adaptive dimension sampling.

Vectors are assigned to inverted lists by direction, and a query probes its nearest lists. Within a
list the scan follows Gao and Long, "High-dimensional approximate nearest neighbor search: with
reliable and efficient distance comparison operations" (2023). After a random rotation, the fraction
of a squared distance in the first d of D dimensions follows Beta(d/2, (D-d)/2). Dimensions are
therefore read one column block at a time, and a candidate is pruned once its partial distance
rejects the hypothesis that it could enter the query's top k. After each block the remaining pairs
are compacted, and the next block is read only for those pairs. The final candidates are scored on
the original vectors, which raises the top-k threshold for later candidates.

The number of lists to probe is calibrated from the exact neighbours of a sample of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.llm.corpus import bounded_sample, deduplicate_by_id
from channelmill.llm.workers import compute_batch_columns
from channelmill.sources.scratch import stage

# Approximate number of vectors and queries per scan, and the tile size used to compare them.
SHARD_VECTORS = 2048
GROUP_QUERIES = 4096
_TILE = 256

_MIN_COLUMN_BLOCKS, _MAX_BLOCK_WIDTH = 4, 32
_TRAINING_ROUNDS = 8
# Allows for rounding error, since unit vectors are compared in single precision.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. `entries` has `vec_id`, `vector`, rotated unit `direction` and `list_id`."""

    entries: DataFrame
    quantizer: "Broadcast[_Quantizer]"

    @property
    def lists(self) -> int:
        """The number of inverted lists."""
        return len(self.quantizer.value.centroids)

    @property
    def dimensions(self) -> int:
        """The maximum dimensionality of the indexed vectors."""
        return len(self.quantizer.value.rotation)


class ScanMetrics:
    """Accumulators for the query-candidate `pairs` compared and `dimensions` read in a search.

    Counts are complete once the search result is materialized. Retried tasks are counted again.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.pairs, self.dimensions = (
            spark.sparkContext.accumulator(0) for _ in range(2)
        )


def build_index(
    vectors: DataFrame, sample_size: int = 20_000, seed: int = 0
) -> VectorIndex:
    """Index each `embedding` by `vec_id`, using about sqrt(n) / 2 inverted lists.

    Centroids are trained on at most `sample_size` vectors, with at least 16 per list.
    Rows with a null id are dropped, as are vectors that are null, all zeros or contain a null or
    non-finite value. Shorter vectors are zero-padded to the maximum dimensionality and cost as much
    as full-length ones. Duplicate ids are resolved by keeping the maximum vector. Other columns are
    ignored, and empty input produces an index that returns no results.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimensions, num_vectors = (
        valid_vectors.agg(F.max(F.size("vector")), F.count("*")).fillna(1).first()
    )
    sample = _to_matrix(
        bounded_sample(valid_vectors, "vec_id", sample_size).toArrow()["vector"],
        dimensions,
    )
    num_lists = max(1, min(math.isqrt(num_vectors) // 2, len(sample) // 16))
    quantizer = vectors.sparkSession.sparkContext.broadcast(
        _Quantizer.fit(sample, num_lists, seed)
    )
    entries = _assign_nearest_lists(valid_vectors, quantizer, 1).withColumn(
        "list_id", F.col("nearest_lists")[0]
    )
    return VectorIndex(stage(entries.drop("nearest_lists"), "index"), quantizer)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    significance: float = 0.001,
    calibration_queries: int = 200,
    metrics: ScanMetrics | None = None,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

    Queries use the same schema and filtering as `build_index`, and self-matches are excluded. The
    score is the double-precision inner product, with ties broken by the smaller id. Enough lists
    are probed to reach `recall` on a sample of size `calibration_queries`; each hypothesis test
    prunes a true neighbour with probability at most `significance`. A query returns fewer than `k`
    rows only if the index has no more candidates.

    The nearest lists are scanned first, and their top scores set the pruning bound for the rest.
    """
    queries = _filter_valid_vectors(queries)
    sample = bounded_sample(queries, "vec_id", calibration_queries)
    num_probes = _estimate_probe_count(index, sample, k, recall)
    assigned_queries = stage(
        _assign_nearest_lists(queries, index.quantizer, num_probes).drop("direction"),
        "queries",
    )
    scanner = _Scanner.of(index, k, significance, metrics)

    initial_lists = F.slice("nearest_lists", 1, math.ceil(num_probes / 16))
    initial_results = stage(
        _select_top_k(_scan(index, assigned_queries, initial_lists, scanner), k),
        "near_neighbours",
    )
    top_scores = (
        initial_results.groupBy("query_id")
        .agg(F.collect_list("score"))
        .toDF("vec_id", "best")
    )
    assigned_queries = stage(
        assigned_queries.join(top_scores, "vec_id", "left"), "queries"
    )
    probe_lists = F.when(F.size("best") == k, F.col("nearest_lists")).otherwise(
        _all_lists(index)
    )
    remaining_results = _scan(
        index, assigned_queries, F.array_except(probe_lists, initial_lists), scanner
    )
    return _select_top_k(initial_results.drop("rank").union(remaining_results), k)


def exact_search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's exact top `k` by scanning all vectors in blocks, with no lossy pruning."""
    queries = stage(_filter_valid_vectors(queries), "queries")
    return _select_top_k(
        _scan(index, queries, _all_lists(index), _Scanner.of(index, k)), k
    )


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours in `results`, or 1 if there are none to find."""
    missed = ground_truth.join(results, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(ground_truth.count(), 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    )
    # Floats widen to doubles losslessly, so keep them as is to halve storage and shuffle size.
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return deduplicate_by_id(df.filter(is_finite & is_nonzero), "vec_id", "vector")


def _assign_nearest_lists(
    df: DataFrame, quantizer: "Broadcast[_Quantizer]", num_lists: int
) -> DataFrame:
    """Add each vector's `direction` and `nearest_lists` (`num_lists` list ids, nearest first)."""

    def assign_batch(vectors: pa.Array) -> list[pa.Array]:
        directions = quantizer.value.directions(
            _to_matrix(vectors, len(quantizer.value.rotation))
        )
        matrices = directions, quantizer.value.nearest_lists(directions, num_lists)
        return [
            pa.FixedSizeListArray.from_arrays(m.ravel(), m.shape[1]) for m in matrices
        ]

    schema = "direction array<float>, nearest_lists array<int>"
    return df.withColumns(
        compute_batch_columns(df.sparkSession, assign_batch, ["vector"], schema)
    )


def _all_lists(index: VectorIndex) -> Column:
    return F.sequence(F.lit(0), F.lit(index.lists - 1))


def _estimate_probe_count(
    index: VectorIndex, sample: DataFrame, k: int, recall: float
) -> int:
    """Estimate the number of lists to probe to reach `recall` on the sample queries."""
    assigned_queries = stage(
        _assign_nearest_lists(sample, index.quantizer, index.lists), "calibration"
    )
    ground_truth = _select_top_k(
        _scan(index, assigned_queries, _all_lists(index), _Scanner.of(index, k)), k
    )
    probe_orders = assigned_queries.select(
        F.col("vec_id").alias("query_id"), "nearest_lists"
    )
    probe_depth = F.array_position("nearest_lists", F.col("list_id"))
    list_assignments = index.entries.select("vec_id", "list_id")
    neighbours = ground_truth.join(list_assignments, "vec_id").join(
        probe_orders, "query_id"
    )
    return math.ceil(neighbours.agg(F.percentile(probe_depth, recall)).first()[0] or 1)


def _scan(
    index: VectorIndex, queries: DataFrame, list_ids: Column, scanner: "_Scanner"
) -> DataFrame:
    """Return each query's top-k candidates per shard of `list_ids`, pruned by its `best` scores.

    To limit skew, large lists are split into shards and the queries of hot lists into groups. Each
    shard is cogrouped with every query group of its list. The broadcast table has one row per list,
    so it is smaller than the training sample.
    """
    top_scores = (
        F.col("best")
        if "best" in queries.columns
        else F.lit(None).cast("array<double>")
    )
    probes = queries.withColumn("list_id", F.explode(list_ids))
    probes = probes.select("vec_id", "vector", top_scores.alias("best"), "list_id")

    def count_buckets(df: DataFrame, bucket_size: int, output_col: str) -> DataFrame:
        return df.groupBy("list_id").agg(
            F.ceil(F.count("*") / bucket_size).alias(output_col)
        )

    grid = count_buckets(index.entries, SHARD_VECTORS, "shard")
    grid = stage(
        grid.join(count_buckets(probes, GROUP_QUERIES, "group"), "list_id"), "grid"
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replica_col: str
    ) -> GroupedData:
        return (
            df.join(F.broadcast(grid), "list_id")
            .withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .groupBy("list_id", "shard", "group")
        )

    return (
        salt_and_replicate(probes, "group", "shard")
        .cogroup(salt_and_replicate(index.entries, "shard", "group"))
        .applyInArrow(
            lambda query_group, entries: scanner.scan(query_group, entries),
            "query_id bigint, vec_id bigint, score double",
        )
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _compute_pruning_thresholds(
    dimensions: int, significance: float
) -> list[tuple[slice, float]]:
    """Return each column block with the maximum fraction of squared distance allowed by its end."""
    width = min(math.ceil(dimensions / _MIN_COLUMN_BLOCKS), _MAX_BLOCK_WIDTH)
    blocks, rng = [], np.random.default_rng(0)
    for start in range(0, dimensions, width):
        end, threshold = start + width, 1.0
        if significance and end < dimensions:
            samples = rng.beta(end / 2, (dimensions - end) / 2, 200_000)
            threshold = float(np.quantile(samples, 1 - significance))
        blocks.append((slice(start, end), threshold))
    return blocks


@dataclass(frozen=True)
class _Quantizer:
    """A coarse quantizer: a random rotation and one unit centroid per list in the rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int, seed: int) -> "_Quantizer":
        """Fit the centroids using spherical k-means with random initialization."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q
        sums = rng.normal(size=(num_lists, dimensions))
        for _ in range(_TRAINING_ROUNDS):
            quantizer = cls(rotation, (sums / _norms(sums)[:, None]).astype(np.float32))
            directions = quantizer.directions(sample)
            # Start from a small multiple of the previous centroid so that empty lists retain it.
            sums = _TOLERANCE * quantizer.centroids
            np.add.at(sums, quantizer.nearest_lists(directions, 1)[:, 0], directions)
        return quantizer

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / _norms(vectors)[:, None] @ self.rotation).astype(np.float32)

    def nearest_lists(self, directions: np.ndarray, count: int) -> np.ndarray:
        nearest = np.empty((len(directions), count), np.int32)
        for tile in _tiles(len(directions)):
            distances = -directions[tile] @ self.centroids.T
            nearest[tile] = (
                distances.argmin(1)[:, None]
                if count == 1
                else distances.argsort(1)[:, :count]
            )
        return nearest


class _Vectors(NamedTuple):
    """Vectors laid out for scanning: originals transposed, directions split into column blocks."""

    ids: np.ndarray
    by_dimension: np.ndarray
    norms: np.ndarray
    columns: list[np.ndarray]


@dataclass(frozen=True)
class _Scanner:
    """Scans one index shard for one group of queries."""

    k: int
    quantizer: "Broadcast[_Quantizer]"
    blocks: list[tuple[slice, float]]
    work: ScanMetrics | None

    @classmethod
    def of(
        cls,
        index: VectorIndex,
        k: int,
        significance: float = 0.0,
        metrics: ScanMetrics | None = None,
    ) -> "_Scanner":
        return cls(
            k,
            index.quantizer,
            _compute_pruning_thresholds(index.dimensions, significance),
            metrics,
        )

    def scan(self, queries: pa.Table, entries: pa.Table) -> pa.Table:
        dimensions = len(self.quantizer.value.rotation)
        ids = entries["vec_id"].to_numpy()
        directions = _to_matrix(entries["direction"], dimensions)
        shard = self._vectors(
            ids, _to_matrix(entries["vector"], dimensions), directions
        )
        results = [
            pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": shard.norms[:0]})
        ]
        for tile in _tiles(len(queries) if len(ids) else 0):
            batch = queries[tile]
            originals = _to_matrix(batch["vector"], dimensions)
            directions = self.quantizer.value.directions(originals)
            query_vectors = self._vectors(
                batch["vec_id"].to_numpy(), originals, directions
            )
            results.append(
                self._nearest(
                    query_vectors, shard, _to_matrix(batch["best"], self.k, -np.inf)
                )
            )
        return pa.concat_tables(results)

    def _vectors(
        self, ids: np.ndarray, originals: np.ndarray, directions: np.ndarray
    ) -> _Vectors:
        columns = [
            directions[:, block].astype(np.float32, order="C")
            for block, _ in self.blocks
        ]
        return _Vectors(ids, originals.T.copy(), _norms(originals), columns)

    def _nearest(
        self, queries: _Vectors, shard: _Vectors, top_scores: np.ndarray
    ) -> pa.Table:
        """Find the top k per query in growing batches, pruning each by the running `top_scores`."""
        scored, start = [], 0
        while start < len(shard.ids):
            batch = slice(start, start + min(max(start, self.k + 1), _TILE))
            rows, candidates = self._survivors(
                queries, shard, batch, top_scores.min(axis=1)
            )
            scores = np.zeros(len(rows))
            for query_values, shard_values in zip(
                queries.by_dimension, shard.by_dimension
            ):
                scores += query_values[rows] * shard_values[candidates]
            batch_scores = np.full((len(top_scores), batch.stop - start), -np.inf)
            batch_scores[rows, candidates - start] = scores
            top_scores = np.partition(np.hstack([top_scores, batch_scores]), -self.k)[
                :, -self.k :
            ]
            scored.append((rows, shard.ids[candidates], scores))
            start = batch.stop

        rows, ids, scores = map(np.concatenate, zip(*scored))
        order = np.flatnonzero(scores >= top_scores.min(axis=1)[rows])
        order = order[np.lexsort((ids[order], -scores[order], rows[order]))]
        order = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < self.k
        ]
        return pa.table(
            {"query_id": queries.ids[rows], "vec_id": ids, "score": scores}
        ).take(order)

    def _survivors(
        self, queries: _Vectors, shard: _Vectors, batch: slice, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs left after pruning. Only the first column block is read for all pairs."""
        # Above this squared distance between directions, the inner product is below `min_scores`.
        with np.errstate(over="ignore"):
            bounds = 2 - 2 * (min_scores / queries.norms)[:, None] / shard.norms[batch]
        bounds = np.clip(bounds, -1, 1e9).astype(np.float32)
        query_block = queries.columns[0]
        shard_block = shard.columns[0][batch]
        distances = (
            (query_block**2).sum(1)[:, None]
            + (shard_block**2).sum(1)
            - 2 * query_block @ shard_block.T
        )
        mask = distances <= self.blocks[0][1] * bounds + _TOLERANCE
        pairs = np.flatnonzero(mask & (queries.ids[:, None] != shard.ids[batch]))
        rows, candidates = np.divmod(pairs, len(shard_block))
        distances = distances.take(pairs)
        bounds = bounds.take(pairs)
        dims_read = mask.size * query_block.shape[1]

        for query_block, shard_block, (_, threshold) in zip(
            queries.columns[1:], shard.columns[1:], self.blocks[1:]
        ):
            diff = query_block.take(rows, axis=0) - shard_block[batch].take(
                candidates, axis=0
            )
            distances += np.einsum("ij,ij->i", diff, diff)
            pairs = np.flatnonzero(distances <= threshold * bounds + _TOLERANCE)
            rows, candidates = rows[pairs], candidates[pairs]
            distances = distances[pairs]
            bounds = bounds[pairs]
            dims_read = dims_read + diff.size
        if self.work:
            self.work.pairs.add(mask.size)
            self.work.dimensions.add(dims_read)
        return rows, candidates + batch.start


def _to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int, fill_value: float = 0.0
) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix, truncating or padding rows to `width`."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=width)), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        list_array
    ).to_numpy()
    return matrix[:, :width]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, scaling first to avoid overflow and underflow. Zero vectors return 1."""
    scale = np.abs(vectors).max(axis=1)
    scale[scale == 0] = 1
    return scale * np.maximum(np.linalg.norm(vectors / scale[:, None], axis=1), 1)


def _tiles(count: int) -> Iterator[slice]:
    return (slice(start, start + _TILE) for start in range(0, count, _TILE))
