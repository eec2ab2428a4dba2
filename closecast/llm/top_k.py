"""Exact top-k search with multi-resolution segment statistics (Hwang, Han and Ahn, 2012).

When two vectors are split into the same segments, their squared distance is at least the sum over segments of
`length * ((mean - mean')^2 + (std - std')^2)`, and the bound tightens as the segments get shorter. Since the inner
product equals `(|x|^2 + |y|^2 - |x - y|^2) / 2`, the same statistics give an upper bound on it. Each query applies
these bounds from coarse to fine, prunes candidates that cannot reach its current k-th best score, and computes
exact scores only for the rest.

The same bounds also hold for whole *cells*: the candidates whose coarse statistics share a nearest pivot. Each cell
is partitioned into *blocks* that fit in a task. A query first searches its *home block*, one block of its
best-scoring cell, and its k-th best score there becomes its pruning *threshold* (the `floor` column). It is then
routed only to the cells that can reach that threshold, and starts from it in each. Blocks with no queries are not
shuffled. To handle skew, the queries of a hot block are salted into *sub-blocks* (the `share` column) of about one
block's size, each with its own replica of the block, so per-task work does not grow with the data. Only the pivots,
at most `MAX_CELLS` of them, are sent to every task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc,
    ceil,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from closecast.batches import iter_groups
from closecast.llm.tables import stage
from closecast.llm.words import build_list_array
from closecast.partitioning import MAX_TASKS, broadcast_if_small

INNER_PRODUCT = "inner_product"
SQUARED_DISTANCE = "squared_distance"

BLOCK_VALUES = 2**20
# Approximate number of query-candidate pairs per tile, sized to fit in the CPU cache.
TILE_VALUES = 2**17
COARSE_SEGMENTS = 8
MAX_CELLS = 512
# Candidates sampled per cell for pivot selection. The pivots affect only performance, not results.
SAMPLE_PER_CELL = 16

# Bounds are relaxed by this fraction of the squared norms so that they hold despite floating-point error.
_ROUNDING_TOLERANCE = 1e-9

_SUB_BLOCK_KEY_COLUMNS = ("block", "share")


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to k best candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The best score is the largest inner
    product or the smallest squared distance, with ties broken by the smaller id. A query never matches its own id.
    Integer vectors produce exact integer scores.

    Rows are dropped if their id or vector is null, if the vector contains a null or non-finite value, or if its norm
    is large enough to overflow a score. Shorter vectors are zero-padded. Duplicate candidates are kept; queries are
    deduplicated by id, keeping the greatest vector. An empty input produces an empty result.
    """
    if k < 1 or metric not in (INNER_PRODUCT, SQUARED_DISTANCE):
        raise ValueError(
            f"k must be at least 1, and the metric {INNER_PRODUCT} or {SQUARED_DISTANCE}"
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries = (
        _filter_valid_vectors(queries, numeric_type, metric)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    candidates = _filter_valid_vectors(candidates, numeric_type, metric)

    (query_width,) = queries.agg(F.max(size("embedding"))).first()
    num_candidates, width = candidates.agg(
        F.count("*"), F.max(size("embedding"))
    ).first()
    width = max(query_width or 1, width or 1)
    # Use smaller blocks for small tables so that a large cell is still spread across cores.
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    sub_block_rows = max(block_values // width, 1)
    block_rows = min(sub_block_rows, num_candidates // (2 * parallelism) + 1)
    cell_index, blocks = _partition_into_blocks(
        candidates, num_candidates, width, block_rows, metric
    )

    def search_blocks(visits: DataFrame) -> DataFrame:
        search_partition = partial(
            _search_sub_blocks,
            k=k,
            metric=metric,
            width=width,
            share_rows=sub_block_rows,
        )
        return deal(blocks, visits, sub_block_rows).mapInArrow(
            search_partition, f"query_id bigint, vec_id bigint, score {numeric_type}"
        )

    home_block_udf = arrow_udf(
        lambda vectors, draws: cell_index.homes(vectors, draws), "bigint"
    )
    assigned_df = queries.withColumn(
        "home", home_block_udf("embedding", xxhash64("vec_id"))
    )
    first_pass_df = stage(
        search_blocks(
            assigned_df.withColumnRenamed("home", "block").withColumn(
                "floor", lit(-math.inf)
            )
        ),
        "first-finds",
    )
    similarity = col("score").cast("double") * (1 if metric == INNER_PRODUCT else -1)
    thresholds_df = (
        first_pass_df.groupBy("query_id")
        .agg(when(F.count("*") == k, F.min(similarity)))
        .toDF("vec_id", "floor")
    )
    with_threshold_df = assigned_df.join(thresholds_df, "vec_id", "left").fillna(
        -math.inf, "floor"
    )
    probe_cells = arrow_udf(
        lambda vectors, thresholds: cell_index.hopeful(vectors, thresholds),
        "array<int>",
    )("embedding", "floor")
    routes_df = stage(with_threshold_df.withColumn("cells", probe_cells), "routes")
    block_offsets = lit(cell_index.edges)
    cell_blocks = sequence(
        block_offsets[col("cell")], block_offsets[col("cell") + 1] - 1
    )
    probes_df = routes_df.withColumn("cell", explode("cells")).withColumn(
        "block", explode(cell_blocks)
    )
    matches_df = first_pass_df.union(
        search_blocks(
            probes_df.where(col("block") != col("home")).drop("home", "cells", "cell")
        )
    )
    score_order = desc("score") if metric == INNER_PRODUCT else asc("score")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def deal(blocks: DataFrame, visits: DataFrame, share_rows: int) -> DataFrame:
    """Salt each block's queries into sub-blocks and co-partition each with a replica of the block, candidates first."""
    salt_counts_df = stage(
        visits.groupBy("block").agg(ceil(F.count("*") / share_rows).alias("shares")),
        "demand",
    )
    num_probed_blocks, num_sub_blocks = salt_counts_df.agg(
        F.count("*"), zeroifnull(F.sum("shares"))
    ).first()
    salt_counts_df = broadcast_if_small(salt_counts_df, num_probed_blocks)
    replicated_df = blocks.join(salt_counts_df, "block").withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    salted_df = visits.join(salt_counts_df, "block").withColumn(
        "share", pmod(xxhash64("vec_id", "block"), "shares")
    )
    combined_df = replicated_df.unionByName(
        salted_df, allowMissingColumns=True
    ).withColumn("is_query", col("floor").isNotNull())
    num_partitions = min(2 * num_sub_blocks + 1, MAX_TASKS)
    return (
        combined_df.drop("shares")
        .repartition(num_partitions, *_SUB_BLOCK_KEY_COLUMNS)
        .sortWithinPartitions(*_SUB_BLOCK_KEY_COLUMNS, "is_query")
    )


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x). Non-finite components become null."""
    return transform(
        embedding,
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class Vectors:
    """Vectors with their squared `norms` and `levels` of segment statistics, from one segment to pairs of values."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        levels, num_segments = [], 1
        while 2 * num_segments <= values.shape[1]:
            levels.append(segment_statistics(values, num_segments))
            num_segments *= 4 if 8 * num_segments <= values.shape[1] else 2
        return cls(ids, values, np.square(values, dtype=float).sum(axis=1), levels)

    def __getitem__(self, part: slice) -> "Vectors":
        return Vectors(
            self.ids[part],
            self.values[part],
            self.norms[part],
            [level[part] for level in self.levels],
        )


class SearchResults(NamedTuple):
    """Scored query-candidate pairs, sorted best first per query, and the number of pairs left after pruning."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray
    survivors: int


@dataclass(frozen=True)
class CellIndex:
    """Bounding balls around `pivots` that cover each cell's coarse statistics. `edges` holds the cells' block offsets."""

    pivots: np.ndarray
    radii: np.ndarray
    edges: np.ndarray
    width: int
    metric: str

    def homes(self, queries: pa.Array, draws: pa.Array) -> pa.Array:
        """Return each query's home block, selected by its hash in `draws` from the cell with the best-scoring pivot."""
        best_cells = self._most_gains(queries, np.zeros_like(self.radii)).argmax(axis=1)
        return pa.array(
            self.edges[best_cells] + draws.to_numpy() % np.diff(self.edges)[best_cells]
        )

    def hopeful(self, queries: pa.Array, thresholds: pa.Array) -> pa.Array:
        """Return the cells to probe for each query: those whose upper bound reaches its threshold."""
        probe_mask = (
            self._most_gains(queries, self.radii) >= thresholds.to_numpy()[:, None]
        )
        return build_list_array(
            [(probe_mask.nonzero()[1].astype(np.int32), probe_mask.sum(axis=1))],
            np.int32,
        )

    def _most_gains(self, queries: pa.Array, radii: np.ndarray) -> np.ndarray:
        points = _compute_coarse_statistics(queries, self.width)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        padded_radii = radii + math.sqrt(_ROUNDING_TOLERANCE) * (
            norms + np.linalg.norm(self.pivots, axis=1) + radii
        )
        if self.metric == INNER_PRODUCT:
            return points @ self.pivots.T + norms * padded_radii
        return -np.square(
            (_pairwise_distances(points, self.pivots) - padded_radii).clip(min=0)
        )


def segment_statistics(values: np.ndarray, segments: int) -> np.ndarray:
    """Compute each segment's mean and standard deviation, scaled by sqrt(length) to preserve the vector's norm."""
    chunks = np.array_split(values.astype(float), segments, axis=1)
    statistics = [
        stat_fn(chunk, axis=1) * math.sqrt(chunk.shape[1])
        for chunk in chunks
        for stat_fn in (np.mean, np.std)
    ]
    return np.column_stack(statistics)


def search_top_k(
    candidates: Vectors, queries: Vectors, thresholds: np.ndarray, k: int, metric: str
) -> SearchResults:
    """Return each query's top k candidates. Each level is evaluated for all queries at once, so pass a single tile.

    Candidates whose similarity (inner product or negated squared distance) is below the query's threshold are excluded.
    """
    product_coef, norm_coef = (
        (1, _ROUNDING_TOLERANCE / 2)
        if metric == INNER_PRODUCT
        else (2, _ROUNDING_TOLERANCE - 1)
    )
    active_idx = np.arange(len(candidates.ids))
    pair_mask = candidates.ids != queries.ids[:, None]
    shortlist_size = 4 * k
    for level, query_level in zip(candidates.levels, queries.levels):
        if len(active_idx) <= shortlist_size:
            break
        upper_bounds = (product_coef * query_level) @ (
            level[active_idx] if len(active_idx) < len(level) else level
        ).T
        upper_bounds += norm_coef * candidates.norms[active_idx]
        upper_bounds += norm_coef * queries.norms[:, None]
        # Score the candidates with the highest bounds to initialize the thresholds, and to tighten them at the last level.
        if level is candidates.levels[-1] or np.isinf(thresholds).any():
            query_idx = np.arange(len(thresholds)).repeat(shortlist_size)
            shortlist = np.argpartition(upper_bounds, -shortlist_size)[
                :, -shortlist_size:
            ].ravel()
            shortlist_scores = _compute_exact_scores(
                candidates, active_idx[shortlist], queries, query_idx, metric
            )
            shortlist_scores = np.where(
                pair_mask[query_idx, shortlist], shortlist_scores, -math.inf
            ).reshape(-1, shortlist_size)
            thresholds = np.maximum(
                thresholds, np.partition(shortlist_scores, -k)[:, -k]
            )
        pair_mask &= upper_bounds >= thresholds[:, None]
        # Selecting rows costs more than multiplying all of them, so compact only once most are pruned.
        if (candidate_mask := pair_mask.any(axis=0)).mean() < 0.5:
            active_idx = active_idx[candidate_mask]
            pair_mask = pair_mask[:, candidate_mask]

    query_idx, column_idx = pair_mask.nonzero()
    candidate_idx = active_idx[column_idx]
    exact_scores = _compute_exact_scores(
        candidates, candidate_idx, queries, query_idx, metric
    )
    pair_idx = np.flatnonzero(exact_scores >= thresholds[query_idx])
    pair_idx = pair_idx[
        np.lexsort(
            (
                candidates.ids[candidate_idx[pair_idx]],
                -exact_scores[pair_idx],
                query_idx[pair_idx],
            )
        )
    ]
    top_k_idx = pair_idx[
        np.arange(len(pair_idx))
        - np.searchsorted(query_idx[pair_idx], query_idx[pair_idx])
        < k
    ]
    scores = (
        exact_scores[top_k_idx] if metric == INNER_PRODUCT else -exact_scores[top_k_idx]
    )
    return SearchResults(
        queries.ids[query_idx[top_k_idx]],
        candidates.ids[candidate_idx[top_k_idx]],
        scores,
        len(exact_scores),
    )


def _compute_exact_scores(
    candidates: Vectors,
    places: np.ndarray,
    queries: Vectors,
    query_idx: np.ndarray,
    metric: str,
) -> np.ndarray:
    """Compute the exact inner product or negated squared distance of each pair indexed by `places` and `query_idx`."""
    scores = np.empty(len(places), candidates.values.dtype)
    tile_size = TILE_VALUES // candidates.values.shape[1] + 1
    for start in range(0, len(places), tile_size):
        tile = slice(start, start + tile_size)
        left = candidates.values[places[tile]]
        right = queries.values[query_idx[tile]]
        if metric == SQUARED_DISTANCE:
            left, right = left - right, right - left
        scores[tile] = np.einsum("ij,ij->i", left, right)
    return scores


def _partition_into_blocks(
    candidates: DataFrame, rows: int, width: int, block_rows: int, metric: str
) -> tuple[CellIndex, DataFrame]:
    """Return the cell index and the staged candidates with their assigned `block`."""
    target_cells = min(
        max(
            math.ceil(rows / block_rows),
            candidates.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_CELLS,
    )
    sample = (
        candidates.orderBy(xxhash64("vec_id"))
        .limit(target_cells * SAMPLE_PER_CELL)
        .toArrow()
    )
    pivots = _select_kmeans_pp_pivots(
        _compute_coarse_statistics(sample["embedding"], width), target_cells
    )

    @arrow_udf("cell bigint, distance double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(
            _compute_coarse_statistics(vectors, width), pivots
        )
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
        )

    assigned_df = candidates.withColumns(
        {"place": assign_cell("embedding"), "number": monotonically_increasing_id()}
    )
    assigned_df = stage(assigned_df, "cells")
    block_counts = np.ones(len(pivots), np.int64)
    radii = np.zeros(len(pivots))
    for cell, count, radius in (
        assigned_df.groupBy("place.cell")
        .agg(F.count("*"), F.max("place.distance"))
        .collect()
    ):
        block_counts[cell], radii[cell] = math.ceil(count / block_rows), radius
    cell_index = CellIndex(
        pivots, radii, np.append(0, block_counts.cumsum()), width, metric
    )
    cell = col("place.cell")
    block = lit(cell_index.edges)[cell] + pmod(
        xxhash64("number"), lit(block_counts)[cell]
    )
    return cell_index, assigned_df.select(block.alias("block"), "vec_id", "embedding")


def _select_kmeans_pp_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` pivots by k-means++ seeding, or return the origin if there are no points."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    rng = np.random.default_rng(0)
    pivots = [points[0]]
    min_sq_dists = math.inf
    while (
        len(pivots) < count
        and (
            min_sq_dists := np.minimum(
                min_sq_dists, np.square(points - pivots[-1]).sum(axis=1)
            )
        ).any()
    ):
        pivots.append(rng.choice(points, p=min_sq_dists / min_sq_dists.sum()))
    return np.array(pivots)


def _compute_coarse_statistics(vectors: pa.Array, width: int) -> np.ndarray:
    return segment_statistics(
        _to_matrix(vectors, width), max(min(COARSE_SEGMENTS, width // 2), 1)
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_dists = (
        np.square(points).sum(axis=1, keepdims=True)
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(sq_dists.clip(min=0))


def _search_sub_blocks(
    batches: Iterator[pa.RecordBatch], k: int, metric: str, width: int, share_rows: int
) -> Iterator[pa.RecordBatch]:
    """Search each sub-block by buffering its candidates, which must arrive first, and then streaming its queries."""

    def to_vectors(rows: pa.RecordBatch) -> Vectors:
        return Vectors.of(
            rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"], width)
        )

    grouped_batches = iter_groups(
        batches, [*_SUB_BLOCK_KEY_COLUMNS, "is_query"], share_rows
    )
    for _, sub_block_batches in groupby(
        grouped_batches,
        lambda rows: [rows[column][0] for column in _SUB_BLOCK_KEY_COLUMNS],
    ):
        candidate_batches, candidates = [], None
        for batch in sub_block_batches:
            if not batch["is_query"][0].as_py():
                candidate_batches.append(batch)
            elif candidate_batches:
                candidates, queries = candidates or to_vectors(
                    pa.concat_batches(candidate_batches)
                ), to_vectors(batch)
                thresholds, tile_size = (
                    batch["floor"].to_numpy(),
                    TILE_VALUES // len(candidates.ids) + 1,
                )
                tiles = (
                    slice(start, start + tile_size)
                    for start in range(0, len(thresholds), tile_size)
                )
                *columns, _ = zip(
                    *(
                        search_top_k(
                            candidates, queries[tile], thresholds[tile], k, metric
                        )
                        for tile in tiles
                    )
                )
                yield pa.record_batch(
                    list(map(np.concatenate, columns)), ["query_id", "vec_id", "score"]
                )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _filter_valid_vectors(rows: DataFrame, number: str, metric: str) -> DataFrame:
    """Drop rows with a null id or an invalid vector, and cast the elements to the SQL type `number`.

    Checking the squared norm is enough: null and non-finite values propagate to it, and the larger squared norm of a
    pair bounds its score, so limiting it prevents overflow.
    """
    max_sq_norm = (
        2.0**63 * (1 - _ROUNDING_TOLERANCE) if number == "bigint" else 1e300
    ) / (1 if metric == INNER_PRODUCT else 4)
    sq_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    valid_df = rows.where(col("vec_id").isNotNull() & (sq_norm < max_sq_norm))
    return valid_df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{number}>")
    )
