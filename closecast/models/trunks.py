"""Distributed training of the top tree levels for series that are too long for one task.

The trees are identical to those `trees.TreeTrainer` would train: the same bootstrap samples, and the best split over
all features at every node. Only the execution plan differs. The rows stay in one presorted `SlabStore`, as in SLIQ
(Mehta, Agrawal and Rissanen, 1996), and all large nodes of all trees and tickers are split together. Each level
takes three passes, which shuffle only a few numbers per node and feature block:

1. Compute statistics for the new nodes, to find the large ones and their label ranges.
2. Aggregate each large node's samples per block. A window turns these totals into prefix sums.
3. Score all splits in each block, starting from its prefix sums, and select each node's best split across blocks.

A node that fits in one task ends the *top tree*. It becomes the root of a *subtree*, which `TreeTrainer` finishes.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from closecast.models import trees
from closecast.models.slabs import BlockSamples, SlabStore, map_feature_blocks
from closecast.operators.series import MIN_BLOCK_ROWS, block_rows
from closecast.partitioning import task_count
from closecast.sources.files import (
    empty_table,
    read_parquet,
    stage_wide_rows,
    write_wide_rows,
)
from closecast.sources.workspace import create_scratch_folder, stage

# `node` is the path from the root: 0 for each left child and 1 for each right child.
NODE_KEY = ["name", "tree", "node"]

MIN_BRANCH_DRAWS = MIN_BLOCK_ROWS
SAMPLES_PER_TASK = 500_000
FEATURE_BLOCKS_PER_CORE = 3

_NODE_SCHEMA = "name string, tree int, node string"
_SPLIT_SCHEMA = f"{_NODE_SCHEMA}, feature int, threshold double, error_reduction double"
_CANDIDATE_SPLIT_SCHEMA = f"{_SPLIT_SCHEMA}, score float, lot bigint"
_NODE_STATS_SCHEMA = f"{_NODE_SCHEMA}, rows bigint, weight bigint, low double, high double, label_sum double"
_BLOCK_TOTALS_SCHEMA = (
    f"{_NODE_SCHEMA}, low double, high double, feature int, slab bigint, first_value double, "
    "rows bigint, weight bigint, steps bigint"
)
_SUM_COLUMNS = ("rows", "weight", "steps")


@dataclass(frozen=True)
class TopTrees:
    """The top trees' `splits`, their terminal nodes (`ends`), and the number of `tasks` to use for the subtrees.

    Each terminal node has `train_rows`, a distinct `rows` count and a `mean` label. `is_leaf` marks large nodes with
    constant labels or features. Every other terminal node has rows in `draws`, which `unpack_samples` decodes.
    """

    splits: DataFrame
    ends: DataFrame
    draws: DataFrame
    tasks: int


def train_top_trees(
    training_df: DataFrame,
    max_rows: int,
    features: Sequence[str],
    tree_count: int,
    seed: int,
) -> TopTrees:
    """Split the trees until every splittable node fits in one task. `max_rows` bounds the number of training rows."""
    spark = training_df.sparkSession
    max_subtree_samples = max(block_rows(spark), MIN_BRANCH_DRAWS)
    scratch_dir = create_scratch_folder(spark, "trunks")
    min_blocks = spark.sparkContext.defaultParallelism * FEATURE_BLOCKS_PER_CORE
    rows_per_block = min(
        max_subtree_samples, math.ceil(max_rows * len(features) / min_blocks)
    )
    store = SlabStore.write(
        training_df,
        f"{scratch_dir}/slabs",
        features,
        tree_count,
        seed,
        max_rows,
        rows_per_block,
    )

    tickers_df = stage(store.tickers(), "long-tickers")
    roots_df = tickers_df.select(
        "name", explode(sequence(lit(0), lit(tree_count - 1))), lit("")
    ).toDF(*NODE_KEY)
    splits_df = empty_table(spark, _SPLIT_SCHEMA)
    frontier_df = roots_df
    node_count = tickers_df.count() * tree_count
    for depth in count():
        write_wide_rows(
            _find_best_splits(
                store, frontier_df, splits_df, node_count, max_subtree_samples, seed
            ),
            f"{scratch_dir}/splits/{depth}",
        )
        splits_df, new_splits_df = (
            read_parquet(spark, f"{scratch_dir}/splits/{level}", _SPLIT_SCHEMA)
            for level in ("*", depth)
        )
        if not (new_split_count := new_splits_df.count()):
            break
        frontier_df = _get_child_nodes(new_splits_df)
        node_count = node_count + 2 * new_split_count

    terminal_df = _compute_node_stats(
        store,
        roots_df.union(_get_child_nodes(splits_df)).join(splits_df, NODE_KEY, "anti"),
        splits_df,
        node_count,
    )
    terminal_df = stage_wide_rows(
        terminal_df.join(tickers_df, "name").withColumn(
            "is_leaf", col("weight") > max_subtree_samples
        ),
        "trunk-ends",
    )
    subtree_blocks_df = store.in_any_order(
        terminal_df.where(~col("is_leaf")).select(*NODE_KEY), node_count
    )
    samples_df = map_feature_blocks(
        subtree_blocks_df,
        splits_df,
        node_count,
        _pack_samples,
        f"{_NODE_SCHEMA}, draws binary",
    )
    return TopTrees(
        splits_df,
        terminal_df,
        samples_df,
        task_count(spark, max_rows * tree_count, SAMPLES_PER_TASK),
    )


def unpack_samples(packed: Iterable[bytes], width: int) -> np.ndarray:
    """Decode packed `draws` values into a matrix with one row of features, label and count per distinct sample."""
    return np.frombuffer(b"".join(packed)).reshape(-1, width)


def _get_child_nodes(splits_df: DataFrame) -> DataFrame:
    paths = F.array(*(concat("node", lit(side)) for side in "01"))
    return splits_df.select("name", "tree", explode(paths).alias("node"))


def _compute_node_stats(
    store: SlabStore, nodes_df: DataFrame, splits_df: DataFrame, max_nodes: int
) -> DataFrame:
    """Compute each node's distinct `rows`, total sample `weight`, and `low`, `high` and `mean` label."""
    partial_stats_df = map_feature_blocks(
        store.in_any_order(nodes_df, max_nodes),
        splits_df,
        max_nodes,
        _compute_partial_node_stats,
        _NODE_STATS_SCHEMA,
    )
    return partial_stats_df.groupBy(*NODE_KEY).agg(
        F.sum("rows").alias("rows"),
        F.sum("weight").alias("weight"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        least(
            greatest(F.sum("label_sum") / F.sum("weight"), F.min("low")), F.max("high")
        ).alias("mean"),
    )


def _find_best_splits(
    store: SlabStore,
    nodes_df: DataFrame,
    splits_df: DataFrame,
    max_nodes: int,
    max_subtree_samples: int,
    seed: int,
) -> DataFrame:
    """Find the best split of each splittable node with more than `max_subtree_samples` samples."""
    needs_split = (col("weight") > max_subtree_samples) & (col("low") < col("high"))
    large_nodes_df = (
        _compute_node_stats(store, nodes_df, splits_df, max_nodes)
        .where(needs_split)
        .select(*NODE_KEY, "low", "high")
    )
    block_totals_df = map_feature_blocks(
        store.in_all_orders(large_nodes_df, max_nodes),
        splits_df,
        max_nodes,
        _compute_block_totals,
        _BLOCK_TOTALS_SCHEMA,
    )

    running_window = Window.partitionBy(*NODE_KEY, "feature").orderBy("slab")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums_df = block_totals_df.select(
        *NODE_KEY,
        "low",
        "high",
        "slab",
        lead("first_value", default=math.inf).over(running_window).alias("next_value"),
        *(
            (F.sum(name).over(running_window) - col(name)).alias(f"{name}_before")
            for name in _SUM_COLUMNS
        ),
        *(
            F.sum(name).over(full_window).alias(f"all_{name}")
            for name in ("weight", "steps")
        ),
    )
    candidates_df = map_feature_blocks(
        store.by_number(prefix_sums_df),
        splits_df,
        max_nodes,
        partial(_find_block_best_splits, seed=seed),
        _CANDIDATE_SPLIT_SCHEMA,
    )
    best_split = F.max(
        struct("score", "lot", "feature", "threshold", "error_reduction")
    )
    return (
        candidates_df.groupBy(*NODE_KEY)
        .agg(best_split.alias("best"))
        .select(*NODE_KEY, "best.*")
        .drop("score", "lot")
    )


def _compute_partial_node_stats(draws: BlockSamples) -> tuple[np.ndarray, dict]:
    labels, starts = draws.labels, draws.starts
    return np.arange(len(starts)), {
        "rows": draws.sizes,
        "weight": np.add.reduceat(draws.counts, starts),
        "low": np.minimum.reduceat(labels, starts),
        "high": np.maximum.reduceat(labels, starts),
        "label_sum": np.add.reduceat(draws.counts * labels, starts),
    }


def _compute_block_totals(draws: BlockSamples) -> tuple[np.ndarray, dict]:
    starts = draws.starts
    return np.arange(len(starts)), {
        "feature": np.full(len(starts), draws.feature),
        "slab": np.full(len(starts), draws.slab),
        "first_value": draws.rows[draws.feature, draws.places[starts]],
        **{
            name: np.add.reduceat(contributions, starts)
            for name, contributions in _compute_sample_contributions(draws).items()
        },
    }


def _find_block_best_splits(draws: BlockSamples, seed: int) -> tuple[np.ndarray, dict]:
    """Return each node's top-scoring splits in this block, including ties. A split needs a greater value after it."""
    values, starts = draws.values, draws.starts
    low, high, weight = map(draws.of_nodes, ("low", "high", "all_weight"))
    next_values = np.append(values[1:], math.inf)
    next_values[starts + draws.sizes - 1] = draws.of_nodes("next_value")
    candidates = np.flatnonzero((values < next_values) & (next_values < math.inf))
    node = np.repeat(
        np.arange(len(starts)),
        np.diff(candidates.searchsorted(starts), append=len(candidates)),
    )

    def compute_prefix_sums(name: str, contributions: np.ndarray) -> np.ndarray:
        sums = contributions.cumsum()
        return sums.take(candidates) + (
            draws.of_nodes(f"{name}_before") - sums[starts] + contributions[starts]
        ).take(node)

    left_rows, left_weight, left_quantized_sum = (
        compute_prefix_sums(*item)
        for item in _compute_sample_contributions(draws).items()
    )
    residuals = (
        left_quantized_sum
        - left_weight * trees.quantized_mean(draws.of_nodes("all_steps"), weight)[node]
    )
    scores = trees.compute_split_scores(
        *(
            array.astype(np.float32)
            for array in (residuals, left_weight, weight[node] - left_weight)
        )
    )
    best_score = np.zeros(len(starts), np.float32)
    np.maximum.at(best_score, node, scores)
    tied = np.flatnonzero(scores == best_score[node])
    candidates, node = candidates[tied], node[tied]
    node_keys = trees.compute_node_keys(seed, draws.of_nodes("tree"), low, weight)
    return node, {
        "feature": np.full(len(node), draws.feature),
        "threshold": trees.threshold(values[candidates], next_values[candidates]),
        "error_reduction": trees.error_reduction(best_score, weight, low, high)[node],
        "score": best_score[node],
        "lot": trees.compute_tie_breakers(
            node_keys[node], draws.feature, left_rows[tied]
        ),
    }


def _compute_sample_contributions(draws: BlockSamples) -> dict[str, np.ndarray]:
    """Return each distinct sample's contribution to its node's row count, weight and quantized label sum."""
    low = draws.of_nodes("low")
    high = draws.of_nodes("high")
    label_offsets = draws.labels - np.repeat(low, draws.sizes)
    quantized = np.rint(
        label_offsets * np.repeat(trees.quantization_scale(low, high), draws.sizes)
    )
    return dict(
        zip(
            _SUM_COLUMNS,
            (
                np.ones_like(draws.counts),
                draws.counts,
                draws.counts * quantized.astype(np.int64),
            ),
        )
    )


def _pack_samples(draws: BlockSamples) -> tuple[np.ndarray, dict]:
    samples_by_node = np.split(
        np.column_stack([draws.rows.T[draws.places], draws.counts]), draws.starts[1:]
    )
    return np.arange(len(samples_by_node)), {
        "draws": [samples.tobytes() for samples in samples_by_node]
    }
