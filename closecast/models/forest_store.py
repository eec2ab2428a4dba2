"""Train, summarize and score random forests stored as a table.

Each row is a bounded-size `part` of a ticker's forest: a group of complete trees (`GROVE`) or, for a long series,
the top levels of one tree (`TRUNK`) or one of its subtrees (`BRANCH`). `levels` lists the part's nodes level by
level. Each node is serialized as one signed byte in `feature` and one little-endian double in `value`: a feature
index and its threshold, or -1 and a leaf prediction. A bar goes left if its feature is at most the threshold. The
leaves of a top tree hold indices into its `ends` array, which identifies the subtrees by their `node`.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from closecast.batches import (
    spark_to_arrow_schema,
    iter_groups,
    append_columns,
    add_double_fields,
)
from closecast.models.arrays import to_matrix, to_training_arrays, to_record_batch
from closecast.models.trees import (
    LEAF,
    Bootstrap,
    TreeTraversal,
    TreeTrainer,
    TreeLevel,
    train_tree_batch,
    batch_tree_groups,
)
from closecast.models.trunks import NODE_KEY, TopTrees, train_top_trees, unpack_samples
from closecast.operators.samples import Samples
from closecast.partitioning import shuffle_partition_count
from closecast.settings import LABEL_COLUMN
from closecast.sources.files import (
    read_bucketed,
    read_parquet,
    stage_wide_rows,
    write_bucketed,
)

GROVE, TRUNK, BRANCH = "grove", "trunk", "branch"

FOREST_SCHEMA = """
    name string, part string, tree int, node string, ends array<string>, train_rows bigint,
    trees array<struct<
        tree_no: int, distinct_rows: bigint, leaf_count: bigint, depth: int, error_reductions: array<double>
    >>,
    levels array<struct<feature: binary, value: binary>>
"""

SLICE_ROWS = 16_384

_VALUE_TYPE = "<f8"
_VOTE_AGG_COLUMNS = ["last_tree_no", "votes", "vote_sum", "tree_min", "tree_max"]
_SLICE_KEY = ["name", "_slice"]

# Each record packs the rows of a slice routed to one subtree: their indices in the slice, and their features or votes.
_ROUTED_ROWS_SCHEMA = (
    "name string, _slice bigint, tree int, node string, places binary, values binary"
)
_INDEX_TYPE = "<i4"


@dataclass(frozen=True)
class ForestParams:
    """Forest training parameters. If `with_nodes` is false, only tree statistics are kept."""

    trees: int
    seed: int
    min_split_rows: int = 2
    with_nodes: bool = True

    def record(self, levels: list[TreeLevel], tree: int, feature_count: int) -> dict:
        """Build the `tree`, `trees` and `levels` fields for a single-tree part."""
        return self.records(levels, [np.array([tree])], feature_count)[0]

    def records(
        self,
        levels: list[TreeLevel],
        tree_groups: Sequence[np.ndarray],
        feature_count: int,
    ) -> list[dict]:
        """Build the `tree`, `trees` and `levels` fields for each tree group in a batch, given its tree indices."""
        tree_stats = iter(
            _describe_trees(levels, np.concatenate(tree_groups) + 1, feature_count)
        )
        nodes = (
            _serialize_levels(levels, list(map(len, tree_groups)))
            if self.with_nodes
            else [None] * len(tree_groups)
        )
        return [
            {
                "tree": int(group[0]),
                "trees": list(islice(tree_stats, len(group))),
                "levels": serialized,
            }
            for group, serialized in zip(tree_groups, nodes)
        ]


def train_forests(samples: Samples, with_nodes: bool = True) -> DataFrame:
    """Train one forest per ticker and return the forests as `FOREST_SCHEMA` rows."""
    features = samples.features
    params = ForestParams(
        samples.settings.trees, samples.settings.seed, with_nodes=with_nodes
    )
    schema = spark_to_arrow_schema(FOREST_SCHEMA)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ticker_metadata = []

        def iter_training_sets() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for rows in iter_groups(batches, ["name"]):
                ticker_metadata.append(
                    {
                        "name": rows["name"][0].as_py(),
                        "part": GROVE,
                        "train_rows": len(rows),
                    }
                )
                yield to_training_arrays(rows, features)

        for tree_batch in batch_tree_groups(
            iter_training_sets(), params.trees, params.seed
        ):
            records = params.records(
                list(train_tree_batch(tree_batch)),
                [group.trees for group in tree_batch],
                len(features),
            )
            for group, record in zip(tree_batch, records):
                yield pa.RecordBatch.from_pylist(
                    [ticker_metadata[group.series] | record], schema
                )

    train_df = (
        samples.series.where(col("is_train"))
        .sorted_whole()
        .select("name", "usable_no", *features, LABEL_COLUMN)
    )
    forests = train_df.mapInArrow(train_partition, FOREST_SCHEMA)
    return (
        forests
        if samples.series.split is None
        else forests.unionByName(train_distributed_forests(samples, params))
    )


def train_distributed_forests(samples: Samples, params: ForestParams) -> DataFrame:
    """Train top trees and subtrees for the series that are too long for one task."""
    series = samples.series
    features = samples.features
    top_trees = train_top_trees(
        series.long_rows.where("is_train"),
        series.long_keys.rows,
        features,
        params.trees,
        params.seed,
    )
    return _build_top_tree_parts(top_trees, params, len(features)).unionByName(
        _train_subtree_parts(top_trees, params, len(features))
    )


def write_forests(samples: Samples, path: str) -> None:
    """Train the forests and overwrite the table at `path`, bucketed by ticker to match the training partitions."""
    write_bucketed(train_forests(samples), path, "name", samples.series.tasks)


def compute_tree_stats(forests: DataFrame) -> DataFrame:
    """Return the sampled row count, distinct row count, leaf count and depth per ticker and stored tree.

    Only trees that span multiple parts are shuffled.
    """

    def explode_trees(part: str) -> DataFrame:
        return forests.where(col("part") == part).select(
            "name", "train_rows", "node", inline("trees")
        )

    by_tree = explode_trees(BRANCH).groupBy("name", "tree_no", "train_rows")
    multipart_stats = by_tree.agg(
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("leaf_count").alias("leaf_count"),
        F.max(col("depth") + length("node")).alias("depth"),
    )
    return explode_trees(GROVE).select(*multipart_stats.columns).union(multipart_stats)


def compute_feature_importances(
    forests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Average each feature's share of a tree's error reduction over the ticker's trees with a nonzero reduction.

    Shares of complete trees are pre-aggregated before the shuffle, so only multi-part trees keep their own row.
    """
    is_complete = col("part") == GROVE
    total = sum(col(feature) for feature in features)
    reductions = {
        feature: col("error_reductions")[index]
        for index, feature in enumerate(features)
    }
    trees = forests.select("name", "part", inline("trees")).withColumns(reductions)
    sums = [
        F.sum(try_divide(feature, when(is_complete, total).otherwise(1))).alias(feature)
        for feature in features
    ]
    partial_sums = trees.groupBy("name", when(~is_complete, col("tree_no"))).agg(
        greatest(count_if(is_complete & (total != 0)), lit(1)).alias("_trees"), *sums
    )
    tree_count = F.sum(when(total != 0, col("_trees")))
    importances = [
        zeroifnull(F.sum(try_divide(f, total) * col("_trees")) / tree_count).alias(f)
        for f in features
    ]
    return (
        partial_sums.groupBy("name")
        .agg(*importances)
        .unpivot("name", list(features), "feature", "importance")
    )


def score_forests(
    spark: SparkSession, path: str, rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Score rows with the forests stored at `path`, adding `pred_rf`, `tree_min` and `tree_max`.

    The input needs `name`, `usable_no` and the features; `usable_no` and the features are omitted from the output.
    Tickers without a forest are dropped. Tree groups are scored in their buckets, so only the input rows are shuffled.
    """
    key = [column for column in rows.columns if column not in ("usable_no", *features)]
    tree_groups = read_bucketed(spark, path, FOREST_SCHEMA).where(col("part") == GROVE)
    votes = _votes(
        tree_groups.join(
            _group_into_slices(rows, key, features).hint("shuffle_hash"), "name"
        ),
        key,
        features,
    )
    parts = read_parquet(spark, path, FOREST_SCHEMA)
    if not parts.where(col("part") == TRUNK).isEmpty():
        votes = votes.unionByName(aggregate_subtree_votes(rows, key, parts, features))
    min_max_aggs = F.min("tree_min").alias("tree_min"), F.max("tree_max").alias(
        "tree_max"
    )
    return votes.groupBy(*key).agg(forest_prediction().alias("pred_rf"), *min_max_aggs)


def aggregate_subtree_votes(
    rows: DataFrame,
    key: Sequence[str],
    forests: DataFrame,
    features: Sequence[str],
    sizes: Sequence[int] = (),
) -> DataFrame:
    """Aggregate tree votes for the rows of long series, starting a new aggregate after each tree count in `sizes`.

    Top trees route each slice's rows to subtrees, the subtrees score them, and the votes are cogrouped with the slice
    still packed, so Spark never materializes a row per bar and tree. A price trend can skew all of a ticker's rows to
    one subtree, so this uses joins, whose skewed partitions adaptive query execution can split.
    """
    num_partitions = shuffle_partition_count(rows.sparkSession)
    slices = stage_wide_rows(_group_into_slices(rows, key, features), "slices")
    schema = _vote_agg_schema(slices, key)
    routed_schema = spark_to_arrow_schema(_ROUTED_ROWS_SCHEMA)
    agg_schema = spark_to_arrow_schema(schema)

    def route_to_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slice_row in _iter_rows(batches):
            (slice_key,), matrix = slice_row.select(_SLICE_KEY).to_pylist(), to_matrix(
                to_record_batch(slice_row["rows"][0]), features
            )
            for top_tree in slice_row["trunks"][0].as_py():
                (leaf_ids,) = _predict_leaf_values(top_tree["levels"], matrix).astype(
                    int
                )
                order = np.argsort(leaf_ids, kind="stable").astype(_INDEX_TYPE)
                unique_leaf_ids, starts = np.unique(leaf_ids[order], return_index=True)
                records = [
                    dict(
                        slice_key, tree=top_tree["tree"], node=top_tree["ends"][leaf_id]
                    )
                    | {
                        "places": row_indices.tobytes(),
                        "values": matrix.take(row_indices, axis=0).tobytes("F"),
                    }
                    for leaf_id, row_indices in zip(
                        unique_leaf_ids, np.split(order, starts[1:])
                    )
                ]
                yield pa.RecordBatch.from_pylist(records, routed_schema)

    def score_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in _iter_rows(batches):
            matrix = (
                np.frombuffer(record["values"][0].as_py()).reshape(len(features), -1).T
            )
            votes = _predict_leaf_values(record["levels"][0].as_py(), matrix)
            yield append_columns(
                record.select(routed_schema.names[:-1]), ["values"], [[votes.tobytes()]]
            )

    def aggregate_slice(slice_table: pa.Table, vote_table: pa.Table) -> pa.Table:
        if not len(vote_table):
            return agg_schema.empty_table()
        row_keys = to_record_batch(slice_table["rows"][0]).select(key)
        tree_indices = vote_table["tree"].to_numpy()
        votes = np.empty((tree_indices.max() + 1, len(row_keys)))
        for tree, row_indices, values in zip(
            tree_indices, vote_table["places"], vote_table["values"]
        ):
            votes[tree, np.frombuffer(row_indices.as_py(), _INDEX_TYPE)] = (
                np.frombuffer(values.as_py())
            )
        tree_ranges = pairwise(sorted({0, *sizes, len(votes)}))
        aggregates = [
            _aggregate_votes(row_keys, start, votes[start:end])
            for start, end in tree_ranges
        ]
        return pa.Table.from_batches(aggregates).cast(agg_schema)

    by_ticker = forests.where(col("part") == TRUNK).groupBy("name")
    top_trees = by_ticker.agg(
        collect_list(struct("tree", "ends", "levels")).alias("trunks")
    )
    routed = (
        slices.join(top_trees, "name")
        .repartition(num_partitions, *_SLICE_KEY)
        .mapInArrow(route_to_subtrees, _ROUTED_ROWS_SCHEMA)
    )
    subtrees = forests.where(col("part") == BRANCH).select(*NODE_KEY, "levels")
    scored = routed.join(subtrees, NODE_KEY).mapInArrow(
        score_subtrees, _ROUTED_ROWS_SCHEMA
    )
    grouped_slices, grouped_votes = (
        df.repartition(num_partitions, *_SLICE_KEY).groupBy(*_SLICE_KEY)
        for df in (slices, scored)
    )
    return grouped_slices.cogroup(grouped_votes).applyInArrow(aggregate_slice, schema)


def forest_prediction(trees: int | None = None) -> Column:
    """Return an aggregate for the mean vote of all trees, or the first `trees`, clamped to the range of those votes."""

    def aggregate_trees(agg_func: Callable[[Column], Column], column: str) -> Column:
        return agg_func(
            col(column)
            if trees is None
            else when(col("last_tree_no") <= trees, col(column))
        )

    mean = aggregate_trees(F.sum, "vote_sum") / aggregate_trees(F.sum, "votes")
    return least(
        greatest(mean, aggregate_trees(F.min, "tree_min")),
        aggregate_trees(F.max, "tree_max"),
    )


def _build_top_tree_parts(
    top_trees: TopTrees, params: ForestParams, feature_count: int
) -> DataFrame:
    schema = spark_to_arrow_schema(FOREST_SCHEMA)

    def assemble_top_tree(rows: pa.Table) -> pa.Table:
        nodes = {row["node"]: row for row in rows.to_pylist()}
        levels, leaf_paths, paths = [], [], [""]
        while paths:
            zeros = np.zeros(len(paths), int)
            level = TreeLevel(
                np.full(len(paths), LEAF, np.int8),
                zeros.astype(float),
                zeros,
                zeros,
                zeros.astype(float),
            )
            for index, node in enumerate(map(nodes.get, paths)):
                if node["feature"] is None:
                    level.value[index] = len(leaf_paths)
                    leaf_paths.append(node["node"])
                else:
                    level.feature[index], level.value[index] = (
                        node["feature"],
                        node["threshold"],
                    )
                    level.error_reduction[index] = node["error_reduction"]
            levels.append(level)
            paths = [
                path + side
                for side in "01"
                for path in paths
                if nodes[path]["feature"] is not None
            ]
        top_tree = {"name": nodes[""]["name"], "part": TRUNK, "ends": leaf_paths}
        return pa.Table.from_pylist(
            [top_tree | params.record(levels, nodes[""]["tree"], feature_count)], schema
        )

    nodes = top_trees.splits.unionByName(
        top_trees.ends.select(*NODE_KEY), allowMissingColumns=True
    )
    return nodes.groupBy("name", "tree").applyInArrow(assemble_top_tree, FOREST_SCHEMA)


def _train_subtree_parts(
    top_trees: TopTrees, params: ForestParams, feature_count: int
) -> DataFrame:
    schema = spark_to_arrow_schema(FOREST_SCHEMA)

    def train_subtree(roots: pa.Table, chunks: pa.Table) -> pa.Table:
        (root,) = roots.to_pylist()
        if root["is_leaf"]:
            levels = [
                TreeLevel(
                    np.int8([LEAF]),
                    *(
                        np.array([value])
                        for value in (root["mean"], 0, root["rows"], 0.0)
                    ),
                )
            ]
        else:
            sampled_rows = unpack_samples(
                sorted(chunks["draws"].to_pylist()), feature_count + 2
            )
            bootstrap = Bootstrap(
                root["tree"], sampled_rows[None, :, -1].astype(np.int64), params.seed
            )
            levels = list(
                TreeTrainer(
                    sampled_rows[:, :-2], sampled_rows[:, -2], params.min_split_rows
                ).grow(bootstrap)
            )
        subtree = (
            root | {"part": BRANCH} | params.record(levels, root["tree"], feature_count)
        )
        return pa.Table.from_pylist([subtree], schema)

    roots, chunks = (
        df.repartition(top_trees.tasks, *NODE_KEY).groupBy(*NODE_KEY)
        for df in (top_trees.ends, top_trees.draws)
    )
    return roots.cogroup(chunks).applyInArrow(train_subtree, FOREST_SCHEMA)


def _group_into_slices(
    rows: DataFrame, key: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Collect each ticker's rows into `rows` arrays, one per range of `SLICE_ROWS` consecutive usable rows."""
    rows = rows.withColumn("_slice", floor(col("usable_no") / SLICE_ROWS))
    by_slice = rows.repartition(
        shuffle_partition_count(rows.sparkSession), *_SLICE_KEY
    ).groupBy(*_SLICE_KEY)
    return by_slice.agg(collect_list(struct(*key, *features)).alias("rows"))


def _votes(
    joined_df: DataFrame, key: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Aggregate each part's votes per input row, given forest parts joined with slices."""

    def score_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _iter_rows(batches):
            input_rows = to_record_batch(part["rows"][0])
            votes = _predict_leaf_values(
                part["levels"][0].as_py(), to_matrix(input_rows, features)
            )
            yield _aggregate_votes(
                input_rows.select(key), part["tree"][0].as_py(), votes
            )

    return joined_df.select("tree", "levels", "rows").mapInArrow(
        score_parts, _vote_agg_schema(joined_df, key)
    )


def _aggregate_votes(
    keys: pa.RecordBatch, first_tree: int, votes: np.ndarray
) -> pa.RecordBatch:
    """Aggregate the votes of a consecutive range of trees for each row."""
    counts = np.outer([first_tree + len(votes), len(votes)], np.ones(len(keys)))
    return append_columns(
        keys, _VOTE_AGG_COLUMNS, [*counts, votes.sum(0), votes.min(0), votes.max(0)]
    )


def _vote_agg_schema(slices: DataFrame, key: Sequence[str]) -> StructType:
    fields = slices.schema["rows"].dataType.elementType
    return add_double_fields(
        StructType([fields[column] for column in key]), _VOTE_AGG_COLUMNS
    ).toNullable()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    )


def _predict_leaf_values(levels: list[dict], rows: np.ndarray) -> np.ndarray:
    """Return the leaf value that each feature row reaches in a forest part, indexed by tree and row."""
    traversal = TreeTraversal(rows, trees=len(levels[0]["feature"]))
    for level in levels:
        traversal.step(
            np.frombuffer(level["feature"], np.int8),
            np.frombuffer(level["value"], _VALUE_TYPE),
        )
    return traversal.votes


def _serialize_levels(
    levels: list[TreeLevel], tree_counts: Sequence[int]
) -> list[list[tuple[bytes, bytes]]]:
    """Serialize a batch's levels per tree group, preserving node order. `tree_counts` gives each group's size."""
    group_ids = np.arange(
        len(tree_counts) + 1, dtype=np.min_scalar_type(len(tree_counts))
    )
    tree_to_group = np.repeat(group_ids[:-1], tree_counts)
    levels_by_group = [[] for _ in tree_counts]
    for level in levels:
        node_groups = tree_to_group[level.tree]
        order = node_groups.argsort(kind="stable")
        feature = level.feature[order]
        value = level.value[order].astype(_VALUE_TYPE, copy=False)
        for serialized, (start, end) in zip(
            levels_by_group,
            pairwise(node_groups[order].searchsorted(group_ids).tolist()),
        ):
            if start < end:
                serialized.append(
                    (feature[start:end].tobytes(), value[start:end].tobytes())
                )
    return levels_by_group


def _describe_trees(
    levels: list[TreeLevel], tree_nos: np.ndarray, feature_count: int
) -> list[dict]:
    roots, tree_count = levels[0], len(levels[0].tree)
    depths = np.zeros(tree_count, int)
    leaf_counts = np.ones(tree_count, int)
    reductions = np.zeros((tree_count, feature_count))
    for depth, level in enumerate(levels):
        depths[level.tree] = depth
        splits = np.flatnonzero(level.feature != LEAF)
        tree_indices = level.tree[splits]
        leaf_counts += np.bincount(tree_indices, minlength=tree_count)
        np.add.at(
            reductions.ravel(),
            tree_indices * feature_count + level.feature[splits],
            level.error_reduction[splits],
        )
    statistics = {
        "tree_no": tree_nos,
        "distinct_rows": roots.distinct_rows,
        "leaf_count": leaf_counts,
        "depth": depths,
        "error_reductions": reductions,
    }
    return [
        dict(zip(statistics, row))
        for row in zip(*(values.tolist() for values in statistics.values()))
    ]
