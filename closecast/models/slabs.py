"""Presorted training rows of long series, stored once and shared by all trees and levels.

The rows are sorted by each feature, and each sort order is partitioned into *feature blocks* (`slab` in the schema)
that fit in one task. Each row stores one byte per tree with its bootstrap count, derived from the seed. Row-to-node
assignments are never stored: a task recomputes them by routing the block through the splits found so far.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from closecast.batches import spark_to_arrow_schema, iter_groups, append_columns
from closecast.models import trees
from closecast.models.arrays import to_training_arrays, to_record_batch
from closecast.partitioning import broadcast_if_small, task_count
from closecast.settings import LABEL_COLUMN
from closecast.sources.files import read_bucketed, write_bucketed

BLOCKS_PER_TASK = 4

# Within a ticker and feature, the block ID `slab` increases with the feature values. `rows` packs `length` doubles
# for each feature and for the label, and `counts` packs `length` bytes for each tree.
_FEATURE_BLOCK_SCHEMA = "name string, train_rows bigint, feature int, length bigint, rows binary, counts binary"
_ROW_SCHEMA = "name string, train_rows bigint, usable_no bigint, values array<double>, counts binary"


class BlockSamples(NamedTuple):
    """One tree's distinct bootstrap samples in one block, grouped by node and in block order within each node.

    `nodes` holds the caller's rows for the nodes with samples in this block, and `sizes` their sample counts.
    `places` holds each sample's row index in the block.
    """

    nodes: pa.RecordBatch
    sizes: np.ndarray
    slab: int
    feature: int
    rows: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.sizes.cumsum() - self.sizes

    @property
    def values(self) -> np.ndarray:
        return self.rows[self.feature].take(self.places)

    @property
    def labels(self) -> np.ndarray:
        return self.rows[-1].take(self.places)

    def of_nodes(self, column: str) -> np.ndarray:
        return self.nodes[column].to_numpy()


# Maps a block's samples to indices into their `nodes` and additional output columns of the same length.
BlockFunction = Callable[[BlockSamples], tuple[np.ndarray, dict]]


@dataclass(frozen=True)
class SlabStore:
    """Stored feature blocks, bucketed by block ID so that joins on it don't shuffle them."""

    slabs: DataFrame

    @classmethod
    def write(
        cls,
        training_df: DataFrame,
        path: str,
        features: Sequence[str],
        tree_count: int,
        seed: int,
        max_rows: int,
        slab_rows: int,
    ) -> "SlabStore":
        """Sort the training rows into feature blocks and write them to `path`. `max_rows` bounds the input size."""
        spark = training_df.sparkSession
        num_partitions = task_count(
            spark, max_rows * len(features), slab_rows * BLOCKS_PER_TASK
        )
        exploded_features = posexplode(F.slice("values", 1, len(features))).alias(
            "feature", "value"
        )
        exploded_df = _with_bootstrap_counts(
            training_df, features, tree_count, seed
        ).select("*", exploded_features)
        sort_columns = ["name", "feature", "value", "usable_no"]
        sorted_df = exploded_df.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        blocks_df = sorted_df.mapInArrow(
            partial(_pack_feature_blocks, slab_rows=slab_rows), _FEATURE_BLOCK_SCHEMA
        )
        numbered_df = blocks_df.withColumn("slab", monotonically_increasing_id())
        write_bucketed(
            numbered_df.repartition(num_partitions, "slab"),
            path,
            "slab",
            num_partitions,
        )
        return cls(read_bucketed(spark, path, f"{_FEATURE_BLOCK_SCHEMA}, slab bigint"))

    def tickers(self) -> DataFrame:
        """Return each ticker's `name` and `train_rows` count."""
        return self.slabs.select("name", "train_rows").distinct()

    def in_any_order(self, nodes_df: DataFrame, max_nodes: int) -> DataFrame:
        """Join one feature's blocks to their ticker's nodes, collected in `nodes` as (`tree`, `node`, ...) structs."""
        return self.in_all_orders(nodes_df, max_nodes).where(col("feature") == 0)

    def in_all_orders(self, nodes_df: DataFrame, max_nodes: int) -> DataFrame:
        """Join every feature's blocks to their ticker's nodes, collected in `nodes`."""
        return self.slabs.join(
            broadcast_if_small(_collect_sorted(nodes_df, "name", "nodes"), max_nodes),
            "name",
        )

    def by_number(self, nodes_df: DataFrame) -> DataFrame:
        """Join the blocks to the rows of `nodes_df` on the block ID `slab`, collecting the matches in `nodes`."""
        return self.slabs.join(
            _collect_sorted(nodes_df.drop("name"), "slab", "nodes").hint(
                "shuffle_hash"
            ),
            "slab",
        )


def map_feature_blocks(
    blocks_df: DataFrame,
    splits_df: DataFrame,
    max_splits: int,
    step: BlockFunction,
    schema: str,
) -> DataFrame:
    """Apply `step` to each tree's samples in each block's `nodes`. Columns it omits are copied from the nodes."""
    ticker_splits_df = _collect_sorted(
        splits_df.select("name", "tree", "node", "feature", "threshold"),
        "name",
        "splits",
    )
    joined_df = blocks_df.join(
        broadcast_if_small(ticker_splits_df, max_splits), "name", "left"
    )
    return joined_df.mapInArrow(
        partial(_map_block_batches, step=step, schema=spark_to_arrow_schema(schema)),
        schema,
    )


def _collect_sorted(df: DataFrame, key: str, output_column: str) -> DataFrame:
    value_struct = struct(*(column for column in df.columns if column != key))
    return df.groupBy(key).agg(
        sort_array(collect_list(value_struct)).alias(output_column)
    )


def _with_bootstrap_counts(
    training_df: DataFrame, features: Sequence[str], tree_count: int, seed: int
) -> DataFrame:
    """Pack each row's features and label into `values` and add its bootstrap `counts`, sampled per stratum."""

    def sample_stratum(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, train_rows, stratum = (part.as_py() for part in key)
        counts = np.empty((len(table), tree_count), np.uint8)
        for tree in range(tree_count):
            counts[:, tree] = trees.draw_bootstrap_counts(
                train_rows, stratum, np.array([tree]), seed
            )[0]
        values = np.column_stack(to_training_arrays(table, features))
        return pa.table(
            {
                "name": table["name"],
                "train_rows": table["train_rows"],
                "usable_no": np.sort(table["usable_no"].to_numpy()),
                "values": pa.ListArray.from_arrays(
                    np.arange(len(table) + 1) * values.shape[1], values.ravel()
                ),
                "counts": pa.Array.from_buffers(
                    pa.binary(tree_count), len(table), [None, pa.py_buffer(counts)]
                ),
            }
        ).cast(schema)

    schema = spark_to_arrow_schema(_ROW_SCHEMA)
    stratum = floor((col("usable_no") - 1) / trees.STRATUM_ROWS).alias("stratum")
    stratified_df = training_df.select(
        "name", "train_rows", stratum, "usable_no", *features, LABEL_COLUMN
    )
    return stratified_df.groupBy("name", "train_rows", "stratum").applyInArrow(
        sample_stratum, _ROW_SCHEMA
    )


def _pack_feature_blocks(
    batches: Iterator[pa.RecordBatch], slab_rows: int
) -> Iterator[pa.RecordBatch]:
    for rows in iter_groups(batches, ["name", "feature"], slab_rows):
        values = rows["values"].flatten().to_numpy().reshape(len(rows), -1)
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint8).reshape(
            len(rows), -1
        )
        packed = {
            "length": [len(rows)],
            "rows": [values.T.tobytes()],
            "counts": [counts.T.tobytes()],
        }
        yield append_columns(
            rows.select(["name", "train_rows", "feature"])[:1], packed, packed.values()
        )


def _map_block_batches(
    batches: Iterator[pa.RecordBatch], step: BlockFunction, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        for samples in _iter_samples_by_tree(block):
            node_indices, columns = step(samples)
            nodes = samples.nodes.take(node_indices).append_column(
                "name", pa.repeat(block["name"][0], len(node_indices))
            )
            yield pa.record_batch(
                [
                    columns[name] if name in columns else nodes[name]
                    for name in schema.names
                ],
                schema,
            )


def _iter_samples_by_tree(block: pa.RecordBatch) -> Iterator[BlockSamples]:
    splits_by_tree = {
        splits["tree"][0].as_py(): splits
        for splits in _group_by_tree(block["splits"][0])
    }
    block_id, feature, length = (
        block[column][0].as_py() for column in ("slab", "feature", "length")
    )
    rows = np.frombuffer(block["rows"][0].as_py()).reshape(-1, length)
    counts = np.frombuffer(block["counts"][0].as_buffer(), np.uint8).reshape(-1, length)
    ranges = list(zip(rows.min(axis=1).tolist(), rows.max(axis=1).tolist()))
    for nodes in _group_by_tree(block["nodes"][0]):
        tree, paths = nodes["tree"][0].as_py(), nodes["node"].to_pylist()
        ancestor_splits = (
            _get_ancestor_splits(paths, splits_by_tree[tree])
            if tree in splits_by_tree
            else []
        )
        indices_by_node = _route_rows_to_nodes(
            rows, ranges, np.flatnonzero(counts[tree] > 0), ancestor_splits
        )
        reached = {
            i: indices_by_node[node]
            for i, node in enumerate(paths)
            if node in indices_by_node
        }
        if reached:
            row_indices = np.concatenate(list(reached.values()))
            sizes = np.array(list(map(len, reached.values())))
            sample_counts = counts[tree].take(row_indices).astype(np.int64)
            yield BlockSamples(
                nodes.take(list(reached)),
                sizes,
                block_id,
                feature,
                rows,
                row_indices,
                sample_counts,
            )


def _group_by_tree(structs: pa.ListScalar) -> Iterator[pa.RecordBatch]:
    return iter_groups([to_record_batch(structs)] if structs.is_valid else [], ["tree"])


def _get_ancestor_splits(
    nodes: list[str], splits: pa.RecordBatch
) -> list[tuple[str, int, float]]:
    """Return (node, feature, threshold) for a tree's splits that are ancestors of `nodes`, parents first."""
    ancestors = {node[:depth] for node in nodes for depth in range(len(node))}
    columns = (
        splits[name].to_numpy(zero_copy_only=False).tolist()
        for name in ("node", "feature", "threshold")
    )
    return [split for split in zip(*columns) if split[0] in ancestors]


def _route_rows_to_nodes(
    rows: np.ndarray,
    ranges: list[tuple[float, float]],
    row_indices: np.ndarray,
    splits: list[tuple[str, int, float]],
) -> dict[str, np.ndarray]:
    """Group row indices by the node they end in, preserving order. Splits outside a feature's range skip the scan."""
    indices_by_node = {"": row_indices}
    for node, feature, threshold in splits:
        if len(indices := indices_by_node.pop(node, ())):
            low, high = ranges[feature]
            if low <= threshold < high:
                goes_right = rows[feature].take(indices) > threshold
                indices_by_node[f"{node}0"], indices_by_node[f"{node}1"] = (
                    indices.compress(~goes_right),
                    indices.compress(goes_right),
                )
            else:
                indices_by_node[f"{node}{int(low > threshold)}"] = indices
    return {node: indices for node, indices in indices_by_node.items() if len(indices)}
