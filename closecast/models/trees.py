"""Bootstrap regression trees, trained on the bounded set of rows that Spark passes to one task.

Trees follow Breiman, "Random Forests" (2001): each samples as many rows as there are, with replacement, and
splits at the midpoint that most reduces squared error over all features. A *tree group* is a subset of one series'
trees. The groups in a *batch* are trained together level by level, and nodes of similar size are split together
as the columns of a matrix, so that sorting and summing are vectorized over whole rows.

A level lists the left children of the previous level's splits, then their right children, so no pointers are
stored. A *sample* (an element of `draws`) is one training row in one tree, bit-packed with its bootstrap count.

A node's split depends only on the seed, the tree index and the node's set of samples: all underlying sums are
integer sums, and ties are broken by a hash. `trunks` applies the same rules to nodes too large for one task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from closecast.hashing import GOLDEN_GAMMA, mix64

LEAF = -1

# A tree group is stored as one value. A batch bounds a task's memory, and a matrix fits in a core's cache.
DRAWS_PER_GROVE = 40_000
DRAWS_PER_STAND = 1_000_000
SAMPLES_PER_MATRIX = 16_000

# Padding a matrix's smaller nodes with this many cells costs as much as starting another matrix.
_MAX_PADDING = 2_000

# A tree's samples are first allocated to strata of this many consecutive rows, which can then sample independently.
STRATUM_ROWS = 2**16

# A node's label range is quantized into this many steps. Sums of quantized labels share 64 bits with the counts.
LABEL_QUANTIZATION_STEPS = 2**28
_COUNT_BITS = 18
_COUNT_MASK = 2**_COUNT_BITS - 1


class TreeLevel(NamedTuple):
    """One level of a tree group, with an entry per node. `value` is a split's threshold or a leaf's prediction."""

    feature: np.ndarray
    value: np.ndarray
    tree: np.ndarray
    distinct_rows: np.ndarray
    error_reduction: np.ndarray


class Bootstrap(NamedTuple):
    """Bootstrap counts for a tree group: how many times each tree samples each row."""

    first_tree: int
    counts: np.ndarray
    seed: int


def generate_bootstraps(rows: int, trees: int, seed: int) -> Iterator[Bootstrap]:
    """Yield the bootstrap counts for each tree group of a forest. A smaller forest is a prefix of a larger one."""
    trees_per_group = max(1, DRAWS_PER_GROVE // rows)
    for first_tree in range(0, trees, trees_per_group):
        tree_ids = np.arange(first_tree, min(first_tree + trees_per_group, trees))
        stratum_counts = [
            draw_bootstrap_counts(rows, stratum, tree_ids, seed)
            for stratum in range(-(-rows // STRATUM_ROWS))
        ]
        yield Bootstrap(first_tree, np.hstack(stratum_counts), seed)


def draw_bootstrap_counts(
    rows: int, stratum: int, trees: np.ndarray, seed: int
) -> np.ndarray:
    """Return each tree's bootstrap counts for one stratum, when sampling `rows` times from `rows` rows in total."""
    stratum_sizes = np.diff([*range(0, rows, STRATUM_ROWS), rows])
    size = int(stratum_sizes[stratum])
    keys = _hash_trees(seed, trees)
    sample_sizes = np.full(len(trees), rows)
    if len(stratum_sizes) > 1:
        sample_sizes = np.array(
            [
                np.random.default_rng(key).multinomial(rows, stratum_sizes / rows)[
                    stratum
                ]
                for key in keys
            ]
        )
    counters = np.arange(sample_sizes.max(), dtype=np.uint64)
    sampled_rows = (
        mix64(mix64(keys + np.uint64(stratum))[:, None] + counters * GOLDEN_GAMMA) >> 32
    ) * np.uint64(size) >> 32
    flat_indices = sampled_rows.view(np.int64) + size * np.arange(len(trees))[:, None]
    return np.bincount(
        flat_indices[counters < sample_sizes[:, None]], minlength=len(trees) * size
    ).reshape(len(trees), size)


def quantization_scale(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the factor that converts a label's offset from `low` to quantization steps, or 0 for a zero range."""
    with np.errstate(divide="ignore", over="ignore"):
        scale = LABEL_QUANTIZATION_STEPS / (high - low)
    return np.where(scale < np.inf, scale, 0)


def quantized_mean(quantized_sum: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Return the mean of a node's quantized labels, rounded to the nearest step, from their sum and total weight."""
    return (quantized_sum + weight // 2) // weight


def compute_split_scores(
    residuals: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return positive scores proportional to each split's error reduction, reusing the float32 inputs in place.

    `residuals` is the sum of the quantized residuals left of the split; `left` and `right` are each side's weight.
    """
    residuals *= residuals
    residuals += 1
    left *= right
    residuals /= left
    return residuals


def compute_node_keys(
    seed: int, tree: np.ndarray, low: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return per-node hash keys, so that different nodes get different tie-breakers."""
    return _hash_nodes(_hash_trees(seed, tree), low, weight)


def compute_tie_breakers(
    node_key: np.ndarray, feature: np.ndarray, place: np.ndarray
) -> np.ndarray:
    """Return tie-breakers for splits after a node's `place`-th distinct row. Among equal scores, the highest wins."""
    return (mix64(node_key + (place << 8 | feature).view(np.uint64)) >> 33).view(
        np.int64
    )


def threshold(below: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Return the midpoint of two values, or the lower one if no double lies between them."""
    midpoint = below / 2 + above / 2
    return np.where((below <= midpoint) & (midpoint < above), midpoint, below)


def error_reduction(
    score: np.ndarray, weight: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Convert a split score to its reduction in squared error."""
    return score * weight * ((high - low) / LABEL_QUANTIZATION_STEPS) ** 2


class TreeTraversal:
    """Routes rows through every tree of a group. Once finished, `votes[tree, row]` holds the predictions.

    For a batch, `trees` and `lengths` give each group's number of trees and number of rows.
    """

    def __init__(
        self,
        rows: np.ndarray,
        trees: int | Sequence[int],
        lengths: Sequence[int] | None = None,
    ) -> None:
        trees, lengths = np.atleast_1d(trees, len(rows) if lengths is None else lengths)
        self._votes = np.empty(trees @ lengths)
        self.votes_by_grove = list(
            map(
                np.reshape,
                _split_by_lengths(self._votes, trees * lengths),
                zip(trees, lengths),
            )
        )
        self._values = np.ascontiguousarray(rows).ravel()
        self._vote = np.arange(len(self._votes))
        row_starts = _split_by_lengths(np.arange(len(rows)) * rows.shape[1], lengths)
        self._row_start = np.concatenate(list(map(np.tile, row_starts, trees)))
        self._node = np.repeat(np.arange(trees.sum()), np.repeat(lengths, trees))

    @property
    def votes(self) -> np.ndarray:
        """The per-tree predictions. Requires exactly one tree group."""
        (votes,) = self.votes_by_grove
        return votes

    def reaches(self, width: int) -> np.ndarray:
        """Return a mask of the next level's nodes that at least one row reaches."""
        reached = np.zeros(width, bool)
        reached[self._node] = True
        return reached

    def step(self, feature: np.ndarray, value: np.ndarray) -> None:
        """Advance all rows by one level."""
        node = self._node
        split_feature = _take_unchecked(feature, self._node)
        (at_leaf,) = (split_feature == LEAF).nonzero()
        if len(at_leaf):
            self._votes[_take_unchecked(self._vote, at_leaf)] = _take_unchecked(
                value, _take_unchecked(node, at_leaf)
            )
            (active,) = (split_feature != LEAF).nonzero()
            node = _take_unchecked(node, active)
            split_feature = _take_unchecked(split_feature, active)
            self._vote, self._row_start = _take_unchecked(
                self._vote, active
            ), _take_unchecked(self._row_start, active)
        (split_nodes,) = (feature != LEAF).nonzero()
        left_child = np.empty(len(feature), np.intp)
        left_child[split_nodes] = np.arange(len(split_nodes))
        goes_right = _take_unchecked(
            self._values, self._row_start + split_feature
        ) > _take_unchecked(value, node)
        self._node = _take_unchecked(left_child, node) + len(split_nodes) * goes_right


class TreeTrainer:
    """Trains tree groups on one training set, computing its feature ranks only once."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, min_split_rows: int = 2
    ) -> None:
        self.features = features
        self.labels = labels
        self.min_split_rows = max(min_split_rows, 2)
        self.ranks = np.array(
            [np.sort(column).searchsorted(column) for column in features.T]
        )

    def grow(
        self,
        bootstrap: Bootstrap,
        node_filter: Callable[[int], np.ndarray] | None = None,
    ) -> Iterator[TreeLevel]:
        """Train one tree group and yield its levels. See `train_tree_batch`."""
        return train_tree_batch([TreeGroup(0, self, bootstrap)], node_filter)


class TreeGroup(NamedTuple):
    """A group of trees to be trained on the training set with index `series`."""

    series: int
    grower: TreeTrainer
    bootstrap: Bootstrap

    @property
    def trees(self) -> np.ndarray:
        """The trees' zero-based indices in their forest."""
        return self.bootstrap.first_tree + np.arange(len(self.bootstrap.counts))


def batch_tree_groups(
    training_sets: Iterable[tuple[np.ndarray, np.ndarray]],
    trees: int,
    seed: int,
    min_split_rows: int = 2,
) -> Iterator[list[TreeGroup]]:
    """Yield the tree groups of one forest per (features, labels) pair, in order and in batches of bounded size."""
    batch, sample_count = [], 0
    for series, (features, labels) in enumerate(training_sets):
        trainer = TreeTrainer(features, labels, min_split_rows)
        for bootstrap in generate_bootstraps(len(labels), trees, seed):
            batch.append(TreeGroup(series, trainer, bootstrap))
            sample_count += bootstrap.counts.size
            if sample_count >= DRAWS_PER_STAND:
                yield batch
                batch, sample_count = [], 0
    if batch:
        yield batch


def train_tree_batch(
    batch: Sequence[TreeGroup], node_filter: Callable[[int], np.ndarray] | None = None
) -> Iterator[TreeLevel]:
    """Split until each leaf has constant labels or features, and yield the combined levels of all tree groups.

    `node_filter` optionally selects which nodes of each level to expand; the others become leaves with a NaN value.
    No split depends on another subtree or group, so the selected nodes match those of full trees trained separately.
    """
    rows, draws, sizes = _init_root_nodes(batch)
    tree_keys = np.concatenate(
        [_hash_trees(group.bootstrap.seed, group.trees) for group in batch]
    )
    tree, starts = np.arange(len(sizes)), sizes.cumsum() - sizes

    while len(tree):
        level = TreeLevel(
            np.full(len(tree), LEAF, np.int8),
            np.full(len(tree), np.nan),
            tree,
            sizes,
            np.zeros(len(tree)),
        )
        is_selected = (
            node_filter(len(tree)) if node_filter else np.ones(len(tree), bool)
        )
        (splittable,) = (
            is_selected & (sizes >= batch[0].grower.min_split_rows)
        ).nonzero()

        sorted_draws, new_starts, left_sizes = (
            draws,
            np.empty_like(starts),
            np.empty_like(sizes),
        )
        if len(splittable):
            splittable = _sort_by_size_desc(
                splittable, _take_unchecked(sizes, splittable)
            )
            nodes = (
                _take_unchecked(starts, splittable),
                _take_unchecked(sizes, splittable),
                _take_unchecked(tree_keys, _take_unchecked(tree, splittable)),
            )
            best_splits = _split_level(rows, draws, *nodes)
            level.feature[splittable], level.value[splittable] = (
                best_splits.feature,
                best_splits.threshold,
            )
            level.error_reduction[splittable], left_sizes[splittable] = (
                best_splits.error_reduction,
                best_splits.left_size,
            )
            sorted_draws, new_starts[splittable] = best_splits.draws, best_splits.starts

        (leaves,) = (is_selected & (level.feature == LEAF)).nonzero()
        level.value[leaves] = _mean_node_labels(
            rows.labels,
            draws,
            _take_unchecked(starts, leaves),
            _take_unchecked(sizes, leaves),
        )
        yield level

        (split_nodes,) = (level.feature != LEAF).nonzero()
        tree, starts, left_sizes, sizes = (
            _take_unchecked(values, split_nodes)
            for values in (tree, new_starts, left_sizes, sizes)
        )
        tree, draws = np.concatenate([tree, tree]), sorted_draws
        starts, sizes = np.concatenate([starts, starts + left_sizes]), np.concatenate(
            [left_sizes, sizes - left_sizes]
        )


class _RankedRows(NamedTuple):
    """The training rows of a batch, preceded by a padding row at index 0 that ranks above all others.

    `ranks[feature, row]` stores the rank in its upper half. The `place_mask` bits are reserved for a matrix index.
    """

    features: np.ndarray
    labels: np.ndarray
    ranks: np.ndarray
    place_mask: int


class _NodeSplits(NamedTuple):
    """The best split of each node, with `feature` set to `LEAF` if there is none.

    `draws` holds each node's reordered samples from its offset in `starts`, with the left child's first.
    """

    feature: np.ndarray
    threshold: np.ndarray
    error_reduction: np.ndarray
    left_size: np.ndarray
    starts: np.ndarray
    draws: np.ndarray


def _init_root_nodes(
    batch: Sequence[TreeGroup],
) -> tuple[_RankedRows, np.ndarray, np.ndarray]:
    """Return a batch's rows, its samples ordered by tree with trailing padding, and each tree's sample count."""
    row_offsets = {}
    row_count = 1
    draws = []
    sizes = []
    for _, trainer, bootstrap in batch:
        if trainer not in row_offsets:
            row_offsets[trainer] = row_count
            row_count += len(trainer.labels)
        row = row_offsets[trainer] + np.arange(len(trainer.labels))
        is_sampled = bootstrap.counts > 0
        draws.append(
            _take_unchecked(
                (row << _COUNT_BITS) + bootstrap.counts, np.flatnonzero(is_sampled)
            )
        )
        sizes.append(is_sampled.sum(axis=1))

    features, labels, ranks = zip(
        *((trainer.features, trainer.labels, trainer.ranks) for trainer in row_offsets)
    )
    rank_type, bits = (
        (np.uint32, 16)
        if max(SAMPLES_PER_MATRIX, *map(len, labels)) < 2**16
        else (np.uint64, 32)
    )
    ranks = (
        np.hstack([np.full((len(ranks[0]), 1), 2**bits - 1), *ranks]).astype(rank_type)
        << bits
    )
    features = np.ascontiguousarray(np.vstack([np.zeros(len(ranks)), *features]))
    draws.append(np.zeros(max(map(len, labels)), np.int64))
    return (
        _RankedRows(features, np.hstack([0.0, *labels]), ranks, 2**bits - 1),
        np.concatenate(draws),
        np.concatenate(sizes),
    )


def _sort_by_size_desc(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return _take_unchecked(
        nodes,
        np.argsort(sizes.astype(np.min_scalar_type(sizes.max())), kind="stable")[::-1],
    )


def _bucket_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices of the descending `sizes` that each fill one matrix with little padding."""
    start = 0
    while start < len(sizes):
        candidates = sizes[start : start + max(SAMPLES_PER_MATRIX // sizes[start], 1)]
        width = len(candidates)
        if (candidates[0] - candidates[-1]) * width > _MAX_PADDING:
            width = int(
                (candidates[0] - candidates)
                .cumsum()
                .searchsorted(_MAX_PADDING, "right")
            )
        yield slice(start, start + width)
        start += width


def _split_level(
    rows: _RankedRows,
    draws: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    tree_keys: np.ndarray,
) -> _NodeSplits:
    """Split nodes sorted by descending size one matrix at a time, then compute all their thresholds at once."""
    buckets = list(_bucket_by_size(sizes))
    heights = np.repeat(
        [sizes[bucket.start] for bucket in buckets],
        [bucket.stop - bucket.start for bucket in buckets],
    )
    new_starts = heights.cumsum() - heights
    sorted_draws = np.empty(heights.sum() + heights[0], draws.dtype)
    bucket_results = [
        _cut(
            rows,
            draws,
            starts[bucket],
            sizes[bucket],
            tree_keys[bucket],
            sorted_draws[new_starts[bucket.start] :],
        )
        for bucket in buckets
    ]
    best_score, feature, left_size, weight, low, high = map(
        np.concatenate, zip(*bucket_results)
    )

    right_starts = new_starts + left_size
    below, above = (
        _take_unchecked(
            rows.features,
            (_take_unchecked(sorted_draws, indices) >> _COUNT_BITS) * len(rows.ranks)
            + feature,
        )
        for indices in (right_starts - 1, right_starts)
    )
    feature, reduction = feature.astype(np.int8), error_reduction(
        best_score, weight, low, high
    )
    (leaves,) = ((best_score == 0) | (low == high)).nonzero()
    feature[leaves], reduction[leaves] = LEAF, 0
    return _NodeSplits(
        feature, threshold(below, above), reduction, left_size, new_starts, sorted_draws
    )


def _cut(
    rows: _RankedRows,
    draws: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    tree_keys: np.ndarray,
    out: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Evaluate every split of the given nodes, the first being the largest. Array axes are (position, feature, node).

    Returns the result of `_select_best_splits`, plus each node's weight and minimum and maximum label. Each node's
    samples are written to `out`, sorted by its split feature and padded to the size of the largest node. The same
    number of samples is read from each start offset, so `draws` needs trailing padding.
    """
    height = int(sizes[0])
    width = len(sizes)
    min_size = int(sizes[-1])
    draws = sliding_window_view(draws, height)[starts].T.copy()
    is_padding = np.arange(min_size, height)[:, None] >= sizes
    np.copyto(draws[min_size:], draws[0] & ~_COUNT_MASK, where=is_padding)
    row = draws >> _COUNT_BITS
    count = draws & _COUNT_MASK
    label = _take_unchecked(rows.labels, row)
    np.copyto(row[min_size:], 0, where=is_padding)
    weight = count.sum(axis=0)
    low = label.min(axis=0)
    high = label.max(axis=0)
    packed_stats = _pack_counts_and_residuals(label, count, weight, low, high)

    sorted_ranks = _sort_node_ranks(rows.ranks, row)
    scores = _score_candidate_splits(
        packed_stats, sorted_ranks, rows.place_mask, weight
    )
    (padded_nodes,) = (sizes < height).nonzero()
    scores[_take_unchecked(sizes, padded_nodes) - 1, :, padded_nodes] = 0
    best_score, feature, left_size = _select_best_splits(
        scores, _hash_nodes(tree_keys, low, weight)
    )

    order = sorted_ranks.transpose(1, 2, 0)[feature, np.arange(width)]
    order &= rows.place_mask
    draws.take(order, mode="wrap", out=out[: draws.size].reshape(width, height))
    return best_score, feature, left_size, weight, low, high


def _sort_node_ranks(ranks: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sort each node's row ranks in ascending order per feature, packing each with its flat index into `row`."""
    height, width = row.shape
    flat_indices = np.arange(row.size, dtype=ranks.dtype).reshape(row.shape)
    if width < 30 * height:
        sorted_ranks, row, flat_indices = (
            np.empty((len(ranks), width, height), ranks.dtype),
            row.T.copy(),
            flat_indices.T.copy(),
        )
        for feature_ranks, columns in zip(ranks, sorted_ranks):
            feature_ranks.take(row, mode="wrap", out=columns)
            columns |= flat_indices
            columns.sort()
        return sorted_ranks.transpose(2, 0, 1)

    # For many short columns, a sorting network that compares and swaps whole rows is fastest.
    rank_rows = [
        ranks.take(row_ids, axis=1, mode="wrap") | indices
        for row_ids, indices in zip(row, flat_indices)
    ]
    buffer = np.empty_like(rank_rows[0])
    for lower, upper in _sorting_network(height):
        np.minimum(rank_rows[lower], rank_rows[upper], out=buffer)
        np.maximum(rank_rows[lower], rank_rows[upper], out=rank_rows[upper])
        rank_rows[lower], buffer = buffer, rank_rows[lower]
    return np.array(rank_rows)


@cache
def _sorting_network(length: int) -> tuple[tuple[int, int], ...]:
    """Return the compare-and-swap index pairs of Batcher's merge exchange sort (1968) for `length` values."""
    top_bit = bit = 1 << (length - 1).bit_length() - 1
    pairs = []
    while bit:
        bound, expected_bit, distance = top_bit, 0, bit
        while distance:
            pairs += [
                (i, i + distance)
                for i in range(length - distance)
                if i & bit == expected_bit
            ]
            bound, expected_bit, distance = bound // 2, bit, bound - bit
        bit //= 2
    return tuple(pairs)


def _pack_counts_and_residuals(
    label: np.ndarray,
    count: np.ndarray,
    weight: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Pack each sample's count (low bits) and weighted quantized residual (high bits) so one cumsum covers both."""
    label_offsets = label - low
    label_offsets *= quantization_scale(low, high)
    quantized = np.rint(label_offsets, out=label_offsets).astype(np.int64)
    mean = quantized_mean(np.einsum("pn,pn->n", count, quantized), weight)
    quantized <<= _COUNT_BITS
    quantized -= (mean << _COUNT_BITS) - 1
    quantized *= count
    return quantized


def _score_candidate_splits(
    packed_stats: np.ndarray,
    sorted_ranks: np.ndarray,
    index_mask: int,
    weight: np.ndarray,
) -> np.ndarray:
    """Score a split after each sorted sample: 0 between equal ranks, and infinite just before a node's padding.

    Scores are returned as their int32 bit patterns, which have the same ordering as the floats.
    """
    sorted_ranks = sorted_ranks.copy()
    is_candidate = (sorted_ranks[1:] ^ sorted_ranks[:-1]) > index_mask
    sorted_ranks &= index_mask
    sums = _take_unchecked(packed_stats, sorted_ranks[:-1].astype(np.intp))

    # NumPy's cumsum adds one element at a time, so it is only faster for short rows.
    if sums[0].size < 200:
        sums.cumsum(axis=0, out=sums)
    else:
        for previous, current in pairwise(sums.reshape(len(sums), -1)):
            current += previous
    left_weight = sums.astype(np.int32)
    left_weight &= _COUNT_MASK
    left_weight = left_weight.astype(np.float32)
    sums >>= _COUNT_BITS
    with np.errstate(divide="ignore"):
        scores = compute_split_scores(
            sums.astype(np.float32),
            left_weight,
            weight.astype(np.float32) - left_weight,
        ).view(np.int32)
    scores *= is_candidate
    return scores


def _select_best_splits(
    scores: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, feature and left-child size of each node's best split, breaking ties by the highest hash."""
    num_positions, num_features, width = scores.shape
    best_by_feature = scores.max(axis=0)
    best_score = best_by_feature.max(axis=0)

    # Search for split positions only in the features that reach their node's best score.
    columns = np.flatnonzero(best_by_feature == best_score)
    tied = np.flatnonzero(
        scores.reshape(num_positions, -1).take(columns, axis=1, mode="wrap")
        == _take_unchecked(best_by_feature, columns)
    )
    position = tied // len(columns)
    column = _take_unchecked(columns, tied - position * len(columns))
    feature = column // width
    node = column - feature * width
    position += 1
    packed_best = np.zeros(width, np.int64)
    np.maximum.at(
        packed_best,
        node,
        compute_tie_breakers(_take_unchecked(keys, node), feature, position) << 32
        | feature << _COUNT_BITS
        | position,
    )
    return (
        best_score.view(np.float32),
        (packed_best & (2**32 - 1)) >> _COUNT_BITS,
        packed_best & _COUNT_MASK,
    )


def _mean_node_labels(
    labels: np.ndarray, draws: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each node's weighted mean label, with a fast path for the common single-row case."""
    means = _take_unchecked(labels, _take_unchecked(draws, starts) >> _COUNT_BITS) + 0.0
    (multi_row_nodes,) = (sizes > 1).nonzero()
    if len(multi_row_nodes):
        starts = starts[multi_row_nodes]
        sizes = sizes[multi_row_nodes]
        node = np.repeat(np.arange(len(sizes)), sizes)
        offsets = sizes.cumsum() - sizes
        draws = _take_unchecked(
            draws, _take_unchecked(starts - offsets, node) + np.arange(len(node))
        )
        label = _take_unchecked(labels, draws >> _COUNT_BITS)
        count = draws & _COUNT_MASK
        low = np.minimum.reduceat(label, offsets)
        means[multi_row_nodes] = low + np.bincount(
            node, count * (label - _take_unchecked(low, node))
        ) / np.bincount(node, count)
    return means


def _hash_trees(seed: int, trees: np.ndarray) -> np.ndarray:
    return mix64(np.uint64(seed % 2**64) + (trees.astype(np.uint64) + 1) * GOLDEN_GAMMA)


def _hash_nodes(
    tree_key: np.ndarray, low: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    return mix64(
        tree_key + (low + 0.0).view(np.uint64) + weight.view(np.uint64) * GOLDEN_GAMMA
    )


def _split_by_lengths(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise([0, *lengths.cumsum()])]


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return `values.flat[places]` using NumPy's fastest indexing mode. The indices must be in bounds."""
    return values.take(places, mode="wrap")
