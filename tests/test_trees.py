"""Compare the tree trainer with an exhaustive split search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from closecast.models import trees as tree_module
from closecast.models.trees import (
    LEAF,
    TreeTraversal,
    TreeTrainer,
    generate_bootstraps,
    train_tree_batch,
    batch_tree_groups,
)

table_strategy = arrays(
    float,
    st.tuples(st.integers(1, 25), st.just(4)),
    elements=st.integers(-3, 6).map(lambda n: n / 10),
)


def squared_error(labels: np.ndarray) -> float:
    return float(np.square(labels - labels.mean()).sum())


def max_error_reduction(features: np.ndarray, labels: np.ndarray) -> float:
    split_masks = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    return max(
        squared_error(labels)
        - squared_error(labels[mask])
        - squared_error(labels[~mask])
        for mask in split_masks
    )


def votes(
    features, labels, test_features, tree_count: int, only_needed: bool
) -> np.ndarray:
    group_votes = []
    for bootstrap in generate_bootstraps(len(labels), tree_count, 1):
        traversal = TreeTraversal(test_features, len(bootstrap.counts))
        for level in TreeTrainer(features, labels).grow(
            bootstrap, traversal.reaches if only_needed else None
        ):
            traversal.step(level.feature, level.value)
        group_votes.append(traversal.votes)
    return np.vstack(group_votes)


@settings(deadline=None, database=None)
@given(table_strategy)
def test_splits_use_optimal_midpoints_and_leaves_are_unsplittable(matrix):
    features, labels = matrix[:, :-1], matrix[:, -1]
    (bootstrap,) = generate_bootstraps(len(labels), 3, 0)
    assert (bootstrap.counts.sum(axis=1) == len(labels)).all()
    nodes = [np.repeat(np.arange(len(labels)), counts) for counts in bootstrap.counts]
    for level in TreeTrainer(features, labels).grow(bootstrap):
        assert len(level.feature) == len(nodes)
        left_children, right_children = [], []
        for row_indices, feature, value, reduction in zip(
            nodes, level.feature, level.value, level.error_reduction
        ):
            x, y = features[row_indices], labels[row_indices]
            assert (feature == LEAF) == (np.ptp(y) == 0 or not np.ptp(x, axis=0).any())
            if feature == LEAF:
                assert value == pytest.approx(y.mean())
                continue
            left_mask = x[:, feature] <= value
            assert value == pytest.approx(
                (x[left_mask, feature].max() + x[~left_mask, feature].min()) / 2
            )
            actual_reduction = (
                squared_error(y)
                - squared_error(y[left_mask])
                - squared_error(y[~left_mask])
            )
            assert [actual_reduction, reduction] == pytest.approx(
                [max_error_reduction(x, y)] * 2, abs=1e-6
            )
            left_children.append(row_indices[left_mask])
            right_children.append(row_indices[~left_mask])
        nodes = left_children + right_children
    assert not nodes


def test_skipping_unreached_branches_does_not_change_predictions():
    rng = np.random.default_rng(0)
    features = rng.random((900, 7)).round(2)
    labels = rng.random(900)
    test_features = rng.random((12, 7))
    expected = votes(features, labels, test_features, 60, only_needed=False)
    assert (
        votes(features, labels, test_features, 60, only_needed=True) == expected
    ).all()
    assert (
        votes(features, labels, test_features[:1], 50, only_needed=True)
        == expected[:50, :1]
    ).all()


def test_splits_separate_adjacent_doubles():
    features = np.array(
        [[1.0], [np.nextafter(1.0, 2)], [np.nextafter(np.nextafter(1.0, 2), 2)]] * 20
    )
    labels = np.array([1.0, 2.0, 3.0] * 20)
    assert (
        votes(features, labels, features[:3], 5, only_needed=False) == labels[:3]
    ).all()


def test_identical_features_are_selected_uniformly():
    column = np.random.default_rng(0).random(100)
    (bootstrap,) = generate_bootstraps(100, 100, 0)
    levels = TreeTrainer(np.tile(column[:, None], 4), column).grow(bootstrap)
    split_features = np.concatenate(
        [level.feature[level.feature != LEAF] for level in levels]
    )
    assert np.bincount(split_features) / len(split_features) == pytest.approx(
        [0.25] * 4, abs=0.03
    )


def test_sampling_by_strata_matches_uniform_bootstrap_distribution(monkeypatch):
    monkeypatch.setattr(tree_module, "STRATUM_ROWS", 40)
    counts = np.vstack(
        [bootstrap.counts for bootstrap in generate_bootstraps(100, 4000, 0)]
    )
    assert (counts.sum(axis=1) == 100).all()
    assert counts.mean(axis=0) == pytest.approx(np.ones(100), abs=0.07)
    assert counts[:, :40].sum(axis=1).var() == pytest.approx(100 * 0.4 * 0.6, rel=0.1)


@pytest.mark.parametrize("height", [2, 3, 7, 16, 21, 37])
@pytest.mark.parametrize("width", [1, 450])
def test_node_ranks_are_sorted_for_any_shape(height, width):
    rng = np.random.default_rng(height)
    ranks = rng.integers(30, size=(3, 50), dtype=np.uint32) << 16
    indices = rng.integers(50, size=(height, width))
    expected = np.sort(
        ranks[:, indices] | np.arange(indices.size).reshape(indices.shape), axis=1
    ).transpose(1, 0, 2)
    assert (tree_module._sort_node_ranks(ranks, indices) == expected).all()


def test_ranks_beyond_16_bits_do_not_overflow():
    column = np.random.default_rng(0).permutation(70_000).astype(float)
    test_features = np.array([[10.0], [65_900.0], [66_100.0], [69_000.0]])
    assert (
        votes(
            column[:, None], column // 66_000, test_features, 2, only_needed=False
        ).tolist()
        == [[0, 0, 1, 1]] * 2
    )


def test_tree_batches_are_bounded_and_contain_each_tree_once(monkeypatch):
    monkeypatch.setattr(tree_module, "DRAWS_PER_GROVE", 500)
    monkeypatch.setattr(tree_module, "DRAWS_PER_STAND", 2000)
    matrices = [
        np.random.default_rng(row_count).random((row_count, 3))
        for row_count in (1, 40, 300, 7, 90)
    ]
    batches = list(
        batch_tree_groups(
            [(matrix[:, :-1], matrix[:, -1]) for matrix in matrices], 20, 0
        )
    )
    tree_ids = [
        (group.series, tree)
        for batch in batches
        for group in batch
        for tree in group.trees
    ]
    assert tree_ids == [(series, tree) for series in range(5) for tree in range(20)]
    assert len(batches) > 1 and all(
        sum(group.bootstrap.counts.size for group in batch) < 2500 for batch in batches
    )
    assert sum(len(next(train_tree_batch(batch)).tree) for batch in batches) == len(
        tree_ids
    )
