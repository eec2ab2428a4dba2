import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_if, lit

from closecast.llm import jobs, jobs_sql, top_k
from closecast.llm.top_k import (
    INNER_PRODUCT,
    SQUARED_DISTANCE,
    Vectors,
    search_top_k,
    find_nearest_neighbors,
    segment_statistics,
)
from tests.llm.corpus import make_dataframe, run_sql
from tests.support import assert_same_rows

INTEGER_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<bigint>"


@pytest.fixture
def shares(monkeypatch) -> list:
    """Record the `candidates` and `queries` counts for each (block, share) partition created by a search."""
    partition_sizes, original_deal = [], top_k.deal

    def record_partition_sizes(*args):
        partitioned_df = original_deal(*args)
        count_exprs = count_if(~col("is_query")).alias("candidates"), count_if(
            "is_query"
        ).alias("queries")
        partition_sizes.extend(
            partitioned_df.groupBy("block", "share").agg(*count_exprs).collect()
        )
        return partitioned_df

    monkeypatch.setattr(top_k, "deal", record_partition_sizes)
    return partition_sizes


def test_job_matches_sql(spark, sample_dir, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(320, 12)).round(1).tolist()
    vectors[10:60] = [vectors[0]] * 50
    vectors[100], vectors[150][3], vectors[200][0], vectors[7][11] = (
        None,
        None,
        float("nan"),
        float("-inf"),
    )
    embeddings_df = make_dataframe(
        spark, enumerate(vectors, -50), "vec_id bigint, embedding array<float>"
    )
    pq.write_table(embeddings_df.toArrow(), tmp_path / "embeddings.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        expected = run_sql(data_dir, "embeddings", jobs_sql.TOP_K_INNER_PRODUCT_SQL)
        assert_same_rows(jobs.nearest_vectors(spark, data_dir), expected)


@pytest.mark.parametrize("metric", [INNER_PRODUCT, SQUARED_DISTANCE])
@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_multi_block_search_with_ties_matches_brute_force(spark, metric, kind):
    values = np.random.default_rng(1).integers(-1, 2, size=(400, 11)).cumsum(axis=1)
    embeddings_df = make_dataframe(
        spark, enumerate(values.tolist()), f"vec_id bigint, embedding array<{kind}>"
    )
    embeddings_df = embeddings_df.withColumns({"rank": lit(0), "query_block": lit(0)})
    expected = []
    for query_id in range(0, 400, 3):
        scores = (
            values @ values[query_id]
            if metric == INNER_PRODUCT
            else np.square(values - values[query_id]).sum(axis=1)
        )
        ranked_ids = [
            n
            for n in np.argsort(
                -scores if metric == INNER_PRODUCT else scores, stable=True
            )
            if n != query_id
        ]
        expected += [
            (query_id, rank + 1, n, scores[n]) for rank, n in enumerate(ranked_ids[:3])
        ]
    neighbors_df = find_nearest_neighbors(
        embeddings_df.where("vec_id % 3 = 0"),
        embeddings_df,
        3,
        metric,
        block_values=11 * 90,
    )
    assert sorted(map(tuple, neighbors_df.collect())) == expected


@pytest.mark.parametrize("metric", [INNER_PRODUCT, SQUARED_DISTANCE])
def test_pruned_blocks_are_not_shuffled(spark, shares, metric):
    rng = np.random.default_rng(3)
    centers = np.repeat(rng.choice([-1000, 1000], size=(24, 8)), 4, axis=1)
    values = centers[np.arange(4800) % 24] + rng.integers(-20, 21, size=(4800, 32))
    embeddings_df = make_dataframe(
        spark, enumerate(values.tolist()), INTEGER_EMBEDDING_SCHEMA
    )
    expected = []
    for query_id in (n for n in range(4800) if n % 240 < 3):
        distances = (
            -values @ values[query_id]
            if metric == INNER_PRODUCT
            else np.square(values - values[query_id]).sum(axis=1)
        )
        expected += [
            (query_id, n) for n in np.argsort(distances, stable=True) if n != query_id
        ][:5]
    neighbors_df = find_nearest_neighbors(
        embeddings_df.where("vec_id % 240 < 3"),
        embeddings_df,
        5,
        metric,
        block_values=32 * 100,
    )
    assert [
        (row.query_id, row.vec_id) for row in sorted(neighbors_df.collect())
    ] == expected
    assert sum(partition.candidates for partition in shares) < 0.3 * len(values)


def test_heavily_duplicated_vector_does_not_skew_partitions(spark, shares):
    values = np.random.default_rng(4).integers(-50, 51, size=(1200, 8))
    values[::3] = 60
    embeddings_df = make_dataframe(
        spark, enumerate(values.tolist()), INTEGER_EMBEDDING_SCHEMA
    )
    neighbors_df = find_nearest_neighbors(
        embeddings_df, embeddings_df, 2, block_values=8 * 100
    )
    distances = -values @ values.T
    np.fill_diagonal(distances, distances.max() + 1)
    assert [row.vec_id for row in sorted(neighbors_df.collect())] == np.argsort(
        distances, stable=True
    )[:, :2].ravel().tolist()
    assert (
        max(max(partition.candidates, partition.queries) for partition in shares) < 150
    )


def test_edge_case_vectors(spark):
    large_value = 2**31 + 1
    rows = [
        (1, [large_value, 1]),
        (1, [0]),
        (2, [large_value]),
        (2, [large_value]),
        (3, []),
        (4, [2**62, 0]),
        (None, [9]),
        (5, None),
    ]
    embeddings_df = make_dataframe(spark, rows, INTEGER_EMBEDDING_SCHEMA)
    neighbors = find_nearest_neighbors(
        embeddings_df.where("vec_id = 1"), embeddings_df, 5
    ).collect()
    assert sorted(map(tuple, neighbors)) == [
        (1, 1, 2, large_value**2),
        (1, 2, 2, large_value**2),
        (1, 3, 3, 0),
    ]


def test_empty_tables(spark):
    empty_df = make_dataframe(spark, [], INTEGER_EMBEDDING_SCHEMA)
    single_row_df = make_dataframe(spark, [(1, [1])], INTEGER_EMBEDDING_SCHEMA)
    assert all(
        find_nearest_neighbors(*inputs, 2).isEmpty()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


def test_lower_bounds_tighten_and_prune_candidates():
    values = np.random.default_rng(2).normal(size=(2000, 64)).cumsum(axis=1)
    levels = [segment_statistics(values, num_segments) for num_segments in (1, 4, 16)]
    distances = [np.square(level - level[0]).sum(axis=1) for level in (*levels, values)]
    assert (np.diff(distances, axis=0) >= -1e-6).all()

    vectors = Vectors.of(np.arange(len(values)), values)
    result = search_top_k(
        vectors, vectors[:1], np.array([-np.inf]), 5, SQUARED_DISTANCE
    )
    assert result.vec_ids.tolist() == np.argsort(distances[-1])[1:6].tolist()
    assert result.survivors < 0.02 * len(values)


@pytest.mark.parametrize("metric", [INNER_PRODUCT, SQUARED_DISTANCE])
def test_tile_search_with_thresholds_ties_and_duplicate_ids_matches_brute_force(metric):
    rng = np.random.default_rng(5)
    for _ in range(200):
        num_rows, dim, k = rng.integers(1, [120, 20, 5])
        ids, values = rng.integers(0, num_rows // 3 + 1, num_rows), rng.integers(
            -1, 2, (num_rows, dim)
        ).cumsum(axis=1)
        vectors = Vectors.of(ids, values)
        thresholds = rng.choice([-np.inf, -9, 0, 9], min(num_rows, 7))
        expected = []
        for query_id, query, threshold in zip(ids, values, thresholds):
            similarities = (
                values @ query
                if metric == INNER_PRODUCT
                else -np.square(values - query).sum(axis=1)
            )
            neighbors = sorted(
                (-similarity, vec_id)
                for similarity, vec_id in zip(similarities, ids)
                if vec_id != query_id and similarity >= threshold
            )[:k]
            expected += [
                (query_id, vec_id, -distance if metric == INNER_PRODUCT else distance)
                for distance, vec_id in neighbors
            ]
        result = search_top_k(vectors, vectors[:7], thresholds, k, metric)
        assert list(zip(result.query_ids, result.vec_ids, result.scores)) == expected
