"""Correctness and scaling tests for the shared set similarity join on large near-duplicate clusters."""

import math
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, col, transform, xxhash64

from closecast.llm import open_buckets, set_join
from closecast.llm.jaccard_join import shingle_join
from closecast.llm.open_buckets import CandidateBuckets
from closecast.llm.prefix_index import JoinStrategy, PrefixIndex, JaccardThreshold
from closecast.llm.set_join import SetSimilarityJoin
from closecast.llm.spot_signatures import SpotSigs
from closecast.llm.tables import stage
from tests.llm.corpus import (
    TEXT_SCHEMA,
    brute_force_similar_pairs,
    index_by_id,
    replace_random_words,
    make_dataframe,
    generate_prose,
    smallest_reachable,
)

JOINS = {
    "shingles": shingle_join,
    "spots": lambda docs: SpotSigs().join(
        stage(SpotSigs().sign(docs).drop("text"), "signed")
    ),
}


def build_set_join(
    spark, sets: dict[int, set[int]], threshold: float, num_orderings: int
) -> SetSimilarityJoin:
    sets_df = make_dataframe(
        spark,
        zip(sets, map(sorted, sets.values())),
        "doc_id bigint, content array<bigint>",
    )
    strategy = JoinStrategy(
        JaccardThreshold(threshold),
        tokens=lambda content: transform(content, lambda token: xxhash64(token)),
        buckets=lambda token, size: array(token),
        orders=num_orderings,
    )
    return SetSimilarityJoin(
        sets_df.withColumn("key", col("content").cast("string")), strategy
    )


@pytest.mark.parametrize(("percent", "orders"), [(75, 3), (50, 1), (90, 2)])
def test_overlapping_clusters_match_brute_force(spark, monkeypatch, percent, orders):
    monkeypatch.setattr(open_buckets, "CELL_MEMBERS", 4)
    monkeypatch.setattr(set_join, "FIRST_REACH", 2)
    rng, sets = random.Random(percent), {}
    for size in (4, 9, 20, 20, 60, 300):
        variants = [set(rng.sample(range(2 * size), size))]
        for _ in range(150):
            parent = rng.choice(variants[: rng.choice([1, 3, 150])])
            edit_limit = size * (100 - percent) // 100 + 2
            retained_tokens = rng.sample(
                sorted(parent), max(len(parent) - rng.randrange(edit_limit), 0)
            )
            variants.append(
                {
                    *retained_tokens,
                    *rng.choices(range(12 * size), k=rng.randrange(edit_limit)),
                }
            )
        sets |= dict(enumerate(variants[1:], len(sets)))
    expected = smallest_reachable(sets, brute_force_similar_pairs(sets, percent))
    assert 20 < len(set(expected.values())) < 800
    assert (
        index_by_id(
            build_set_join(spark, sets, percent / 100, orders).classes(),
            lambda row: row["class_id"],
        )
        == expected
    )


def measure_join_cost(spark, method: str, texts: list[str]) -> tuple[int, Counter]:
    """Return the join cost (bucket join output rows plus pairs whose sets are shuffled) and the cluster sizes."""
    row_counts = []
    original_meetings = CandidateBuckets.meetings
    original_with_forms = PrefixIndex.with_forms

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    docs = make_dataframe(spark, enumerate(texts), TEXT_SCHEMA)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            CandidateBuckets,
            "meetings",
            lambda *args: record_row_count(original_meetings(*args)),
        )
        patch.setattr(
            PrefixIndex,
            "with_forms",
            lambda index, pairs: original_with_forms(index, record_row_count(pairs)),
        )
        cluster_sizes = Counter(
            index_by_id(
                JOINS[method](docs).classes(), lambda row: row["class_id"]
            ).values()
        )
    return sum(row_counts), cluster_sizes


@pytest.mark.parametrize("method", JOINS)
def test_join_cost_scales_near_linearly_with_cluster_size(spark, method):
    def make_near_duplicate(seed: int) -> str:
        edit_positions = random.Random(seed).sample(range(len(words)), 1 + seed % 9)
        return " ".join(
            f"own{seed}" * (i % 3 > 0) if i in edit_positions else word
            for i, word in enumerate(words)
        )

    words = generate_prose(1, 200).split()
    (small_cost, _), (large_cost, cluster_sizes) = (
        measure_join_cost(spark, method, list(map(make_near_duplicate, range(n))))
        for n in (1000, 4000)
    )
    assert max(cluster_sizes.values()) > 2000 and len(cluster_sizes) > 100
    assert small_cost < 3 * 1000 and math.log(large_cost / small_cost, 4) < 1.3


def test_join_cost_per_document_is_bounded_with_shared_edits(spark):
    text = generate_prose(1, 200)
    cost, cluster_sizes = measure_join_cost(
        spark,
        "shingles",
        [replace_random_words(text, n, 1 + n % 14) for n in range(4000)],
    )
    assert len(cluster_sizes) > 2000 and cost < 3 * 4000


def test_each_additional_token_ordering_prunes_candidates_before_shuffle(
    spark, monkeypatch
):
    candidate_counts = []
    original_similar = PrefixIndex.similar

    def record_candidate_counts(index: PrefixIndex, pairs):
        index_variants = (
            replace(index, method=replace(index.method, orders=num_orderings))
            for num_orderings in (1, 2, 3)
        )
        candidate_counts.extend(
            variant.sifted(pairs).count() for variant in index_variants
        )
        return original_similar(index, pairs)

    monkeypatch.setattr(PrefixIndex, "similar", record_candidate_counts)
    # Clusters of three sets with noise tokens. Sets this large saturate their sketches, so the sketch filter passes all pairs.
    rng = random.Random(0)
    sets = {
        n: {*range(n // 3 * 1500, (n // 3 + 1) * 1500), *rng.sample(range(-900, 0), 20)}
        for n in range(90)
    }
    pairs_df = (
        build_set_join(spark, sets, 0.75, 3).pairs().select("left_id", "right_id")
    )
    assert set(pairs_df.collect()) == brute_force_similar_pairs(sets, 75)
    assert (
        0.8 * candidate_counts[0] > candidate_counts[1]
        and 0.8 * candidate_counts[1] > candidate_counts[2] >= 90
    )
