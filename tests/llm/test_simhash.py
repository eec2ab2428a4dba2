import random
from itertools import combinations

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, size, xxhash64

from closecast.llm import jobs, simhash
from closecast.llm.components import compute_spanning_forest
from closecast.llm.simhash import SimHash
from closecast.llm.tables import stage
from tests.llm.corpus import (
    TEXT_SCHEMA,
    index_by_id,
    make_duplicate_texts,
    replace_random_words,
    make_dataframe,
    generate_prose,
    smallest_reachable,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "one two",
    "ONE\x0btwo ",
    "a b c d",
    "École",
    "école",
    "a\xa0b\x1fc",
]
EDGE_CASE_TEXTS += [
    "x " * 50,
    "w" * 100_000,
    generate_prose(7, 70_000),
    generate_prose(7, 70_000) + " and a different end",
]


def fingerprint(text: str | None, width: int = 3) -> int:
    words = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def classes(
    texts: dict[int, str | None], width: int = 3, radius: int = 2
) -> dict[int, tuple[int, int]]:
    fingerprints = {doc_id: fingerprint(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return {
        doc_id: (fingerprints[doc_id], root)
        for doc_id, root in smallest_reachable(fingerprints, edges).items()
    }


def to_signed_int64_rows(values: list[int]) -> list[tuple[int]]:
    return [(value - 2**64 * (value >= 2**63),) for value in values]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 5)
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 40)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_documents):
    expected = classes({row["doc_id"]: row["text"] for row in sample_documents})
    actual = index_by_id(
        jobs.simhash_classes(spark, sample_dir),
        lambda row: (row["fingerprint"], row["component_id"]),
    )
    assert actual == {
        doc_id: (f"{bits:016x}", root) for doc_id, (bits, root) in expected.items()
    }


@pytest.mark.usefixtures("small_tiles")
@pytest.mark.parametrize(("width", "radius"), [(3, 2), (1, 6), (2, 0)])
def test_clusters_match_brute_force(spark, width, radius):
    texts = (
        make_duplicate_texts()
        + EDGE_CASE_TEXTS
        + [replace_random_words(generate_prose(4, 900), seed, 2) for seed in range(60)]
    )
    texts = {7 * i - 100: text for i, text in enumerate(texts)}
    docs = make_dataframe(spark, texts.items(), TEXT_SCHEMA).withColumns(
        {name: lit(1) for name in ("fingerprint", "root")}
    )
    actual = index_by_id(
        SimHash(width, radius).classes(docs),
        lambda row: (row["fingerprint"] % 2**64, row["class_id"]),
    )
    assert actual == classes(texts, width, radius)


@pytest.mark.usefixtures("small_tiles")
def test_finds_edges_in_dense_clusters_and_across_sign_bit(spark):
    rng, values = random.Random(0), {0, 1, 2**63, 2**64 - 1, 2**63 - 1, 2**63 - 2}
    for center in (rng.getrandbits(64) for _ in range(3)):
        noisy_bits = rng.sample(range(64), 9)
        values |= {
            center ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.4)
            for _ in range(90)
        }
    signed_values = sorted(value for (value,) in to_signed_int64_rows(values))
    expected = [
        (a, b, distance)
        for a, b in combinations(signed_values, 2)
        if (distance := ((a ^ b) % 2**64).bit_count()) <= 2
    ]
    edges_df = SimHash().links(
        make_dataframe(
            spark, [*to_signed_int64_rows(values) * 2, (None,)], "fingerprint bigint"
        )
    )
    assert sorted(map(tuple, edges_df.collect())) == expected


def test_comparisons_scale_near_linearly_with_fingerprint_count(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 500)

    def count_comparisons(num_fingerprints: int) -> int:
        pairs_df = SimHash().tile_pairs(
            stage(
                spark.range(num_fingerprints).select(
                    xxhash64("id").alias("fingerprint")
                ),
                "bits",
            )
        )
        popcount_diff = F.abs(bit_count(col("left")[0]) - bit_count(col("right")[0]))
        total, max_popcount_diff = pairs_df.agg(
            F.sum(size("left") * size("right")), F.max(popcount_diff)
        ).first()
        assert max_popcount_diff == 2
        return total

    assert count_comparisons(8000) < 4.4 * count_comparisons(2000)


def test_new_batch_of_stored_fingerprints_merges_existing_clusters(spark):
    existing_rows = [(5, 0b1111 << 8), (3, 0b11111111 << 8), (8, 1), (9, -1)]
    new_rows = [(7, 0b111111 << 8), (6, None), (9, -1)]
    stored_df = make_dataframe(
        spark, existing_rows + new_rows, "doc_id bigint, fingerprint bigint"
    ).withColumn("class_id", lit(0))
    clusters_df = SimHash().classes_of(stored_df).select("doc_id", "class_id")
    assert sorted(clusters_df.collect()) == [
        (3, 3),
        (5, 3),
        (6, 6),
        (7, 3),
        (8, 6),
        (9, 9),
        (9, 9),
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_prose(1, 80)
    other_text = generate_prose(2, 80)
    rows = [
        (3, text),
        (2, text.upper().replace("É", "é").replace("Ö", "ö")),
        (None, text),
        (None, other_text),
    ]
    docs = make_dataframe(
        spark, [*rows, rows[1], (8, None), (9, "")], TEXT_SCHEMA
    ).withColumns({"row": lit(4), "number": lit(5)})
    deduplicated_rows = sorted(
        map(tuple, SimHash().drop_near_duplicates(docs).collect()), key=str
    )
    assert deduplicated_rows == [
        (*row, 4, 5) for row in [rows[1], (8, None), (None, other_text)]
    ]


def test_empty_table(spark):
    assert SimHash().classes(make_dataframe(spark, [], TEXT_SCHEMA)).isEmpty()


def test_spanning_forest_preserves_connected_components():
    src, dst = np.random.default_rng(0).integers(-300, 300, size=(2, 400))
    roots = smallest_reachable({*src, *dst}, zip(src, dst))
    assert dict(zip(*compute_spanning_forest(src, dst))) == {
        node: root for node, root in roots.items() if node != root
    }
