import random

import pytest
from pyspark.sql.functions import lit

from closecast.llm import jobs, open_buckets, set_join
from closecast.llm.components import find_connected_components
from closecast.llm.jaccard_join import drop_near_duplicates, shingle_join
from tests.llm.corpus import (
    TEXT_SCHEMA,
    brute_force_similar_pairs,
    index_by_id,
    make_duplicate_texts,
    make_dataframe,
    generate_prose,
    smallest_reachable,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    " \t\n",
    "one two",
    "ONE\ttwo ",
    "one two three",
    "École",
    "école",
    "a b c d e",
    "a b c d e",
    "x " * 50,
    "x " * 9,
    # Jaccard similarity of 3/4 is exactly at the threshold; 2/3 is below it.
    "k l m n o p q",
    "k l m n o p q r",
    "k l m n o p",
    "w" * 100_000 + "1",
    "w" * 100_000 + "2",
    generate_prose(7, 120_000),
    generate_prose(7, 120_000) + " and a different end",
    generate_prose(7, 60_000) + " " + generate_prose(8, 60_000),
]


def extract_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {
        7 * i - 100: text
        for i, text in enumerate(make_duplicate_texts() + EDGE_CASE_TEXTS)
    }


@pytest.fixture(scope="module")
def joined(spark, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(open_buckets, "CELL_MEMBERS", 8)
        patch.setattr(set_join, "FIRST_REACH", 2)
        docs_df = make_dataframe(spark, texts.items(), TEXT_SCHEMA).withColumns(
            {name: lit(1) for name in ("key", "size", "content")}
        )
        yield shingle_join(docs_df.repartition(3))


def test_classes_match_brute_force(joined, texts):
    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    roots = smallest_reachable(shingles, brute_force_similar_pairs(shingles, 75))
    actual = index_by_id(joined.classes(), lambda row: (row["size"], row["class_id"]))
    assert actual == {
        doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles
    }


def test_pairs_and_membership_cover_all_similar_pairs(joined, texts):
    representatives = index_by_id(
        joined.membership(), lambda row: row["representative_id"]
    )
    assert all(
        texts[doc_id] == texts[representative_id] and representative_id <= doc_id
        for doc_id, representative_id in representatives.items()
    )
    shingles = {
        doc_id: extract_shingles(texts[doc_id])
        for doc_id in set(representatives.values())
    }
    expected = {
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in brute_force_similar_pairs(shingles, 75)
    }
    assert sorted(map(tuple, joined.pairs().collect())) == sorted(expected)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_documents):
    shingles = {
        row["doc_id"]: set(map(hash, extract_shingles(row["text"])))
        for row in sample_documents
    }
    roots = smallest_reachable(shingles, brute_force_similar_pairs(shingles, 75))
    actual = index_by_id(
        jobs.near_duplicate_classes(spark, sample_dir),
        lambda row: (row["n_shingles"], row["component_id"]),
    )
    assert actual == {
        doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles
    }


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    text = generate_prose(1, 80)
    other_text = generate_prose(2, 80)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    docs_df = make_dataframe(spark, rows, TEXT_SCHEMA).withColumns(
        {"row": lit("kept"), "identity": lit(5)}
    )
    deduplicated = sorted(map(tuple, drop_near_duplicates(docs_df).collect()), key=str)
    assert deduplicated == [
        (*row, "kept", 5)
        for row in [(2, text + " more"), (8, None), (9, ""), (None, other_text)]
    ]


def test_empty_table(spark):
    assert shingle_join(make_dataframe(spark, [], TEXT_SCHEMA)).classes().isEmpty()


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(60)] + [(5, 5), (1, 0)]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = index_by_id(
        find_connected_components(make_dataframe(spark, edges, "a bigint, b bigint")),
        lambda row: row["root"],
        "node",
    )
    assert actual == {node: root for node, root in roots.items() if node != root}
