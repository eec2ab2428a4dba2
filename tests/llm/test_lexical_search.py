import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, lit, when

from closecast.llm import jobs, jobs_sql, lexical_search
from closecast.llm.lexical_search import Bm25, LexicalIndex
from closecast.llm.range_maxima import ImpactLists
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_duplicate_texts,
    make_dataframe,
    generate_prose,
    run_sql,
)
from tests.support import assert_same_rows

QUERY_SCHEMA = "query_id bigint, text string"
EDGE_CASE_TEXTS = [None, "", "?! _", "Café_au-LAIT", "CAFÉ au lait\x00😀"]
EDGE_CASE_TEXTS += ["x1 " * 70_000, "w" * 100_000, generate_prose(5, 60_000)]


def count_terms(text: str | None) -> Counter:
    return Counter(regex.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_ranking(
    docs: list[tuple], queries: list[tuple], k: int, k1: int = 8, b: int = 75
) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, term_freqs)
        for doc_id, text in docs
        if (term_freqs := count_terms(text)) and doc_id is not None
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)

    def score(query: Counter, term_freqs: Counter) -> int:
        length_norm = (
            100 - b + b * term_freqs.total() * len(doc_term_freqs) // total_terms
        )
        return sum(
            query[term]
            * math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query.keys() & term_freqs.keys()
        )

    results = []
    for query_id, query in (
        (query_id, count_terms(text)) for query_id, text in queries
    ):
        top_k = sorted(
            (-score(query, term_freqs), doc_id) for doc_id, term_freqs in doc_term_freqs
        )[:k]
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return results


def test_job_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "documents benchmark", jobs_sql.BM25_TOP_K_SQL)
    assert_same_rows(jobs.benchmark_matches(spark, sample_dir), expected)


def test_matches_brute_force_with_many_shards_and_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 2000)
    docs = [
        (n * 37 % 401 - 200, text)
        for n, text in enumerate(make_duplicate_texts() * 2 + EDGE_CASE_TEXTS)
    ]
    docs += [docs[0], (docs[1][0], "ba ba ke"), (None, "ba ke lo")]
    queries = list(
        enumerate(
            [
                *make_duplicate_texts()[:12],
                *EDGE_CASE_TEXTS,
                "the",
                "the THE ba",
                "absent",
            ]
        )
    )
    conflicting_columns = {name: lit(1) for name in ("term", "shard", "score", "count")}
    LexicalIndex.build(
        make_dataframe(spark, docs, TEXT_SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(3),
        str(tmp_path),
    )

    index = LexicalIndex.load(spark, str(tmp_path))
    queries_df = make_dataframe(
        spark, [*queries, queries[0], (None, "ba")], QUERY_SCHEMA
    ).withColumns(conflicting_columns)
    assert sorted(
        map(tuple, index.search(queries_df, 7).collect())
    ) == reference_bm25_ranking(docs, queries, 7)
    assert sorted(
        map(tuple, index.search(queries_df, 500, Bm25(12, 0)).collect())
    ) == reference_bm25_ranking(docs, queries, 500, 12, 0)


def test_separately_indexed_batches_rank_as_one_corpus(spark, tmp_path):
    docs = list(enumerate(make_duplicate_texts()))
    queries = list(enumerate(make_duplicate_texts()[:5]))
    batches = {
        f"{tmp_path}/{i}": batch
        for i, batch in enumerate([docs[::2], [], docs[1::2], docs[:1]])
    }
    for path, batch in batches.items():
        LexicalIndex.build(make_dataframe(spark, batch, TEXT_SCHEMA), path)
    result_df = LexicalIndex.load(spark, *batches).search(
        make_dataframe(spark, queries, QUERY_SCHEMA), 7
    )
    assert sorted(map(tuple, result_df.collect())) == reference_bm25_ranking(
        docs + docs[:1], queries, 7
    )


def test_merges_texts_with_same_query_id(spark):
    docs = [(1, "red"), (2, "red green"), (3, "blue")]
    result_df = LexicalIndex.build(make_dataframe(spark, docs, TEXT_SCHEMA)).search(
        make_dataframe(spark, [(1, "red"), (1, "green")], QUERY_SCHEMA), 5
    )
    assert sorted(map(tuple, result_df.collect())) == reference_bm25_ranking(
        docs, [(1, "red green")], 5
    )


def test_document_count_exceeds_shard_capacity(spark):
    text = when(col("id") % 20_000 == 5534, "common rare").otherwise("common")
    docs_df = spark.range(70_000, numPartitions=1).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    result_df = LexicalIndex.build(docs_df).search(
        make_dataframe(spark, [(1, "rare common"), (2, "common")], QUERY_SCHEMA), 9
    )
    assert sorted(result_df.select("query_id", "doc_id").collect()) == [
        (1, 5534 + 20_000 * n) for n in range(4)
    ]


def test_empty_tables(spark):
    no_rows, one_row = [], [(1, "word")]
    for docs, queries in [
        (no_rows, one_row),
        (one_row, no_rows),
        ([(1, None)], one_row),
    ]:
        assert (
            LexicalIndex.build(make_dataframe(spark, docs, TEXT_SCHEMA))
            .search(make_dataframe(spark, queries, QUERY_SCHEMA), 3)
            .isEmpty()
        )


def test_range_maxima_match_linear_scan_for_all_ranges():
    sizes = np.array([37, 16, 16, 5, 2, 1])
    doc_indices = np.concatenate([np.arange(size) for size in sizes])
    impacts = np.random.default_rng(0).integers(1, 30, len(doc_indices))
    impact_lists = ImpactLists(np.arange(37), sizes, doc_indices, impacts)
    for offset, size in zip(sizes.cumsum() - sizes, sizes):
        left, right = offset + np.array(np.triu_indices(size + 1))
        maxima, argmax = impact_lists.maxima(left, right)
        assert maxima.tolist() == [
            impacts[low:high].max(initial=0) for low, high in zip(left, right)
        ]
        argmax = offset + argmax[left < right]
        non_empty = left < right
        assert (impacts[argmax] == maxima[non_empty]).all() and (
            (left[non_empty] <= argmax) & (argmax < right[non_empty])
        ).all()


@pytest.mark.parametrize("levels", [1, 1000])
def test_score_bounds_prune_most_documents(levels):
    rng = np.random.default_rng(1)
    sizes = np.array([20_000, 4000, 300, 40])
    weights = np.array([1, 9, 40, 70])
    dense_impacts = np.zeros((4, 20_000), np.int64)
    for row, size in zip(dense_impacts, sizes):
        row[rng.choice(20_000, size, replace=False)] = 1000 + rng.integers(
            levels, size=size
        )
    impact_lists = ImpactLists(
        np.arange(20_000),
        sizes,
        dense_impacts.nonzero()[1],
        dense_impacts[dense_impacts > 0],
    )
    top_k = impact_lists.search(np.arange(4), weights, 5)
    assert (
        top_k.doc_ids.tolist()
        == np.argsort(-(weights @ dense_impacts), stable=True)[:5].tolist()
    )
    assert top_k.scored < 200
