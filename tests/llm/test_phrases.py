import random
from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from closecast.llm import jobs, jobs_sql, phrase_candidates, phrases
from closecast.llm.double_array import DoubleArray
from tests.llm.corpus import (
    make_duplicate_texts,
    make_dataframe,
    generate_prose,
    run_sql,
)
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "lang string, text string"
FREQUENT_PHRASE_SCHEMA = "lang string, phrase string, count bigint, lang_words bigint"
EDGE_CASE_TEXTS = [
    None,
    "",
    " . ",
    "Ha ha HA\tha  ha ha ha",
    "new\nyork, new york; New York!",
]
EDGE_CASE_TEXTS += ["É é\xa0x 😀 ￮", "w" * 9000]


def count_ngrams(docs: list[tuple], max_words: int = 5) -> Counter:
    counts = Counter()
    for lang, text in docs:
        for segment in regex.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = regex.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                ngrams = (
                    tuple(words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in ngrams
                )
    return counts


def reference_collocations(
    counts: Counter, min_count: int, top_k: int, subsumption_percent: int
) -> list[tuple]:
    ranked = []
    for lang in {lang for lang, _ in counts}:
        lang_counts = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        total_words, rows = (
            sum(count for phrase, count in lang_counts.items() if len(phrase) == 1),
            [],
        )
        padded_counts = {
            f" {' '.join(phrase)} ": count
            for phrase, count in lang_counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        for text, count in padded_counts.items():
            if not any(
                text in longer != text
                and 100 * longer_count >= subsumption_percent * count
                for longer, longer_count in padded_counts.items()
            ):
                phrase = tuple(text[1:-1].split(" "))
                split_counts = [
                    (lang_counts[phrase[:split]], lang_counts[phrase[split:]])
                    for split in range(1, len(phrase))
                ]
                left_count, right_count = min(
                    split_counts,
                    key=lambda pair: 1000 * count * total_words // (pair[0] * pair[1]),
                )
                rows.append(
                    (
                        text[1:-1],
                        count,
                        left_count,
                        right_count,
                        total_words,
                        1000 * count * total_words // (left_count * right_count),
                    )
                )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(rows[:top_k], 1)]
    return sorted(ranked)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (rng.choice(["en", "en", "de", "", None, "und"]), text)
        for text in make_duplicate_texts() + EDGE_CASE_TEXTS * 14
    ]
    return [*rows, ("long", generate_prose(5, 40_000)), ("wordless", None)]


def test_job_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "documents", jobs_sql.TOP_PHRASES_SQL)
    assert expected.num_rows > 10
    assert_same_rows(jobs.collocations(spark, sample_dir), expected)


def test_matches_brute_force_with_many_shards_bucket_ranges_and_tries(
    spark, docs, monkeypatch
):
    monkeypatch.setattr(phrase_candidates, "SHARD_BYTES", 30_000)
    monkeypatch.setattr(phrase_candidates, "MAX_BUCKETS", 2**15)
    monkeypatch.setattr(phrase_candidates, "RANGE_BUCKETS", 2**13)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 1500)
    docs_df = make_dataframe(spark, docs, DOCUMENT_SCHEMA).withColumns(
        {name: lit(1) for name in ("phrase", "count", "words")}
    )
    frequent_df = phrases.frequent_phrases(docs_df.repartition(3), 4)
    counts = count_ngrams(docs)
    expected = [
        (lang, " ".join(phrase), count)
        for (lang, phrase), count in counts.items()
        if count >= 4
    ]
    assert (
        sorted(row[:3] for row in frequent_df.collect()) == sorted(expected)
        and len(expected) > 3000
    )

    for top_k, subsumption_percent in [(2000, 100), (7, 80)]:
        ranked_df = phrases.rank(frequent_df, top_k, subsumption_percent)
        result_df = ranked_df.select(
            "lang",
            "rank",
            "phrase",
            "count",
            "left_count",
            "right_count",
            "lang_words",
            "score",
        )
        assert sorted(map(tuple, result_df.collect())) == reference_collocations(
            counts, 4, top_k, subsumption_percent
        )


def test_candidates_include_all_frequent_phrases_with_few_false_positives(spark, docs):
    shards = phrase_candidates.encode_shards(
        make_dataframe(spark, docs, DOCUMENT_SCHEMA)
    )
    counts = count_ngrams(docs, 3)
    candidate_rows = phrase_candidates.find_candidate_phrases(shards, 9, 3).collect()
    candidates = {(lang, tuple(text.split(" "))) for lang, text in candidate_rows}
    frequent = {phrase for phrase, count in counts.items() if count >= 9}
    assert frequent < candidates < set(counts) and len(candidates) < 1.5 * len(frequent)


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 10**15 + 7
    count = 10**13 + 1
    left_count = 3 * 10**13 + 11
    right_count = 10**14 + 3
    frequent_df = make_dataframe(
        spark,
        [
            ("en", "a b", count, total_words),
            ("en", "a", left_count, total_words),
            ("en", "b", right_count, total_words),
        ],
        FREQUENT_PHRASE_SCHEMA,
    )
    assert [row.score for row in phrases.score(frequent_df).collect()] == [
        1000 * count * total_words // (left_count * right_count)
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "too rare")]])
def test_returns_empty_when_no_phrase_is_frequent(spark, rows):
    assert phrases.rank(
        phrases.frequent_phrases(
            make_dataframe(spark, rows, DOCUMENT_SCHEMA), 2, max_words=2
        ),
        5,
    ).isEmpty()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-4, 4), min_size=1, max_size=4).map(tuple),
        min_size=1,
        unique=True,
    ),
    st.lists(st.lists(st.integers(-5, 5), min_size=1)),
)
def test_trie_counts_match_linear_scan(patterns, segments):
    trie = DoubleArray.of(
        np.concatenate(patterns), np.array([len(phrase) for phrase in patterns])
    )
    codes = np.array([key + 5 for segment in segments for key in segment], int)
    is_continuation = np.array(
        [*(i > 0 for segment in segments for i in range(len(segment))), False]
    )
    suffixes = [tuple(segment[i:]) for segment in segments for i in range(len(segment))]
    expected = [
        sum(suffix[: len(phrase)] == phrase for suffix in suffixes)
        for phrase in patterns
    ]
    assert trie.count(np.arange(-5, 6), codes, is_continuation).tolist() == expected


def test_large_trie_is_dense():
    pairs = np.unique(
        np.random.default_rng(0).zipf(1.2, size=(200_000, 2)) % 20_000, axis=0
    )
    trie = DoubleArray.of(pairs.ravel() * 7919 % 20_011, np.full(len(pairs), 2))
    assert (
        len(set(trie.accepting.tolist())) == len(pairs)
        and (trie.check >= 0).mean() > 0.3
    )
