from itertools import islice

import pytest
import regex
import xxhash
from pyspark.sql.functions import lit

from closecast.llm.spot_signatures import SpotSigs
from closecast.llm.tables import stage
from tests.llm.corpus import (
    TEXT_SCHEMA,
    brute_force_similar_pairs,
    assert_native_plan,
    index_by_id,
    make_duplicate_texts,
    make_dataframe,
    generate_prose,
    smallest_reachable,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "?!",
    "the",
    "the of the",
    "menu home about",
    "Menu, home: ABOUT",
    "menu",
    generate_prose(5, 200_000),
]


def signatures(text: str | None, spots: SpotSigs) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    skip_words = {*spots.anchors, *spots.stop_words}
    window_size = spots.distance * spots.chain

    def build_chain(start: int) -> list[str]:
        content_words = (
            words[i] for i in range(start, len(words)) if words[i] not in skip_words
        )
        return list(
            islice(content_words, spots.distance - 1, window_size, spots.distance)
        )

    def is_anchor(word: str) -> bool:
        is_sampled = (
            xxhash.xxh64(word.encode(), seed=42).intdigest()
            % spots.content_anchor_every
            == 0
        )
        return word in spots.anchors or (word not in skip_words and is_sampled)

    signature_set = {
        (word, *chain)
        for i, word in enumerate(words, 1)
        if is_anchor(word) and (chain := build_chain(i))
    }
    return signature_set or ({tuple(words)} if words else set())


@pytest.mark.parametrize("spots", [SpotSigs(), SpotSigs(distance=2, chain=2)])
def test_signature_sets_match_brute_force(spark, spots):
    texts = dict(enumerate(make_duplicate_texts()[:40] + EDGE_CASE_TEXTS))
    signatures_df = spots.sign(
        make_dataframe(spark, texts.items(), TEXT_SCHEMA).withColumn(
            "fingerprint", lit(0)
        )
    )
    assert_native_plan(signatures_df)
    actual = index_by_id(signatures_df)
    expected = {doc_id: signatures(text, spots) for doc_id, text in texts.items()}
    for a in texts:
        for b in texts:
            assert len({*actual[a]["signatures"]} & {*actual[b]["signatures"]}) == len(
                expected[a] & expected[b]
            )
            assert (actual[a]["fingerprint"] == actual[b]["fingerprint"]) == (
                expected[a] == expected[b]
            )


def test_page_boilerplate_does_not_affect_similarity(spark):
    article = "The council has approved a new harbour bridge design yesterday evening"
    rows = [
        (article, f"Home | News | Sport | {article} | Login | Imprint"),
        (article, "The end is near"),
        (None, ""),
    ]
    pairs_df = make_dataframe(spark, rows, "text string, other string")
    spots = SpotSigs()
    comparisons = spots.compare(
        spots.sign(pairs_df), "other", spots.signatures("other")
    ).collect()
    actual = [
        (row.near_other, row.matches_other, row.fingerprint == row.other_fingerprint)
        for row in comparisons
    ]
    assert actual == [(1, True, True), (0, False, False), (1, True, True)]


@pytest.mark.parametrize("repeats", [1, 30])
def test_shared_footer_does_not_make_long_texts_duplicates(spark, repeats):
    # Synthetic word lists whose only predefined anchor is in a shared footer line.
    def make_word_list(prefix: str, length: int) -> str:
        return (
            " ".join(f"{prefix}{n}" for n in range(length))
            + "\nText is licensed under CC" * repeats
        )

    texts = [
        make_word_list("red", 300),
        make_word_list("blue", 250),
        make_word_list("red", 290),
    ]
    spots = SpotSigs()
    actual = index_by_id(
        spots.classes(
            stage(
                spots.sign(make_dataframe(spark, list(enumerate(texts)), TEXT_SCHEMA)),
                "signed",
            )
        )
    )
    assert len({row["fingerprint"] for row in actual.values()}) == 3
    assert [actual[doc_id]["class_id"] for doc_id in range(3)] == [0, 1, 0]


def test_word_insertion_changes_only_nearby_signatures(spark):
    # Synthetic word lists with varying anchor density.
    word_lists = [
        [f"w{n}" if n % anchor_interval else "the" for n in range(1, 201)]
        for anchor_interval in (4, 10, 19, 20, 21, 40, 201)
    ]
    edit_pairs = [
        (words, [*words[:i], new_word, *words[i:]])
        for words in word_lists
        for new_word in ("the", "w0")
        for i in (90, 200)
    ]
    pairs_df = make_dataframe(
        spark,
        [tuple(map(" ".join, pair)) for pair in edit_pairs],
        "text string, other string",
    )
    spots = SpotSigs()
    for row in spots.compare(
        spots.sign(pairs_df), "other", spots.signatures("other")
    ).collect():
        assert (
            len({*row.signatures} - {*row.other_signatures}) <= spots.chain
            and row.near_other > 0.75
        )


def test_clusters_match_brute_force(spark):
    spots = SpotSigs()
    words = generate_prose(9, 600).split(" ")
    texts = dict(
        enumerate(
            make_duplicate_texts()
            + EDGE_CASE_TEXTS
            + [" ".join(words[:n]) for n in (90, 110, 135, 300, 380, 600)]
        )
    )
    signature_sets = {doc_id: signatures(text, spots) for doc_id, text in texts.items()}
    docs = make_dataframe(
        spark, [*texts.items(), (0, texts[0]), (None, texts[1])], TEXT_SCHEMA
    )
    signatures_df = stage(
        spots.sign(docs)
        .drop("text")
        .withColumns({"size": lit(3), "class_id": lit(-1)}),
        "signed",
    )
    rows = spots.classes(signatures_df).collect()

    roots = smallest_reachable(
        signature_sets, brute_force_similar_pairs(signature_sets, 75)
    )
    assert {row.doc_id: row.class_id for row in rows} == {**roots, None: roots[1]}
    assert len(rows) == len(texts) + 2 and {row["size"] for row in rows} == {3}
    partitions = {row.doc_id: row.length_partition for row in rows}
    assert {
        abs(partitions[a] - partitions[b])
        for a, b in brute_force_similar_pairs(signature_sets, 75)
    } == {0, 1}


def test_empty_table(spark):
    assert (
        SpotSigs()
        .classes(SpotSigs().sign(make_dataframe(spark, [], TEXT_SCHEMA)))
        .isEmpty()
    )
