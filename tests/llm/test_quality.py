import math
import re
import zlib
from bisect import bisect
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from closecast.llm import jobs
from closecast.llm.nbsvm import dual_coordinate_descent, log_count_ratios
from closecast.llm.quality import (
    TrainingConfig,
    filter_by_quality,
    extract_ngram_features,
    train_classifier,
    with_quality_score,
)
from tests.llm.corpus import TEXT_SCHEMA, index_by_id, make_dataframe, generate_prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted prose to use as a low-quality example."""
    words = generate_prose(seed, 60).split()
    return ["### ".join(words), " ".join(words).upper(), f"{words[1]} " * 60][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_corrupted_text(n) if n % 4 == 0 else generate_prose(n, 60))
        for n in range(200)
    ] + [(200, None), (201, generate_corrupted_text(201))]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] * 2 + [
        (201, 1),
        (201, 0),
        (200, None),
        (None, 1),
        (999, 0),
    ]
    return train_classifier(
        make_dataframe(spark, texts, TEXT_SCHEMA).withColumn("quality", lit(1)),
        make_dataframe(spark, labels, LABEL_SCHEMA),
    )


def plain_features(text: str) -> set:
    tokens = re.findall(
        rb"[A-Za-z0-9\x80-\xff]+|\n+|[^A-Za-z0-9\x80-\xff\s]+", text.encode()
    )
    lowercase_tokens = [token.lower() for token in tokens]

    def get_token_shape(token: bytes, prev_token: bytes | None) -> object:
        if not (token[:1].isalnum() or token[0] > 127):
            return token
        boundary_flags = tuple(
            (char.isupper(), char.isdigit()) for char in (token[:1], token[-1:])
        )
        return (
            boundary_flags,
            token.lower() == prev_token,
            bisect([3, 5, 8, 12], len(token)),
        )

    def build_ngrams(items: list, max_n: int) -> set:
        return {
            tuple(items[i : i + n])
            for n in range(1, max_n + 1)
            for i in range(len(items) - n + 1)
        }

    shapes = list(map(get_token_shape, tokens, [None, *lowercase_tokens]))
    return (
        {(len(tokens) + 1).bit_length()}
        | build_ngrams(lowercase_tokens, 2)
        | build_ngrams(shapes, 3)
    )


def test_features_and_scores_match_reference_implementation(spark, model):
    texts = [
        "",
        "a",
        "Go go GO!\n\nx9, 12 é-Internationalisation",
        "?!",
        generate_prose(1, 20),
        generate_prose(1, 26),
        generate_corrupted_text(3)[:90],
    ]
    hashed_features = [
        set(
            extract_ngram_features(text.encode(), np.array([0, len(text.encode())]))[
                0
            ].tolist()
        )
        for text in texts
    ]
    reference_features = list(map(plain_features, texts))
    assert [len(a & b) for a in hashed_features for b in hashed_features] == [
        len(a & b) for a in reference_features for b in reference_features
    ]

    def reference_score(features: set[int]) -> float:
        scaled = {index: float(model.ratios[index]) for index in features}
        norm = math.hypot(*scaled.values()) or 1
        return 1 / (
            1
            + math.exp(
                -model.bias
                - sum(
                    model.weights[index] * value / norm
                    for index, value in scaled.items()
                )
            )
        )

    scores = with_quality_score(
        make_dataframe(spark, enumerate(texts), TEXT_SCHEMA), model
    ).collect()
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference_score, hashed_features)), abs=1e-5
    )


def test_log_count_ratios():
    rows = [np.array(row) for row in ([0, 1], [0, 2], [1], [1, 3])]
    ratios = log_count_ratios(rows, np.array([True, True, False, False]), 5)
    assert ratios == pytest.approx(
        [np.log((3 / 5) / (1 / 4)), np.log((2 / 5) / (3 / 4)), 0, 0, 0]
    )


def test_coordinate_descent_closes_duality_gap():
    rng, cost = np.random.default_rng(0), 0.7
    rows = [np.flatnonzero(rng.random(30) < 0.3) for _ in range(150)] + [
        np.array([], int)
    ]
    is_positive = np.array([(row < 10).sum() + rng.normal() > 3 for row in rows])
    hyperplane, duals = dual_coordinate_descent(
        rows, is_positive, log_count_ratios(rows, is_positive, 30), cost, tolerance=1e-5
    )
    margins = hyperplane.margins(
        np.concatenate(rows), np.array([len(row) for row in rows])
    )
    l2_penalty = (hyperplane.weights @ hyperplane.weights + hyperplane.bias**2) / 2
    hinge_loss = np.maximum(0, 1 - np.where(is_positive, 1, -1) * margins).sum()
    assert 0 <= duals.min() and duals.max() <= cost
    assert l2_penalty + cost * hinge_loss == pytest.approx(
        duals.sum() - l2_penalty, rel=1e-4
    )


def test_filter_generalizes_to_unseen_texts(spark, model):
    rows = [
        (n, generate_corrupted_text(n) if n % 2 else generate_prose(n, 60))
        for n in range(1000, 1100)
    ]
    docs = make_dataframe(spark, rows + rows[:1], TEXT_SCHEMA).withColumns(
        {"score": lit(-1), "row": lit(2)}
    )
    assert list(map(tuple, filter_by_quality(docs, model).collect())) == [
        (*row, -1, 2) for row in rows[::2] + rows[:1]
    ]


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    long_text = generate_prose(1, 150_000)
    texts = [
        None,
        "",
        "word",
        "word",
        "word",
        long_text,
        f"{long_text} {generate_corrupted_text(3)}",
    ]
    scores = index_by_id(
        with_quality_score(
            make_dataframe(spark, enumerate(texts), TEXT_SCHEMA).coalesce(1), model
        ),
        lambda row: row["score"],
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[0] == scores[1]
        and scores[2] == scores[3] == scores[4]
        and scores[6] < scores[5]
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = pq.read_table(Path(sample_dir) / "labels.parquet").to_pylist()
    predictions = index_by_id(jobs.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, row in predictions.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.3) for row in predictions.values()
    )
    is_correct = [
        predictions[row["doc_id"]]["predicted"] == row["quality"]
        for row in labels
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert np.mean(is_correct) >= 0.95


def test_held_out_labels_are_excluded_from_training(spark):
    docs = make_dataframe(
        spark, [(n, generate_prose(n, 30)) for n in range(60)], TEXT_SCHEMA
    )
    held_out_labels = [
        (n, 0) for n in range(60) if zlib.crc32(str(n).encode()) % 5 == 0
    ]
    scored_df = with_quality_score(
        docs,
        jobs.train_quality_model(
            docs, make_dataframe(spark, held_out_labels, LABEL_SCHEMA)
        ),
    )
    assert {row.score for row in scored_df.collect()} == {0.5}


def test_single_class_training_respects_max_rows(spark):
    docs = make_dataframe(
        spark, [(n, generate_prose(n, 30)) for n in range(60)], TEXT_SCHEMA
    )
    model = train_classifier(
        docs,
        make_dataframe(spark, [(n, 1) for n in range(60)], LABEL_SCHEMA),
        TrainingConfig(max_rows=8),
    )
    scores = [row.score for row in with_quality_score(docs, model).collect()]
    assert scores == pytest.approx([9 / 10] * 60, abs=0.05)


def test_empty_tables(spark):
    docs = make_dataframe(spark, [], TEXT_SCHEMA)
    assert filter_by_quality(
        docs, train_classifier(docs, make_dataframe(spark, [], LABEL_SCHEMA))
    ).isEmpty()
