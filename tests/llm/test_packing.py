import operator
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit
from tokenizers import Tokenizer

from closecast.cli import main
from closecast.llm import jobs, words
from closecast.llm.__main__ import COMMANDS
from closecast.llm.packing import (
    Limits,
    assemble_sequences,
    tokenize_conversations,
    pack_bins_by_dot_product,
    pack_sequences,
    pack_documents,
)
from closecast.llm.tokens import CachingEncoder, get_default_tokenizer_path
from tests.llm.corpus import TEXT_SCHEMA, make_dataframe, generate_prose

EXAMPLE_SIZE_SCHEMA = "example bigint, length bigint, loss_tokens bigint"
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u2028\u3000éß😀'1.",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def group_by_sequence(pieces: list[dict], limits: Limits) -> list[list[dict]]:
    """Group pieces by sequence, asserting that offsets are contiguous and no sequence exceeds the limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        assert (
            sum(piece["length"] for piece in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(piece["loss_tokens"] for piece in sequence) <= limits.loss_tokens
    return list(sequences.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json, slot_bits=4, pool_ids=200)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_same_token_ids(texts):
        token_ids, counts = encoder.encode(
            *next(words.iter_text_slices(pa.array(texts)))
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected

    assert_same_token_ids()


def test_job_packs_every_token_once_with_little_padding(
    spark, sample_dir, sample_documents, ids_of
):
    pieces = jobs.packed_pieces(spark, sample_dir).toArrow().to_pylist()
    token_ids_by_doc = {row["doc_id"]: ids_of(row["text"]) for row in sample_documents}
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        packed_counts[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[piece["start"] : packed_counts[piece["doc_id"]]], "<u4")
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert sum(packed_counts.values()) > 0.99 * 1024 * len(
        group_by_sequence(pieces, Limits())
    )


def test_edge_case_documents_round_trip_through_assembled_sequences(spark, ids_of):
    limits = Limits(tokens=64, segments=3, loss_tokens=63)
    rows = [
        (1, None),
        (2, ""),
        (3, "a" + " a" * 62),
        (4, "a" + " a" * 63),
        (None, "😀"),
        (6, generate_prose(1, 100_000)),
    ]
    docs_df = make_dataframe(spark, rows, TEXT_SCHEMA).withColumns(
        {name: lit("x") for name in ("start", "offset", "ids", "other")}
    )
    packed = (
        pack_documents(docs_df.repartition(2), get_default_tokenizer_path(), limits)
        .coalesce(1)
        .toArrow()
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(spark.createDataFrame(packed), limits).collect()
    }

    restored = defaultdict(list)
    for piece in sorted(packed.to_pylist(), key=lambda piece: piece["start"]):
        token_ids = np.frombuffer(sequences[piece["sequence_id"]].ids, "<u4")
        restored[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in rows}
    assert len(group_by_sequence(packed.to_pylist(), limits)) == len(sequences) and set(
        packed["other"].to_pylist()
    ) == {"x"}
    assert all(
        len(row.ids) == 4 * (row.tokens if row.tokens.bit_count() == 1 else 64)
        for row in sequences.values()
    )


def test_dot_product_packing_pairs_complementary_examples():
    # Packing by length alone would pair the first two examples and need a separate sequence for each of the last two.
    demands = np.array([[60, 1, 10], [40, 1, 0], [38, 1, 30], [55, 1, 35]])
    assert sorted(
        map(sorted, pack_bins_by_dot_product(demands, np.array([100, 4, 40])))
    ) == [[0, 2], [1, 3]]


def reference_bin_packing(demands: list[tuple], capacity: tuple) -> list[list[int]]:
    bins, pending = [], dict(enumerate(demands))
    while pending:
        bins.append([])
        remaining_capacity = capacity
        while candidates := [
            item
            for item, demand in pending.items()
            if all(map(operator.le, demand, remaining_capacity))
        ]:
            best = max(
                candidates,
                key=lambda item: sum(
                    d * r / c**2
                    for d, r, c in zip(pending[item], remaining_capacity, capacity)
                ),
            )
            bins[-1].append(best)
            remaining_capacity = tuple(
                map(operator.sub, remaining_capacity, pending.pop(best))
            )
    return bins


def test_packing_matches_reference_implementation(spark):
    rng = random.Random(4)
    limits = Limits(tokens=64, segments=4, loss_tokens=32)
    lengths = [rng.choice([1, 2, 3, rng.randint(1, 64)]) for _ in range(300)]
    rows = [
        (n, length, rng.randint(0, min(length, 32))) for n, length in enumerate(lengths)
    ]
    sequences = group_by_sequence(
        pack_sequences(
            make_dataframe(spark, rows, EXAMPLE_SIZE_SCHEMA).coalesce(1), limits
        )
        .toArrow()
        .to_pylist(),
        limits,
    )
    expected = reference_bin_packing(
        [(length, 1, loss_tokens) for _, length, loss_tokens in rows], (64, 4, 32)
    )
    assert sorted(
        [piece["example"] for piece in pieces] for pieces in sequences
    ) == sorted(expected)


def test_respects_all_limits_across_windows_and_groups(spark):
    rng = random.Random(0)
    limits = Limits(tokens=256, segments=6, loss_tokens=128)
    rows = [
        (n, length := rng.randint(1, 120), rng.randint(0, length)) for n in range(3000)
    ]
    examples_df = make_dataframe(spark, rows, EXAMPLE_SIZE_SCHEMA).withColumn(
        "group", floor(col("example") / 1100)
    )
    pieces = (
        pack_sequences(examples_df.coalesce(1), limits, apart_by="group", window=250)
        .toArrow()
        .to_pylist()
    )
    sequences = group_by_sequence(pieces, limits)
    assert sorted(piece["example"] for piece in pieces) == list(range(3000))
    assert all(
        len({piece["group"] for piece in sequence}) == 1 for sequence in sequences
    )
    assert len(sequences) < 1.08 * max(
        sum(row[1] for row in rows) / 256, sum(row[2] for row in rows) / 128
    )


def test_null_oversized_and_duplicate_pieces(spark):
    rows = [(1, None, None), (2, 5000, 0), (3, 4, 4), (3, 4, 4)]
    packed_rows = (
        pack_sequences(make_dataframe(spark, rows, EXAMPLE_SIZE_SCHEMA).coalesce(1))
        .select("example", "sequence_id", "offset")
        .collect()
    )
    assert sorted(map(tuple, packed_rows)) == [
        (1, 2, 8),
        (2, 1, 0),
        (3, 2, 0),
        (3, 2, 4),
    ]


def test_loss_mask_covers_only_assistant_turns(spark, ids_of):
    # Synthetic chat turns.
    limits = Limits(tokens=100, segments=4, loss_tokens=40)
    turns = [
        (c, t, ("user", "assistant")[t % 2], generate_prose(9 * c + t, 1 + c))
        for c in range(20)
        for t in range(4)
    ]
    turns += [(None, 0, None, None)]
    turns_df = make_dataframe(
        spark,
        turns + turns[:3],
        "conv_id bigint, turn bigint, role string, text string",
    )
    pieces = (
        pack_sequences(
            tokenize_conversations(turns_df, get_default_tokenizer_path(), limits),
            limits,
        )
        .toArrow()
        .to_pylist()
    )
    group_by_sequence(pieces, limits)
    for conv_id in {turn[0] for turn in turns}:
        conv_pieces = sorted(
            (piece for piece in pieces if piece["conv_id"] == conv_id),
            key=lambda piece: piece["start"],
        )
        expected_tokens = [
            (token_id, role == "assistant")
            for c, _, role, text in turns
            if c == conv_id
            for token_id in ids_of(text)
        ]
        token_ids = np.frombuffer(
            b"".join(piece["ids"] for piece in conv_pieces), "<u4"
        ).tolist()
        assert (
            list(
                zip(
                    token_ids,
                    (bit == "1" for piece in conv_pieces for bit in piece["loss_mask"]),
                    strict=True,
                )
            )
            == expected_tokens
        )
        assert (len(conv_pieces) == 1) == (
            len(expected_tokens) <= 100
            and sum(is_loss_token for _, is_loss_token in expected_tokens) <= 40
        )


def test_cli_packs_conversations(spark, sample_dir, tmp_path):
    commands = {job.__name__: job for job in COMMANDS}
    assert (
        main(
            [
                "packed_conversations",
                sample_dir,
                "--save",
                str(tmp_path),
                "--show",
                "0",
            ],
            commands,
        )
        == 0
    )
    pieces = spark.read.parquet(str(tmp_path)).toArrow().to_pylist()
    limits = jobs.INSTRUCTION_LIMITS
    tokens, loss_tokens = (
        sum(piece[column] for piece in pieces) for column in ("length", "loss_tokens")
    )
    assert (
        len(group_by_sequence(pieces, limits))
        <= 1.1 * max(tokens / limits.tokens, loss_tokens / limits.loss_tokens) + 1
    )


def test_empty_table(spark):
    assert jobs.build_packed_pieces(make_dataframe(spark, [], TEXT_SCHEMA)).isEmpty()
