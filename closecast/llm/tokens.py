"""Tokenize texts and split their token ids into pieces that fit the maximum sequence length.

Token ids are stored as binary, four little-endian bytes each, so Spark can shuffle, slice and concatenate them
without decoding.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from closecast.batches import append_columns
from closecast.llm import words

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
TOKEN_ID_BYTES = 4

PIECE_COLUMNS = "start bigint, length bigint, text_tokens bigint, ids binary"

_TOKEN_ID_DTYPE = np.dtype("<u4")


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenize_into_pieces(
    df: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row's `text`, append `eos_token_id`, and return one row per piece of up to `max_length` tokens.

    Each piece keeps the row's other columns and adds or replaces `start`, `length`, `text_tokens` and `ids`. A null
    or empty text yields only the EOS token. The tokenizer file is read on the driver.
    """
    piece_schema = StructType.fromDDL(PIECE_COLUMNS)
    df = df.drop(*piece_schema.names)
    tokenize_batches = make_batch_tokenizer(
        df.sparkSession, tokenizer_path, max_length, eos_token_id
    )
    return df.mapInArrow(
        tokenize_batches, StructType([*df.drop("text").schema, *piece_schema])
    )


def make_batch_tokenizer(
    spark: SparkSession,
    tokenizer_path: str,
    max_length: int,
    eos_token_id: int = EOS_TOKEN_ID,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that `tokenize_into_pieces` applies to each partition."""
    # Workers retain broadcast values between tasks, so storing the encoder there lets tasks reuse it and its cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = CachingEncoder(
                    broadcast_state.value["definition"]
                )
            other_columns = batch.drop_columns("text")
            row_offset = 0
            for data, text_offsets in words.iter_text_slices(batch["text"]):
                ids, token_counts = broadcast_state.value["encoder"].encode(
                    data, text_offsets
                )
                yield _split_into_pieces(
                    other_columns.slice(row_offset),
                    np.insert(ids, np.cumsum(token_counts), eos_token_id),
                    token_counts + 1,
                    max_length,
                )
                row_offset += len(token_counts)

    return tokenize_batches


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, since words repeat far more often than whole texts.

    Byte-level BPE never merges the end of a word with the following whitespace, so a text can be encoded word by word,
    each with its leading space. Other tokenizer types are given whole texts. The cache is a fixed-size hash table
    keyed by 64-bit word hashes, and is cleared when its token id pool is full.
    """

    def __init__(
        self, definition: str, slot_bits: int = 21, pool_ids: int = 2**23
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_spaces(json.loads(definition))
        self._shift = np.uint64(64 - slot_bits)
        self._pool_ids = pool_ids
        self._slots = np.zeros(
            2**slot_bits, [("key", np.uint64), ("first", np.int32), ("count", np.int32)]
        )
        self._pool = np.empty(pool_ids, _TOKEN_ID_DTYPE)
        self._used = 0

    def encode(
        self, data: bytes, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a slice of texts and the token count of each text."""
        if self._used + len(data) > self._pool_ids:
            self._slots["key"], self._used = 0, 0
        word_offsets = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        keys = words.hash_runs(data, word_offsets[:-1], np.diff(word_offsets))
        slots = (keys >> self._shift).view(np.int64)
        entries = self._slots.take(slots)

        cache_misses = np.flatnonzero(entries["key"] != keys)
        if len(cache_misses):
            _, first_idx, inverse_idx = np.unique(
                keys[cache_misses], return_index=True, return_inverse=True
            )
            unique_misses = cache_misses[first_idx]
            new_entries = self._learn(
                [
                    data[start:end].decode()
                    for start, end in zip(
                        word_offsets[unique_misses].tolist(),
                        word_offsets[unique_misses + 1].tolist(),
                    )
                ]
            )
            new_entries["key"] = keys[unique_misses]
            self._slots[slots[unique_misses]], entries[cache_misses] = (
                new_entries,
                new_entries[inverse_idx],
            )

        ids = self._pool[words.ranges(entries["first"], entries["count"])]
        return ids, np.diff(
            words.counts_to_offsets(entries["count"])[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )

    def _learn(self, uncached_words: list[str]) -> np.ndarray:
        """Tokenize words, append their ids to the pool, and return cache entries with each word's offset and count."""
        encoding = self._tokenizer.encode(
            uncached_words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(uncached_words)
        )
        pool_offsets = self._used + words.counts_to_offsets(token_counts)
        if pool_offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, pool_offsets[-1])
        self._pool[self._used : pool_offsets[-1]], self._used = encoding.ids, int(
            pool_offsets[-1]
        )
        entries = np.zeros(len(uncached_words), self._slots.dtype)
        entries["first"], entries["count"] = pool_offsets[:-1], token_counts
        return entries


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not definition["normalizer"]
    )
    has_whitespace_tokens = any(
        t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
        for t in definition["added_tokens"]
    )
    return (
        is_plain_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not has_whitespace_tokens
    )


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the offset of each space or line feed after a known non-whitespace character.

    Known non-whitespace characters are visible ASCII and the two-byte UTF-8 characters from U+00C0 onward.
    """
    padded_bytes = np.frombuffer(b"  " + data, np.uint8)
    second_prev_byte = padded_bytes[:-2]
    prev_byte = padded_bytes[1:-1]
    current_byte = padded_bytes[2:]
    follows_word = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (second_prev_byte >= 0xC3) & (second_prev_byte <= 0xDF)
    )
    is_boundary = np.append(
        follows_word & ((current_byte == ord(" ")) | (current_byte == ord("\n"))), True
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_into_pieces(
    other_columns: pa.RecordBatch,
    ids: np.ndarray,
    token_counts: np.ndarray,
    max_length: int,
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_length)
    text_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = max_length * words.ranges(np.zeros_like(token_counts), piece_counts)
    lengths = np.minimum(token_counts[text_idx] - starts, max_length)
    byte_offsets = (TOKEN_ID_BYTES * words.counts_to_offsets(lengths)).astype(np.int32)
    binary_ids = pa.Array.from_buffers(
        pa.binary(),
        len(text_idx),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    column_names = ["start", "length", "text_tokens", "ids"]
    return append_columns(
        other_columns.take(text_idx),
        column_names,
        [starts, lengths, token_counts[text_idx], binary_ids],
    )
