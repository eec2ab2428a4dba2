"""Exact Jaccard join on word shingles, with prefix filtering under multiple global orderings (Rong et al., 2013).

Two similar sets share a prefix token under *any* global token ordering. Three orderings are used, all of which favour
rare tokens. The first generates candidate id pairs. Candidates then fetch only their short prefixes under the other
two orderings, and the full sets are shuffled only for pairs that pass all three filters.

Text is split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer words than the shingle size
yields a single shingle of all its words. A null or blank text has no shingles and matches nothing. Texts are never
truncated, and shingles are compared by 64-bit hash. Every input row is treated as a document, even if its `doc_id`
is null or duplicated. Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, concat_ws, sha2, struct, unhex

from closecast.hashing import GOLDEN_GAMMA, mix64
from closecast.llm import words
from closecast.llm.columns import empty_if_null
from closecast.llm.prefix_index import JoinStrategy, JaccardThreshold
from closecast.llm.set_join import SetSimilarityJoin
from closecast.llm.tables import stage_with_cleanup

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.75
NUM_TOKEN_ORDERINGS = 3

_WORD_BYTE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


def shingle_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    similarity: float = SIMILARITY_THRESHOLD,
) -> SetSimilarityJoin:
    """Self-join documents with a shingle Jaccard similarity of at least `similarity`, giving clusters or pairs."""
    tokenize = partial(shingle_set, shingle_words=shingle_words)
    strategy = JoinStrategy(
        JaccardThreshold(similarity),
        tokenize,
        buckets=lambda token, size: array(token),
        orders=NUM_TOKEN_ORDERINGS,
    )
    return SetSimilarityJoin(
        docs.select(
            "doc_id", _text_digest().alias("key"), col("text").alias("content")
        ),
        strategy,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate cluster, preserving all columns.

    Blank texts form singleton clusters and are kept. Rows with the same id and text are deduplicated.
    """
    representatives = stage_with_cleanup(
        docs.sparkSession,
        lambda: shingle_join(docs, shingle_words, similarity).leaders(),
        "leaders",
    )
    unique_docs = docs.select(
        _dedup_key(_text_digest()), struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return unique_docs.join(
        representatives.select(_dedup_key(col("key"))), "identity", "semi"
    ).select("row.*")


def shingle_set(text: Column, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Return the sorted, distinct hashes of a text's shingles."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return words.build_list_array(
            [
                _compute_shingle_sets(*chunk, shingle_words)
                for chunk in words.iter_text_slices(texts)
            ],
            np.int64,
        )

    return hash_shingles(text)


def _text_digest() -> Column:
    return unhex(sha2(empty_if_null("text"), 256))


def _dedup_key(digest: Column) -> Column:
    """Combine the text digest and `doc_id` into one key so that deduplication and the semi join share a shuffle."""
    return concat_ws(":", F.hex(digest), "doc_id").alias("identity")


def _compute_shingle_sets(
    data: bytes, text_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets for a batch of texts, and the size of each set."""
    starts, lengths = words.find_byte_class_runs(data, text_offsets, _WORD_BYTE_MASK)
    word_counts = np.diff(np.searchsorted(starts, text_offsets))

    # Zero-pad each text so that windows don't cross into the next one and a short text still fills one shingle.
    padded_offsets = words.counts_to_offsets(word_counts + width)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[words.ranges(padded_offsets[:-1], word_counts)] = words.hash_runs(
        data.lower(), starts, lengths
    )
    window_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for i in range(width):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded_hashes[i : i + len(window_hashes)]
        )

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix64(
        window_hashes[words.ranges(padded_offsets[:-1], shingle_counts)]
    ).view(np.int64)
    shingle_offsets = words.counts_to_offsets(shingle_counts)
    for start, end in pairwise(shingle_offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[shingle_offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.diff(
        np.searchsorted(unique_indices, shingle_offsets)
    )
