"""Dictionary-encode texts into shards and generate candidate frequent phrases.

Candidates are generated one length at a time, using two pruning rules that never discard a frequent phrase:

- Apriori: a phrase is no more frequent than its subphrases, so an occurrence is considered only if its prefix and
  suffix, each one word shorter, are both candidates.
- PCY hashing (Park, Chen and Yu, 1995): those occurrences are counted per hash bucket rather than per phrase, and a
  phrase is no more frequent than its bucket. A bitmap (`sieves` has one per length) marks the frequent buckets.

Bitmap size is capped. If the corpus would saturate a bitmap, phrases are hash-partitioned by their first word and
each partition is mined separately.
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from closecast.batches import iter_groups, group_indices_by_key
from closecast.hashing import mix64
from closecast.llm import words
from closecast.llm.tables import stage, stage_sequentially
from closecast.partitioning import shuffle_partition_count
from closecast.session import session_defaults
from closecast.sources.files import stage_wide_rows

UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 2**23
MAX_TEXTS_PER_SHARD = 2**17

# At most `words / min_count` phrases of each length can be frequent. A bitmap allocates ROOMY_BUCKETS buckets for
# each of them if its 32 MiB size cap allows, and never fewer than LEAST_BUCKETS.
ROOMY_BUCKETS, LEAST_BUCKETS = 32, 4
MAX_BUCKETS = 2**28
# Number of buckets per range. Each range is aggregated by a single task.
RANGE_BUCKETS = 2**20

_BLANK, _WORD, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BLANK if byte in b" \t" else _BREAK if byte in b".,;:!?\n\v\f\r" else _WORD
    for byte in range(256)
)

# `vocabulary` holds a shard's distinct words, newline-delimited, and `keys` holds their packed hashes. `text` packs
# one integer per word: twice its vocabulary index, plus 1 if no phrase boundary precedes it.
_SHARD_SCHEMA = "lang string, words bigint, vocabulary string, keys binary, text binary"
_PACKED, _KEY = "<u4", "<u8"

# Batch size for merging packed rows, and size of the per-task cache of phrases already emitted.
_ROWS_PER_BATCH = 16
_MAX_CACHED_PHRASES = 2**21


class Shard(NamedTuple):
    """Dictionary-encoded text whose word hashes are `keys[codes]`.

    `continues` flags whether a phrase can extend into each word, with a trailing sentinel for the end of the shard.
    """

    keys: np.ndarray
    codes: np.ndarray
    continues: np.ndarray


def encode_shards(docs: DataFrame) -> DataFrame:
    """Split all texts once and stage them as single-`lang` shards with a `words` count, readable by `iter_shards`."""
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        "text",
    )
    with session_defaults(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        return stage_wide_rows(
            texts.mapInArrow(_encode_partition, _SHARD_SCHEMA), "word-shards"
        )


def hash_words(word_array: pa.Array, lang: pa.Array | str) -> np.ndarray:
    """Return a 64-bit hash of each word combined with its language. Requires at least one word."""
    slices = words.iter_text_slices(pc.binary_join_element_wise(word_array, lang, " "))
    return np.concatenate(
        [words.hash_runs(data, bounds[:-1], np.diff(bounds)) for data, bounds in slices]
    )


def iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Shard]]:
    """Yield each row with the `Shard` decoded from its `keys` and `text` columns."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        text = words.unpack_values(row["text"], _PACKED)
        yield row, Shard(
            words.unpack_values(row["keys"], _KEY),
            text >> 1,
            np.append(text & 1 == 1, False),
        )


def find_candidate_phrases(
    shards: DataFrame, min_count: int, max_words: int
) -> DataFrame:
    """Return distinct (`lang`, `phrase`) rows: a superset of the phrases that occur at least `min_count` times."""
    (total_words,) = shards.agg(zeroifnull(F.sum("words"))).first()
    max_frequent_phrases = total_words // min_count + 1
    num_buckets = min(
        2 ** (ROOMY_BUCKETS * max_frequent_phrases - 1).bit_length(), MAX_BUCKETS
    )
    num_partitions = math.ceil(LEAST_BUCKETS * max_frequent_phrases / num_buckets)
    partitions = (
        _HashPartition(index, num_partitions, num_buckets, min_count)
        for index in range(num_partitions)
    )
    return stage_sequentially(
        _iter_candidates_by_partition(shards, partitions, max_words), "candidates"
    )


def cluster_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition packed rows by `key` and sort within partitions, as `iter_clusters` requires."""
    return rows.repartition(
        shuffle_partition_count(rows.sparkSession), *key
    ).sortWithinPartitions(*key)


def iter_clusters(
    batches: Iterator[pa.RecordBatch], *key: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield each key with its rows, streamed in small batches regardless of how many shards contributed."""
    return groupby(
        iter_groups(batches, key, _ROWS_PER_BATCH),
        lambda rows: tuple(rows[name][0].as_py() for name in key),
    )


@dataclass(frozen=True)
class _HashPartition:
    """The partition of phrases whose first word's hash modulo `lots` (the partition count) equals `number`."""

    number: int
    lots: int
    buckets: int
    min_count: int

    @property
    def ranges(self) -> range:
        return range(0, self.buckets, min(RANGE_BUCKETS, self.buckets))

    def tally(
        self, batches: Iterator[pa.RecordBatch], sieves: Sequence[Broadcast]
    ) -> Iterator[pa.RecordBatch]:
        """Yield bucket counts for candidates of the next length, per shard and range, capped at `min_count`."""
        bitmaps = list(map(self._opened, sieves))
        for _, shard in iter_shards(batches):
            *_, (_, hashes) = self._sift(shard, bitmaps)
            buckets, counts = np.unique(self._bucket(hashes), return_counts=True)
            counts = counts.clip(max=self.min_count).astype(
                np.min_scalar_type(self.min_count)
            )
            bounds = buckets.searchsorted([*self.ranges, self.buckets])
            packed = [words.pack_groups(values, bounds) for values in (buckets, counts)]
            yield pa.record_batch(
                [np.int32(self.ranges), *packed], ["range", "buckets", "counts"]
            )

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum bucket counts across shards and yield each range's slice of the bitmap. Input must be sorted by range."""
        for (range_start,), group in iter_clusters(batches, "range"):
            totals = np.zeros(self.ranges.step, np.int64)
            for rows in group:
                counts = words.unpack_values(
                    rows["counts"], np.min_scalar_type(self.min_count)
                )
                np.add.at(
                    totals,
                    words.unpack_values(rows["buckets"], _PACKED) - range_start,
                    counts.astype(np.int64),
                )
            bits = np.packbits(totals >= self.min_count, bitorder="little")
            yield pa.record_batch(
                {"range": np.int32([range_start]), "bits": [zlib.compress(bits)]}
            )

    def spell(
        self, batches: Iterator[pa.RecordBatch], sieves: Sequence[Broadcast]
    ) -> Iterator[pa.RecordBatch]:
        """Decode phrases that pass the bitmaps and are new to this task, newline-delimited per shard and range."""
        bitmaps = list(map(self._opened, sieves))
        seen = pa.array([], pa.uint64())
        for row, shard in iter_shards(batches):
            vocabulary = pc.split_pattern(row["vocabulary"], "\n").flatten()
            starts, hashes = zip(*islice(self._sift(shard, bitmaps), len(sieves)))
            lengths = np.repeat(np.arange(len(sieves)) + 1, list(map(len, starts)))
            starts = np.concatenate(starts)
            hashes = pa.array(np.concatenate(hashes))
            unique_hashes = pc.unique(pa.concat_arrays([seen, hashes]))
            new_hashes = unique_hashes[len(seen) :].sort()
            seen = unique_hashes[:_MAX_CACHED_PHRASES]

            first_indices = pc.index_in(new_hashes, hashes).to_numpy()
            phrase_words = vocabulary.take(
                shard.codes[words.ranges(starts[first_indices], lengths[first_indices])]
            )
            phrases = _join_strings(
                phrase_words, words.counts_to_offsets(lengths[first_indices]), " "
            )
            lines = _join_strings(
                phrases,
                self._bucket(new_hashes.to_numpy()).searchsorted(
                    [*self.ranges, self.buckets]
                ),
                "\n",
            )
            columns = {
                "range": np.int32(self.ranges),
                "lang": pa.repeat(row["lang"][0], len(lines)),
                "phrases": lines,
            }
            yield pa.record_batch(columns).filter(pc.not_equal(lines, ""))

    def _opened(self, bitmap: Broadcast) -> np.ndarray:
        """Decompress a bitmap. Bitmaps are broadcast compressed because they are sparse."""
        return np.frombuffer(
            b"".join(zlib.decompress(bits) for _, bits in sorted(bitmap.value.items())),
            np.uint8,
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - self.buckets.bit_length())).astype(_PACKED)

    def _sift(
        self, shard: Shard, sieves: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `(starts, hashes)` for the phrases that pass each bitmap, then for candidates of the next length."""
        keys = shard.keys[shard.codes]
        in_other_partition = np.append(
            (shard.keys % self.lots != self.number)[shard.codes], True
        )
        starts = np.flatnonzero(~in_other_partition)
        hashes = keys[starts]
        for length, bits in enumerate(sieves, 1):
            buckets = self._bucket(hashes)
            passing = np.flatnonzero(
                bits[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1 == 1
            )
            starts, hashes = starts[passing], hashes[passing]
            yield starts, hashes
            # A suffix in another hash partition has no counts here, so assume it may be frequent.
            is_candidate_suffix = in_other_partition.copy()
            is_candidate_suffix[starts] = True
            extendable = np.flatnonzero(
                shard.continues[starts + length] & is_candidate_suffix[starts + 1]
            )
            starts = starts[extendable]
            hashes = mix64(hashes[extendable]) + keys[starts + length]
        yield starts, hashes


def _iter_candidates_by_partition(
    shards: DataFrame, partitions: Iterable[_HashPartition], max_words: int
) -> Iterator[DataFrame]:
    """Yield each hash partition's candidates. Materialize them before advancing, which destroys their broadcasts."""
    texts = shards.select("keys", "text")
    for partition in partitions:
        bitmaps = []
        for _ in range(max_words):
            bucket_counts = texts.mapInArrow(
                partial(partition.tally, sieves=bitmaps),
                "range int, buckets binary, counts binary",
            )
            bitmap = stage(
                cluster_by_key(bucket_counts, "range").mapInArrow(
                    partition.weigh, "range int, bits binary"
                ),
                "sieve",
            )
            bitmaps = [
                *bitmaps,
                shards.sparkSession.sparkContext.broadcast(dict(bitmap.collect())),
            ]
        candidates = shards.mapInArrow(
            partial(partition.spell, sieves=bitmaps),
            "range int, lang string, phrases string",
        )
        yield cluster_by_key(candidates, "range", "lang").mapInArrow(
            _deduplicate_phrases, "lang string, phrase string"
        )
        for bitmap in bitmaps:
            bitmap.destroy()


def _deduplicate_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (_, lang), group in iter_clusters(batches, "range", "lang"):
        phrases = pa.array([], pa.string())
        for rows in group:
            phrases = pc.unique(
                pa.concat_arrays(
                    [phrases, pc.split_pattern(rows["phrases"], "\n").flatten()]
                )
            )
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(phrases)), "phrase": phrases}
        )


def _join_strings(texts: pa.Array, bounds: Sequence[int], separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), texts), separator
    )


def _encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in words.rebatch_by_text_size(batches, SHARD_BYTES, MAX_TEXTS_PER_SHARD):
        for (lang,), indices in group_indices_by_key(docs, ["lang"]):
            word_arrays, continues = zip(
                *(
                    _split_words(*chunk)
                    for chunk in words.iter_text_slices(docs["text"].take(indices))
                )
            )
            vocabulary, codes = words.dictionary_encode_words(list(word_arrays))
            if len(codes):
                yield pa.record_batch(
                    {
                        "lang": [lang],
                        "words": [len(codes)],
                        "vocabulary": _join_strings(
                            vocabulary, [0, len(vocabulary)], "\n"
                        ),
                        "keys": [hash_words(vocabulary, lang).astype(_KEY).tobytes()],
                        "text": [
                            (
                                codes.astype(_PACKED) << 1 | np.concatenate(continues)
                            ).tobytes()
                        ],
                    }
                )


def _split_words(data: bytes, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase words, flagging each that follows a word of the same text with no phrase boundary."""
    starts, lengths = words.find_byte_class_runs(data, bounds, _BYTE_CLASSES)
    is_word = (
        np.frombuffer(_BYTE_CLASSES, np.uint8)[np.frombuffer(data, np.uint8)[starts]]
        == _WORD
    )
    follows_word = np.append(False, is_word)
    follows_word[np.searchsorted(starts, bounds)] = False
    return (
        words.runs_to_strings(data.lower(), starts[is_word], lengths[is_word]),
        follows_word[:-1][is_word],
    )
