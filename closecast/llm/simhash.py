"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact tiled comparison of fingerprints.

A fingerprint bit is set if it is set in more than half of the text's shingle hashes. Two fingerprints match if their
Hamming distance is at most `radius`.

Distinct fingerprints are grouped into *tiles* of bounded size, each with a single population count (popcount). A task
compares a pair of tiles with a vectorized XOR and bit count. Two rules prune tile pairs without losing any match:

- The difference in popcount is a lower bound on the Hamming distance, so tiles whose popcounts differ by more than
  the radius are never compared.
- When split into `radius + 1` bands of bits, matching fingerprints agree in at least one. For each band, fingerprints
  are therefore hash-partitioned into *shards* by its bits, and tiles are compared only within a shard. This keeps the
  number of comparisons per fingerprint constant as the corpus grows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from closecast.batches import iter_groups
from closecast.llm.components import find_connected_components, compute_spanning_forest
from closecast.llm.tables import stage
from closecast.partitioning import task_count

TILE_FINGERPRINTS = 1024
SHARD_FINGERPRINTS = 8192
FINGERPRINTS_PER_TASK = 2_000_000

_VOTE_BATCH_SIZE = 2**15
_CELL_KEY_COLUMNS = ["band", "shard", "ones"]


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprinting and matching, where `radius` is the maximum Hamming distance of a match.

    Texts are split into words on ASCII whitespace, and A to Z are lowercased. Every shingle, including repeats,
    contributes the XXH64 hash of its space-joined words. A text with fewer than `shingle_words` words is treated as a
    single shingle. A null or wordless text has fingerprint 0, which is matched like any other.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "A shingle needs at least one word, and the radius must be from 0 to 63"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the 64-bit fingerprint of a text of any length, as a bigint."""
        hash_text = partial(
            _compute_fingerprint, width=self.shingle_words, seed=self.seed
        )

        @arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    hash_text(text.as_py() or b"")
                    for text in texts.cast(pa.large_binary())
                ],
                pa.int64(),
            )

        return simhash(text)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster rows of `doc_id` and `text`, returning `doc_id`, `fingerprint` and `class_id` for each.

        `class_id` is the smallest id in the row's cluster. Rows with null or duplicate ids are included. Other columns
        are ignored, and empty input gives empty output.
        """
        fingerprints = docs.select(
            "doc_id", self.fingerprint("text").alias("fingerprint")
        )
        return self.classes_of(stage(fingerprints, "fingerprints"))

    def classes_of(self, stored_fingerprints: DataFrame) -> DataFrame:
        """Compute `classes` from stored `doc_id` and `fingerprint` rows, so a growing corpus reads each text once.

        A null fingerprint is treated as 0, the fingerprint of a null text.
        """
        fingerprints = stored_fingerprints.select(
            "doc_id", zeroifnull("fingerprint").alias("fingerprint")
        )
        nodes = self._with_roots(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        class_ids = stage(
            nodes.groupBy("root").agg(F.min("first_id").alias("class_id")),
            "class-names",
        )
        clustered = fingerprints.join(nodes.join(class_ids, "root"), "fingerprint")
        return clustered.select("doc_id", "fingerprint", "class_id")

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest `doc_id` (nulls last) in each cluster, preserving all columns."""
        numbered = docs.select(
            self.fingerprint("text"), monotonically_increasing_id(), struct("*")
        )
        staged = stage(numbered.toDF("fingerprint", "number", "row"), "fingerprints")
        sort_key = struct(
            col("row.doc_id").isNull().alias("unnamed"),
            "row.doc_id",
            "fingerprint",
            "number",
        )
        nodes = self._with_roots(
            staged.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        representatives = nodes.groupBy("root").agg(
            F.min("first")["number"].alias("number")
        )
        return staged.join(representatives, "number", "semi").select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return all pairs `a` < `b` of `fingerprint` values within the radius, with their Hamming `distance`."""
        nodes = stage(
            fingerprints.select("fingerprint").dropna().distinct(), "fingerprints"
        )
        pairs = (
            self._compared(nodes, thinned=False)
            .select(least("a", "b"), greatest("a", "b"))
            .toDF("a", "b")
        )
        return pairs.distinct().withColumn(
            "distance", bit_count(col("a").bitwiseXOR(col("b")))
        )

    def tile_pairs(self, nodes: DataFrame) -> DataFrame:
        """Return candidate tile pairs, as arrays `left` and `right`, for a stored table of distinct fingerprints."""
        num_fingerprints = nodes.count()
        num_partitions = task_count(
            nodes.sparkSession,
            num_fingerprints * (self.radius + 1),
            FINGERPRINTS_PER_TASK,
        )
        sharded = nodes.select(
            "fingerprint", posexplode(self._bands()).alias("band", "bits")
        ).select(
            "band",
            pmod(
                xxhash64("bits"),
                lit(math.ceil(max(num_fingerprints, 1) / SHARD_FINGERPRINTS)),
            ).alias("shard"),
            bit_count("fingerprint").alias("ones"),
            "fingerprint",
        )
        # Unlike hash partitioning, range partitioning also splits a shard skewed by a large group of near duplicates.
        sorted_df = sharded.repartitionByRange(
            num_partitions, *sharded.columns
        ).sortWithinPartitions(*sharded.columns)
        tiles = stage(
            sorted_df.mapInArrow(
                _split_into_tiles,
                "band int, shard bigint, ones int, tile array<bigint>",
            ),
            "tiles",
        )

        exploded_tiles = tiles.withColumn(
            "step", explode(sequence(lit(0), lit(self.radius)))
        )
        left_tiles = exploded_tiles.withColumn(
            "ones", col("ones") + col("step")
        ).withColumnRenamed("tile", "left")
        pairs = left_tiles.join(
            tiles.withColumnRenamed("tile", "right").hint("merge"), _CELL_KEY_COLUMNS
        )
        is_canonical_order = (col("step") > 0) | (col("left")[0] <= col("right")[0])
        return (
            pairs.where(is_canonical_order)
            .select("left", "right")
            .repartition(num_partitions)
        )

    def _with_roots(self, nodes: DataFrame) -> DataFrame:
        """Add the connected component `root` to rows with distinct fingerprints."""
        nodes = stage(nodes, "distinct-fingerprints")
        roots = find_connected_components(
            self._compared(nodes, thinned=True)
        ).withColumnRenamed("node", "fingerprint")
        return nodes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )

    def _compared(self, nodes: DataFrame, thinned: bool) -> DataFrame:
        compare = partial(_compare_tiles, radius=self.radius, thinned=thinned)
        return self.tile_pairs(nodes).mapInArrow(compare, "a bigint, b bigint")

    def _bands(self) -> Column:
        bit_offsets = [
            64 * band // (self.radius + 1) for band in range(self.radius + 2)
        ]
        return array(
            *(
                shiftrightunsigned(shiftleft("fingerprint", start), 64 - end + start)
                for start, end in pairwise(bit_offsets)
            )
        )


def _compute_fingerprint(text: bytes, width: int, seed: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(width, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed))
    bit_scores = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), np.uint64)):
        set_bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_scores += 2 * set_bit_counts.astype(np.int64) - len(hash_batch)
    return int(np.packbits(bit_scores > 0).view(np.int64)[0])


def _split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in iter_groups(batches, _CELL_KEY_COLUMNS, TILE_FINGERPRINTS):
        tile = pa.ListArray.from_arrays([0, len(group)], group["fingerprint"])
        yield group.select(_CELL_KEY_COLUMNS)[:1].append_column("tile", tile)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int, thinned: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the matching fingerprint pairs of each tile pair, or only a spanning forest of them if `thinned`."""
    for batch in batches:
        for tile_pair in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.divmod(
                np.flatnonzero((distances > 0) & (distances <= radius)), len(right)
            )
            if len(left_idx):
                endpoints = (
                    compute_spanning_forest(left[left_idx], right[right_idx])
                    if thinned
                    else (left[left_idx], right[right_idx])
                )
                yield pa.record_batch(list(endpoints), ["a", "b"])
