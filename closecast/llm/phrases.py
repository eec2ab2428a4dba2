"""Frequent phrases and collocations, counted with broadcast double-array tries.

1. `phrase_candidates` splits the texts once and finds the phrases that may be frequent, losing none that is.
2. The candidates are sorted, and tasks build a trie for each run of at most `TRIE_PHRASES` of them.
3. Each trie in turn is broadcast and run over all shards of text. A task sums its shards' counts, and only those
   vectors are shuffled and summed, never an occurrence.
4. Built-in functions score and rank the frequent phrases.

The passes over the shards grow with the number of candidates, which depends on the corpus's words divided by
`min_count`. Raise that in step with a very large corpus.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from closecast.llm.double_array import DoubleArray
from closecast.llm.phrase_candidates import (
    find_candidate_phrases,
    cluster_by_key,
    iter_clusters,
    iter_shards,
    encode_shards,
    hash_words,
)
from closecast.llm.tables import stage, stage_sequentially
from closecast.llm.words import unpack_values
from closecast.operators.ordering import with_global_row_number
from closecast.sources.files import empty_table, stage_wide_rows

TRIE_PHRASES = 2**20
# One task sums the counts of a run of this many phrases.
PHRASES_PER_CHUNK = 2**14

# A language's phrases are first ranked in so many heats, so that no task sees all of them.
RANKING_SALT_BUCKETS = 64

_PHRASE_COUNTS_SCHEMA = "lang string, phrase string, count bigint, lang_words bigint"
_TRIE_DTYPES = {"alphabet": "<u8", "base": "<i4", "check": "<i4", "accepting": "<i4"}


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int = 5) -> DataFrame:
    """Each `lang` and `phrase` of 1 to `max_words` words whose `count` is at least `min_count`, with `lang_words`.

    Every whole `text` has A to Z put in lower case and is split at `.,;:!?` and line breaks into pieces, and those at
    blanks and tabs into words. A phrase lies within a piece and is written with one blank between its words.
    Overlapping occurrences and repeated rows all count, and `lang_words` counts all words of the language. Words are
    compared by 64-bit hashes.

    A null language is 'und', and a null text has no words. Other columns are ignored, and no rows give none.
    """
    if min(min_count, max_words) < 1:
        raise ValueError("min_count and max_words must be at least 1")
    shards = encode_shards(docs)
    candidates = with_global_row_number(
        find_candidate_phrases(shards, min_count, max_words),
        ["lang", "phrase"],
        "number",
    )
    trie_count = math.ceil(candidates.count() / TRIE_PHRASES)
    if not trie_count:
        return empty_table(docs.sparkSession, _PHRASE_COUNTS_SCHEMA)

    counts = stage_sequentially(
        _iter_counts_by_trie(shards, _build_tries(candidates), trie_count, min_count),
        "phrase-counts",
    )
    totals = stage(
        shards.groupBy("lang").agg(F.sum("words").alias("lang_words")), "language-words"
    )
    frequent = candidates.join(counts.hint("merge"), "number").join(totals, "lang")
    return stage(
        frequent.select("lang", "phrase", "count", "lang_words"), "frequent-phrases"
    )


def score(frequent: DataFrame, absorbing_percent: int = 100) -> DataFrame:
    """Add to each frequent phrase of several words its `score`: how much likelier it is than chance, in thousandths.

    Chance is judged at the phrase's weakest `cut`: after so many words, the first part with its `left_count` and the
    rest with its `right_count` explain it best. Of equally weak cuts the first counts. The arithmetic is exact.

    A phrase is dropped as a fragment if a longer one contains it and has at least `absorbing_percent` of its count.
    """
    phrases = frequent.withColumn("words", split("phrase", " ")).where(
        F.size("words") > 1
    )
    size, cut = F.size("words"), col("cut")
    fragments = (
        phrases.where(size > 2)
        .withColumn("length", explode(sequence(lit(2), size - 1)))
        .withColumn("first", explode(sequence(lit(1), size - col("length") + 1)))
        .groupBy("lang", _subphrase(col("first"), col("length")).alias("phrase"))
        .agg(F.max("count").alias("around"))
    )
    is_whole = 100 * zeroifnull("around") < absorbing_percent * col("count")
    cuts = phrases.join(fragments, ["lang", "phrase"], "left").where(is_whole)
    cuts = cuts.withColumn("cut", explode(sequence(lit(1), size - 1)))
    for side, part in {
        "left": _subphrase(lit(1), cut),
        "right": _subphrase(cut + 1, size),
    }.items():
        counts = frequent.select("lang", "phrase", "count").toDF(
            "lang", side, f"{side}_count"
        )
        cuts = cuts.withColumn(side, part).join(counts.hint("merge"), ["lang", side])

    a, n, left, right = (
        col(c).cast("decimal(19, 0)")
        for c in ("count", "lang_words", "left_count", "right_count")
    )
    lift = call_function("div", a * n * 1000, left * right).alias("score")
    weakest = F.min(
        struct(lift, cut.cast("long").alias("cut"), "left_count", "right_count")
    ).alias("weakest")
    return (
        cuts.groupBy(*frequent.columns)
        .agg(weakest)
        .select(*frequent.columns, "weakest.*")
    )


def rank(frequent: DataFrame, top: int, absorbing_percent: int = 100) -> DataFrame:
    """Each language's `top` scored phrases with their `rank` from 1: by score, then count, then UTF-8 bytes."""

    def leading(rows: DataFrame, *group: Column | str) -> DataFrame:
        place = row_number().over(
            Window.partitionBy(*group).orderBy(desc("score"), desc("count"), "phrase")
        )
        return rows.withColumn("rank", place.cast("long")).where(col("rank") <= top)

    heat = pmod(xxhash64("phrase"), lit(RANKING_SALT_BUCKETS))
    return leading(leading(score(frequent, absorbing_percent), "lang", heat), "lang")


def _subphrase(first: Column, length: Column) -> Column:
    return array_join(F.slice("words", first, length), " ")


def _build_tries(candidates: DataFrame) -> DataFrame:
    """A stored row for each `trie`, whose phrases are the candidates from number `trie * TRIE_PHRASES + 1` on."""

    def build(rows: pa.Table) -> pa.Table:
        (ordered,) = rows.sort_by("number").combine_chunks().to_batches()
        spelled = pc.split_pattern(ordered["phrase"], " ")
        keys = hash_words(
            spelled.flatten(), ordered["lang"].take(spelled.value_parent_indices())
        )
        trie = DoubleArray.of(keys, spelled.value_lengths().to_numpy())
        packed = {
            name: [getattr(trie, name).astype(kind).tobytes()]
            for name, kind in _TRIE_DTYPES.items()
        }
        return pa.table({"trie": rows["trie"][:1], **packed})

    trie = floor((col("number") - 1) / TRIE_PHRASES).alias("trie")
    schema = ", ".join(["trie bigint", *(f"{name} binary" for name in _TRIE_DTYPES)])
    return stage_wide_rows(
        candidates.select(trie, "*").groupBy("trie").applyInArrow(build, schema),
        "tries",
    )


def _iter_counts_by_trie(
    shards: DataFrame, tries: DataFrame, trie_count: int, min_count: int
) -> Iterator[DataFrame]:
    """Yield the `number` and `count` of each trie's frequent phrases. A trie is freed when the caller goes on."""
    for index in range(trie_count):
        packed = tries.where(col("trie") == index).toArrow()
        arrays = [
            unpack_values(packed[name], kind) for name, kind in _TRIE_DTYPES.items()
        ]
        trie = shards.sparkSession.sparkContext.broadcast(arrays)
        runs = shards.select("keys", "text").mapInArrow(
            partial(_count_phrases_in_shards, arrays=trie), "first int, counts binary"
        )
        total = partial(
            _merge_partial_counts,
            first_number=index * TRIE_PHRASES + 1,
            min_count=min_count,
        )
        yield cluster_by_key(runs, "first").mapInArrow(
            total, "number bigint, count bigint"
        )
        trie.destroy()


def _count_phrases_in_shards(
    batches: Iterator[pa.RecordBatch], arrays: Broadcast
) -> Iterator[pa.RecordBatch]:
    """A task's counts as compressed vectors, each for a run of the trie's phrases from the `first`."""
    trie = DoubleArray(*arrays.value)
    counts = sum(
        (trie.count(*shard) for _, shard in iter_shards(batches)),
        np.zeros(len(trie.accepting), "<i8"),
    )
    firsts = range(0, len(counts), PHRASES_PER_CHUNK)
    runs = [
        zlib.compress(counts[first : first + PHRASES_PER_CHUNK], level=1)
        for first in firsts
    ]
    yield pa.record_batch({"first": np.int32(firsts), "counts": runs})


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch], first_number: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    for (first,), parts in iter_clusters(batches, "first"):
        counts = sum(
            np.frombuffer(zlib.decompress(run), "<i8")
            for rows in parts
            for run in rows["counts"].to_pylist()
        )
        frequent = np.flatnonzero(counts >= min_count)
        yield pa.record_batch(
            {"number": first_number + first + frequent, "count": counts[frequent]}
        )
