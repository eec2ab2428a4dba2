"""Exact top-k BM25 search over an inverted index sharded by document.

Indexing is a single pass with no shuffle: each task splits its documents into *shards* of bounded size, inverts them
and writes one row per shard and term. Posting list length is bounded by the shard size, even for very common terms.

A search joins the query terms with those rows, so only matching posting lists are shuffled. Each task then runs the
best-first interval search from `range_maxima` on whole shards. It carries each query's top-k results from shard to
shard and uses them to prune intervals in later shards that can't improve on them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from closecast.batches import iter_groups, group_indices_by_key
from closecast.llm import words
from closecast.llm.columns import lower_ascii
from closecast.llm.range_maxima import (
    MAX_DOCUMENTS,
    DOC_INDEX_BITS,
    ImpactLists,
    Leaders,
)
from closecast.llm.tables import stage
from closecast.partitioning import broadcast_if_small, task_count
from closecast.sources.files import read_parquet, save_parquet
from closecast.sources.workspace import require_path, create_scratch_folder

SHARD_BYTES = 2**24
# Approximate total number of terms in each block of queries that is searched together.
BLOCK_TERMS = 100_000
SHARDS_PER_TASK = 32

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTE_MASK = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

# `places` and `counts` are packed arrays of shard-local document indices and term frequencies. Each shard also has a
# row for the empty term that lists all its documents with their lengths, and their ascending ids in `doc_ids`.
_POSTINGS_SCHEMA = "shard long, term string, documents long, occurrences long, places binary, counts binary, doc_ids binary"
_ALL_DOCS_TERM = ""
_PLACE, _COUNT, _ID = "<u2", "<u4", "<i8"
_NARROW_ROW_BYTES = 32


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, so that scores don't depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths can't be negative, and b_percent must be from 0 to 100"
            )

    def weight(self, doc_freq: Column, documents: int) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return floor(1000 * log(float(2 * documents + 2) / (2 * doc_freq + 1)))

    def length_norms(
        self, lengths: np.ndarray, documents: int, occurrences: int
    ) -> np.ndarray:
        """Return each document's length normalisation factor, `1 - b + b * length / mean_length`, in percent."""
        relative_lengths = (
            self.b_percent * documents * lengths.astype(object) // occurrences
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, in millionths."""
        counts = counts.astype(np.int64)
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


class LexicalIndex:
    """An inverted index of a corpus, reusable across searches.

    Terms are runs of ASCII letters, digits and non-ASCII characters from the full text, with A to Z lowercased.
    """

    def __init__(self, postings: DataFrame) -> None:
        self._lists = postings

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> LexicalIndex:
        """Index rows of `doc_id` and `text`, writing to a scratch table or overwriting any index at `path`.

        Each row is a document; duplicates are not removed. Rows with a null id or no terms, such as null texts, are
        excluded from both the index and the corpus statistics. Other columns are ignored. Empty input produces an
        index that returns no results.
        """
        texts = docs.select(col("doc_id").cast("long"), "text").where(
            col("doc_id").isNotNull()
        )
        path = path or f"{create_scratch_folder(docs.sparkSession, 'index')}/lists"
        return cls(
            save_parquet(texts.mapInArrow(_index_shards, _POSTINGS_SCHEMA), path)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, *more_paths: str) -> LexicalIndex:
        """Load an index written by `build`, or union several so that a corpus can be indexed incrementally.

        Posting lists store no corpus-wide statistics, so scores match those of a single index over all batches.
        """
        parts = [
            read_parquet(spark, require_path(spark, p), _POSTINGS_SCHEMA)
            for p in (path, *more_paths)
        ]
        renumbered = (
            df.withColumn("shard", col("shard") * len(parts) + i)
            for i, df in enumerate(parts)
        )
        return cls(reduce(DataFrame.union, renumbered))

    def search(self, queries: DataFrame, k: int, scoring: Bm25 = Bm25()) -> DataFrame:
        """Return the top k documents per query as `query_id`, 1-based `rank`, `doc_id` and `score`.

        `queries` needs `query_id` and `text`; other columns are ignored. Duplicate rows are dropped, and different
        texts with the same id are merged into one query. Queries with a null id or no terms return no results.

        Terms are weighted by their frequency in the query. Only positive scores are returned, and ties are broken
        by ascending `doc_id`.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        aggs = (
            count("*"),
            zeroifnull(F.sum("documents")),
            zeroifnull(F.sum("occurrences")),
        )
        num_shards, documents, occurrences = (
            self._lists.where(col("term") == _ALL_DOCS_TERM).agg(*aggs).first()
        )
        terms, num_blocks = self._weighted_terms(queries, scoring, documents)

        postings = self._lists.join(terms, "term").drop("term", "occurrences")
        postings = postings.repartition(
            task_count(queries.sparkSession, num_shards * num_blocks, SHARDS_PER_TASK),
            "block",
            "shard",
        )
        postings = postings.sortWithinPartitions(
            "block", "shard", col("doc_ids").isNull(), desc("documents")
        )
        search_fn = partial(
            _search_shards,
            k=k,
            scoring=scoring,
            documents=documents,
            occurrences=occurrences,
        )
        hits = postings.mapInArrow(
            search_fn, "query_id bigint, doc_id bigint, score bigint"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
        )
        return hits.select("query_id", rank.alias("rank"), "doc_id", "score").where(
            col("rank") <= k
        )

    def _weighted_terms(
        self, queries: DataFrame, scoring: Bm25, documents: int
    ) -> tuple[DataFrame, int]:
        """Return one row per query `block` and `term`, with per-query weights in `uses`, and the number of blocks."""
        texts = queries.select(col("query_id").cast("long"), "text").dropna().distinct()
        terms = explode(
            regexp_extract_all(lower_ascii(col("text")), lit(TERM_PATTERN), 0)
        ).alias("term")
        query_terms = stage(
            texts.select("query_id", terms).groupBy("query_id", "term").count(),
            "query-terms",
        )
        num_terms, term_bytes = query_terms.agg(
            count("*"), zeroifnull(F.sum(octet_length("term")))
        ).first()
        num_blocks = max(math.ceil(num_terms / BLOCK_TERMS), 1)
        est_rows = num_terms + term_bytes // _NARROW_ROW_BYTES

        matched_postings = self._lists.join(
            broadcast_if_small(query_terms.select("term"), est_rows), "term", "semi"
        )
        idf = matched_postings.groupBy("term").agg(
            scoring.weight(F.sum("documents"), documents).alias("weight")
        )
        weighted = query_terms.join(idf.where(col("weight") > 0), "term")
        query_weight = struct(
            "query_id", (col("weight") * col("count")).alias("weight")
        )
        block = pmod(xxhash64("query_id"), lit(num_blocks)).alias("block")
        by_block = weighted.groupBy(block, "term").agg(
            collect_list(query_weight).alias("uses")
        )
        all_docs_rows = (
            queries.sparkSession.range(num_blocks)
            .select("id", lit(_ALL_DOCS_TERM))
            .toDF("block", "term")
        )
        terms = stage(
            by_block.unionByName(all_docs_rows, allowMissingColumns=True),
            "weighted-terms",
        )
        return broadcast_if_small(terms, est_rows + num_blocks), num_blocks


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_shard = TaskContext.get().partitionId() << 32
    for shard, docs in enumerate(
        words.rebatch_by_text_size(batches, SHARD_BYTES, MAX_DOCUMENTS), first_shard
    ):
        terms, term_ids, lengths = _tokenize_texts(docs["text"])
        if len(terms):
            yield _build_inverted_index(
                shard,
                docs["doc_id"].to_numpy()[lengths > 0],
                lengths[lengths > 0],
                terms,
                term_ids,
            )


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's index into it, and the token count of each text."""
    token_chunks, lengths = [], []
    for data, offsets in words.iter_text_slices(texts):
        starts, sizes = words.find_byte_class_runs(data, offsets, _TERM_BYTE_MASK)
        token_chunks.append(words.runs_to_strings(data.lower(), starts, sizes))
        lengths.append(np.diff(np.searchsorted(starts, offsets)))
    return *words.dictionary_encode_words(token_chunks), np.concatenate(lengths)


def _build_inverted_index(
    shard: int,
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    terms: pa.Array,
    term_ids: np.ndarray,
) -> pa.RecordBatch:
    id_order = np.argsort(doc_ids, kind="stable")
    term_doc_keys = (term_ids + np.int64(1)) << DOC_INDEX_BITS | np.repeat(
        np.argsort(id_order), lengths
    )
    postings, counts = np.unique(term_doc_keys, return_counts=True)
    postings = np.append(np.arange(len(doc_ids)), postings)
    counts = np.append(lengths[id_order], counts)
    offsets = postings.searchsorted(np.arange(len(terms) + 2) << DOC_INDEX_BITS)
    packed_ids = pa.array([doc_ids[id_order].astype(_ID).tobytes()])
    return pa.record_batch(
        {
            "shard": np.full(len(terms) + 1, shard),
            "term": pa.concat_arrays([pa.array([_ALL_DOCS_TERM]), terms]),
            "documents": np.diff(offsets),
            "occurrences": np.add.reduceat(counts, offsets[:-1]),
            "places": words.pack_groups(
                (postings & MAX_DOCUMENTS).astype(_PLACE), offsets
            ),
            "counts": words.pack_groups(counts.astype(_COUNT), offsets),
            "doc_ids": pa.concat_arrays(
                [packed_ids, pa.nulls(len(terms), packed_ids.type)]
            ),
        }
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    k: int,
    scoring: Bm25,
    documents: int,
    occurrences: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k results across the input shards. Each shard's all-documents row must come first."""
    for _, shards in groupby(
        iter_groups(batches, ["block", "shard"]), lambda rows: rows["block"][0].as_py()
    ):
        top_k: dict[int, Leaders] = {}
        for rows in shards:
            all_docs, postings = rows[:1], rows[1:]
            norms = scoring.length_norms(
                words.unpack_values(all_docs["counts"], _COUNT), documents, occurrences
            )
            doc_indices = words.unpack_values(postings["places"], _PLACE)
            impacts = scoring.impacts(
                words.unpack_values(postings["counts"], _COUNT), norms[doc_indices]
            )
            shard = ImpactLists(
                words.unpack_values(all_docs["doc_ids"], _ID),
                postings["documents"].to_numpy(),
                doc_indices,
                impacts,
            )

            query_terms = pa.RecordBatch.from_struct_array(postings["uses"].flatten())
            list_indices = np.repeat(
                np.arange(len(postings)),
                pc.list_value_length(postings["uses"]).to_numpy(),
            )
            weights = query_terms["weight"].to_numpy()
            for (query_id,), idx in group_indices_by_key(query_terms, ["query_id"]):
                top_k[query_id] = shard.search(
                    list_indices[idx], weights[idx], k, top_k.get(query_id, Leaders())
                )
        for query_id, (doc_ids, scores, _) in top_k.items():
            yield pa.record_batch(
                {
                    "query_id": np.full(len(scores), query_id),
                    "doc_id": doc_ids,
                    "score": scores,
                }
            )
