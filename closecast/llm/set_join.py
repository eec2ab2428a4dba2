"""Exact Jaccard similarity self-join using prefix filtering, shared by shingles and spot signatures.

1. Rows with identical content are deduplicated into one *node*.
2. A node with too many tokens that occur in no other row cannot match anything and is pruned.
3. The remaining nodes are indexed in a `PrefixIndex`.

Clustering does not need every matching pair, and a group of near duplicates has very many. To avoid listing them:

4. Each set is compared with one *centre*, the most central member of its largest buckets. This links most near
   duplicates and reduces each to its small symmetric difference from the centre.
5. Sets with the same centre form a *group*. Two sets whose differences are disjoint are similar only if both are
   similar to the centre, so their edge is redundant. Other pairs within a group are found through an index of the
   differences, and pairs across groups through the index of the full sets.
6. Sets in different clusters are linked iteratively. Each set is compared with a few members of its buckets, the
   clusters are merged, and sets still in different clusters are compared with many more, until none are left.

Candidates are never capped: a pair is skipped only if it cannot match or is already connected. The only quadratic
cost left is cheap join predicates, when many near duplicates all fall just below the similarity threshold.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from closecast.llm.components import find_connected_components
from closecast.llm.open_buckets import CandidateBuckets
from closecast.llm.prefix_index import JoinStrategy, PrefixIndex
from closecast.llm.skew import skew_join_aggregate
from closecast.llm.tables import stage
from closecast.partitioning import broadcast_if_small

# Oversampling factor on the minimum number of tokens needed to prove a set has no match. Affects only performance.
PROBE_MARGIN = 1.4
# Bucket members compared per set in the first pass, and the growth factor per pass. Neither affects results.
FIRST_REACH = 4
REACH_FACTOR = 64

# The `form` id of a full set is its node id, which is always even. Its difference uses the next (odd) id.
_DIFFERENCE = 1


class SetSimilarityJoin:
    """Similarity self-join over rows of `doc_id`, `content` and `key`, a digest that uniquely identifies the content.

    The constructor eagerly indexes the rows into scratch tables, from which all results are read.
    """

    def __init__(self, contents: DataFrame, method: JoinStrategy) -> None:
        self._method = method
        self._threshold = method.threshold
        self._rows = stage(self._profiles(contents), "set-profiles")
        self._nodes = stage(self._distinct_sets(), "set-nodes")
        self._sets = stage(self._open_sets(contents), "sets")
        self._index = PrefixIndex.of(self._sets, method)

    def classes(self) -> DataFrame:
        """Return each input row without `content`, adding its set `size` and `class_id`, its cluster's smallest id."""
        class_ids = self._labelled.groupBy("label").agg(
            F.min("first_id").alias("class_id")
        )
        clustered = self._rows.join(
            skew_join_aggregate(self._labelled, class_ids, "label").select(
                "key", "class_id"
            ),
            "key",
            "left",
        )
        return clustered.withColumn("class_id", coalesce("class_id", "doc_id")).drop(
            "row", "probes"
        )

    def leaders(self) -> DataFrame:
        """Return the `doc_id` and `key` of each cluster's first row, ordered by id (nulls last) and then by key."""
        sort_key = struct(
            col("first_id").isNull().alias("unnamed"),
            col("first_id").alias("doc_id"),
            "key",
        )
        representatives = (
            self._labelled.groupBy("label")
            .agg(F.min(sort_key).alias("first"))
            .select("first.doc_id", "first.key")
        )
        return representatives.unionByName(
            self._rows.where(col("size") == 0).select("doc_id", "key").distinct()
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct contents: representatives `left_id` and `right_id`, and `similarity`.

        Unlike `classes`, this is quadratic in the size of a group of near duplicates, because the number of pairs is.
        """
        singleton_postings = self._index.postings().withColumns(
            {"group": col("form"), "label": col("form")}
        )
        buckets = CandidateBuckets(singleton_postings, self._index)
        edges = self._index.similar(buckets.pairs(buckets.largest))
        edges = edges.select(
            "a",
            "b",
            jaccard_similarity(col("a_tokens"), col("b_tokens")).alias("similarity"),
        )
        for side in "ab":
            edges = edges.join(
                self._nodes.select("node", "first_id").toDF(side, f"{side}_id"), side
            )
        should_swap = coalesce(col("a_id") > col("b_id"), col("a_id").isNull())
        return edges.select(
            when(should_swap, col("b_id")).otherwise(col("a_id")).alias("left_id"),
            when(should_swap, col("a_id")).otherwise(col("b_id")).alias("right_id"),
            "similarity",
        )

    def membership(self) -> DataFrame:
        """Map each row's `doc_id` to its `representative_id` in `pairs`, the smallest id with identical content."""
        rows = self._rows.join(self._nodes.select("key", "first_id"), "key", "left")
        return rows.select(
            "doc_id", coalesce("first_id", "doc_id").alias("representative_id")
        )

    @cached_property
    def _labelled(self) -> DataFrame:
        """The nodes with a `label` column that identifies their cluster."""
        differences = stage(self._differences(), "set-differences")
        centres = differences.select(_node().alias("node"), "centre")
        roots = find_connected_components(
            differences.where("is_similar").select(_node(), "centre").toDF("a", "b")
        )
        group_status = (
            _with_component_label(centres, roots)
            .groupBy("centre")
            .agg((F.min("label") < F.max("label")).alias("is_open"))
        )
        unresolved_differences = stage(
            skew_join_aggregate(
                differences, group_status.where("is_open"), "centre", "semi"
            ),
            "open-differences",
        )
        index = self._index.union(PrefixIndex.of(unresolved_differences, self._method))
        postings = (
            index.postings()
            .withColumn("node", _node())
            .join(centres, "node", "left")
            .drop("centrality")
        )
        return _with_component_label(
            self._nodes, self._link_in_passes(index, postings, roots)
        )

    def _link_in_passes(
        self, index: PrefixIndex, postings: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Iteratively merge the clusters in `roots` wherever the postings yield a matching pair."""
        # Buckets of differences exist to find pairs within a group, so there only a shared label excludes a pair.
        group = when(col("form") == col("node"), coalesce("centre", "node")).otherwise(
            col("label")
        )
        candidate_limit = FIRST_REACH
        while True:
            buckets = CandidateBuckets(
                _with_component_label(postings, roots).withColumn("group", group), index
            )
            if buckets.largest:
                edges = index.similar(buckets.pairs(candidate_limit))
                merged_roots = find_connected_components(
                    edges.select("a_label", "b_label").toDF("a", "b")
                )
                relabelled = _with_component_label(
                    roots.toDF("member", "node"), merged_roots
                ).select("member", "label")
                roots = stage(merged_roots.union(relabelled), "set-roots")
            if buckets.largest <= candidate_limit:
                return roots
            postings = buckets.beyond(candidate_limit).select(*postings.columns)
            candidate_limit = candidate_limit * REACH_FACTOR

    def _profiles(self, contents: DataFrame) -> DataFrame:
        """Compute each row's id, set size and `probes`, a sample of its tokens with hashes up to a fixed cutoff."""
        sample_fraction = min(1.0, PROBE_MARGIN * (1 - self._threshold.value) + 0.01)
        max_probe_hash = min(int(sample_fraction * 2**64) - 2**63, 2**63 - 1)
        token_sets = contents.withColumn("content", self._method.tokens(col("content")))
        profile_columns = {
            "row": 2 * monotonically_increasing_id(),
            "size": F.size("content").cast("long"),
            "probes": F.filter("content", lambda token: token <= max_probe_hash),
        }
        return token_sets.withColumns(profile_columns).drop("content")

    def _distinct_sets(self) -> DataFrame:
        """Deduplicate non-empty contents into nodes, setting `may_link` from the count of probes unique to the row."""
        probes = self._rows.select("row", explode("probes").alias("token"))
        token_counts = probes.groupBy("token").agg(
            F.min("row").alias("node"), count("*").alias("rows")
        )
        unique_counts = (
            token_counts.where(col("rows") == 1)
            .groupBy("node")
            .agg(count("*").alias("unique"))
        )
        nodes = (
            self._rows.where(col("size") > 0)
            .groupBy("key")
            .agg(
                F.min("row").alias("node"),
                F.min("doc_id").alias("first_id"),
                F.min("size").alias("size"),
            )
        )
        may_link = self._threshold.reached(
            col("size") - coalesce("unique", lit(0)), col("size")
        )
        return nodes.join(unique_counts, "node", "left").select(
            "key", "node", "first_id", may_link.alias("may_link")
        )

    def _open_sets(self, contents: DataFrame) -> DataFrame:
        """Return the full token sets of unpruned nodes by `form`. Recomputing these is cheaper than storing all."""
        candidate_nodes = self._nodes.where("may_link").select("key", "node")
        candidate_contents = contents.select("key", "content").join(
            broadcast_if_small(candidate_nodes, candidate_nodes.count()), "key"
        )
        tokens = self._method.tokens(col("content"))
        token_sets = candidate_contents.dropDuplicates(["node"]).select(
            col("node").alias("form"), tokens.alias("tokens")
        )
        size = F.size("tokens")
        required_overlap = self._threshold.need(size, size)
        slack = self._threshold.spare(size, of_difference=False)
        return token_sets.withColumns(
            {"size": size, "length": size, "need": required_overlap, "spare": slack}
        )

    def _centres(self) -> DataFrame:
        """Pair each set `b` with its centre `a`, the hub of its hub.

        The second hop is needed because a heavily edited copy reaches the true centre only through its own hub.
        """
        postings = self._index.postings()
        hub = F.max(struct("centrality", "form"))
        bucket_hubs = (
            postings.groupBy("bucket")
            .agg(hub.alias("hub"), count("*").alias("crowd"))
            .where(col("crowd") > 1)
        )
        votes = (
            skew_join_aggregate(postings, bucket_hubs, "bucket")
            .groupBy("form", "hub")
            .agg(F.sum("crowd").alias("crowd"))
        )
        best_hubs = stage(
            votes.groupBy("form").agg(
                F.max(struct("crowd", "hub"))["hub"]["form"].alias("hub")
            ),
            "hubs",
        )
        return (
            best_hubs.toDF("b", "hub")
            .join(best_hubs.toDF("hub", "a"), "hub")
            .select("a", "b")
        )

    def _differences(self) -> DataFrame:
        """Return each set's symmetric difference from its `centre`, and whether it `is_similar` to that centre.

        Sets that are their own centre are excluded.
        """
        # A centre also helps a set that falls just below the threshold, so any shared prefix token is enough here.
        candidate_pairs = self._index.sifted(
            self._centres().where(col("a") != col("b")).withColumn("need", lit(0))
        )
        difference = concat(
            array_except("a_tokens", "b_tokens"), array_except("b_tokens", "a_tokens")
        )
        tokens = transform(difference, lambda token: xxhash64(token, "a"))
        length, size = F.size("tokens"), col("b_size")
        required_overlap = self._threshold.need(length, size)
        return (
            self._index.with_forms(candidate_pairs)
            .withColumn("tokens", tokens)
            .select(
                (col("b") + _DIFFERENCE).alias("form"),
                col("a").alias("centre"),
                (
                    required_overlap + self._threshold.need(lit(0), col("a_size")) <= 0
                ).alias("is_similar"),
                size.alias("size"),
                length.alias("length"),
                required_overlap.alias("need"),
                self._threshold.spare(size, of_difference=True).alias("spare"),
                "tokens",
            )
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct tokens, or 1 if both are empty."""
    union_size = F.size(array_union(left, right))
    return coalesce(
        try_divide(F.size(left) + F.size(right) - union_size, union_size), lit(1.0)
    )


def _node() -> Column:
    return col("form").bitwiseAND(~_DIFFERENCE)


def _with_component_label(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each `node`'s component root as `label`, defaulting to the node itself."""
    return (
        rows.join(roots, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )
