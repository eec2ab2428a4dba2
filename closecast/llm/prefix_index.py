"""Prefix filtering and verification for Jaccard similarity, on full sets or on their differences from a centre.

Each record (`form`) stores the symmetric difference between a set and a centre as a token array. With an empty
centre, that is the set itself. Two records with the same centre differ in exactly the same tokens as their sets.
Each record therefore contributes a fixed amount (`need`) to the required overlap, and two sets are similar if and
only if the scaled overlap of their records is at least the sum of both contributions.

Under any global token ordering, such records must share a prefix token with enough tokens after it. The primary
ordering is by ascending frequency, and its prefix tokens determine the buckets used for candidate generation. A
strategy may request additional orderings, which shuffle tokens of similar frequency. Full records are joined only
to the pairs that pass the prefix filter under every ordering.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    bit_xor,
    call_function,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from closecast.llm.skew import skew_join_aggregate
from closecast.llm.tables import stage

# Sketch size in 64-bit words. Each of a record's shared tokens flips one bit, so the Hamming distance between two
# sketches is a lower bound on the number of those tokens in which the records differ.
SKETCH_WORDS = 8
SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]

_RECORD_COLUMNS = ["form", "size", "length", "need", "spare", "tokens"]


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity. Comparisons use integer arithmetic, so a value exactly at the threshold passes."""

    value: float

    def __post_init__(self) -> None:
        if not 0 < self.value <= 1:
            raise ValueError(
                f"A similarity threshold must be above 0 and at most 1, not {self.value}"
            )

    def reached(self, count: Column, total: Column) -> Column:
        """Check whether `count / total` is at least the threshold."""
        numerator, denominator = self._ratio
        return count.cast("long") * denominator >= total.cast("long") * numerator

    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the threshold."""
        return self.worth(overlap) >= self.need(size, size) + self.need(
            other_size, other_size
        )

    def need(self, length: Column, size: Column) -> Column:
        """Return a record's contribution to the required scaled overlap, given its length and its set's size."""
        numerator, denominator = self._ratio
        return length.cast("long") * (denominator + numerator) - size.cast("long") * (
            denominator - numerator
        )

    def worth(self, overlap: Column) -> Column:
        """Scale an overlap count to the same units as `need`."""
        return overlap.cast("long") * (2 * sum(self._ratio))

    def spare(self, size: Column, of_difference: bool) -> Column:
        """Return how many tokens of a set, or of its difference from a centre, can be missing from a similar record."""
        numerator, denominator = self._ratio
        return call_function(
            "div",
            size.cast("long") * (denominator - numerator),
            lit(numerator if of_difference else denominator),
        )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.value).limit_denominator(10**6).as_integer_ratio()


@dataclass(frozen=True)
class JoinStrategy:
    """Configuration for a set similarity join.

    `tokens` maps content to distinct, uniformly distributed 64-bit hashes. `buckets` returns the array of buckets for
    a prefix token and its set's size. `orders` is the number of token orderings under which candidates must share a
    prefix token.
    """

    threshold: JaccardThreshold
    tokens: Callable[[Column], Column]
    buckets: Callable[[Column, Column], Column]
    orders: int = 1


@dataclass(frozen=True)
class PrefixIndex:
    """Materialized records (`forms`) and the `prefixes` of those that may have a match.

    Each record has an ID (`form`), its set's `size`, its own `length`, its contribution to the required overlap
    (`need`), the maximum number of its tokens that a match can lack (`spare`) and its `tokens`.
    """

    forms: DataFrame
    prefixes: DataFrame
    method: JoinStrategy

    @classmethod
    def of(cls, records: DataFrame, strategy: JoinStrategy) -> PrefixIndex:
        """Index materialized records by token frequency. Tokens unique to one record sort first and are omitted."""
        tokens = records.select("form", explode("tokens").alias("token"))
        token_counts = (
            tokens.groupBy("token")
            .agg(F.count("*").alias("holders"))
            .where(col("holders") > 1)
        )
        word = pmod(shiftright("token", 6), lit(SKETCH_WORDS))
        bit = pmod("token", lit(64)).cast("int")
        bit_mask = call_function("shiftleft", lit(1).cast("long"), bit)
        shared_tokens = (
            skew_join_aggregate(tokens, token_counts, "token")
            .repartition("form")
            .groupBy("form")
            .agg(
                F.count("*").alias("shared"),
                F.sum("holders").alias("company"),
                collect_list(struct("holders", "token")).alias("counted"),
                *(
                    bit_xor(when(word == i, bit_mask).otherwise(0)).alias(name)
                    for i, name in enumerate(SKETCH_COLUMNS)
                ),
            )
        )
        prefix_length = least(
            "shared", col("spare") + 1 - col("length") + col("shared")
        ).cast("int")

        def get_prefix(keyed_tokens: Column) -> Column:
            return F.slice(sort_array(keyed_tokens), 1, prefix_length)["token"]

        extra_prefixes = (
            get_prefix(_randomized_token_order(col("counted"), order))
            for order in range(1, strategy.orders)
        )
        prefixes = (
            shared_tokens.join(records.drop("tokens"), "form")
            .where(prefix_length > 0)
            .select(
                "form",
                "size",
                "need",
                "shared",
                *SKETCH_COLUMNS,
                (col("company") / sqrt("length")).alias("centrality"),
                get_prefix(col("counted")).alias("first"),
                array(*extra_prefixes).cast("array<array<int>>").alias("further"),
            )
        )
        return cls(
            records.select(*_RECORD_COLUMNS), stage(prefixes, "set-prefixes"), strategy
        )

    def union(self, other: PrefixIndex) -> PrefixIndex:
        """Combine two indexes whose record IDs and tokens are disjoint."""
        return PrefixIndex(
            self.forms.union(other.forms),
            self.prefixes.union(other.prefixes),
            self.method,
        )

    def postings(self) -> DataFrame:
        """Return each record's `bucket` postings. `offer` is the maximum `need` of a match that first occurs there."""
        prefix_tokens = self.prefixes.select(
            "*", posexplode("first").alias("place", "token")
        )
        max_partner_need = self.method.threshold.worth(
            col("shared") - col("place")
        ) - col("need")
        bucket = explode(self.method.buckets(col("token"), col("size")))
        return prefix_tokens.select(
            bucket.alias("bucket"),
            "form",
            "need",
            max_partner_need.alias("offer"),
            "centrality",
        )

    def sifted(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs (`a`, `b`) whose prefixes can meet their combined `need` under every additional ordering."""
        if self.method.orders == 1:
            return pairs
        candidates = _join_pair_sides(pairs, self.prefixes, "shared", "further")
        for order in range(self.method.orders - 1):
            candidates = candidates.where(
                self.method.threshold.worth(_overlap_upper_bound(order)) >= col("need")
            )
        return candidates.select(*pairs.columns)

    def with_forms(self, pairs: DataFrame) -> DataFrame:
        """Add the `size` and `tokens` of records `a` and `b`, as `a_size` and so on."""
        return _join_pair_sides(pairs, self.forms, "size", "tokens")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass all filters and meet their combined `need`, with their record columns added."""
        overlap = F.size(array_intersect("a_tokens", "b_tokens"))
        return self.with_forms(self.sifted(pairs)).where(
            self.method.threshold.worth(overlap) >= col("need")
        )


def _randomized_token_order(token_counts: Column, order: int) -> Column:
    """Key tokens by frequency times a random factor. Hashing them to 32 bits can only add false positives."""

    def add_sort_key(entry: Column) -> Column:
        factor = shiftrightunsigned(xxhash64(entry["token"], lit(order)), 11).cast(
            "double"
        )
        return struct(
            (factor * entry["holders"]).alias("key"),
            F.hash(entry["token"]).alias("token"),
        )

    return transform(token_counts, add_sort_key)


def _overlap_upper_bound(order: int) -> Column:
    """Return the smaller of the two sides' token counts from the first common prefix token on, or null if none."""
    prefixes = {side: col(f"{side}_further")[order] for side in "ab"}

    def count_remaining(side: str, other_side: str) -> Column:
        first_common_token = get(
            array_intersect(prefixes[side], prefixes[other_side]), 0
        )
        return (
            col(f"{side}_shared")
            + 1
            - array_position(prefixes[side], first_common_token)
        )

    return least(count_remaining("a", "b"), count_remaining("b", "a"))


def _join_pair_sides(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Join `columns` to both sides. Side `a` holds the centres and goes last, when partition sizes reflect the skew."""
    for side in "ba":
        pairs = pairs.join(
            table.select("form", *columns).toDF(
                side, *(f"{side}_{name}" for name in columns)
            ),
            side,
        )
    return pairs
