"""Generate the candidate pairs that still need to be compared within the buckets of a prefix index.

Each posting has a `label`, shared by sets already known to be connected, and a `group`, whose internal pairs are
compared elsewhere. A pair is *open* (a candidate) only if both differ. At least one member of an open pair is thus
outside the bucket's main group, and at least one is outside its main label.

Each bucket is split into two *sides*: members with the main label and members without it. Only members outside the
main group act as probes (*visitors*), and they are joined only to the members (*residents*) of sides that can contain
a match. A bucket of already connected near-duplicates therefore produces no pairs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from closecast.llm.prefix_index import SKETCH_COLUMNS, PrefixIndex
from closecast.llm.skew import skew_join_aggregate
from closecast.llm.tables import stage

# Each side is salted into cells of about this many members to spread the join across tasks.
CELL_MEMBERS = 256

_SIDE_KEY_COLUMNS = ["bucket", "side"]
_MEMBER_COLUMNS = [
    "form",
    "group",
    "label",
    "need",
    "offer",
    "shared",
    *SKETCH_COLUMNS,
    "is_visitor",
]


class CandidateBuckets:
    """Postings with `group` and `label`, filtered to those that may belong to a candidate pair.

    `largest` is the member count of the largest side that has probes.
    """

    def __init__(self, postings: DataFrame, index: PrefixIndex) -> None:
        self._threshold = index.method.threshold
        sketches = index.prefixes.select("form", "shared", *SKETCH_COLUMNS)
        self._members = stage(
            _filter_viable_postings(postings).join(sketches, "form"), "open-buckets"
        )
        self._sides = stage(
            _aggregate_side_stats(self._residents(), self._visitors()), "open-sides"
        )
        (self.largest,) = self._sides.agg(zeroifnull(F.max("members"))).first()

    def meetings(self, probe_limit: int) -> DataFrame:
        """Return a row of `a` and `b` for each bucket in which a candidate pair passes the filters.

        Each probe is compared with about `probe_limit` members of a side, always including the one with the highest
        `offer`. With a limit of `largest`, no similar candidate pair is missed.
        """
        cell_size = max(min(probe_limit, CELL_MEMBERS), 1)
        num_cells = ceil(col("members") / cell_size)

        def assign_cells(
            df: DataFrame, other_role: str, num_replicas: Column, alias: str
        ) -> DataFrame:
            can_match = (col("need") <= col(f"{other_role}_offer")) & (
                col(f"{other_role}_need") <= col("offer")
            )
            salted = df.join(self._sides, _SIDE_KEY_COLUMNS).where(can_match)
            salted = salted.withColumn(
                "step", explode(sequence(lit(1), least(num_replicas, num_cells)))
            )
            cell = (
                pmod(xxhash64("form", "bucket"), num_cells) + col("step")
            ) % num_cells
            return salted.select(
                *_SIDE_KEY_COLUMNS,
                cell.alias("cell"),
                struct(*_MEMBER_COLUMNS).alias(alias),
            )

        probes = assign_cells(
            self._visitors(),
            "resident",
            lit(max(math.ceil(probe_limit / cell_size), 1)),
            "a",
        )
        member_replicas = when(col("form") == col("hub"), num_cells).otherwise(1)
        members = assign_cells(self._residents(), "visitor", member_replicas, "b")
        return probes.join(members, [*_SIDE_KEY_COLUMNS, "cell"]).where(
            self._may_link(col("a"), col("b"))
        )

    def pairs(self, probe_limit: int) -> DataFrame:
        """Return the distinct pairs from `meetings`: forms `a` and `b`, `a_label`, `b_label` and combined `need`."""
        a, b = col("a"), col("b")
        pairs = self.meetings(probe_limit).select(
            a["form"], b["form"], a["label"], b["label"], a["need"] + b["need"]
        )
        return pairs.toDF("a", "b", "a_label", "b_label", "need").distinct()

    def beyond(self, probe_limit: int) -> DataFrame:
        """Return the postings of buckets that are too large to be fully compared within `probe_limit`."""
        return self._members.join(
            self._sides.where(col("members") > probe_limit), "bucket", "semi"
        )

    def _residents(self) -> DataFrame:
        return self._members.withColumn("side", col("has_main_label"))

    def _visitors(self) -> DataFrame:
        sides = when(col("has_main_label"), lit([False])).otherwise(lit([False, True]))
        return self._members.where("is_visitor").withColumn("side", explode(sides))

    def _may_link(self, a: Column, b: Column) -> Column:
        is_candidate = (
            (a["label"] != b["label"])
            & (a["group"] != b["group"])
            & (~b["is_visitor"] | (a["form"] < b["form"]))
        )
        within_bounds = (a["need"] <= b["offer"]) & (b["need"] <= a["offer"])
        twice_overlap = (
            a["shared"]
            + b["shared"]
            - sum(bit_count(a[c].bitwiseXOR(b[c])) for c in SKETCH_COLUMNS)
        )
        return (
            within_bounds
            & is_candidate
            & (self._threshold.worth(twice_overlap) >= 2 * (a["need"] + b["need"]))
        )


def _filter_viable_postings(postings: DataFrame) -> DataFrame:
    """Keep postings in buckets with multiple groups and labels, if they meet the bucket's `need` and `offer` bounds."""
    subgroups = postings.groupBy("bucket", "group", "label").agg(
        count("*").alias("members"), *_overlap_bound_aggs("")
    )
    buckets = subgroups.groupBy("bucket").agg(
        F.max(struct("members", "group", "label")).alias("main"),
        ((F.min("group") < F.max("group")) & (F.min("label") < F.max("label"))).alias(
            "is_open"
        ),
        *_overlap_bound_aggs("best_"),
    )
    members = skew_join_aggregate(postings, buckets.where("is_open"), "bucket")
    return members.where(
        (col("need") <= col("best_offer")) & (col("best_need") <= col("offer"))
    ).select(
        *postings.columns,
        (col("group") != col("main.group")).alias("is_visitor"),
        (col("label") == col("main.label")).alias("has_main_label"),
    )


def _aggregate_side_stats(members: DataFrame, probes: DataFrame) -> DataFrame:
    hub = max_by("form", "offer").alias("hub")
    stats = members.groupBy(*_SIDE_KEY_COLUMNS).agg(
        count("*").alias("members"), hub, *_overlap_bound_aggs("resident_")
    )
    return stats.join(
        probes.groupBy(*_SIDE_KEY_COLUMNS).agg(*_overlap_bound_aggs("visitor_")),
        _SIDE_KEY_COLUMNS,
    )


def _overlap_bound_aggs(prefix: str) -> tuple[Column, Column]:
    return F.min("need").alias(f"{prefix}need"), F.max("offer").alias(f"{prefix}offer")
