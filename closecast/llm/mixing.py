"""Mixing sources by weights that change in the course of training, in built-in functions only.

A source's *schedule* is an array of weights at evenly spaced moments from the start of training to its end, with
straight lines between them. The integral of the schedule is the source's overall weight, which sets its *target*
of words. The integral up to a moment, as a share of the whole, is its *demand* so far. A source's documents are
queued in a shuffled order, epoch after epoch, and each gets the *position* in (0, 1) at which demand reaches the
middle of its words. Sorted by position, the sources so flow at every moment in the ratio of their schedules.

Documents are taken whole, for as long as they fit the target. The one that crosses it is taken or left, whichever
comes closer. Only if both would miss the target by more than a tolerance, as in a source of few documents, is it cut
after the word that meets the target.

A null text has no words, and a document without words isn't taken. Null is a source like any other. Rows that are
equal in id, source and text are taken together. The order depends only on the rows and the seed, so reruns agree.
A text of any length is counted whole, and no rows give an empty mix.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    format_string,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_substr,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from closecast.llm.columns import prefix_scan, word_count
from closecast.llm.tables import stage
from closecast.operators.ordering import with_global_row_number
from closecast.operators.series import Series, over_whole_series, running_sum
from closecast.partitioning import broadcast_if_small

# Decimals add up alike in any order, which doubles don't.
_EXACT_DECIMAL_TYPE = "decimal(38, 18)"


class Curriculum:
    """A mix of documents with `doc_id`, `source` and `text`, by schedules with `source` and `weights`.

    The sources share `budget` times all words by their overall weights. No target exceeds `max_epochs` times its
    source's words; the excess is shared again among the others. A source without a schedule gets nothing, null
    and negative weights count as 0, and of several schedules for a source the greatest counts. A source misses its
    target by at most the share `tolerance`, or by half a word for each row that is cut; 1 keeps all texts whole.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedules: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
        tolerance: float = 0.01,
    ) -> None:
        if budget < 0 or max_epochs < 1:
            raise ValueError(
                "budget can't be negative, and max_epochs must be at least 1"
            )
        self._docs = docs
        self._seed = seed
        self._tolerance = tolerance
        self._sizes = stage(
            docs.select(
                "doc_id",
                _source_join_key(),
                _duplicate_group_key(),
                word_count("text").alias("size"),
            ),
            "sizes",
        )
        sources = stage(_compute_source_weights(self._sizes, schedules), "sources")
        self._source_count = sources.count()
        self._sources = broadcast_if_small(
            _allocate_word_budget(sources, budget, max_epochs), self._source_count
        )
        self._placements = stage(
            self._place(stage(self._queue(), "queue")), "placements"
        )

    def documents(self) -> DataFrame:
        """The mix in training order: each taken row, once per epoch, with `epoch` and `position` added or replaced."""
        rows = self._docs.drop("epoch", "position")
        return self._in_order(rows).select("row.*", "epoch", "position")

    def rows(self) -> DataFrame:
        """The mix in training order, with exactly the input's columns."""
        return self._in_order(self._docs).select("row.*")

    def report(self) -> DataFrame:
        """Per input row: `doc_id`, `size`, `source_size`, `target`, the words `taken` and their `positions`.

        The rows come in the order of their first position, and those that aren't taken last.
        """
        positions = sort_array(collect_list("position")).alias("positions")
        placed = self._placements.groupBy("source_key", "unit").agg(
            positions, F.sum("kept").alias("taken")
        )
        rows = self._sizes.join(placed, ["source_key", "unit"], "left").join(
            self._sources, "source_key"
        )
        rows = rows.withColumns(
            {"positions": coalesce("positions", array()), "taken": zeroifnull("taken")}
        )
        ordered = rows.orderBy(get("positions", 0).asc_nulls_last(), "unit")
        return ordered.select(
            "doc_id", "size", "source_size", "target", "taken", "positions"
        )

    def _in_order(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(
            _source_join_key(), _duplicate_group_key(), struct("*").alias("row")
        )
        ordered = rows.join(self._placements, ["source_key", "unit"]).orderBy(
            "position", "source_key", "unit"
        )
        first_words = regexp_substr(
            "row.text", format_string(r"\A(?:\s*+\S++){%d}+", "kept")
        )
        text = when(col("is_cut"), first_words).otherwise(col("row.text"))
        return ordered.withColumn("row", col("row").withField("text", text))

    def _queue(self) -> DataFrame:
        """Each unit in each `epoch` that its source begins, with its rows' `size` and `words`, and their `start`."""
        units = (
            self._sizes.where(col("size") > 0)
            .groupBy("source_key", "unit", "size")
            .count()
        )
        units = units.withColumn("words", col("size") * col("count"))
        epochs = sequence(
            lit(0), ceil(col("target") / col("source_size")).cast("int") - 1
        )
        wanted = units.join(self._sources, "source_key").where(col("target") > 0)
        queue = wanted.withColumn("epoch", explode(epochs))

        # A source's queue is cut into as many blocks as a block has units, so no task sees more than the square
        # root of a source: the running totals within blocks and those of the blocks add up to the whole one.
        draw = xxhash64("unit", "epoch", lit(self._seed))
        block = pmod(draw, ceil(sqrt("source_rows"))).alias("block")
        queue = queue.select(
            "source_key", "epoch", block, draw.alias("draw"), "unit", "size", "words"
        )
        block_key = ["source_key", "epoch", "block"]
        blocks = queue.groupBy(*block_key).agg(F.sum("words").alias("words"))
        blocks = blocks.select(
            *block_key,
            _cumulative_words_before(["source_key"], ["epoch", "block"]).alias(
                "block_start"
            )
        )
        queue = queue.withColumn(
            "start", _cumulative_words_before(block_key, ["draw", "unit"])
        ).join(blocks, block_key)
        start = col("block_start") + col("start")
        return queue.select(
            "source_key", "unit", "epoch", "size", "words", start.alias("start")
        )

    def _place(self, queue: DataFrame) -> DataFrame:
        """The `position` of each unit in each `epoch` in which it is taken, and the words `kept` of each row."""
        size, words, target, kept = map(col, ("size", "words", "target", "kept"))
        gap = target - col("start")
        is_close_enough = least(gap, words - gap) <= self._tolerance * target
        share = when(~is_close_enough, F.round(gap / words * size).cast("long")).when(
            gap > words / 2, size
        )
        taken = (
            queue.join(self._sources, "source_key")
            .withColumn("kept", share)
            .where(kept > 0)
        )
        demand = least((col("start") + kept / size * words / 2) / target, lit(1.0))
        placed = taken.withColumn("demand", demand).withColumn(
            "position", _invert_schedule_cdf(col("demand"))
        )
        return placed.select(
            "source_key",
            "unit",
            "epoch",
            "position",
            "kept",
            (kept < size).alias("is_cut"),
        )


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal the schedules in turn to the documents' sources, which are ordered by code point with null last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "number"
    )
    schedules = array(
        *(lit([float(weight) for weight in weights]) for weights in cycle)
    )
    return sources.select(
        "source",
        schedules[((col("number") - 1) % len(cycle)).cast("int")].alias("weights"),
    )


def _source_join_key() -> Column:
    """The source in a form that is never null, so that joins match the null source too."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _duplicate_group_key() -> Column:
    """What a source's equal rows have in common."""
    return xxhash64("doc_id", "text").alias("unit")


def _compute_source_weights(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each source's rows and words, its `weights`, the `areas` under them up to each knot, and overall `weight`."""
    usable = transform(
        "weights",
        lambda w: when((w > 0) & (w < float("inf")), w.cast("double")).otherwise(0.0),
    )
    curves = schedules.groupBy(_source_join_key()).agg(F.max(usable).alias("weights"))
    sources = sizes.groupBy("source_key").agg(
        count("*").alias("source_rows"), F.sum("size").alias("source_size")
    )

    weights = col("weights")
    constant = array_repeat(coalesce(get(weights, 0), lit(0.0)), 2)
    slices = transform(
        weights,
        lambda w, at: when(
            at > 0, (weights[at - 1] + w) / 2 / (F.size(weights) - 1)
        ).otherwise(0.0),
    )
    return (
        sources.join(curves, "source_key", "left")
        .withColumn("weights", when(F.size(weights) > 1, weights).otherwise(constant))
        .withColumn("areas", prefix_scan(slices, operator.add))
        .withColumns({"weight": element_at("areas", -1), "mix": lit(0)})
    )


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Find the common level of words per weight at which the sources, up to their ceilings, absorb the budget.

    Sources fill up in the order of ceiling over weight. Supposing that just those before some source are full gives
    a level that is never too high, and for the right source it is exact. All sources together are one series.
    """
    ceiling = col("source_size") * max_epochs
    weight = col("weight")
    exact, (words,) = (
        weight.cast(_EXACT_DECIMAL_TYPE),
        sources.agg(zeroifnull(F.sum("source_size"))).first(),
    )
    weighted = sources.where(weight > 0).withColumn("full_at", ceiling / weight)
    sums = Series.of(weighted, ["full_at", "source_key"], ["mix"]).accumulate(
        filled=running_sum(ceiling),
        passed=running_sum(exact),
        all=over_whole_series(running_sum(exact)),
    )
    open_weight = (col("all") - col("passed") + exact).cast("double")
    (level,) = sums.rows.agg(
        F.max(try_divide(budget * words - col("filled") + ceiling, open_weight))
    ).first()
    return sources.withColumn(
        "target", least(ceiling.cast("double"), (level or 0.0) * weight)
    )


def _cumulative_words_before(group: list[str], order: list[str]) -> Column:
    earlier = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("words").over(earlier) - col("words")


def _invert_schedule_cdf(demand: Column) -> Column:
    """The moment at which a source has had this share of its target: a quadratic equation between two knots."""
    area = demand * col("weight")
    stretches = F.size("weights") - 1
    knot = F.size(F.filter("areas", lambda so_far: so_far < area)) - 1
    rest = (area - col("areas")[knot]) * stretches
    start = col("weights")[knot]
    end = col("weights")[knot + 1]
    reached = sqrt(greatest(start * start + 2 * (end - start) * rest, lit(0.0)))
    return (knot + 2 * rest / (start + reached)) / stretches
