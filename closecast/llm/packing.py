"""Pack training examples into sequences using vector bin packing (Panigrahy et al., 2011).

Each sequence has three limits: total tokens; segments, which bound the attention kernel's index; and loss tokens,
which keep gradients comparable across sequences. An example is represented as a vector of the fraction of each limit
it uses. The *dot-product heuristic* fills one sequence at a time, choosing among the examples that fit the one whose
vector has the largest dot product with the remaining capacity. A sequence that is low on one resource is therefore
filled with examples that use the others.

Each task packs a sliding window over its own partition. This needs no shuffle, keeps memory independent of the input
size, and approximately preserves the input order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    repeat,
    replace,
    rpad,
    sequence,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from closecast.llm.tokens import (
    EOS_TOKEN_ID,
    TOKEN_ID_BYTES,
    PIECE_COLUMNS,
    make_batch_tokenizer,
    tokenize_into_pieces,
)

PACKING_WINDOW_SIZE = 4096

_PLACEMENT_COLUMNS = "sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Limits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(),
    apart_by: str | None = None,
) -> DataFrame:
    """Tokenize and pack plain text, combining `tokenize_into_pieces` and `pack_sequences` in one Python worker per task.

    Every token contributes to the loss except the first of each piece, which has no context.
    """
    added_schema = StructType.fromDDL(
        f"{PIECE_COLUMNS}, loss_tokens bigint, {_PLACEMENT_COLUMNS}"
    )
    docs = docs.drop(*added_schema.names)
    tokenize = make_batch_tokenizer(
        docs.sparkSession, tokenizer_path, min(limits.tokens, limits.loss_tokens + 1)
    )

    def tokenize_and_pack(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = (
            batch.append_column("loss_tokens", pc.subtract(batch["length"], 1))
            for batch in tokenize(batches)
        )
        return _pack_partition(pieces, limits, apart_by, PACKING_WINDOW_SIZE)

    return _with_partition_id_offset(docs).mapInArrow(
        tokenize_and_pack, StructType([*docs.drop("text").schema, *added_schema])
    )


def tokenize_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Tokenize and concatenate turns (`conv_id`, `turn`, `role`, `text`) into examples with loss only on `loss_role`.

    Each example has `conv_id`, `start`, `length`, `loss_tokens`, `ids` and `loss_mask` (a 0 or 1 per token). Every turn
    ends with the EOS token. A conversation is split only if it does not fit in one sequence. Ties on turn number are
    broken by role and text hash, duplicate turns are dropped, and a null `conv_id` is treated like any other ID.
    """
    turns = turns.select(
        "conv_id", "turn", "role", xxhash64("text").alias("tie"), "text"
    ).distinct()
    max_length = min(limits.tokens, limits.loss_tokens)
    pieces = tokenize_into_pieces(turns, tokenizer_path, max_length).withColumn(
        "bears", col("role").eqNullSafe(loss_role)
    )

    conv_window = Window.partitionBy("conv_id")
    running_window = conv_window.orderBy("turn", "role", "tie", "start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    loss_tokens = col("length") * col("bears").cast("int")
    fits = (F.sum("length").over(conv_window) <= limits.tokens) & (
        F.sum(loss_tokens).over(conv_window) <= limits.loss_tokens
    )
    pieces = pieces.withColumns(
        {
            "end": F.sum("length").over(running_window),
            "width": when(fits, limits.tokens).otherwise(max_length).cast("long"),
        }
    )

    piece_start = col("end") - col("length")
    step = col("width")
    pieces = pieces.withColumn(
        "start",
        explode(sequence(piece_start - piece_start % step, col("end") - 1, step)),
    )
    slice_start = greatest(piece_start, col("start"))
    length = (least(col("end"), col("start") + step) - slice_start).cast("int")
    token_slice = struct(
        slice_start.alias("begin"),
        col("ids")
        .substr(
            (TOKEN_ID_BYTES * (slice_start - piece_start) + 1).cast("int"),
            TOKEN_ID_BYTES * length,
        )
        .alias("ids"),
        repeat(when(col("bears"), "1").otherwise("0"), length).alias("mask"),
    )
    examples = pieces.groupBy("conv_id", "start").agg(
        sort_array(collect_list(token_slice)).alias("shares")
    )
    mask = array_join("shares.mask", "")
    return examples.select(
        "conv_id",
        "start",
        F.length(mask).cast("long").alias("length"),
        F.length(replace(mask, lit("0"))).cast("long").alias("loss_tokens"),
        aggregate("shares.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        mask.alias("loss_mask"),
    )


def pack_sequences(
    pieces: DataFrame,
    limits: Limits = Limits(),
    apart_by: str | None = None,
    window: int = PACKING_WINDOW_SIZE,
) -> DataFrame:
    """Assign each row a `sequence_id` and a contiguous, zero-based `offset`, using its `length` and `loss_tokens`.

    Existing `sequence_id` and `offset` columns are overwritten; all others are preserved. Null and negative sizes are
    treated as 0. A piece that exceeds a limit by itself gets its own sequence. Duplicate rows are packed separately,
    and ties go to the earlier piece. Runs of rows with different `apart_by` values never share a sequence. IDs are
    unique but not consecutive. They depend on the row order within each partition, so materialize the result before
    shuffling it if that order is nondeterministic.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType([*pieces.schema, *StructType.fromDDL(_PLACEMENT_COLUMNS)])
    return _with_partition_id_offset(pieces).mapInArrow(
        lambda batches: _pack_partition(batches, limits, apart_by, window), schema
    )


def assemble_sequences(
    packed: DataFrame, limits: Limits = Limits(), pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Return one row per sequence with its `sequence_id`, `tokens` count, segment `offsets` and padded `ids`.

    A sequence is padded to the token limit unless its length is a power of two.
    """
    segments = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), segments
    )
    tokens = col("tokens")
    padded_length = when(bit_count(tokens) == 1, tokens).otherwise(
        greatest(tokens, lit(limits.tokens))
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    ids = rpad(
        ids,
        (TOKEN_ID_BYTES * padded_length).cast("int"),
        lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id", "tokens", col("parts.offset").alias("offsets"), ids.alias("ids")
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> list[list[int]]:
    """Pack items (the rows of `demands`) into bins and return each bin's item indices in placement order."""
    fills_bin = (demands[:, 0] >= capacity[0]) | (demands > capacity).any(axis=1)
    bins = [[item] for item in np.flatnonzero(fills_bin).tolist()]
    items = np.flatnonzero(~fills_bin)
    demands_by_resource = np.ascontiguousarray(demands[items].T, float)
    scale = 1 / np.square(capacity, dtype=float)
    unplaced = np.ones(len(items), bool)
    while unplaced.any():
        bins.append([])
        remaining_capacity = capacity.astype(float)
        fits = unplaced.copy()
        while fits.any():
            best = int(
                np.where(
                    fits, (remaining_capacity * scale) @ demands_by_resource, -1
                ).argmax()
            )
            bins[-1].append(int(items[best]))
            remaining_capacity -= demands_by_resource[:, best]
            unplaced[best] = fits[best] = False
            for demand, available in zip(demands_by_resource, remaining_capacity):
                fits &= demand <= available
    return bins


def _with_partition_id_offset(df: DataFrame) -> DataFrame:
    """Initialize `sequence_id` to a per-partition base so that ID ranges do not overlap."""
    return df.withColumn(
        "sequence_id", shiftleft(spark_partition_id().cast("long"), 33)
    )


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number a partition's pieces consecutively from its base ID. Each sequence takes the ID of its first piece."""
    row_offset = 0
    for batch in batches:
        piece_ids = pc.add(
            batch["sequence_id"], np.arange(row_offset, row_offset + len(batch))
        )
        yield batch.drop_columns("sequence_id").append_column("sequence_id", piece_ids)
        row_offset += len(batch)


def _pack_partition(
    batches: Iterable[pa.RecordBatch], limits: Limits, apart_by: str | None, window: int
) -> Iterator[pa.RecordBatch]:
    buffer, new_row_count, current_key = [], 0, None
    for key, run in (
        run
        for batch in _numbered(batches)
        for run in _iter_value_runs(batch, apart_by, window)
    ):
        if buffer and (key != current_key or new_row_count >= window):
            packed, carryover = _pack_window(
                pa.concat_batches(buffer), limits, is_last=key != current_key
            )
            yield packed
            buffer, new_row_count = [carryover], 0
        buffer.append(run)
        new_row_count = new_row_count + len(run)
        current_key = key
    if buffer:
        yield _pack_window(pa.concat_batches(buffer), limits, is_last=True)[0]


def _iter_value_runs(
    batch: pa.RecordBatch, column: str | None, max_rows: int
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Yield `(value, rows)` for each run of up to `max_rows` consecutive rows with the same value in `column`."""
    values = batch[column].to_pylist() if column else [None] * len(batch)
    start = 0
    for end in range(1, len(batch) + 1):
        if end == len(batch) or end - start == max_rows or values[end] != values[start]:
            yield values[start], batch[start:end]
            start = end


def _pack_window(
    batch: pa.RecordBatch, limits: Limits, is_last: bool
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the packed rows and the carryover. Unless `is_last`, the final sequence carries over to the next window."""
    lengths, loss_tokens = (
        np.maximum(pc.fill_null(batch[name], 0).to_numpy(), 0)
        for name in ("length", "loss_tokens")
    )
    bins = pack_bins_by_dot_product(
        np.column_stack([lengths, np.ones_like(lengths), loss_tokens]),
        np.array(astuple(limits)),
    )
    carryover = [] if is_last else bins.pop()
    bins.sort()
    order = np.array([item for items in bins for item in items], np.int64)
    bin_sizes = np.array([len(items) for items in bins], np.int64)
    bin_starts = np.repeat(np.cumsum(bin_sizes) - bin_sizes, bin_sizes)
    offsets = np.cumsum(lengths[order], dtype=np.int64) - lengths[order]
    packed = batch.drop_columns("sequence_id").take(order)
    packed = packed.append_column(
        "sequence_id", batch["sequence_id"].take(order[bin_starts])
    )
    return packed.append_column(
        "offset", pa.array(offsets - offsets[bin_starts])
    ), batch.take(np.array(carryover, np.int64))
