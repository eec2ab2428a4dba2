"""Splitting and hashing of many texts at once, on the UTF-8 bytes of an Arrow array inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closecast.hashing import GOLDEN_GAMMA, mix64

MAX_SLICE_BYTES = 2**19
MAX_SLICE_TEXTS = 2**11

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], most_bytes: int, most_rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches so that each ends with the row whose `text` fills so many bytes, or with so many rows."""
    held, size, rows = [], 0, 0
    for batch in batches:
        while len(batch):
            ends = size + np.cumsum(
                pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(),
                dtype=np.int64,
            )
            taken = min(
                int(np.searchsorted(ends, most_bytes)) + 1, most_rows - rows, len(batch)
            )
            held.append(batch[:taken])
            batch = batch[taken:]
            size = ends[taken - 1]
            rows = rows + taken
            if size >= most_bytes or rows == most_rows:
                yield pa.concat_batches(held)
                held, size, rows = [], 0, 0
    if held:
        yield pa.concat_batches(held)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """Whole texts in runs small enough for the processor's cache: their joined bytes, and the bounds between them.

    A null text is empty.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    first = 0
    while first < len(texts):
        last = min(
            int(np.searchsorted(bounds, bounds[first] + MAX_SLICE_BYTES)),
            first + MAX_SLICE_TEXTS,
            len(texts),
        )
        yield data[bounds[first] : bounds[last]].to_pybytes(), bounds[
            first : last + 1
        ] - bounds[first]
        first = last


def find_byte_class_runs(
    data: bytes, bounds: np.ndarray, classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of bytes of one class within each text. Runs of class 0 are left out."""
    kinds = np.frombuffer(data.translate(classes), np.uint8)
    is_edge = np.zeros(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=is_edge[1:-1])
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    kept = np.flatnonzero(kinds[edges[:-1]] != 0)
    starts = edges[kept]
    return starts, edges[kept + 1] - starts


def runs_to_strings(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Runs that follow each other in the bytes, as Arrow strings."""
    edges = np.append(np.column_stack([starts, starts + lengths]), len(data))
    runs_and_gaps = pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)
    )
    return runs_and_gaps.take(np.arange(0, len(runs_and_gaps), 2))


def dictionary_encode_words(parts: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in some results of `run_strings`, and each word's place among them."""
    encoded = pa.chunked_array(parts, pa.large_string()).dictionary_encode().chunks
    if not encoded:
        return pa.array([], pa.string()), np.empty(0, np.int32)
    return encoded[-1].dictionary.cast(pa.string()), np.concatenate(
        [part.indices.to_numpy() for part in encoded]
    )


def hash_runs(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each run, taken eight at a time."""
    octets = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = (
        mix64(octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    longer = np.flatnonzero(lengths > 8)
    if len(longer):
        counts = (lengths[longer] - 1) // 8
        run = np.repeat(longer, counts)
        skipped = 8 * ranges(np.ones_like(counts), counts)
        parts = (
            octets[starts[run] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[run] - skipped, 8)]
        )
        hashes[longer] += np.add.reduceat(
            mix64(mix64(parts) + skipped.view(np.uint64)),
            counts_to_offsets(counts)[:-1],
        )
    return mix64(hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of `counts` integers from `starts`, one after the other."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def build_list_array(
    parts: list[tuple[np.ndarray, np.ndarray]], dtype: type
) -> pa.ListArray:
    """One Arrow list per text, from each slice's values and the number of them per text."""
    values = np.concatenate([np.empty(0, dtype), *(values for values, _ in parts)])
    counts = np.concatenate([np.empty(0, np.int64), *(counts for _, counts in parts)])
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def pack_groups(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between each two bounds, as one binary value each."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def unpack_values(packed: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """The numbers in some binary values, end to end. Nulls hold none."""
    return np.frombuffer(b"".join(packed.drop_null().to_pylist()), dtype)
