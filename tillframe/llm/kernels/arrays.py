"""Helpers for flattened ragged arrays and for splitting record batches by size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = dict[str, np.ndarray | pa.Array]
Kernel = Callable[[pa.RecordBatch], Columns]

# NumPy only reads its public setting at import time. This private setter returns the old value.
_set_huge_pages = getattr(
    np._core.multiarray, "_set_madvise_hugepage", lambda enabled: enabled
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its predecessor."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def group_records_by_row(
    rows: np.ndarray, row_count: int, **fields: np.ndarray
) -> pa.ListArray:
    """Group records into one list of structs per row. ``rows`` holds each record's row index."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    sorted_records = records.take(np.argsort(rows, kind="stable"))
    return to_list_array(sorted_records, np.bincount(rows, minlength=row_count))


def balanced_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return contiguous, similarly sized slices that exceed ``target_size`` by at most one item."""
    ends = np.cumsum(sizes + 1)
    total = int(ends[-1]) if len(ends) else 0
    target_offsets = np.linspace(0, total, total // target_size + 2)
    boundaries = np.unique(np.searchsorted(ends, target_offsets, "right")).tolist()
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def split_batch(batch: pa.RecordBatch, size: int) -> list[pa.RecordBatch]:
    """Split a batch into slices whose first column has about ``size`` bytes or elements."""
    first_column = batch.column(0)
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(first_column.type)
        else pc.binary_length
    )
    return [
        batch[rows]
        for rows in balanced_slices(
            length_fn(first_column).fill_null(0).to_numpy(), size
        )
    ]


def release_memory() -> None:
    """Return unused memory to the OS, since an idle process otherwise stays at its peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Return memory freed inside the ``with`` block to the OS.

    Arrow's own allocator and NumPy's huge pages would retain much of it, so both are disabled.
    """
    previous_pool = pa.default_memory_pool()
    previous_huge_pages = _set_huge_pages(False)
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        _set_huge_pages(previous_huge_pages)
        release_memory()


def run_in_slices(
    batches: Iterable[pa.RecordBatch],
    kernel: Kernel,
    schema: pa.Schema,
    slice_size: int,
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to slices whose first column has about ``slice_size`` bytes or elements."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch_slice in split_batch(batch, slice_size):
            yield pa.record_batch(kernel(batch_slice)).select(schema.names).cast(schema)

    yield from chain.from_iterable(map(process_batch, batches))
    # Release memory because the Python worker stays alive after the task finishes.
    release_memory()
