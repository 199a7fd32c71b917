"""Index arithmetic on Arrow list columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return the length of each list (0 for null) and the flattened values in order."""
    lists = whole(lists)
    return (
        lists.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        lists.flatten(),
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened values."""
    return np.cumsum(lengths) - lengths


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1`` of all spans."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def positions_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each element among those with the same key."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that cost at most ``budget`` or contain a single element."""
    cum_costs = np.cumsum(costs)
    start = 0
    while start < len(costs):
        stop = np.searchsorted(
            cum_costs, cum_costs[start] - costs[start] + budget, side="right"
        )
        stop = max(int(stop), start + 1)
        yield slice(start, stop)
        start = stop


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], int],
    target_size: int,
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing each once it reaches ``target_size``."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= target_size:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def matrix_to_list_array(
    matrix: np.ndarray, dictionary: pa.Array | None = None
) -> pa.ListArray:
    """Convert matrix rows to a list column, decoding the values with ``dictionary`` if given."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    values = matrix.ravel()
    return pa.ListArray.from_arrays(
        offsets, values if dictionary is None else dictionary.take(values)
    )


def factorize(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in ascending order and each input value's index into them."""
    encoded = values.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    return encoded.dictionary.take(order), np.argsort(order)[encoded.indices.to_numpy()]


def group_row_indices(
    table: pa.Table | pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each ``by`` group's key and ascending row indices, skipping keys that contain null."""
    row_indices = np.arange(len(table))
    if not by:
        yield (), row_indices
        return
    keyed = pa.table({name: table[name] for name in by} | {"_number": row_indices})
    groups = keyed.group_by(by, use_threads=False).aggregate([("_number", "list")])
    keys = zip(*(groups[name].to_pylist() for name in by))
    for key, group_rows in zip(keys, groups["_number_list"]):
        if None not in key:
            yield key, group_rows.values.to_numpy()
