"""Byte offsets of lines within their block, computed from line lengths in read order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from cartlore.kernels.lists import group_row_indices, start_offsets


def add_block_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``_offset``, the sum of ``n_bytes`` over preceding lines in the same file and block."""
    bytes_read = {}
    for batch in batches:
        sizes = batch["n_bytes"].to_numpy()
        offsets = np.empty(len(batch), np.int64)
        for block_key, rows in group_row_indices(batch, ["file_name", "block"]):
            offsets[rows] = bytes_read.get(block_key, 0) + start_offsets(sizes[rows])
            bytes_read[block_key] = offsets[rows[-1]] + sizes[rows[-1]]
        yield batch.append_column("_offset", pa.array(offsets))
