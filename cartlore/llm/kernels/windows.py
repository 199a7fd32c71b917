"""Split a shard of documents into training sequences using dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlore.kernels.lists import flatten, whole
from cartlore.llm.kernels.text import lengths_to_offsets, to_binary_array, iter_chunks
from cartlore.llm.kernels.tokens import Encoder

# Number of sequence ids reserved for each shard (``run``) of documents.
SEQUENCE_IDS_PER_RUN = 1 << 40
# Number of evenly spaced candidate split points per sequence width within a long sentence.
TRUNCATIONS_PER_WINDOW = 128


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], width: int
) -> list[int]:
    """Select splits from sorted ``positions``, first to last, to minimize padding plus penalties.

    A sequence from ``i`` to ``j`` costs ``width - (j - i)`` plus the penalty at ``j``. The lengths
    telescope when summed, so each step only needs the cheapest start within ``width``. A monotonic
    queue keeps that start at its front, so the search runs in linear time.
    """
    predecessors = {}
    candidates = deque([(0, positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while candidates[0][1] < position - width:
            candidates.popleft()
        cost, predecessors[position] = candidates[0]
        cost += width + penalty
        while candidates and candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append((cost, position))
    splits = [positions[-1]]
    while splits[-1] in predecessors:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


@dataclass(frozen=True)
class SequencePacker:
    """Packs rows sorted by ``[run, doc_id, text]``, in chunks of about ``part_bytes``.

    ``run`` is the shard id. A sentence ends after a token flagged in ``ends_line``, or after one
    flagged in ``ends_sentence`` if the next token starts with whitespace (``starts_white``).
    """

    encoder: Encoder
    ends_line: np.ndarray
    ends_sentence: np.ndarray
    starts_white: np.ndarray
    width: int
    end_id: int
    sentence_penalty: int
    truncation_penalty: int
    part_bytes: int

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the segments of all documents, with consecutive sequence ids within each shard."""
        next_id = 0
        for (shard_id, _), slices in groupby(self._slices(batches), itemgetter(0)):
            docs = pa.Table.from_batches([batch for _, batch in slices])
            segments = self._pack(docs, max(next_id, shard_id * SEQUENCE_IDS_PER_RUN))
            next_id = segments["sequence_id"][-1].as_py() + 1
            yield segments
        pa.default_memory_pool().release_unused()

    def _slices(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        """Yield batch slices keyed by (shard, chunk). Keys are independent of batch boundaries."""
        prev_shard_id, n_bytes = None, 0
        for batch in batches:
            keys, start = [], 0
            for shard_id, size in zip(
                batch["run"].tolist(), pc.binary_length(batch["text"]).tolist()
            ):
                n_bytes = n_bytes if shard_id == prev_shard_id else 0
                keys.append((shard_id, n_bytes // self.part_bytes))
                prev_shard_id = shard_id
                n_bytes = n_bytes + size + 1
            for key, group in groupby(keys):
                stop = start + len(list(group))
                yield key, batch[start:stop]
                start = stop

    def _pack(self, docs: pa.Table, first_sequence_id: int) -> pa.RecordBatch:
        encoded = pa.concat_arrays(
            [self.encoder(texts) for texts in iter_chunks(whole(docs["text"]))]
        )
        lengths, ids = flatten(encoded)
        ids = np.insert(ids.to_numpy(), np.cumsum(lengths), self.end_id).astype("<u4")
        doc_offsets = lengths_to_offsets(lengths + 1)
        splits = np.array(
            find_optimal_splits(*self._possible_cuts(ids, doc_offsets), self.width)
        )
        offsets = np.union1d(splits, doc_offsets)
        doc_idx = np.searchsorted(doc_offsets, offsets[:-1], side="right") - 1
        sequence_idx = np.searchsorted(splits, offsets[:-1], side="right") - 1
        return pa.record_batch(
            {
                "doc_id": whole(docs["doc_id"]).take(doc_idx),
                "start": offsets[:-1] - doc_offsets[doc_idx],
                "length": np.diff(offsets),
                "ids": to_binary_array(ids.view(np.uint8), offsets * ids.itemsize).cast(
                    pa.binary()
                ),
                "doc_tokens": lengths[doc_idx] + 1,
                "sequence_id": first_sequence_id + sequence_idx,
                "offset": offsets[:-1] - splits[sequence_idx],
            }
        )

    def _possible_cuts(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[list, list]:
        """Return the candidate split positions and the penalty for each."""
        penalties = np.full(len(ids) + 1, -1, np.int32)
        is_sentence_end = self.ends_sentence.take(ids[:-1]) & self.starts_white.take(
            ids[1:]
        )
        penalties[1:-1][
            is_sentence_end | self.ends_line.take(ids[:-1])
        ] = self.sentence_penalty
        penalties[doc_offsets] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        stride = -(-self.width // TRUNCATIONS_PER_WINDOW)
        for i in np.flatnonzero(
            np.diff(boundaries) > min(self.width, self.truncation_penalty)
        ):
            penalties[boundaries[i] + stride : boundaries[i + 1] : stride] = (
                self.truncation_penalty
            )
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()
