"""Encoding and decoding of text with a byte-level BPE vocabulary."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlore.kernels.lists import flatten
from cartlore.llm.kernels.merges import MergeRules
from cartlore.llm.kernels.text import (
    MARK,
    SPACE,
    to_list_array,
    lengths_to_offsets,
    byte_classes,
    to_binary_array,
    to_byte_buffer,
)

# Contraction suffixes that byte-level tokenizers split off together with their apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# An encoder clears its token id cache once the cached words exceed this many bytes.
REMEMBERED_BYTES = 12 << 20


class Vocabulary(NamedTuple):
    """A BPE vocabulary: id-to-bytes and byte-to-id mappings, merge rules and special tokens."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: MergeRules
    special_ids: dict[bytes, int]


class Encoder:
    """Encodes batches of texts, caching each distinct word's token ids to avoid repeat merges."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self.words.nbytes > REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = word_bounds(data, text_offsets, self.vocabulary)
        n_cached = len(self.words)
        encoded = pa.concat_arrays(
            [self.words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        new_bytes, new_offsets = to_byte_buffer(encoded.dictionary[n_cached:])
        new_ids = self.vocabulary.merges.apply(
            self.vocabulary.byte_ids[new_bytes], new_offsets
        )
        self.words, self.ids = encoded.dictionary, pa.concat_arrays([self.ids, new_ids])
        lengths, ids = flatten(self.ids.take(encoded.indices[n_cached:]))
        return to_list_array(
            ids,
            np.diff(
                lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)]
            ),
        )

    def _forget(self) -> None:
        special_ids = self.vocabulary.special_ids
        self.words = pa.array(list(special_ids), pa.large_binary())
        self.ids = pa.array(
            [[token_id] for token_id in special_ids.values()], pa.list_(pa.int32())
        )


def word_bounds(
    data: np.ndarray, text_offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Pre-tokenize ``data`` and return the word start offsets, followed by the final end offset.

    Merges never cross words. A word is a special token, a contraction, or a run of letters,
    numbers, whitespace or other symbols. The last whitespace character before a non-whitespace run
    is split off, and becomes that run's prefix if it is a space.
    """
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[text_offsets] = True
    special_spans = _special_spans(data, text_offsets, vocabulary)
    is_hard_boundary[special_spans] = True
    # Treat combining marks and other symbols as a single class.
    classes = np.maximum(byte_classes(data), MARK)
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]
    is_whitespace = classes == SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_word_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_word_start[last_whitespace] = True
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    return np.flatnonzero(is_word_start)


def _special_spans(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    spans = []
    if vocabulary.special_ids:
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        content = data.tobytes()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            spans += [match.span() for match in pattern.finditer(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def spell_out(spellings: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode lists of token ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    lengths, ids = flatten(id_lists)
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(spellings)))
    data, offsets = to_byte_buffer(spellings.take(pc.if_else(in_vocabulary, ids, None)))
    texts = to_binary_array(data, offsets[lengths_to_offsets(lengths)])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in texts.to_pylist()], pa.string()
        )
