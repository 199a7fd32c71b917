"""Vectorized tokenization and hashing of text columns, avoiding a Python object per word."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from cartlore.kernels.lists import slice_by_budget, spans, start_offsets

# Approximate maximum number of text bytes, or list elements, processed at once.
CHUNK_SIZE = 1 << 20

OTHER, MARK, LETTER, NUMBER, SPACE = range(5)
CLASS_PATTERNS = {MARK: r"\p{M}+", LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}


def _character_classes() -> np.ndarray:
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = all_code_points.tobytes().decode("utf-32-le", "replace")
    classes = np.full(len(all_code_points), OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    # Token ids must match ``tokenizers``, which treats the newest Unicode letters as unassigned.
    classified = all_code_points[classes != OTHER].tobytes().decode("utf-32-le")
    unassigned = normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str(classified)
    classes[list(map(ord, unassigned))] = OTHER
    return classes


CHARACTER_CLASSES = _character_classes()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``distinct`` words, their index ``sequence``, and word counts."""

    distinct: pa.Array
    sequence: np.ndarray
    lengths: np.ndarray


def iter_chunks(column: pa.Array) -> Iterator[pa.Array]:
    """Yield texts or lists in chunks of at most ``CHUNK_SIZE``, or of one oversized value."""
    sizes = (
        column.value_lengths()
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    for chunk_slice in slice_by_budget(sizes.fill_null(0).to_numpy(), CHUNK_SIZE):
        yield column[chunk_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def sums_by_list(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` within each list. Empty lists sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, start_offsets(lengths)[lengths > 0])
    return sums


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte buffer and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes to Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    classes = CHARACTER_CLASSES.take(data)
    multibyte_idx = np.flatnonzero(data >= 0x80)
    char_idx = np.cumsum(data[multibyte_idx] >= 0xC0) - 1
    classes[multibyte_idx] = CHARACTER_CLASSES[code_points(data[multibyte_idx])][
        char_idx
    ]
    return classes


def split_words(texts: pa.Array, separators: Sequence[int]) -> TokenizedTexts:
    """Lowercase texts and split them into words on the character classes in ``separators``."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    classes = byte_classes(data)
    in_word = np.logical_and.reduce(
        [classes != char_class for char_class in separators]
    )
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    words = to_binary_array(
        data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    encoded = words.dictionary_encode()
    lengths = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), lengths
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Words must be non-empty."""
    data, offsets = to_byte_buffer(words)
    positions = spans(np.ones(len(words), np.int64), np.diff(offsets)).astype(np.uint64)
    return splitmix64_finalize(
        np.add.reduceat(splitmix64_finalize(positions << 8 | data), offsets[:-1])
    )
