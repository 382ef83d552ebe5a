"""Vectorised word tokenisation and shingling, using flat NumPy arrays over Arrow buffers."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Processing a chunk takes tens of times its size in memory.
CHUNK_BYTES = 2 * 1024 * 1024
_BYTES_PER_ROW = 512
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Lists:
    """A ragged numeric array in which row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Lists":
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), sizes_to_offsets(sizes))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> "Lists":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first_occurrence = changes(values)
        is_first_occurrence[self.bounds[:-1][self.sizes > 0]] = True
        return Lists(values, self.bounds).where(is_first_occurrence)


class Words:
    """Texts split into words on ASCII whitespace. A null text has no words."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_byte_buffers(padded(texts))
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> Lists:
        """Return a 64-bit hash of each word, computed over eight-byte blocks."""
        data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_idx = np.flatnonzero(lengths > 8)
        num_extra = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, num_extra)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), num_extra)
        blocks = uint64_view[self.starts[word_idx] + offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        np.add.at(hashes, word_idx, mix64(mix64(blocks) + offsets.view(np.uint64)))
        return Lists(mix64(hashes + lengths.view(np.uint64)), self.bounds)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share an id if and only if their bytes match."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = from_byte_buffers(self.data, boundaries)
        return words_and_separators.dictionary_encode().indices.to_numpy()[::2]


def hash_shingles(words: Lists, width: int) -> Lists:
    """Hash every shingle of ``width`` consecutive words in each text, in order of position."""
    num_windows = max(len(words.values) - width + 1, 0)
    hashes = words.values[:num_windows].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_RATIO
        hashes += words.values[offset : offset + num_windows]
    sizes = np.maximum(words.sizes - width + 1, 0)
    return Lists(
        mix64(hashes[concat_ranges(words.bounds[:-1], sizes)]).view(np.int64),
        sizes_to_offsets(sizes),
    )


def shingles(texts: pa.Array, width: int) -> Lists:
    """Lowercase the ASCII letters in each text and hash its shingles with `hash_shingles`.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = Words(pc.ascii_lower(texts)).hashes()
    full_width = hash_shingles(words, width)
    is_short = (words.sizes > 0) & (words.sizes < width)
    starts = words.bounds[:-1][is_short]
    sizes = words.sizes[is_short]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width - 1):
        has_word = sizes > offset
        hashes[has_word] = mix64(
            hashes[has_word] + words.values[starts[has_word] + offset]
        )
    values = np.insert(
        full_width.values, full_width.bounds[:-1][is_short], hashes.view(np.int64)
    )
    return Lists(values, sizes_to_offsets(full_width.sizes + is_short))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    mixed = values.view(np.uint64) + _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def contains(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Test each query for membership in non-empty, ascending ``sorted_values`` by binary search."""
    return (
        sorted_values.take(sorted_values.searchsorted(queries), mode="clip") == queries
    )


def padded(texts: pa.Array) -> pa.Array:
    """Pad each text with a space on both sides, treating null as an empty string."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return pc.binary_join_element_wise(empty, texts.fill_null(""), empty, space)


def lower_and_blank_chars(texts: pa.Array, chars: str) -> pa.Array:
    """Lowercase the texts and replace each of the ASCII characters in ``chars`` with a space."""
    data, offsets = to_byte_buffers(pc.utf8_lower(texts.fill_null("")))
    table = bytes.maketrans(chars.encode("ascii"), b" " * len(chars))
    return from_byte_buffers(data.tobytes().translate(table), offsets).view(
        pa.large_string()
    )


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets; the inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices that exceed ``limit`` bytes by at most one row."""
    chunk_ids = sizes_to_offsets(sizes + _BYTES_PER_ROW)[:-1] // limit
    boundaries = [*np.flatnonzero(changes(chunk_ids)).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy so workers do not retain peak usage across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``limit`` bytes in column ``text``, never splitting a text."""
    for batch in batches:
        for row_slice in chunk_slices(byte_lengths(batch["text"]), limit):
            yield batch[row_slice]
        release_memory()


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``func``, which must return one value per text, to one chunk of texts at a time."""
    results = []
    for row_slice in chunk_slices(byte_lengths(texts), limit):
        results.append(func(texts[row_slice]))
        release_memory()
    return pa.concat_arrays(results)
