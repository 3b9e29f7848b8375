"""Split batches of texts into words and shingles, stored as flat NumPy arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of any characters other than ASCII whitespace.
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_SYMBOL_PATTERN = r"[^\pL\pM\pN\x00-\x7F]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_VECTORIZED_WORD_LENGTH = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        sizes = pc.list_value_length(list_array).to_numpy()
        return cls(pc.list_flatten(list_array).to_numpy(), sizes_to_offsets(sizes))

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array. Hashes become int64, as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.sizes[rows]
        return RaggedArray(
            self.values.take(concat_ranges(self.offsets[rows], sizes), 0),
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def repeats_previous(self) -> np.ndarray:
        """Return a mask of the values that equal the previous value in their row."""
        is_repeat = np.zeros(len(self.values) + 1, bool)
        is_repeat[1:-1] = self.values[1:] == self.values[:-1]
        is_repeat[self.offsets] = False
        return is_repeat[:-1]

    def sorted(self) -> RaggedArray:
        result = RaggedArray(self.values.copy(), self.offsets)
        for row in result:
            row.sort()
        return result

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.sorted()
        return sorted_rows.where(~sorted_rows.repeats_previous())


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of words in ``data``, the concatenated UTF-8 bytes of a batch of texts."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    text_starts: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self, max_bytes: int | None = None) -> RaggedArray:
        """Hash each word, or only its first ``max_bytes`` bytes, returning one row per text."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(first_chunk + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_WORD_LENGTH, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_index in pending:
            start = self.starts[word_index]
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[word_index]]
            )
        return RaggedArray(hashes, self.offsets)

    def code_point_span(
        self, text_index: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Return the start and end code point offsets of a range of words within a text.

        ``first_word`` and ``last_word`` index the words of the whole batch.
        """
        byte_span = (
            self.starts[first_word],
            self.starts[last_word] + self.lengths[last_word],
        )
        return tuple(
            len(self.data[self.text_starts[text_index] : offset].decode())
            for offset in byte_span
        )


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, without normalization."""
    return _split(texts, _IS_WORD_BYTE)


def split_terms(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase runs of letters and digits, preserving code point positions."""
    return _split(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
        ),
        _IS_TERM_BYTE,
    )


def split_search_terms(texts: pa.Array) -> WordSpans:
    """Split texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return _split(pc.ascii_lower(texts), _IS_TERM_BYTE)


def _split(texts: pa.Array, word_byte_table: bytes) -> WordSpans:
    encoded = to_utf8_bytes(texts)
    # Spaces separate the texts, and the padding makes an 8-byte read safe from any byte of a word.
    data = b" ".join([b"", *encoded, b" " * 8])
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
    return WordSpans(
        data, boundaries[::2].copy(), boundaries[1::2] - boundaries[::2], text_starts
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def shingles(words: RaggedArray, width: int, keep_short: bool = False) -> RaggedArray:
    """Hash every window of ``width`` consecutive words in each row, in order.

    A row with fewer words yields no shingles, or one covering all its words with ``keep_short``.
    """
    values, sizes = words.values, words.sizes
    if keep_short:
        padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
        values = np.insert(values, np.repeat(words.offsets[1:], padding), 0)
        sizes = sizes + padding
    n_windows = max(len(values) - width + 1, 0)
    hashes = values[:n_windows].copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += values[shift : shift + n_windows]
    shingle_counts = np.maximum(sizes - width + 1, 0)
    return RaggedArray(
        hashes[concat_ranges(sizes_to_offsets(sizes)[:-1], shingle_counts)],
        sizes_to_offsets(shingle_counts),
    )
