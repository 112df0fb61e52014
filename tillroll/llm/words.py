"""Vectorized word tokenization into byte offsets, hashes or vocabulary indices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import Lists, sizes_to_offsets, concat_ranges, splitmix64

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_alphabet_table(is_word_char: Callable[[str], bool]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps non-word ASCII to spaces."""
    ascii_part = "".join(
        c.lower() if is_word_char(c) else " " for c in map(chr, range(128))
    )
    return ascii_part.encode() + bytes(range(128, 256))


NON_SPACE = build_alphabet_table(lambda character: character not in " \t\n\v\f\r")
ALPHANUMERIC = build_alphabet_table(str.isalnum)
LETTERS = build_alphabet_table(str.isalpha)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation and symbols with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def to_padded_bytes(texts: pa.Array) -> Lists:
    """Return each text's UTF-8 bytes with a space on both sides, treating nulls as empty."""
    return Lists.of_bytes(
        pc.binary_join_element_wise(
            " ", texts.cast(pa.string()), " ", "", null_handling="replace"
        )
    )


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


class Words:
    """A text column tokenized into runs of word characters. Null texts have no words.

    Word ``i`` is ``source[starts[i]:ends[i]]``, and ``offsets`` groups the words by text.
    """

    def __init__(self, texts: pa.Array, alphabet_table: bytes) -> None:
        data, text_offsets = to_padded_bytes(texts)
        self.source = data.tobytes()
        self._data = np.frombuffer(self.source.translate(alphabet_table), np.uint8)
        is_word_byte = self._data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, text_offsets, "right") // 2

    def hashed(self) -> Lists:
        """Return each text's words as 64-bit hashes."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_offsets = sizes_to_offsets(n_chunks)
        byte_offsets = np.repeat(
            self.starts - 8 * chunk_offsets[:-1], n_chunks
        ) + np.arange(0, 8 * chunk_offsets[-1], 8)
        remaining_bytes = (np.repeat(self.ends, n_chunks) - byte_offsets).view(
            np.uint64
        )
        chunks = eight_byte_windows(self._data)[byte_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.cumsum(splitmix64(chunks ^ (remaining_bytes * _GOLDEN_RATIO)))[
            chunk_offsets[1:] - 1
        ]
        return Lists(np.diff(prefix_sums, prepend=np.uint64(0)), self.offsets)

    def numbered(self) -> tuple[Lists, pa.StringArray]:
        """Dictionary-encode the words, returning each text's indices and the vocabulary."""
        words = Lists(
            self._data[self._data != _SPACE], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.to_binary().view(pa.string()).dictionary_encode()
        return Lists(encoded.indices.to_numpy(), self.offsets), encoded.dictionary


def ngrams(word_hashes: Lists, n: int) -> Lists:
    """Return the hashes of each text's word n-grams, in order.

    A text with fewer than ``n`` words produces a single hash, or none if it has no words.
    """
    sizes = word_hashes.sizes
    starts = sizes_to_offsets(sizes + n - 1)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = word_hashes.values
    hashes = padded[:-n].copy()
    for shift in range(1, n):
        hashes *= _GOLDEN_RATIO
        hashes += padded[shift : shift - n]
    counts = np.maximum(sizes - n + 1, np.minimum(sizes, 1))
    return Lists(
        splitmix64(hashes[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(counts)
    )
