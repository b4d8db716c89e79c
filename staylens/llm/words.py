"""Vectorised word splitting and 64-bit hashing that avoids creating a Python object per word."""

import functools
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staylens.llm.arrays import from_binary, offsets_to_row_indices

SPACE_BYTE = ord(" ")

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 64


def build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    return bytes(
        SPACE_BYTE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


_ASCII_CHARS = "".join(map(chr, range(128)))
SPLIT_ON_WHITESPACE = build_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = build_translation_table(
    "".join(char for char in _ASCII_CHARS if not char.isalnum())
)
SPLIT_ON_NON_LETTERS = build_translation_table(
    "".join(char for char in _ASCII_CHARS if not char.isalpha())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, 8 bytes at a time. Requires 8 bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] * _GOLDEN_RATIO + chunk)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine each sliding window of ``ngram_size`` hashes into a single n-gram hash."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + num_ngrams]
    return combined


class TokenizedTexts:
    """A text column split into words by a ``SPLIT_ON_*`` table. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]``
    up to, but excluding, ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        space_prefixed = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " "
        )
        raw, offsets = from_binary(space_prefixed)
        self.data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        is_word_byte = self.data != SPACE_BYTE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    @functools.cached_property
    def owners(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return offsets_to_row_indices(self.bounds)

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        return self.hashes_up_to(self.ends)

    def hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        """Hash each word from its start to the corresponding byte offset in ``ends``."""
        return hash_spans(self.data, self.starts, ends)

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each shingle that lies within a single text."""
        hashes = hash_ngrams(self.hashes, shingle_size)
        start_indices = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[shingle_size - 1 :]
        )
        return hashes[start_indices], start_indices

    def passage(self, start: int, stop: int) -> bytes:
        """Return the normalised words in ``[start, stop)``, joined by single spaces."""
        span_bytes = self.data[self.starts[start] : self.ends[stop - 1]].tobytes()
        return b" ".join(span_bytes.split())
