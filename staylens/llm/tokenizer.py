"""Encode text with a ``tokenizers`` file, caching token ids to avoid re-tokenising words."""

import functools
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staylens.llm.arrays import lengths_to_offsets, from_binary, concat_ranges
from staylens.llm.words import hash_spans

CHUNK_BYTES = 2 << 20
CACHED_WORDS = 1_200_000
MAX_CACHED_IDS = 6_000_000

_WORDS_PER_CALL = 2000
_LETTER, _STOP, _SIGN, _BLANK, _BREAK, _OTHER = range(6)
_BYTE_CLASSES = {
    **dict.fromkeys((string.punctuation + string.digits).encode(), _SIGN),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(b".,", _STOP),
    ord(" "): _BLANK,
    ord("\n"): _BREAK,
}
_BYTE_CLASS_TABLE = bytes(_BYTE_CLASSES.get(byte, _OTHER) for byte in range(256))

# Synthetic text covering every kind of word boundary that texts are split on.
_PROBE_TEXT = "It's  one of the, e.g. 1,024.5 ways...\nIn the\n\nend: \n é (x.y,z) .\n  done.\"\n\n"


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file under the directory set in the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCachingTokenizer:
    """Caching tokenizer whose output matches encoding whole texts without added special tokens.

    Texts are split at pre-tokenizer boundaries, and each word's token ids are stored in a bounded
    cache keyed by its hash. Falls back to encoding whole texts if splitting changes the
    tokenizer's output on a probe text.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._forget()
        self._by_word = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = (
            self.encode(pa.array([_PROBE_TEXT]), 0)[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        data, offsets = from_binary(texts)
        word_offsets = self._cuts(data, offsets)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        entries = self._look_up(words.dictionary)
        starts = self._bounds[entries]
        lengths = self._bounds[entries + 1] - self._bounds[entries]
        starts = starts[words.indices]
        lengths = lengths[words.indices]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, offsets)
        ]
        ids = np.insert(
            self._ids[concat_ranges(starts, lengths)], token_offsets[1:], end_id
        )
        return ids, token_offsets + np.arange(len(token_offsets))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data):
            classes = np.frombuffer(
                data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
            )
            is_visible = classes <= _SIGN
            is_space = classes == _BLANK
            is_boundary[1:-1] = is_visible[:-1] & (
                is_space[1:] | (classes[1:] == _BREAK)
            )
            is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _STOP)
            is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._hashes, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids, self._bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache entry index of each distinct word, tokenising and caching any misses."""
        if len(self._hashes) > CACHED_WORDS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        data, offsets = from_binary(words)
        hashes = hash_spans(np.pad(data, (0, 8)), offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_cached = positions < len(self._hashes)
        is_cached[is_cached] = (
            self._hashes[positions[is_cached]] == hashes[order[is_cached]]
        )

        entries = np.empty(len(words), np.int32)
        misses = order[~is_cached]
        entries[order[is_cached]] = self._entries[positions[is_cached]]
        entries[misses] = len(self._entries) + np.arange(len(misses))
        self._add_ids(words.take(misses))
        self._hashes = np.insert(self._hashes, positions[~is_cached], hashes[misses])
        self._entries = np.insert(self._entries, positions[~is_cached], entries[misses])
        return entries

    def _add_ids(self, words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._bounds]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            ids.append(np.array(encoded.ids, "<u4"))
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)


@functools.lru_cache(maxsize=1)
def _load_tokenizer(definition: str, specials_as_text: bool) -> WordCachingTokenizer:
    return WordCachingTokenizer(definition, specials_as_text)


def broadcast_tokenizer(
    spark: SparkSession, path: str, specials_as_text: bool = False
) -> Callable[[], WordCachingTokenizer]:
    """Broadcast a tokenizer definition and return a getter for the worker's cached instance.

    The file is read on the driver, so executors do not need access to it.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _load_tokenizer(definition.value, specials_as_text)
