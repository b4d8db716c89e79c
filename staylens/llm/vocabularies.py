"""User-supplied vocabularies for the sanitiser: protected names and a taxonomy of broader terms.

Both are maintained manually and do not grow with the corpus. They are broadcast, so a size limit
is enforced. Entries match whole words and are case-insensitive for ASCII letters only.
"""

import re
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash

from staylens.llm.arrays import concat_ranges, row_sums
from staylens.llm.identifiers import Span
from staylens.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts

NAME = "name"
MAX_ENTRIES = 200_000
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return text.encode().lower().decode()


class ProtectedNames:
    """Dictionary matcher for named entities such as people, places or diagnoses."""

    def __init__(self, names: Collection[str]):
        _check_size(names)
        self._phrases = {
            tuple(WORD_PATTERN.findall(ascii_lower(name))) for name in names
        } - {()}
        self._lengths = sorted({len(phrase) for phrase in self._phrases}, reverse=True)
        self._openings = np.unique(_hash_words([phrase[0] for phrase in self._phrases]))

    def __bool__(self) -> bool:
        return bool(self._phrases)

    def may_occur(self, words: TokenizedTexts) -> np.ndarray:
        """Return a mask of the texts that contain the first word of any protected name."""
        return (
            row_sums(_search_sorted(self._openings, words.hashes)[1], words.bounds) > 0
        )

    def find(self, text: str) -> Iterator[Span]:
        """Yield the span of the longest name starting at each word, including overlapping matches."""
        words = list(WORD_PATTERN.finditer(text)) if self else []
        terms = tuple(ascii_lower(word[0]) for word in words)
        for start, word in enumerate(words):
            ngrams = (terms[start : start + length] for length in self._lengths)
            if name := next(
                (phrase for phrase in ngrams if phrase in self._phrases), None
            ):
                yield Span(NAME, word.start(), words[start + len(name) - 1].end())


class Taxonomy:
    """Each term's broader term, as in ``{"nurse": "health worker", "health worker": "person"}``.

    A text mentions a concept if it holds the concept's own word or any word below it.
    """

    def __init__(self, broader: Mapping[str, str]):
        _check_size(broader)
        self._broader = {
            ascii_lower(term): ascii_lower(concept) for term, concept in broader.items()
        }
        concepts = set(self._broader.values())
        term_concept_pairs = [
            (term, concept)
            for term in filter(WORD_PATTERN.fullmatch, concepts | self._broader.keys())
            for concept in (term, *self.above(term))
            if concept in concepts
        ]
        hashes = _hash_words([term for term, _ in term_concept_pairs])
        keys = np.array(
            [self.key(concept) for _, concept in term_concept_pairs], np.uint64
        )
        self._terms = np.sort(hashes)
        self._concepts = keys[np.argsort(hashes)]

    def __bool__(self) -> bool:
        return bool(self._broader)

    @staticmethod
    def key(concept: str) -> int:
        """Return the 64-bit hash used as the key when counting a concept."""
        return xxhash.xxh64_intdigest(concept.encode())

    def above(self, term: str) -> list[str]:
        """Return a term's ancestors, from narrowest to broadest."""
        path = [term]
        while (concept := self._broader.get(path[-1])) is not None:
            if concept in path:
                raise ValueError(f"{concept!r} is broader than itself")
            path.append(concept)
        return path[1:]

    def mentions(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concept key and text index of every mention."""
        starts, counts = _search_sorted(self._terms, words.hashes)
        return self._concepts[concat_ranges(starts, counts)], np.repeat(
            words.owners, counts
        )


def _check_size(entries: Collection[str]) -> None:
    if isinstance(entries, str) or len(entries) > MAX_ENTRIES:
        raise ValueError(f"expected a collection of at most {MAX_ENTRIES} entries")


def _hash_words(words: list[str]) -> np.ndarray:
    return TokenizedTexts(pa.array(words, pa.string()), SPLIT_ON_PUNCTUATION).hashes


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's left insertion index and match count in ``sorted_values``."""
    starts = np.searchsorted(sorted_values, targets)
    return starts, np.searchsorted(sorted_values, targets, "right") - starts
