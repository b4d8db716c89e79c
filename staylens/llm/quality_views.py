"""Hashed content and metadata feature views of a document, and a per-view linear classifier."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, xxhash64

from staylens.llm.arrays import (
    from_binary,
    offsets_to_row_indices,
    row_sums,
    to_binary,
    value_counts,
)
from staylens.llm.runtime import Columns, map_chunks
from staylens.llm.words import SPLIT_ON_PUNCTUATION, SPACE_BYTE, TokenizedTexts, mix64

VIEWS = ("content", "metadata")

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_PUNCTUATION_ONLY_TABLE = bytes(
    byte if chr(byte) in string.punctuation else SPACE_BYTE for byte in range(256)
)
_CHAR_CLASSES = (
    "\n",
    " ",
    string.ascii_uppercase,
    string.digits,
    ".,",
    string.punctuation,
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (n for n, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_STEM_BYTES = 6
_MAX_NEWTON_STEPS = 25


def extract_feature_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return ``doc_id, content, metadata``, with each view packed as binary 32-bit feature ids.

    The content view is the set of words, stems and punctuation runs in the text. The metadata view
    has no word features. It holds the values of ``metadata_cols`` and page statistics: length,
    lexical diversity, and the ratios of newlines, spaces, uppercase letters, digits and punctuation.
    """

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(chunk["text"], SPLIT_ON_PUNCTUATION)
        punctuation = TokenizedTexts(chunk["text"], _PUNCTUATION_ONLY_TABLE)
        stem_hashes = words.hashes_up_to(
            np.minimum(words.starts + _STEM_BYTES, words.ends)
        )
        row_features = (
            _encode_row_features(words, words.hashes),
            _encode_row_features(words, stem_hashes),
            _encode_row_features(punctuation, punctuation.hashes),
        )
        unique_row_features, _ = value_counts(np.concatenate(row_features))
        offsets = np.searchsorted(
            unique_row_features, np.arange(len(chunk) + 1) << _FEATURE_BITS
        )
        lexical_diversity = (np.diff(offsets) + 1) / (words.counts + 1)
        metadata_hashes = (
            chunk["values"].flatten().to_numpy().reshape(len(chunk), len(metadata_cols))
        )
        metadata_features = np.column_stack(
            [metadata_hashes, *_bin_page_statistics(chunk["text"], lexical_diversity)]
        ).view(np.uint64)
        metadata_features = (
            mix64(
                mix64(metadata_features)
                + np.arange(metadata_features.shape[1], dtype=np.uint64)
            )
            % _NUM_FEATURES
        )
        return {
            "doc_id": chunk["doc_id"],
            "content": to_binary(
                (unique_row_features % _NUM_FEATURES).astype(np.uint32), offsets
            ),
            "metadata": to_binary(
                metadata_features.astype(np.uint32).ravel(),
                np.arange(len(chunk) + 1) * metadata_features.shape[1],
            ),
        }

    metadata_hashes = array(*[xxhash64(docs[name]) for name in metadata_cols]).cast(
        "array<long>"
    )
    input_df = docs.select(
        col("doc_id").cast("long"), "text", metadata_hashes.alias("values")
    )
    return map_chunks(
        input_df, extract_features, "doc_id long, content binary, metadata binary"
    )


def _encode_row_features(tokens: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Pack each token's row index and feature id into a single integer."""
    features = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
    return tokens.owners.astype(np.int64) << _FEATURE_BITS | features


def _bin_page_statistics(
    texts: pa.Array, lexical_diversity: np.ndarray
) -> list[np.ndarray]:
    """Discretise each page statistic into coarse and fine log-scale bins."""
    data, offsets = from_binary(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    sizes = np.diff(offsets) + 1
    counts = (
        row_sums(byte_classes == n, offsets, np.int32)
        for n in range(len(_CHAR_CLASSES))
    )
    log_stats = np.log2(
        [sizes, lexical_diversity, *[count / sizes + 1e-3 for count in counts]]
    )
    return [
        np.floor(stat * resolution).astype(np.int64)
        for stat in log_stats
        for resolution in (1, 3)
    ]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(inputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression by Newton's method with step halving.

    Returns the weights and the intercept.
    """
    design = np.column_stack([inputs, np.ones(len(labels), inputs.dtype)])
    l2_penalty = np.append(np.ones(inputs.shape[1]), 0.01)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return design @ weights.astype(design.dtype)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2.0 * labels) * compute_margins(weights)).sum()
            + l2_penalty @ weights**2 / 2
        )

    weights = np.zeros(len(l2_penalty))
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(compute_margins(weights))
        gradient = (probabilities - labels).astype(
            design.dtype
        ) @ design + l2_penalty * weights
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(l2_penalty), gradient
        )
        while (
            compute_loss(weights - step) > compute_loss(weights)
            and np.abs(step).max() > 1e-3
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-2:
            break
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class ViewClassifier:
    """A linear classifier whose log-odds are the intercept plus the active features' weights."""

    features: Sequence[int]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls, view: pa.ChunkedArray, labels: np.ndarray, max_features: int
    ) -> "ViewClassifier":
        """Select the most discriminative features and fit a logistic regression on them."""
        features, offsets = from_binary(view, np.uint32)
        row_indices = offsets_to_row_indices(offsets)
        prior = (labels.sum() + 1) / (len(labels) + 2)
        doc_freq = np.bincount(features, minlength=_NUM_FEATURES)
        positive_freq = np.bincount(
            features[(labels == 1)[row_indices]], minlength=_NUM_FEATURES
        )
        variance = doc_freq * (1 - doc_freq / max(len(labels), 1)) * prior * (1 - prior)
        z_scores = np.abs(positive_freq - doc_freq * prior) / np.sqrt(variance + 1)
        # The largest z-score among n uninformative features is about sqrt(2 log n).
        significant = np.flatnonzero(
            z_scores > np.sqrt(2 * np.log1p(np.count_nonzero(doc_freq > 1)))
        )
        selected = significant[
            np.argsort(-z_scores[significant], kind="stable")[:max_features]
        ]
        feature_to_column = np.full(_NUM_FEATURES, len(selected), np.int32)
        feature_to_column[selected] = np.arange(len(selected))
        indicators = np.zeros((len(labels), len(selected) + 1), np.float32)
        indicators[row_indices, feature_to_column[features]] = 1
        weights, intercept = fit_logistic(indicators[:, :-1], labels)
        return cls(selected.tolist(), weights.tolist(), intercept)

    def calibrated(self, view: pa.ChunkedArray, labels: np.ndarray) -> "ViewClassifier":
        """Return a copy Platt-scaled on held-out rows, or ``self`` if a class is missing."""
        if len(set(labels)) < 2:
            return self
        (slope,), shift = fit_logistic(self.log_odds(view)[:, None], labels)
        weights = [slope * weight for weight in self.weights]
        return ViewClassifier(self.features, weights, slope * self.intercept + shift)

    def log_odds(self, view: pa.Array | pa.ChunkedArray) -> np.ndarray:
        features, offsets = from_binary(view, np.uint32)
        dense_weights = np.zeros(_NUM_FEATURES, np.float32)
        dense_weights[list(self.features)] = self.weights
        return row_sums(dense_weights[features], offsets, float) + self.intercept
