"""Score texts with an n-gram model of the corpus, compiled to a weighted backoff automaton.

The model keeps every training n-gram without pruning, so it is as large as the corpus and is never
materialised in one place. Instead, each block of documents fetches the corpus counts for its own
n-grams, builds the part of the automaton reachable from its texts, and traverses it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from staylens.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from staylens.llm.automaton import ROOT_STATE, BackoffAutomaton, make_arc_keys
from staylens.llm.corpus_counts import CorpusCounter, KeyCounts, KeyOccurrences
from staylens.llm.runtime import Columns
from staylens.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts, hash_ngrams

_END_TOKEN = np.uint64(0xD6E8FEB86659FD93)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class DirichletSmoothing:
    """Hierarchical Dirichlet smoothing (MacKay and Peto, 1995).

    ``P(w | h) = (c(hw) + a P(w | h')) / (c(h) + a)``, where ``h'`` is ``h`` without its first
    token. The backoff mass ``a = strength * c(h) ** growth`` scales like the number of distinct
    words that follow a context. Unigrams use add-one smoothing.
    """

    strength: float = 20.0
    growth: float = 0.6

    def reserve(self, context_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(context_counts, 1) ** self.growth


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    block_bytes: int | None = None,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and followed by one end token, which
    also serves as the context for a text's first word. The result has one row per input row:
    ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under the unigram model), ``score`` (under the full model)
    and ``perplexity``.

    A null or empty text consists of only the end token. A null ``held_out`` is treated as false, a
    null ``doc_id`` is passed through, and duplicate rows are each counted and scored. With no
    training rows, every token is out of vocabulary and has probability 1. Empty input returns no
    rows.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    docs = docs.select(col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    counter = CorpusCounter.sized_for(docs, block_bytes)
    vocab_size, train_tokens = counter.vocabulary(
        docs.filter(~col("held_out")),
        lambda texts: KeyOccurrences(_tokenize(texts)[0][1:], exact=True),
    )
    model = _Model(order, smoothing, vocab_size, train_tokens)
    scores = counter.map_blocks(
        docs, lambda rows: _ScoringBlock(rows, model), _SCORE_SCHEMA
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


@dataclass(frozen=True)
class _Model:
    order: int
    smoothing: DirichletSmoothing
    vocabulary: int
    train_tokens: int


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens as one flat array with a leading end token, and each text's token count."""
    words = TokenizedTexts(texts, SPLIT_ON_WHITESPACE)
    return np.insert(words.hashes, words.bounds, _END_TOKEN), words.counts + 1


class _ScoringBlock:
    """One block of documents, flattened into a token stream for scoring."""

    def __init__(self, rows: pa.Table, model: _Model):
        self.rows, self.model = rows, model
        self.tokens, self.lengths = _tokenize(rows["text"])
        depth = np.minimum(
            concat_ranges(np.ones_like(self.lengths), self.lengths), model.order
        )
        self.depth = np.append(0, depth).astype(np.int16)
        self.trains = np.append(
            False, np.repeat(~rows["held_out"].to_numpy(), self.lengths)
        )

    def _ends_ngram(self, n: int) -> np.ndarray:
        """Return a mask of the tokens that end an n-gram, which may start at the previous end token."""
        return self.depth >= n - 1

    def keys(self) -> Iterator[KeyOccurrences]:
        for n in range(1, self.model.order + 1):
            valid = self._ends_ngram(n)
            hashes = hash_ngrams(self.tokens, n)[valid[n - 1 :]]
            yield KeyOccurrences(hashes, self.trains[valid], exact=n == 1)

    def finish(self, counts: Iterator[KeyCounts]) -> Columns:
        unigrams, model = next(counts), self.model
        probabilities = (unigrams.totals + 1) / (
            model.train_tokens + model.vocabulary + 1
        )
        weights = self._automaton(unigrams, probabilities, counts).traverse(
            unigrams.ids
        )
        labels = unigrams.ids[1:]
        offsets = lengths_to_offsets(self.lengths)
        return {
            "doc_id": self.rows["doc_id"],
            "held_out": self.rows["held_out"],
            "n_tokens": self.lengths,
            "n_known": row_sums((unigrams.totals > 0)[labels], offsets, np.int64),
            "train_tokens": np.full(len(self.lengths), model.train_tokens),
            "base_score": row_sums(np.log10(probabilities)[labels], offsets),
            "score": row_sums(weights[1:], offsets),
        }

    def _automaton(
        self,
        unigrams: KeyCounts,
        probabilities: np.ndarray,
        higher_order_counts: Iterator[KeyCounts],
    ) -> BackoffAutomaton:
        """Build an automaton with a state per lower-order n-gram and an arc per training n-gram.

        An n-gram's arc starts at the state of its context. Its failure transition leads to the
        state of its suffix.
        """
        order = self.model.order
        get_backoff_mass = self.model.smoothing.reserve
        keys, weights, targets = [], [], []
        failures, failure_weights = [np.array([ROOT_STATE], np.int32)], [np.zeros(1)]
        start_state = ROOT_STATE + 1 + unigrams.ids[0] if order > 1 else ROOT_STATE

        def add_ngrams(n, totals, probabilities, sources, labels, suffixes) -> int:
            """Add the n-grams of order ``n`` and return the id of their first state."""
            first_state = sum(map(len, failures))
            states = suffixes
            if n < order:
                states = first_state + np.arange(len(totals), dtype=np.int32)
                backoff_mass = get_backoff_mass(totals)
                failures.append(suffixes)
                failure_weights.append(np.log10(backoff_mass / (totals + backoff_mass)))
            has_arc = (totals > 0) | (n == 1)
            keys.append(make_arc_keys(sources[has_arc], labels[has_arc]))
            weights.append(np.log10(probabilities[has_arc]))
            targets.append(
                np.where(labels == unigrams.ids[0], start_state, states)[has_arc]
            )
            return first_state

        ids, totals = unigrams.ids, unigrams.totals
        roots = np.full(len(totals), ROOT_STATE, np.int32)
        first_state = add_ngrams(
            1, totals, probabilities, roots, np.arange(len(totals)), roots
        )
        for n, ngrams in enumerate(higher_order_counts, 2):
            valid = self._ends_ngram(n)
            positions = np.flatnonzero(valid)[ngrams.examples]
            contexts, suffixes = ids[positions - 1], ids[positions]
            backoff_mass, context_counts = (
                get_backoff_mass(totals)[contexts],
                totals[contexts],
            )
            totals = np.minimum(ngrams.totals, context_counts)
            probabilities = (totals + backoff_mass * probabilities[suffixes]) / (
                context_counts + backoff_mass
            )
            first_state = add_ngrams(
                n,
                totals,
                probabilities,
                first_state + contexts,
                unigrams.ids[positions],
                first_state + suffixes,
            )
            ids = np.zeros_like(ids)
            ids[valid] = ngrams.ids
        keys, weights, targets = map(np.concatenate, (keys, weights, targets))
        failures, failure_weights = map(np.concatenate, (failures, failure_weights))
        arcs = pd.Index(keys)
        return BackoffAutomaton(
            arcs, weights, targets, failures, failure_weights, order - 1
        )
