"""Test the n-gram automaton against the recursive definition of the smoothed language model."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from staylens.llm.language_model import DirichletSmoothing, score_texts
from staylens.llm.queries import language_model_scores
from tests.llm.corpus import documents, random_text, with_edge_case_rows, tokenize_words
from tests.support import assert_rows_equal, data_dir, get_physical_plan

END_TOKEN = " "


def brute_force_scores(rows, is_held_out, order: int) -> list[tuple]:
    def ngrams(text):
        tokens = [END_TOKEN, *tokenize_words(text), END_TOKEN]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for ngram in ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    unigram_denominator = (
        len(train_ngrams) + len({ngram[-1] for ngram in train_ngrams}) + 1
    )

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_denominator
        prior_weight = float(DirichletSmoothing().reserve(counts[ngram[:-1]]))
        return (counts[ngram] + prior_weight * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior_weight
        )

    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(ngrams(text)),
            sum(counts[ngram[-1:]] > 0 for ngram in ngrams(text)),
            len(train_ngrams),
            sum(math.log10(probability(ngram[-1:])) for ngram in ngrams(text)),
            sum(math.log10(probability(ngram)) for ngram in ngrams(text)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, None), (3, None), (3, 2000), (5, 9000)]
)
def test_scores_match_brute_force_for_any_block_size(spark, order, block_bytes):
    rng = random.Random(6)
    texts = [
        random_text(rng, rng.randrange(30), rng.choice([3, 50])) for _ in range(90)
    ]
    rows = with_edge_case_rows([*texts, random_text(rng, 5000, 40)])
    held_out = col("doc_id") % 3 == 1
    scores = score_texts(
        documents(spark, rows), held_out, order, block_bytes=block_bytes
    )
    expected = brute_force_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 1, order
    )
    assert_rows_equal(scores.drop("perplexity"), expected)


def test_text_probabilities_sum_to_one(spark):
    texts = [""]
    for length in range(7):
        prefixes = texts[-(3**length) :]
        texts += [
            f"{text} {word}" for text in prefixes for word in ("a", "b", "unseen")
        ]
    rows = [(-1, text) for text in ["", "", "", "a", "a b"] * 40] + list(
        enumerate(texts)
    )
    scores = score_texts(documents(spark, rows), col("doc_id") >= 0).filter("held_out")
    assert 0.999 < sum(10**row.score for row in scores.collect()) <= 1


def test_handles_empty_training_set_and_empty_input(spark):
    scores = score_texts(documents(spark, [(1, "a b")]), lit(True))
    assert_rows_equal(scores, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert score_texts(documents(spark, [])).count() == 0


def test_beats_unigram_baseline_on_held_out_documents_and_reuses_shuffle(spark):
    scores = language_model_scores(spark, data_dir("sf0.01"))
    held_out_rows = [row for row in scores.collect() if row.held_out]
    assert (
        sum(row.score > row.base_score for row in held_out_rows)
        > 0.8 * len(held_out_rows)
        > 50
    )
    assert "ReusedExchange" in get_physical_plan(scores)
