"""Test each sentiment scoring rule against a hand-computed case. All review texts are synthetic."""

import math
import time

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from staylens.functions.sentiment import sentiment_label
from staylens.operators.sentiment import SentimentScorer, collect_idiom_valences
from staylens.plans.reviews import (
    score_colloquial_reviews,
    score_review_sentiment,
    score_sentiment_special_cases,
)
from staylens.session import create_local_df
from staylens.sources.lexicon_files import read_lexicon, read_modifiers
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

LEXICON = "good\t1\t0.5\t[1, 2]\nbad\t-2.5\r\nkind\t1.6\nbomb\t-2.2\n:)\t1.5\nMeh\t-1\n\ngood\t2\n"
MODIFIERS = (
    "very\tbooster\nso\tbooster\nslightly\tdampener\nnot\tnegation\nnever\tnegation\n"
)

# Map each text to its raw valence sum, before normalisation to [-1, 1].
BASIC_CASES = {
    None: 0,
    "": 0,
    "nothing known here!!": 0,
    "good": 2,
    '("good")': 2,
    "meh": 0,
    "ok :)": 1.5,
    "ok :))": 0,
    "good\xa0bad": 0,
    "good\x0bbad": -0.5,
    "very good": 2.293,
    "very bad": -2.793,
    "slightly bad": -2.207,
    "very a I good": 2.293,
    "very nice good": 2 + 0.293 * 0.95,
    "very nice and good": 2 + 0.293 * 0.9,
    "very nice and so on and good": 2 + 0.293 * 0.9,
    "not good": 2 * -0.74,
    "not very good": 2.293 * -0.74,
    "not not good": 2 * 0.74**2,
    "not at all that good": 2,
    "GOOD room": 2.733,
    "GOOD ROOM": 2,
    "GOOD 10": 2.733,
    "good but bad but good": 2 * 0.5 + (-2.5 + 2) * 1.5,
    "good!": 2.292,
    "bad!!!!!!": -2.5 - 4 * 0.292,
    "good?": 2,
    "good???": 2.54,
    "good????": 2.96,
}
SPECIAL_CASES = {
    "VERY good room": 2 + 0.293 + 0.733,
    "SLIGHTLY good room": 2 - 0.293 - 0.733,
    "VERY GOOD": 2.293,
    "it ain't good": 2 * -0.74,
    "very not good": 2 * -0.74 + 0.293 * 0.95,
    "never so good": 2.293 * 1.5,
    "never this darn good": 2 * 1.25,
    "the least good": 2 * -0.74,
    "least good": 2 * -0.74,
    "at least good": 2,
    "kind host": 1.6,
    "kind of host": 0,
    "kind of good": 2 - 0.293 * 0.95,
    "sort of bad": -2.5 + 0.293 * 0.95,
    "just enough good": 2 - 0.293 * 0.95,
    "very least good": 2 + 0.293 * 0.95,
    "it was the bomb": 3,
    "the shit good": 3,
    "bad ass": 1.5,
    "yeah right good": -2,
    "cut the mustard bad": 2,
    "kiss of death good": -1.5,
    "hand to mouth good": -2,
    "it was no bomb": -2.2,
}


@pytest.fixture(scope="module")
def word_lists(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("word_lists")
    (folder / "lexicon.txt").write_bytes(LEXICON.encode())
    (folder / "modifiers.txt").write_text(MODIFIERS)
    return read_lexicon(spark, f"{folder}/lexicon.txt"), read_modifiers(
        spark, f"{folder}/modifiers.txt"
    )


def create_comments_df(spark, comments):
    return create_local_df(spark, [(text,) for text in comments], "comments string")


def assert_scores(spark, scorer, cases):
    scores = {
        row.comments: row.compound
        for row in scorer.score(create_comments_df(spark, cases)).collect()
    }
    assert scores == {
        text: round(s / math.sqrt(s * s + 15), 4) for text, s in cases.items()
    }


def test_basic_rules(spark, word_lists):
    assert_scores(spark, SentimentScorer(*word_lists), BASIC_CASES)


def test_special_cases_extend_basic_rules(spark, word_lists):
    scorer = SentimentScorer(*word_lists, special_cases=True)
    assert_scores(spark, scorer, {**BASIC_CASES, **SPECIAL_CASES})


def test_label_thresholds_are_inclusive(spark):
    scores_df = create_local_df(
        spark, [(0.05,), (0.0499,), (-0.0499,), (-0.05,)], "compound double"
    )
    labels = [
        label
        for (label,) in scores_df.select(sentiment_label(col("compound"))).collect()
    ]
    assert labels == ["positive", "neutral", "neutral", "negative"]


def test_long_text_is_fully_scored_in_linear_time_when_filtered(spark, word_lists):
    long_text_df = spark.range(1).select(
        concat(
            repeat(lit("ROOM GOOD "), col("id") + 50_000), lit("BUT BAD " * 14_000)
        ).alias("comments")
    )
    start_time = time.perf_counter()
    assert (
        SentimentScorer(*word_lists)
        .score(long_text_df)
        .filter("sentiments = 'negative'")
        .count()
        == 1
    )
    assert time.perf_counter() - start_time < 60


def test_inlined_vocabulary_avoids_shuffle(messy):
    assert "Exchange" not in get_physical_plan(messy.scorer().score(messy["reviews"]))


@pytest.mark.parametrize("special_cases", [False, True])
def test_joined_vocabulary_matches_inlined_scores(messy, no_broadcast, special_cases):
    vocabulary_dfs = (messy["sentiment_lexicon"], messy["sentiment_modifiers"])
    reviews_df = messy["reviews"]
    joined_df = SentimentScorer(
        *vocabulary_dfs, special_cases=special_cases, inline_words=3
    ).score(reviews_df)
    assert "Join" in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df, collect_sorted_rows(messy.scorer(special_cases).score(reviews_df))
    )


@pytest.mark.parametrize("inline_words", [3, 999])
def test_preserves_arbitrary_column_names_at_any_lexicon_size(
    spark, word_lists, inline_words
):
    extra_columns = dict.fromkeys(["src.channel", "text_key", "row", "a`b"], lit("web"))
    input_df = create_comments_df(spark, ["good"]).withColumns(extra_columns)
    labelled_df = SentimentScorer(*word_lists, inline_words=inline_words).label(
        input_df
    )
    assert labelled_df.columns == [*input_df.columns, "sentiments"]
    assert_rows_equal(labelled_df, [("good", *["web"] * 4, "positive")])


def test_idioms_can_be_loaded_from_table(spark, word_lists, sample):
    idioms_df = create_local_df(
        spark, [("good grief", -3.0)], "phrase string, valence double"
    )
    scorer = SentimentScorer(
        *word_lists, special_cases=True, idioms=collect_idiom_valences(idioms_df)
    )
    assert_scores(spark, scorer, {"good grief": -3, "it was the bomb": -2.2})
    scores_df = score_colloquial_reviews(spark, sample.folder).filter(
        "abs(compound) <= 1"
    )
    assert scores_df.count() == sample["colloquial_reviews"].count()


def test_special_cases_score_every_review_and_change_few_labels(sample):
    basic_rows = collect_sorted_rows(
        score_review_sentiment(sample.spark, sample.folder).drop("compound")
    )
    extended_rows = collect_sorted_rows(
        score_sentiment_special_cases(sample.spark, sample.folder).drop("compound")
    )
    assert [row[:2] for row in extended_rows] == [row[:2] for row in basic_rows]
    assert (
        0
        < sum(a != b for a, b in zip(basic_rows, extended_rows))
        < 0.1 * len(basic_rows)
    )


def test_special_cases_improve_agreement_with_reference_labels(medium):
    labelled_df = medium["labelled_reviews"].withColumnRenamed("sentiments", "given")
    basic_matches, extended_matches = (
        medium.scorer(special_cases)
        .label(labelled_df)
        .filter("sentiments = given")
        .count()
        for special_cases in (False, True)
    )
    assert extended_matches > basic_matches
