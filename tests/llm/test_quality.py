"""Tests for co-training quality scores on held-out labels. Spam text and sources are synthetic."""

import random

import numpy as np

from staylens.llm.quality import CoTrainingConfig, score_documents
from staylens.llm.queries import quality_scores
from staylens.session import create_local_df
from tests.llm.corpus import (
    documents,
    random_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, data_dir

METADATA_DDL = ", source string, lang string"


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_content_view_learns_unlabelled_words_from_metadata_view(spark):
    rng, rows = random.Random(11), []
    for doc_id in range(900):
        is_good = doc_id % 2 == 0
        is_labelled = doc_id < 300
        topic = [["wager", "essay"], ["prize", "study"]][is_labelled][is_good]
        text = f"{random_text(rng, rng.randrange(5, 80), 50)} {topic}"
        rows.append((doc_id, text, "journal" if is_good else "casino", "en"))
    docs_df = documents(spark, rows, METADATA_DDL)
    labels_df = create_labels_df(spark, [(i, 1 - i % 2) for i in range(300)])

    def content_accuracy(rounds: int) -> float:
        scores_df = score_documents(
            docs_df, labels_df, settings=CoTrainingConfig(rounds)
        ).filter("doc_id >= 300")
        return np.mean(
            [
                (row.quality_content > 0.5) != row.doc_id % 2
                for row in scores_df.collect()
            ]
        )

    assert content_accuracy(rounds=0) < 0.6
    assert content_accuracy(rounds=1) > 0.95


def test_edge_case_rows_get_neutral_scores_from_uninformative_labels(spark):
    rows = [(*row, None, None) for row in with_edge_case_rows(["fine"])]
    labels_df = create_labels_df(
        spark, [(0, 1), (0, 0), (1, None), (None, 1), (777, 1)]
    )
    scores_df = score_documents(documents(spark, rows, METADATA_DDL), labels_df)
    assert_rows_equal(scores_df, [(row[0], 0.5, 0.5, 0.5) for row in rows])
    assert score_documents(documents(spark, [], METADATA_DDL), labels_df).count() == 0


def test_single_class_labels_bias_scores_toward_that_class(spark):
    rows = [(*row, "web", None) for row in with_edge_case_rows(["fine"])]
    scores_df = score_documents(
        documents(spark, rows, METADATA_DDL), create_labels_df(spark, [(0, 1), (4, 1)])
    )
    assert [0.5 < row.quality_score <= 1 for row in scores_df.collect()] == [
        True
    ] * len(rows)


def test_duplicate_labelled_rows_do_not_change_scores(spark):
    rows = [(n, ["essay", "wager"][n % 2], "web", "en") for n in range(60)]
    labels_df = create_labels_df(spark, [(n, 1 - n % 2) for n in range(60)])

    def compute_scores(rows: list[tuple]):
        docs_df = documents(spark, rows, METADATA_DDL)
        return score_documents(
            docs_df, labels_df, settings=CoTrainingConfig(rounds=0)
        ).distinct()

    assert_rows_equal(
        compute_scores(rows + rows[:8:2] * 500),
        list(map(tuple, compute_scores(rows).collect())),
    )


def test_held_out_scores_are_accurate_and_calibrated(spark):
    labels_by_id = {row["doc_id"]: row for row in load_sample_rows("labels", "sf0.1")}
    scores = quality_scores(spark, data_dir("sf0.1")).filter("held_out").collect()
    eval_rows = [row for row in scores if row.doc_id in labels_by_id]
    for target in ("quality", "toxic"):
        actual = np.array([labels_by_id[row.doc_id][target] for row in eval_rows])
        predicted = np.array([row[f"{target}_score"] for row in eval_rows])
        assert np.mean((predicted > 0.5) == actual) > 0.97
        assert np.mean(predicted[actual == 1] > 0.5) > 0.8
        assert np.mean(predicted[actual == 0] < 0.5) > 0.8
        assert abs(predicted.mean() - actual.mean()) < 0.02
