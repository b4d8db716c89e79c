"""Test language identification on held-out texts. The languages and gibberish are synthetic."""

import random

import pytest

from staylens.llm.language_id import fit_language_identifier
from staylens.llm.queries import identify_languages
from tests.llm.corpus import documents, load_sample_rows
from tests.support import assert_rows_equal, data_dir, get_physical_plan

DIALECTS = [
    ("north", "ka ri to mu sen"),
    ("north", "bla fro gli dwe plu"),
    ("south", "ñé zo vá ção ju"),
    ("east", "да ре ми то ку"),
]


def generate_dialect_text(
    rng: random.Random, syllables: str, num_words: int = 60
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (0, generate_dialect_text(rng, syllables), lang)
        for lang, syllables in DIALECTS * 30
    ]
    rows += [
        (1, None, "void"),
        (2, "123", "digits"),
        (3, generate_dialect_text(rng, "qx xq"), None),
    ]
    return fit_language_identifier(
        documents(spark, rows, ", lang string"), sample_per_language=40
    )


def test_each_dialect_is_close_to_a_centroid_of_its_language(spark, model):
    assert model.languages == ("east", "north", "south")
    texts = [
        generate_dialect_text(random.Random(1), syllables).upper()
        for _, syllables in DIALECTS
    ]
    predictions = (
        model.identify(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in DIALECTS]
    assert all(0.9 < row.score <= 1 and not row.rejected for row in predictions)


def test_rejects_outliers_but_keeps_short_and_mixed_language_texts(spark, model):
    rng = random.Random(2)
    mixed_text = " ".join(
        generate_dialect_text(rng, syllables) for _, syllables in DIALECTS[1:3]
    )
    valid_texts = [
        "Kari.",
        generate_dialect_text(rng, DIALECTS[0][1], 30_000),
        mixed_text,
    ]
    gibberish = generate_dialect_text(rng, " ".join("abcdefghijklmnopqrstuvwxyz"))
    rejected_texts = [gibberish, generate_dialect_text(rng, "αβ γδ εζ ηθ ικ λμ"), None]
    docs = documents(spark, list(enumerate(valid_texts + rejected_texts)))
    filtered_df = model.drop_rejected(docs)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(0,), (1,), (2,)])


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (2, ""), (None, "12 + 3 😊")]
    assert_rows_equal(
        model.identify(documents(spark, rows)), [(i, "und", 0.0, True) for i, _ in rows]
    )
    assert model.identify(documents(spark, [])).count() == 0


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words", None), (2, "?", None)], ", lang string")
    predictions = fit_language_identifier(docs).identify(docs)
    assert_rows_equal(predictions, [(1, "und", 0.0, False), (2, "und", 0.0, True)])


def test_predicts_language_of_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in load_sample_rows("documents", "sf0.01")
    }
    predictions = identify_languages(spark, data_dir("sf0.01")).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and len(is_correct) > len(labels) / 5
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in predictions) <= 0.005 * len(predictions)
