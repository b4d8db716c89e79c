"""Test the filtered Jaccard join against a brute-force comparison of all document pairs."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from staylens.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from staylens.llm.queries import near_duplicate_groups
from staylens.llm.sql import NEAR_DUPLICATE_GROUPS
from tests.llm.corpus import (
    documents,
    edited,
    random_text,
    word_ngrams,
    with_edge_case_rows,
    tokenize_words,
)
from tests.support import assert_matches_sql, assert_rows_equal, data_dir


def brute_force_jaccard(rows, shingle_size: int = 5, threshold: float = 0.75):
    """Return each linked pair's similarity, and each row's shingle count and component ID."""
    shingles = {
        doc_id: set(word_ngrams(tokenize_words(text), shingle_size))
        for doc_id, text in rows
    }
    component_ids, links = {doc_id: doc_id for doc_id in shingles}, {}
    for a, b in combinations(
        sorted(i for i in shingles if i is not None and shingles[i]), 2
    ):
        similarity = Fraction(
            len(shingles[a] & shingles[b]),
            len(shingles[a]) + len(shingles[b] - shingles[a]),
        )
        if similarity >= Fraction(str(threshold)):
            links[a, b] = float(similarity)
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                i: low if label == high else label for i, label in component_ids.items()
            }
    return links, [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    ]


def families(rng: random.Random) -> list[str]:
    """Generate near duplicates, an edit chain, prefixes and distinct texts sharing a passage."""
    base_text = random_text(rng, 120)
    passage = random_text(rng, 50)
    prefix_words = random_text(rng, 60).split()
    edit_chain = [random_text(rng, 90)]
    for _ in range(15):
        edit_chain.append(edited(rng, edit_chain[-1], 2))
    texts = [edited(rng, base_text, rng.randrange(7)) for _ in range(120)] + edit_chain
    texts += [" ".join(prefix_words[:size]) for size in (4, 5, 6, 7, 8, 19, 24, 45, 59)]
    texts += [f"{passage} {random_text(rng, rng.randrange(4, 30))}" for _ in range(40)]
    return rng.sample(texts, len(texts)) + [
        base_text.upper().replace(" ", "\n"),
        "two  words",
    ]


@pytest.mark.parametrize("dense", [False, True], ids=["families", "few shingles"])
def test_links_counts_and_components_match_brute_force(spark, dense):
    rng = random.Random(9)
    shingle_size, threshold = (2, 0.6) if dense else (5, 0.75)
    dense_texts = (random_text(rng, rng.randrange(14), 4) for _ in range(200))
    texts = list(dense_texts) if dense else families(rng)
    rows = with_edge_case_rows(texts)
    links, expected_components = brute_force_jaccard(rows, shingle_size, threshold)
    join = JaccardJoin.of(
        documents(spark, rows), shingle_size, threshold, tile_rows=4, block_bytes=9000
    )
    assert_rows_equal(join.components().drop("class_id"), expected_components)

    class_ids = {row.class_id for row in join.members.collect()}
    expected_links = [
        (*pair, similarity)
        for pair, similarity in links.items()
        if set(pair) <= class_ids
    ]
    assert_rows_equal(join.links(), expected_links)
    duplicate_id = rows[0][0]
    expected_counts = [
        (
            i,
            sum(
                1 + (duplicate_id in pair and i != duplicate_id)
                for pair in links
                if i in pair
            )
            + (i == duplicate_id),
        )
        for i, _ in rows
    ]
    assert_rows_equal(join.link_counts().select("doc_id", "n_links"), expected_counts)


def test_keeps_one_document_per_near_duplicate_group(spark):
    rng = random.Random(10)
    text = random_text(rng, 30_000)
    rows = [(7, text), (3, edited(rng, text, 50)), (5, "other"), (5, "other")]
    rows += [(8, None), (9, None), (None, "other")]
    docs = documents(spark, rows).select("size", "text", "doc_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(3,), (5,), (8,), (9,), (None,)]
    )


def test_matches_reference_sql_on_sample_corpus(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        near_duplicate_groups(spark, input_dir), input_dir, NEAR_DUPLICATE_GROUPS
    )
