"""Test the prefix-filtered join against a brute-force comparison of all n-gram windows."""

import random
from collections import defaultdict

from staylens.llm.decontamination import drop_contaminated, find_contamination
from staylens.llm.queries import benchmark_contamination
from staylens.llm.sql import BENCHMARK_CONTAMINATION
from staylens.session import create_local_df
from tests.llm.corpus import (
    documents,
    random_text,
    word_ngrams,
    with_edge_case_rows,
    tokenize_words,
)
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def brute_force_contamination(rows, items, match_fn=None) -> list[tuple]:
    items_by_window = defaultdict(set)
    for item_id, text in items:
        for window in word_ngrams(tokenize_words(text, WORD_PATTERN), 10):
            items_by_window[window].add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text, WORD_PATTERN)
        hit_positions = set()
        hit_items = set()
        for length in set(map(len, items_by_window)):
            for start, span in enumerate(word_ngrams(words, length)):
                for window in (
                    list(items_by_window)
                    if match_fn
                    else {span} & items_by_window.keys()
                ):
                    if len(window) == length and (
                        not match_fn or match_fn(span, window)
                    ):
                        hit_positions |= set(range(start, start + len(span)))
                        hit_items |= items_by_window[window] - {None}
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(hit_items),
                bool(hit_positions),
            )
        )
    return results


def test_finds_exact_matches_when_all_shingles_are_frequent(spark):
    rng = random.Random(4)
    items = [(n, random_text(rng, rng.choice([9, 10, 11, 25]), 2)) for n in range(12)]
    items += [(20, "TWO"), (21, "two, words"), (22, "1 024 5"), (23, None), (24, "?!")]
    items += [(None, "one"), (25, items[0][1]), items[1], (26, "ÉCOLE école\xa0straße")]
    texts = [
        items[0][1].upper(),
        *[random_text(rng, rng.randrange(60), 2) for _ in range(40)],
    ]
    rows = with_edge_case_rows([*texts, f"{random_text(rng, 30_000)}-{items[3][1]}"])
    actual = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows_equal(actual, brute_force_contamination(rows, items))


def test_containment_threshold_finds_edited_passages(spark):
    def meets_containment_threshold(span: tuple, window: tuple) -> bool:
        shingle_size = min(3, len(window))
        shingles = set(word_ngrams(window, shingle_size))
        return len(shingles & set(word_ngrams(span, shingle_size))) >= 0.6 * len(
            shingles
        )

    rng = random.Random(5)
    items = [(n, random_text(rng, rng.choice([6, 10, 13]), 3)) for n in range(6)]
    items.append((9, "two words"))
    rows = with_edge_case_rows(
        [random_text(rng, rng.randrange(40), 3) for _ in range(60)]
    )
    expected = brute_force_contamination(rows, items, meets_containment_threshold)
    assert sum(row[-1] for row in expected) > sum(
        row[-1] for row in brute_force_contamination(rows, items)
    )
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), containment=0.6
    )
    assert_rows_equal(actual, expected)


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, with_edge_case_rows([]))
    clean_df = drop_contaminated(docs, benchmark(spark, []))
    assert (clean_df.columns, clean_df.count()) == (docs.columns, docs.count())


def test_keeps_clean_rows_sharing_duplicate_or_null_id_with_contaminated_rows(spark):
    leaked_text = random_text(random.Random(6), 12)
    clean_rows = [
        (1, "clean"),
        (1, None),
        (None, "clean too"),
        (None, None),
        (2, "clean"),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            (1, leaked_text),
            (None, leaked_text),
            (3, leaked_text),
            (3, leaked_text),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(0, leaked_text)]))
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


def test_matches_reference_sql_on_sample_corpus(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        benchmark_contamination(spark, input_dir), input_dir, BENCHMARK_CONTAMINATION
    )
