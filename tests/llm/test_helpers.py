"""Tests for helpers shared by several operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylens.llm import tokenizer
from staylens.llm.bloom import broadcast_bloom_filter
from staylens.llm.components import connected_components
from staylens.llm.runtime import iter_chunks
from staylens.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts
from staylens.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenize_words
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [*"ab Z.,'s\n\r\t\x00é\xa0 ́!1", "<|endoftext|>", "abcdefgh" * 4]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(
        pa.array(["sliced off", *texts], pa.string())[1:], SPLIT_ON_WHITESPACE
    )
    expected = [word for text in texts for word in tokenize_words(text)]
    assert tokenized.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert (
        len(set(zip(expected, tokenized.hashes)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 50)
    reference_tokenizer = Tokenizer.from_file(tokenizer.resolve_tokenizer_path(name))
    caching_tokenizer = tokenizer.WordCachingTokenizer(reference_tokenizer.to_str())

    @given(TEXTS_STRATEGY | st.just(EDGE_CASE_TEXTS))
    @settings(deadline=None, database=None, max_examples=200)
    def assert_token_ids_match(texts):
        ids, offsets = caching_tokenizer.encode(pa.array(texts, pa.string()), 7)
        expected = [
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_iter_chunks_preserves_all_rows_in_order():
    texts = ["a" * size for size in (0, 90, 20, 500, 1, 1)] + [None]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})], chunk_bytes=100))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(1).integers(0, 2**64, 21_000, np.uint64)
    members = create_local_df(
        spark, zip(keys[:1000].view(np.int64).tolist()), "key long"
    )
    candidates = broadcast_bloom_filter(members, "key").value.candidates(keys)
    assert candidates[:1000].tolist() == list(range(1000)) and len(candidates) < 1020


def test_connected_components_of_shuffled_path_star_and_self_loops(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(100, 130)],
        (7, 7),
        (500, 500),
    ]
    actual = connected_components(
        create_local_df(spark, edges * 2, "left_id long, right_id long")
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in (*range(101, 130), 999)
    ]
    assert_rows_equal(actual, expected)
