"""Test that packing preserves all tokens, respects capacity and uses a near-minimal pack count."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylens.llm.packing import assemble_sequences, pack_documents
from staylens.llm.packing_plan import plan_sequences
from staylens.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import documents, random_text, with_edge_case_rows
from tests.support import assert_rows_equal, collect_sorted_rows

COUNTS_STRATEGY = st.integers(1, 9) | st.integers(1, 10**11)


def validate_and_count_packs(histogram: dict, capacity: int, groups: int = 256) -> int:
    packed_counts = Counter()
    runs = plan_sequences(histogram, capacity, groups, 0.25)
    for run in runs:
        assert 0 < sum(length * count for length, count in run.contents) <= capacity
        for length, count in run.contents:
            packed_counts[length] += count * run.count
    assert packed_counts == histogram
    return sum(run.count for run in runs)


@given(st.dictionaries(st.integers(1, 60), COUNTS_STRATEGY), st.integers(1, 30))
@settings(deadline=None, database=None)
def test_plan_covers_any_histogram_exactly(histogram, groups):
    validate_and_count_packs(histogram, 60, groups)


def test_plan_beats_best_fit_decreasing_on_adversarial_input():
    # Best-fit decreasing needs 7,000 sequences for this histogram.
    assert validate_and_count_packs({45: 6000, 27: 12_000}, 100, groups=3) == 6000


@pytest.mark.parametrize("copies", [1, 10**6])
def test_packing_is_near_optimal_for_realistic_lengths(copies):
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 20_000).astype(int) % 2048 + 1
    histogram = {length: n * copies for length, n in Counter(lengths.tolist()).items()}
    assert validate_and_count_packs(histogram, 2048) <= 1.005 * math.ceil(
        lengths.sum() * copies / 2048
    )


def test_packs_each_document_once_regardless_of_partitioning(spark):
    rng = random.Random(7)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = with_edge_case_rows(
        [random_text(rng, rng.randrange(40)) for _ in range(80)] + ["tie"] * 400
    )
    rows.append((999, "a " * 63))
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), 64)):
            chunk = ids[start : start + 64]
            checksum = zlib.crc32(np.array(chunk, "<u4"))
            expected.append((doc_id, chunk_index, start, len(chunk), checksum, chunk))
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path, 0, capacity=64, groups=8, with_ids=True
    )
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(list)
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += chunk.ids
    assert max(map(len, sequences.values())) == 64
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )
    repacked_df = pack_documents(
        documents(spark, rows[::-1]), tokenizer_path, 0, capacity=64, groups=8
    )
    assert_rows_equal(repacked_df, collect_sorted_rows(packed_df.drop("ids")))
