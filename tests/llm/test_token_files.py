"""Tests that separator-based token counts match a sequential parser and the tokenizer."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm.token_files import TokenFormat, count_tokens, write_token_files
from staylens.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import documents, with_edge_case_rows
from tests.support import assert_rows_equal

TOKEN_FORMAT = TokenFormat(50256)


def parse_token_file(name: str, tokens: list[int]) -> list[tuple]:
    rows, start = [], 0
    for position, token in enumerate(tokens):
        if token == 1:
            rows.append((name, len(rows), start, position - start, True))
            start = position + 1
    if start < len(tokens):
        rows.append((name, len(rows), start, len(tokens) - start, False))
    return rows


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 7), (4, 64), (2, 10_000)]
)
def test_documents_are_merged_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    token_format = TokenFormat(1, token_bytes)
    files = {
        # Two adjacent 256 tokens contain the separator's bytes at an unaligned offset.
        "mixed.bin": np.random.default_rng(0).choice([1, 256, 256, 9], 200).tolist(),
        "long.bin": [5] * 300 + [1, 1] + [5] * 70,
        "separators.bin": [1] * 14,
        "open.bin": [2] * 64,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        np.array(tokens, token_format.dtype).tofile(tmp_path / name)
    expected = [
        row for name, tokens in files.items() for row in parse_token_file(name, tokens)
    ]
    assert_rows_equal(
        count_tokens(spark, str(tmp_path), token_format, block_tokens), expected
    )


def test_token_counts_of_written_documents_match_tokenizer(spark, tmp_path):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = with_edge_case_rows(["Hello.", "long " * 9000])
    index_df = write_token_files(
        documents(spark, rows), f"{tmp_path}/a b", path, TOKEN_FORMAT
    )
    counts_df = count_tokens(spark, f"{tmp_path}/a b", TOKEN_FORMAT, block_tokens=1000)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = [
        (i, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for i, text in rows
    ]
    joined_df = counts_df.join(index_df, ["file", "document"], "full")
    assert_rows_equal(joined_df.select("doc_id", "n_tokens"), expected)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), f"{tmp_path}/a b", path, TOKEN_FORMAT)


def test_empty_input_returns_no_counts(spark, tmp_path):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), path, TOKEN_FORMAT
        ).count()
        == 0
    )
    assert count_tokens(spark, str(tmp_path), TOKEN_FORMAT).count() == 0


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(Exception, match="ends inside a token id"):
        count_tokens(spark, str(tmp_path), TokenFormat(1))
