"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    find_identifiers,
)
from staylens.llm.queries import personal_data
from staylens.llm.sanitisation import find_personal_data, sanitise
from staylens.llm.vocabularies import ProtectedNames, Taxonomy
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, data_dir

CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    *"a@@..+- (é1",
    "x@y.z",
    "256",
    "0001",
    "1.2.3",
    "+1 555 010",
    CARD_NUMBER,
]
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "card":
        luhn_terms = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        return (
            14 <= len(digits) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_matches(text: str) -> list[tuple]:
    matches = [
        (kind, m)
        for kind, pattern in PII_PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], IDENTIFIER_KINDS.index(span[0])))


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
@settings(deadline=None, database=None, max_examples=500)
def test_find_identifiers_matches_regex_reference(parts):
    text = "".join(parts)
    assert find_identifiers(text) == find_reference_matches(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_reference_matches(text)


def test_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "@a", "+1", "1 "):
        find_identifiers(fragment * 100_000)
    assert time.process_time() - start_time < 10


def test_terms_are_generalised_or_redacted_by_disclosure_risk(spark):
    rng = random.Random(8)

    def pad_text(phrase: str) -> str:
        return f"{random_text(rng, 12, 20)} {phrase} {random_text(rng, 12, 20)}"

    phrases = ["Zyxwell thermal nurse ann@clinic.example"] * 3 + [
        "the nurse is there"
    ] * 60
    texts = [*map(pad_text, phrases), *[pad_text("Quorbin bob@shop.example")] * 5]
    texts.append(pad_text("Zyxwell alone"))
    texts[0] += " ZYXWELL"
    rows = with_edge_case_rows(texts)
    replacements = {
        "ann@clinic.example": "[EMAIL]",
        "Zyxwell thermal": "[REMOVED] the*",
    }
    replacements |= {"bob@shop.example": "[EMAIL]", "ZYXWELL": "[REMOVED]"}
    extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
    expected = [
        (
            doc_id,
            text and re.sub("|".join(replacements), lambda m: replacements[m[0]], text),
            *extra_values,
        )
        for doc_id, text in rows
    ]
    docs_df = documents(spark, rows)
    sanitised_df = sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    assert_rows_equal(sanitised_df, expected)


def test_terms_cooccurring_with_protected_name_are_generalised_via_taxonomy(spark):
    rng = random.Random(13)
    hypernyms = {
        "Zorbitol": "zorb remedy",
        "zorb remedy": "medicine",
        "aspirin": "medicine",
        "zorbologist": "health worker",
        "nurse": "health worker",
        "quillitis": "Zorb fever",
    }
    sensitive = [
        "Zorb fever Zorbitol zorbologist quillitis",
        "quillitis zorbologist zorbitol ZORB-FEVER",
    ]
    phrases = (
        sensitive * 2
        + ["aspirin and a nurse", "medicine for a fever"] * 30
        + ["zorb alone"]
    )
    texts = [
        f"{random_text(rng, 12, 20)} {phrase} {random_text(rng, 12, 20)}"
        for phrase in phrases
    ]
    rows = with_edge_case_rows(texts)
    redacted = [
        "[NAME] medicine health worker [REMOVED]",
        "[REMOVED] health worker medicine [NAME]",
    ]
    expected = [
        (
            doc_id,
            text
            and text.replace(sensitive[0], redacted[0]).replace(
                sensitive[1], redacted[1]
            ),
        )
        for doc_id, text in rows
    ]
    sanitised_df = sanitise(
        documents(spark, rows), protected=["zorb fever"], broader=hypernyms
    )
    assert_rows_equal(sanitised_df.select("doc_id", "text"), expected)


def test_names_match_whole_words_and_may_overlap():
    names = ProtectedNames(["Ann", "Ann Lee", "Lee Road", "?"])
    spans = names.find("Anna met ANN  lee road, and ann")
    assert [span[1:] for span in spans] == [(9, 17), (14, 22), (28, 31)]


def test_rejects_cyclic_taxonomy_and_names_passed_as_string():
    with pytest.raises(ValueError, match="broader than itself"):
        Taxonomy({"a": "b", "b": "c", "c": "b"})
    with pytest.raises(ValueError, match="collection"):
        ProtectedNames("Ann")


def test_spans_use_code_point_offsets_and_may_overlap(spark):
    long_text = "x " * 99_999 + "+1 (555) 010-0199"
    texts = ["😊 é 10.0.0.1@a.example!", f"1234 {CARD_NUMBER}", long_text, "300.1.1.1"]
    rows = (
        find_personal_data(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text[-20:], list(map(tuple, row.spans))) for row in rows] == [
        ("😊 é [EMAIL]!", [("email", 4, 22), ("ip", 4, 12)]),
        ("1234 [REMOVED]", [("term", 5, 21)]),
        (" x x x x x x [PHONE]", [("phone", 199_998, 200_015)]),
        ("300.1.1.1", []),
    ]


def test_personal_data_matches_reference_on_sample_corpus(spark):
    expected = []
    for row in load_sample_rows("documents", "sf0.01"):
        spans = find_reference_matches(row["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
            )
        )
    assert_rows_equal(personal_data(spark, data_dir("sf0.01")).drop("spans"), expected)
