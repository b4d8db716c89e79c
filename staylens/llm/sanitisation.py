"""Removing personal identifiers, and the terms from which a reader could infer them.

This follows C-sanitisation (Sánchez and Batet, 2016). An entity ``c`` carries the information
``IC(c) = -log p(c)``, of which a term ``t`` gives away ``PMI(c; t) = log(p(c | t) / p(c))``. Both
are estimated from document counts over the whole corpus. A term that gives away too large a share
is replaced by its narrowest generalisation that does not: a broader term of a taxonomy, or else its
stem. If there is none, it is removed.
"""

import bisect
import re
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count_distinct,
    log,
    struct,
    xxhash64,
)

from staylens.llm.arrays import value_counts
from staylens.llm.bloom import broadcast_filter
from staylens.llm.identifiers import HINT, Span, canonical, find_identifiers, is_card
from staylens.llm.runtime import (
    Columns,
    chunks,
    map_chunks,
    stored,
    sum_by_key,
    valid_text,
)
from staylens.llm.vocabularies import NAME, WORD, ProtectedNames, Taxonomy, folded
from staylens.llm.words import AT_PUNCTUATION, Words
from staylens.session import prepare_workers

TERM = "term"
REMOVED = "[REMOVED]"

# A form is a term, a stem that ends in a star, or a concept that begins with this sign.
_CONCEPT = "^"
_STEM_BYTES = 3
_SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_LISTS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_NEIGHBOURS = "row_key long, entity long, context long, form string, form_key long"


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, text, spans`` for every row: its sanitised text and what was changed in it.

    ``spans`` holds ``kind, start, end`` in code points of the original text, ordered by start. The
    kinds are ``email``, ``ip``, ``card``, ``phone`` and ``name``, which become ``[EMAIL]`` and so
    on, and ``term``. ``options`` are those of ``sanitise``, which also describes the odd cases.
    """
    found = _sanitised(docs.select("doc_id", "text"), **options)
    return found.select("row.doc_id", "text", "spans")


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """The documents with their ``text`` sanitised and all other columns as they were.

    The entities are all identifiers, and the words and phrases listed in ``protected``. ``broader``
    maps terms to broader ones; a term that it lacks can only be generalised to its stem.

    A term co-occurs with an entity in a document if it is within ``window_words`` (8) words of it.
    It is sanitised throughout such a document if ``PMI / IC`` is at least ``max_disclosure`` (0.9)
    and the two were seen together in ``min_contexts`` (2) different surroundings, because a single
    sighting is no evidence however often it is copied. A word that is itself a card number, which
    can hide in a longer run of digits, gives all of it away and is always removed.

    Texts without personal data stay as they are, as do null and empty ones. Rows with a null id
    are treated like others, repeated rows each count, and an empty table gives no rows.
    """
    found = _sanitised(docs, **options)
    return found.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _sanitised(
    docs: DataFrame,
    window_words: int = 8,
    max_disclosure: float = 0.9,
    min_contexts: int = 2,
    protected: Collection[str] = (),
    broader: Mapping[str, str] | None = None,
) -> DataFrame:
    """``row, text, spans``. Only rows that may hold an entity are stored and shuffled."""
    prepare_workers(docs.sparkSession)
    share = docs.sparkSession.sparkContext.broadcast
    names = share(ProtectedNames(protected))
    taxonomy = share(Taxonomy(broader or {}))

    @arrow_udf("boolean")
    def has_hint(texts: pa.Array) -> pa.Array:
        hinted = pc.match_substring_regex(texts.cast(pa.binary()), HINT).fill_null(
            False
        )
        if not names.value:
            return hinted
        parts = chunks([pa.record_batch({"text": texts})])
        named = [
            names.value.may_occur(Words(part["text"], AT_PUNCTUATION)) for part in parts
        ]
        return pc.or_(hinted, np.concatenate(named))

    @arrow_udf(f"text string, spans {_SPANS}")
    def rewrite(texts: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), forms.to_pylist(), strict=True)
        known = names.value, taxonomy.value
        clean, spans = zip(
            *[_rewrite(text, set(risky or ()), *known) for text, risky in pairs]
        )
        columns = [pa.array(clean, pa.string()), pa.array(spans, _SPAN_LISTS)]
        return pa.StructArray.from_arrays(columns, ["text", "spans"])

    rows = docs.select(
        struct("*").alias("row"), xxhash64("doc_id", "text").alias("row_key")
    )
    suspects = stored(rows.filter(has_hint("row.text")))
    texts = suspects.select("row_key", valid_text("row.text").alias("text"))
    neighbours = stored(_neighbours(texts, window_words, names, taxonomy))
    risky = stored(
        _disclosing_forms(docs, neighbours, taxonomy, max_disclosure, min_contexts)
    )
    by_row = neighbours.join(risky, ["entity", "form_key"]).groupBy("row_key")
    rewritten = (
        suspects.join(
            stored(by_row.agg(collect_set("form").alias("forms"))), "row_key", "left"
        )
        .select("row", rewrite(valid_text("row.text"), "forms").alias("clean"))
        .select("row", "clean.*")
    )
    untouched = rows.filter(~has_hint("row.text"))
    return rewritten.union(untouched.select("row", "row.text", array().cast(_SPANS)))


def _entities(text: str, names: ProtectedNames) -> list[Span]:
    return sorted(
        [*find_identifiers(text), *names.find(text)], key=lambda span: span.start
    )


def _entity_key(text: str, span: Span) -> int:
    spelling = canonical(text, span)
    if span.kind == NAME:
        spelling = " ".join(WORD.findall(spelling))
    return xxhash.xxh3_64_intdigest(spelling.encode())


def _terms(text: str, spans: list[Span]) -> list[re.Match]:
    """The words outside the spans."""
    edges, end = [0], 0
    for span in spans:
        edges += [max(span.start, end), end := max(span.end, end)]
    gaps = zip(edges[0::2], [*edges[1::2], len(text)], strict=True)
    return [word for gap in gaps for word in WORD.finditer(text, *gap)]


def _generalisations(term: str, taxonomy: Taxonomy) -> list[str]:
    """The forms that may stand for a term, the most informative first."""
    return [_CONCEPT + concept for concept in taxonomy.above(term)] or [_stem(term)]


def _stem(term: str) -> str:
    """The characters that begin within a term's first bytes, and a star."""
    return term[: len(term.encode()[:_STEM_BYTES].decode(errors="replace"))] + "*"


def _stem_hashes(words: Words) -> np.ndarray:
    ends = np.minimum(words.starts + _STEM_BYTES, words.ends)
    while (inside_character := words.data[ends] & 0xC0 == 0x80).any():
        ends += inside_character
    return ~words.hashes_up_to(ends)


def _neighbours(
    texts: DataFrame, window_words: int, names: Broadcast, taxonomy: Broadcast
) -> DataFrame:
    """Once per row and entity: a row with an empty form, and one for each form near it."""

    def near_entities(text: str) -> Iterator[tuple[int, int, str]]:
        spans, seen = _entities(text, names.value), set()
        terms = _terms(text, spans) if spans else []
        for span in spans:
            entity = _entity_key(text, span)
            place = bisect.bisect(terms, span.start, key=re.Match.start)
            around = terms[max(place - window_words, 0) : place + window_words]
            window = [folded(word[0]) for word in around]
            context = xxhash.xxh3_64_intdigest(" ".join(window).encode())
            general = (
                form
                for term in window
                for form in _generalisations(term, taxonomy.value)
            )
            for form in ("", *window, *general):
                if (entity, form) not in seen:
                    seen.add((entity, form))
                    yield entity, context, form

    def collect(chunk: pa.RecordBatch) -> Columns:
        texts = enumerate(chunk["text"].to_pylist())
        found = [(row, *near) for row, text in texts for near in near_entities(text)]
        rows, entities, contexts, forms = (
            zip(*found, strict=True) if found else [()] * 4
        )
        forms = pa.array(forms, pa.string())
        return {
            "row_key": chunk["row_key"].take(np.array(rows, np.int64)),
            "entity": np.array(entities, np.uint64).view(np.int64),
            "context": np.array(contexts, np.uint64).view(np.int64),
            "form": forms,
            "form_key": _form_keys(forms).view(np.int64),
        }

    return map_chunks(texts, collect, _NEIGHBOURS, chunk_bytes=1 << 18)


def _form_keys(forms: pa.Array) -> np.ndarray:
    """The hashes under which a scan of the corpus meets these forms."""
    words = Words(forms, AT_PUNCTUATION)
    keys = np.zeros(len(forms), np.uint64)
    is_stem = pc.ends_with(forms, "*").to_numpy(zero_copy_only=False)[words.owners]
    keys[words.owners] = np.where(is_stem, _stem_hashes(words), words.hashes)
    for place in pc.indices_nonzero(pc.starts_with(forms, _CONCEPT)).to_pylist():
        keys[place] = Taxonomy.key(forms[place].as_py().removeprefix(_CONCEPT))
    return keys


def _disclosing_forms(
    docs: DataFrame,
    neighbours: DataFrame,
    taxonomy: Broadcast,
    max_disclosure: float,
    min_contexts: int,
) -> DataFrame:
    """``entity, form_key`` of the forms that give too much of an entity away."""
    entities = (
        neighbours.filter("form = ''").groupBy("entity").agg(_count("with_entity"))
    )
    pairs = stored(
        neighbours.filter("form != ''")
        .groupBy("entity", "form_key")
        .agg(_count("with_both"), count_distinct("context").alias("contexts"))
        .filter(col("contexts") >= min_contexts)
    )
    information = log(docs.count() / col("with_entity"))
    mutual_information = log(col("with_both") / col("with_form")) + information
    return (
        pairs.join(stored(entities), "entity")
        .join(stored(_document_frequencies(docs, pairs, taxonomy)), "form_key")
        .filter(
            (mutual_information > 0)
            & (mutual_information >= max_disclosure * information)
        )
        .select("entity", "form_key")
    )


def _count(name: str) -> Column:
    return F.count("*").alias(name)


def _document_frequencies(
    docs: DataFrame, pairs: DataFrame, taxonomy: Broadcast
) -> DataFrame:
    """In how many of all documents each form of the pairs occurs."""
    wanted = broadcast_filter(pairs, "form_key")

    def count(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        words = Words(chunk["text"], AT_PUNCTUATION)
        forms = [(words.hashes, words.owners), (_stem_hashes(words), words.owners)]
        if taxonomy.value:
            forms.append(taxonomy.value.mentions(words))
        keys, rows = map(np.concatenate, zip(*forms, strict=True))
        places = wanted.value.candidates(keys)
        coded = pa.array(keys[places].view(np.int64)).dictionary_encode()
        cells = coded.indices.to_numpy().astype(np.int64) * len(chunk) + rows[places]
        held, _ = value_counts(cells)
        return coded.dictionary, np.bincount(held // len(chunk))

    return sum_by_key(docs, count, "form_key", "with_form")


def _rewrite(
    text: str, risky: set[str], names: ProtectedNames, taxonomy: Taxonomy
) -> tuple[str, list[Span]]:
    spans = _entities(text, names)
    changes = [(span, f"[{span.kind.upper()}]") for span in spans]
    for word in _terms(text, spans):
        if word[0].isdigit() and is_card(word[0]):
            changes.append((Span(TERM, *word.span()), REMOVED))
        elif risky and (term := folded(word[0])) in risky:
            changes.append(
                (Span(TERM, *word.span()), _stand_in(term, risky, names, taxonomy))
            )
    changes.sort(key=lambda change: change[0].start)
    parts, end = [], 0
    for span, replacement in changes:
        if span.end > end:
            parts += [text[end : span.start], replacement]
            end = span.end
    return "".join([*parts, text[end:]]), [span for span, _ in changes]


def _stand_in(
    term: str, risky: set[str], names: ProtectedNames, taxonomy: Taxonomy
) -> str:
    """The first generalisation that hides the term, discloses little and is not protected."""
    for form in _generalisations(term, taxonomy):
        if form not in risky and form != f"{term}*" and not any(names.find(form)):
            return form.removeprefix(_CONCEPT)
    return REMOVED
