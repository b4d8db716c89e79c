"""End-to-end tests of the five pipeline stages on a corpus with injected synthetic documents."""

import random

from pyspark.sql.functions import col

import corpus_pipeline
from staylens.llm.queries import read_table
from staylens.session import materialise
from tests.llm.corpus import documents, edited, load_sample_rows
from tests.support import data_dir

METADATA_DDL = ", lang string, source string, n_chars long"


def test_each_stage_drops_or_redacts_expected_documents(spark):
    rng = random.Random(12)
    input_dir = data_dir("sf0.001")
    sample_rows = [tuple(row.values()) for row in load_sample_rows("documents")]
    words = [
        word
        for row in sample_rows
        if row[2] == "en"
        for word in row[1].split()
        if word.isalpha()
    ]
    clean_text, leak_prefix, pii_prefix = (
        " ".join(rng.choices(words, k=200)) for _ in range(3)
    )
    injected_texts = {
        1000: clean_text,
        1001: None,
        1002: " ".join("".join(rng.choices("αβγδεζηθικλμ", k=5)) for _ in range(200)),
        1003: clean_text,
        1004: edited(rng, clean_text, 2),
        1005: f"{leak_prefix} {load_sample_rows('benchmark')[0]['text']}",
        1006: f"{pii_prefix} someone@mail.example",
    }
    rows = sample_rows + [
        (doc_id, text, None, None, None) for doc_id, text in injected_texts.items()
    ]
    docs = original_docs = documents(spark, [*rows, rows[-1]], METADATA_DDL)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        stage_input, docs = docs, materialise(stage(spark, docs, input_dir))
        assert stage_input.dtypes == original_docs.dtypes
        dropped_ids[name] = input_ids - {
            row.doc_id for row in docs.select("doc_id").collect()
        }

    assert dropped_ids["language_id"] == {1001, 1002}
    assert dropped_ids["near_duplicates"] & injected_texts.keys() == {1003, 1004}
    assert dropped_ids["decontamination"] & injected_texts.keys() == {1005}
    assert not dropped_ids["personal_data"] and not dropped_ids["packing"]
    assert stage_input.count() > 0.85 * len(sample_rows)
    (row,) = stage_input.filter(col("doc_id") == 1006).collect()
    assert (row.text, row.n_chars) == (f"{pii_prefix} [EMAIL]", len(pii_prefix) + 8)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, [], METADATA_DDL).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = read_table(spark, data_dir("sf0.001"), "benchmark")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
