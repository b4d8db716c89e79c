"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including any extras. See the operators' docstrings for
how nulls, empty texts and duplicate rows are handled; an empty table stays empty in every stage.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from staylens.llm.decontamination import drop_contaminated
from staylens.llm.jaccard_join import drop_near_duplicates
from staylens.llm.language_id import fit_language_identifier
from staylens.llm.packing import pack_documents
from staylens.llm.queries import PACKING_TOKENIZER, read_table
from staylens.llm.runtime import stored
from staylens.llm.sanitisation import sanitise
from staylens.llm.tokenizer import resolve_tokenizer_path
from staylens.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match no language learned from the ``lang`` labels."""
    return fit_language_identifier(docs).drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and terms that reveal them, and recompute ``n_chars`` if present."""
    sanitised_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return sanitised_df
    return sanitised_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 2,048-token sequence."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), end_id=0)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
