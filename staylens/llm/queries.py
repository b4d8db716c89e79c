"""Queries that run each operator with production parameters on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from staylens.llm.decontamination import find_contamination
from staylens.llm.identifiers import IDENTIFIER_KINDS
from staylens.llm.jaccard_join import JaccardJoin
from staylens.llm.language_id import fit_language_identifier
from staylens.llm.language_model import score_texts
from staylens.llm.packing import pack_documents
from staylens.llm.quality import score_documents
from staylens.llm.sanitisation import TERM_KIND, find_personal_data
from staylens.llm.tokenizer import resolve_tokenizer_path
from staylens.llm.vector_search import ApproximationFile

PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds``, which is excluded from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(2).alias("held_out")


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    predictions_df = fit_language_identifier(docs.filter(~held_out(4))).identify(docs)
    return predictions_df.select(
        "doc_id", held_out(4), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    return score_texts(read_table(spark, sf_dir, "documents"), held_out(7))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each segment."""
    docs = read_table(spark, sf_dir, "documents")
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), end_id=0)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate personal identifiers, and the terms that disclose them, in each document."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_spans, IDENTIFIER_KINDS),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product.

    Components are first quantised to steps of 1/64.
    """

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    vectors_df = read_table(spark, sf_dir, "embeddings")
    vectors_df = vectors_df.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    return ApproximationFile.of(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near duplicates by Jaccard similarity >= 0.75 on five-word shingles."""
    components_df = JaccardJoin.of(read_table(spark, sf_dir, "documents")).components()
    return components_df.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, training on four fifths of the labels."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(5))
    scores_df = score_documents(
        read_table(spark, sf_dir, "documents"), labels, ("quality", "toxic")
    )
    is_high_quality = col("quality_score") >= 0.5
    is_toxic = col("toxic_score") > 0.5
    return scores_df.select(
        "*",
        held_out(5),
        is_toxic.alias("toxic"),
        (is_high_quality & ~is_toxic).alias("keep"),
    )
