"""Nearest-centroid language identification, with several TF-IDF centroids per language."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    stddev_pop,
    when,
    xxhash64,
)

from staylens.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_row_indices,
    row_sums,
    value_counts,
)
from staylens.llm.runtime import Columns, iter_chunks, map_chunks, to_valid_utf8
from staylens.llm.words import SPLIT_ON_NON_LETTERS, SPACE_BYTE
from staylens.session import prepare_executors, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_NUM_LENGTH_BANDS = _FEATURE_BITS + 2
_MIN_SCORED_BAND = 6
_MIN_TEXTS_PER_BAND = 10
_MIN_FRACTION_OF_MEAN = 0.2
_IDF_SMOOTHING_FRACTION = 0.05
_KMEANS_ITERATIONS = 8
_SAMPLING_RANGE = 1 << 52


@dataclass(frozen=True)
class _Vectors:
    """L2-normalised sparse row vectors in CSR layout."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, idf: np.ndarray) -> "_Vectors":
        features, counts, offsets = _count_trigrams(texts)
        values = (1 + np.log(counts.astype(np.float32))) * idf[features]
        norms = np.sqrt(row_sums(values * values, offsets))
        return cls(features, values / np.repeat(norms, np.diff(offsets)), offsets)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per centroid and one column per vector."""
        products = (centroid[self.features] * self.values for centroid in centroids)
        return np.array([row_sums(terms, self.bounds) for terms in products])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A nearest-centroid classifier in which centroid ``c`` belongs to ``languages[owners[c]]``.

    Short texts are further from every centroid than long ones, so the cosine similarity threshold,
    ``floors[language, band]``, depends on a length band: the bit length of the number of distinct
    trigrams. The model takes 256 KB per centroid, regardless of corpus size.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    floors: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score, rejected`` per row, including duplicates and null ids.

        ``lang_pred`` is the language of the nearest centroid, with ties broken alphabetically, and
        ``score`` is the cosine similarity to that centroid. A text is ``rejected`` if its score does
        not exceed its threshold. A null text or one without letters is ``und``, scores 0 and is
        rejected. A model with no languages predicts ``und`` for every text and rejects only those
        that are null or have no letters.
        """
        predictions = docs.select(
            "doc_id", self._nearest(docs.sparkSession).alias("found")
        )
        return predictions.select(
            "doc_id", "found.lang_pred", "found.score", "found.rejected"
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, leaving the others unchanged. Requires no shuffle."""
        return docs.filter(~self._nearest(docs.sparkSession)["rejected"])

    def _nearest(self, spark: SparkSession) -> Column:
        prepare_executors(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double, rejected boolean, band int")
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [broadcast_model.value._classify(chunk["text"]) for chunk in chunks]
            )

        return predict_language(_text_with_letters())

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        vectors = _Vectors.of(texts, self.idf)
        bands = np.frexp(np.diff(vectors.bounds))[1]
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = bands == 0
        if self.languages:
            similarities = vectors.cosines(self.centroids)
            lang_indices = self.owners[similarities.argmax(axis=0)]
            labels = np.where(
                rejected, labels, np.array(self.languages, object)[lang_indices]
            )
            scores = np.clip(similarities.max(axis=0), 0, 1).astype(float)
            rejected = rejected | (scores <= self.floors[lang_indices, bands])
        columns = [
            pa.array(labels, pa.string()),
            scores,
            rejected,
            bands.astype(np.int32),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "rejected", "band"]
        )


def fit_language_identifier(
    labelled: DataFrame,
    centroids_per_language: int = 3,
    sample_per_language: int = 1000,
    deviations: float = 4.0,
    share_of_mean: float = 0.5,
) -> LanguageIdentifier:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each text is vectorised as the sublinear TF-IDF of its hashed character trigrams. Centroids are
    fitted by spherical k-means on at most ``sample_per_language`` distinct texts per language,
    sampled by hash. Document frequencies and similarity thresholds are computed from all rows.

    For each language and length band, the threshold is the lower of ``deviations`` standard
    deviations below the mean similarity and ``share_of_mean`` times the mean, but at least a fifth
    of the mean. Texts with fewer than 32 distinct trigrams are too short to score reliably, so they
    are rejected only if they share no features with any centroid.
    """
    texts = labelled.select(
        col("lang").cast("string"), _text_with_letters().alias("text")
    )
    texts = texts.dropna().withColumn(
        "draw", pmod(xxhash64("text"), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    )
    lang_stats = (
        texts.groupBy("lang").agg(F.count("*"), F.min("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(sorted(row.lang for row in lang_stats))
    idf = _compute_idf(texts, sum(count for _, count, _ in lang_stats))
    centroids = _fit_centroids(
        _sample_per_language(texts, lang_stats, sample_per_language),
        idf,
        centroids_per_language,
    )
    model = LanguageIdentifier(
        languages,
        idf,
        from_binary(centroids["centroid"], np.float32)[0].reshape(-1, _NUM_FEATURES),
        np.array(
            [languages.index(lang) for lang in centroids["lang"].to_pylist()], np.int64
        ),
        np.zeros((len(languages), _NUM_LENGTH_BANDS)),
    )
    return replace(
        model,
        floors=_fit_similarity_thresholds(model, texts, deviations, share_of_mean),
    )


def _text_with_letters() -> Column:
    return when(col("text").rlike(r"\p{L}"), to_valid_utf8())


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashed trigrams of each text, their counts, and per-text offsets.

    A trigram is a letter and its two neighbouring characters, lowercased. ASCII digits, punctuation
    and whitespace are all treated as spaces.
    """
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    data, _ = from_binary(pc.utf8_lower(padded))
    normalised = data.tobytes().translate(SPLIT_ON_NON_LETTERS).decode()
    code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
    keys = code_points[:-2] * np.uint32(0x9E3779B1)
    keys += code_points[1:-1] * np.uint32(0x85EBCA77)
    keys += code_points[2:] * np.uint32(0xC2B2AE3D)
    keys >>= np.uint32(32 - _FEATURE_BITS)
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << np.uint32(
        _FEATURE_BITS
    )
    keys |= np.repeat(row_prefixes[:-1], pc.utf8_length(padded).to_numpy())[1:-1]
    keys, counts = value_counts(keys[code_points[1:-1] != SPACE_BYTE])
    return (
        (keys % _NUM_FEATURES).astype(np.intp),
        counts,
        np.searchsorted(keys, row_prefixes),
    )


def _compute_idf(texts: DataFrame, num_docs: int) -> np.ndarray:
    """Compute IDF, smoothed so a few rare trigrams (e.g. in a key or address) cannot dominate a text."""

    def count_doc_freqs(chunk: pa.RecordBatch) -> Columns:
        counts = np.bincount(_count_trigrams(chunk["text"])[0])
        features = np.flatnonzero(counts)
        return {"feature": features, "holders": counts[features]}

    doc_freqs = map_chunks(
        texts.select("text"), count_doc_freqs, "feature long, holders long"
    )
    doc_freqs = (
        doc_freqs.groupBy("feature").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_fractions = np.zeros(_NUM_FEATURES)
    doc_fractions[doc_freqs["feature"].to_numpy()] = doc_freqs[
        "holders"
    ].to_numpy() / max(num_docs, 1)
    return (
        1
        - np.log(
            (doc_fractions + _IDF_SMOOTHING_FRACTION) / (1 + _IDF_SMOOTHING_FRACTION)
        )
    ).astype(np.float32)


def _sample_per_language(
    texts: DataFrame, lang_stats: list[tuple[str, int, float]], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, pre-filtering before the shuffle."""
    # Offset by the minimum draw so that a language with few, heavily duplicated texts is still sampled.
    cutoffs = [
        (lang, min_draw + (2 * sample_size + 100) / count)
        for lang, count, min_draw in lang_stats
    ]
    cutoffs = create_local_df(
        texts.sparkSession, cutoffs, "lang string, highest double"
    )
    return (
        texts.join(broadcast(cutoffs), "lang")
        .filter("draw <= highest")
        .select("lang", "draw", "text")
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= sample_size)
    )


def _fit_centroids(sample: DataFrame, idf: np.ndarray, num_clusters: int) -> pa.Table:
    def cluster_language(table: pa.Table) -> pa.Table:
        batches = table.sort_by("place").to_batches()
        parts = [_Vectors.of(chunk["text"], idf) for chunk in iter_chunks(batches)]
        vectors = _Vectors(
            np.concatenate([part.features for part in parts]),
            np.concatenate([part.values for part in parts]),
            lengths_to_offsets(
                np.concatenate([np.diff(part.bounds) for part in parts])
            ),
        )
        centroids = [
            centroid.tobytes() for centroid in _spherical_k_means(vectors, num_clusters)
        ]
        return pa.table(
            {"lang": table["lang"][: len(centroids)], "centroid": centroids}
        )

    centroids_df = sample.groupBy("lang").applyInArrow(
        cluster_language, "lang string, centroid binary"
    )
    return centroids_df.toArrow().sort_by("lang")


def _spherical_k_means(vectors: _Vectors, num_clusters: int) -> np.ndarray:
    """Return up to ``num_clusters`` unit-norm centroids, initialised by round-robin assignment."""
    row_indices = offsets_to_row_indices(vectors.bounds)
    assignments = np.arange(len(vectors.bounds) - 1) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = assignments[row_indices] * _NUM_FEATURES + vectors.features
        sums = np.bincount(
            flat_indices, vectors.values, num_clusters * _NUM_FEATURES
        ).reshape(num_clusters, _NUM_FEATURES)
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments = vectors.cosines(centroids).argmax(axis=0)
    return centroids


def _fit_similarity_thresholds(
    model: LanguageIdentifier, texts: DataFrame, deviations: float, share_of_mean: float
) -> np.ndarray:
    """Fit a rejection threshold for each language and length band.

    A band with too few texts falls back to a shorter band's threshold, or failing that, to the
    threshold pooled across all languages.
    """
    mean = avg("score")
    threshold = least(mean - deviations * stddev_pop("score"), mean * share_of_mean)
    band_stats = (
        texts.select(model._nearest(texts.sparkSession).alias("found"))
        .select("found.*")
        .groupingSets([["lang_pred", "band"], ["band"]], "lang_pred", "band")
        .agg(greatest(threshold, mean * _MIN_FRACTION_OF_MEAN), F.count("*"))
        .collect()
    )
    thresholds = model.floors.copy()
    pooled_first = sorted(
        band_stats, key=lambda row: (row.lang_pred is not None, row.band)
    )
    for language, band, threshold, count in pooled_first:
        if band >= _MIN_SCORED_BAND and count >= _MIN_TEXTS_PER_BAND:
            lang_index = (
                slice(None) if language is None else model.languages.index(language)
            )
            thresholds[lang_index, band:] = threshold
    return thresholds
