"""Semi-supervised document scoring with co-training (Blum and Mitchell, COLT 1998).

One classifier uses a document's content and another uses only its metadata. In each round, both
score every unlabelled document, and each passes its most confident predictions to the other as
pseudo-labels. Their calibrated log-odds are then combined by a logistic regression fitted on a
held-out calibration set.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    ceil,
    col,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    tanh,
    when,
    xxhash64,
)

from staylens.llm.quality_views import (
    VIEWS,
    ViewClassifier,
    fit_logistic,
    extract_feature_views,
)
from staylens.llm.runtime import Columns, arrow_schema, map_chunks, stored
from staylens.session import create_local_df

_EXAMPLE_SCHEMA = "doc_id long, target int, view string, label int, calibrates boolean"
_CLASSIFIER_SCHEMA = "target int, view string, features array<long>, weights array<double>, intercept double"
_CALIBRATION_INTERVAL = 4
_UNTRAINED_CLASSIFIER = ViewClassifier((), (), 0.0)

Classifiers = dict[tuple[int, str], ViewClassifier]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters, which bound the size of each classifier's training set.

    At most ``max_labelled`` labelled documents are sampled by id hash: a quarter for calibration
    and the rest for training. In each of the ``rounds``, a view pseudo-labels up to ``exchanged``
    documents per target, stratified by the class priors. A prediction needs a probability of at
    least ``prior + confidence * (1 - prior)``, so a view that has only learned the priors produces
    no pseudo-labels. Each classifier uses at most ``max_features`` features.
    """

    rounds: int = 3
    exchanged: int = 500
    confidence: float = 0.9
    max_labelled: int = 20_000
    max_features: int = 384


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    metadata_cols: Sequence[str] = ("source", "lang"),
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Predict the positive-class probability of each binary target for every row of ``docs``.

    Returns ``doc_id`` and, per target, the ensemble ``<target>_score`` and the per-view scores
    ``<target>_content`` and ``<target>_metadata``. Null text is treated as empty, and null metadata
    as a regular value. Null labels, conflicting labels and labels with no matching document are
    ignored. Rows with a null id and duplicate rows are scored normally, but only one row per id is
    used for training. A target with no labels scores 0.5 for every row. Empty input returns no
    rows.
    """
    spark = docs.sparkSession
    views_df = stored(extract_feature_views(docs, metadata_cols))
    labelled_df = stored(
        _get_consensus_labels(labels, targets).join(views_df, "doc_id", "left_semi")
    )
    sample = (
        labelled_df.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.max_labelled)
        .collect()
    )
    examples = [
        (row.doc_id, target, view, label, index % _CALIBRATION_INTERVAL == 1)
        for index, row in enumerate(sample)
        for (target, label), view in product(enumerate(row.labels), VIEWS)
        if label is not None
    ]
    calibration_df = create_local_df(
        spark, [row for row in examples if row[-1]], _EXAMPLE_SCHEMA
    )
    quotas_df = _compute_class_quotas(
        create_local_df(spark, examples, _EXAMPLE_SCHEMA), settings.exchanged
    )

    def fit() -> Classifiers:
        fitted = _fit_classifiers(
            views_df,
            create_local_df(spark, examples, _EXAMPLE_SCHEMA),
            settings.max_features,
        )
        return {
            key: fitted.get(key, _UNTRAINED_CLASSIFIER)
            for key in product(range(len(targets)), VIEWS)
        }

    # Deduplicate by content so that a large group of duplicates cannot fill an entire quota.
    unlabelled_df = views_df.select("doc_id", xxhash64("content").alias("copy"))
    unlabelled_df = unlabelled_df.join(labelled_df, "doc_id", "left_anti")
    candidates_df = stored(
        unlabelled_df.groupBy("copy").agg(F.min("doc_id").alias("doc_id")).drop("copy")
    )
    classifiers, num_labelled = fit(), len(examples)
    for _ in range(settings.rounds):
        pseudo_labelled_df = create_local_df(
            spark, examples[num_labelled:], _EXAMPLE_SCHEMA
        )
        new_examples = _select_pseudo_labels(
            _predict_log_odds(views_df, classifiers),
            candidates_df,
            pseudo_labelled_df,
            quotas_df,
            settings,
        )
        if not new_examples:
            break
        examples += new_examples
        classifiers = fit()

    ensemble_params = _fit_ensemble_weights(
        views_df, calibration_df, classifiers, len(targets)
    )
    score_cols = []
    for target, (name, (weights, intercept)) in enumerate(
        zip(targets, ensemble_params, strict=True)
    ):
        view_log_odds = [col(view)[target] for view in VIEWS]
        ensemble_log_odds = (
            view_log_odds[0] * weights[0] + view_log_odds[1] * weights[1] + intercept
        )
        outputs = zip(
            ("score", *VIEWS), (ensemble_log_odds, *view_log_odds), strict=True
        )
        score_cols += [
            _log_odds_to_probability(value).alias(f"{name}_{suffix}")
            for suffix, value in outputs
        ]
    return _predict_log_odds(views_df, classifiers).select("doc_id", *score_cols)


def _log_odds_to_probability(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _get_consensus_labels(labels: DataFrame, targets: Sequence[str]) -> DataFrame:
    label_cols = [(labels[name].cast("int") != 0).cast("int") for name in targets]
    consensus = array(
        *[when(F.min(label) == F.max(label), F.min(label)) for label in label_cols]
    )
    by_document = labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    return by_document.agg(consensus.alias("labels")).filter(
        array_max("labels").isNotNull()
    )


def _compute_class_quotas(examples_df: DataFrame, labels_per_round: int) -> DataFrame:
    """Compute each class's prior and its pseudo-label quota per view and round."""
    prior = col("count") / F.sum("count").over(Window.partitionBy("target"))
    counts_df = examples_df.groupBy("target", "label").count()
    rows = counts_df.select(
        "target", "label", prior, ceil(prior * labels_per_round)
    ).collect()
    schema = "target int, label int, share double, quota long"
    return create_local_df(examples_df.sparkSession, rows, schema)


def _fit_classifiers(
    views_df: DataFrame, examples_df: DataFrame, max_features: int
) -> Classifiers:
    """Fit and calibrate one classifier per target and view in parallel on the executors."""
    schema = arrow_schema(_CLASSIFIER_SCHEMA)

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        train = group.filter(pc.invert(group["calibrates"]))
        calibration = group.filter(group["calibrates"])
        classifier = ViewClassifier.fit(
            train["seen"], train["label"].to_numpy(), max_features
        )
        classifier = classifier.calibrated(
            calibration["seen"], calibration["label"].to_numpy()
        )
        key = {name: group[name][0].as_py() for name in ("target", "view")}
        return pa.Table.from_pylist([key | asdict(classifier)], schema)

    view_features = when(col("view") == VIEWS[0], col(VIEWS[0])).otherwise(
        col(VIEWS[1])
    )
    # Deduplicate rows that share an id so that the sample size bounds each task's input.
    by_example = views_df.join(broadcast(examples_df), "doc_id").groupBy(
        *examples_df.columns
    )
    training_df = by_example.agg(F.min(view_features).alias("seen"))
    fitted = (
        training_df.groupBy("target", "view")
        .applyInArrow(fit_group, _CLASSIFIER_SCHEMA)
        .collect()
    )
    return {
        (target, view): ViewClassifier(*parameters)
        for target, view, *parameters in fitted
    }


def _predict_log_odds(views_df: DataFrame, classifiers: Classifiers) -> DataFrame:
    """Return ``doc_id`` and, for each view, an array of per-target log-odds."""

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        columns = {"doc_id": chunk["doc_id"]}
        for view in VIEWS:
            view_classifiers = [
                classifiers[key] for key in sorted(classifiers) if key[1] == view
            ]
            log_odds = np.column_stack(
                [classifier.log_odds(chunk[view]) for classifier in view_classifiers]
            )
            columns[view] = pa.FixedSizeListArray.from_arrays(
                log_odds.ravel(), len(view_classifiers)
            )
        return columns

    schema = "doc_id long, content array<double>, metadata array<double>"
    return map_chunks(views_df, score_chunk, schema, 8 << 20, "content")


def _select_pseudo_labels(
    log_odds_df: DataFrame,
    candidates_df: DataFrame,
    pseudo_labelled_df: DataFrame,
    quotas_df: DataFrame,
    settings: CoTrainingConfig,
) -> list[tuple]:
    """Select each view's most confident predictions as training examples for the other view."""
    cross_view_predictions = [
        struct(lit(student_view).alias("view"), col(teacher_view).alias("odds"))
        for teacher_view, student_view in zip(VIEWS, reversed(VIEWS), strict=True)
    ]
    confidence_window = Window.partitionBy("target", "view", "label").orderBy(
        F.abs("log_odds").desc(), xxhash64("doc_id")
    )
    prior = col("share")
    selected_df = (
        log_odds_df.join(candidates_df, "doc_id", "left_semi")
        .select("doc_id", inline(array(*cross_view_predictions)))
        .select("doc_id", "view", posexplode("odds").alias("target", "log_odds"))
        .join(broadcast(pseudo_labelled_df), ["doc_id", "target", "view"], "left_anti")
        .withColumn("label", (col("log_odds") > 0).cast("int"))
        .join(broadcast(quotas_df), ["target", "label"])
        .filter(
            _log_odds_to_probability(F.abs("log_odds"))
            >= prior + settings.confidence * (1 - prior)
        )
        .withColumn("place", row_number().over(confidence_window))
        .filter(col("place") <= settings.exchanged)
        .filter("place <= quota")
    )
    return [
        (*row, False)
        for row in selected_df.select("doc_id", "target", "view", "label").collect()
    ]


def _fit_ensemble_weights(
    views_df: DataFrame,
    calibration_df: DataFrame,
    classifiers: Classifiers,
    num_targets: int,
) -> list[tuple[Sequence[float], float]]:
    """Fit view weights and an intercept per target, averaging the views if a class is missing."""
    labels_df = calibration_df.filter(col("view") == VIEWS[0]).select(
        "doc_id", "target", "label"
    )
    log_odds_df = _predict_log_odds(
        views_df.join(broadcast(labels_df), "doc_id", "left_semi"), classifiers
    )
    per_target = [avg(col(view)[col("target")]) for view in VIEWS]
    training_df = (
        log_odds_df.join(broadcast(labels_df), "doc_id")
        .groupBy("doc_id", "target", "label")
        .agg(*per_target)
    )
    training_data = np.array(
        [row[1:] for row in sorted(training_df.collect())], float
    ).reshape(-1, 4)
    ensemble_params = []
    for target in range(num_targets):
        per_target = training_data[training_data[:, 0] == target]
        if len(set(per_target[:, 1])) < 2:
            ensemble_params.append(([0.5, 0.5], 0.0))
        else:
            weights, intercept = fit_logistic(per_target[:, 2:], per_target[:, 1])
            ensemble_params.append((weights.tolist(), intercept))
    return ensemble_params
