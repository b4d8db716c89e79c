"""Shared training utilities: train/test split, tabular feature pipeline and model persistence."""

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

logger = logging.getLogger(__name__)

# Maps each feature name to the SQL expression that computes it.
Features = Mapping[str, str]


def is_held_out(id_col: str) -> Column:
    """Flag test set rows. Splitting by id is deterministic and keeps duplicates in one split."""
    return col(id_col) % 5 == 0


def build_tabular_pipeline(
    numeric_features: Features,
    categorical_features: Features,
    estimator: Estimator,
    num_buckets: int,
) -> Pipeline:
    """Build a pipeline for a linear ``estimator``. The feature SQL is saved with the model.

    Numeric nulls are imputed with 0 and flagged in an indicator column, and categorical nulls form
    their own category. Categories are hashed into ``num_buckets`` columns, so no vocabulary is
    collected and unseen values need no special handling.
    """
    numeric_exprs = {}
    for name, sql in numeric_features.items():
        numeric_exprs[f"x_{name}"] = f"coalesce(double({sql}), 0)"
        numeric_exprs[f"no_{name}"] = f"double(({sql}) IS NULL)"
    categorical_exprs = {
        f"c_{name}": f"coalesce(string({sql}), '')"
        for name, sql in categorical_features.items()
    }
    select_list = ", ".join(
        f"{sql} AS {name}"
        for name, sql in {**numeric_exprs, **categorical_exprs}.items()
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            FeatureHasher(
                inputCols=list(categorical_exprs),
                outputCol="hashed",
                numFeatures=num_buckets,
            ),
            VectorAssembler(inputCols=[*numeric_exprs, "hashed"], outputCol="features"),
            estimator,
        ]
    )


def fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, model_folder: str, name: str
) -> PipelineModel | None:
    """Fit the pipeline, save it as ``name`` in ``model_folder`` and return the reloaded model.

    Reloading ensures that predictions come from the persisted model. Returns ``None`` if
    ``train_df`` is empty, in which case callers fall back to a constant.
    """
    if train_df.isEmpty():
        logger.warning("no rows to train %s on", name)
        return None
    model = pipeline.fit(train_df)
    if isinstance(final_stage := model.stages[-1], LogisticRegressionModel):
        warn_if_not_converged(
            name, final_stage.summary.totalIterations, final_stage.getMaxIter()
        )
    model.write().overwrite().save(f"{model_folder}/{name}")
    return PipelineModel.load(f"{model_folder}/{name}")


def warn_if_not_converged(name: str, num_iter: int, max_iter: int) -> None:
    """Log a warning if training stopped at the iteration limit instead of converging."""
    if num_iter >= max_iter:
        logger.warning("%s stopped at its limit of %d iterations", name, max_iter)
