"""Shared model utilities: the train/test cutoff date and a probabilistic binary classifier."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tillwright.operators.frames import literal_frame, union_by_name
from tillwright.sources.warehouse import Warehouse

# Models are trained on data before this date and evaluated on data from this date onward.
DEFAULT_CUTOFF = date(2024, 9, 1)


def train_classifier(
    warehouse: Warehouse,
    name: str,
    train_df: DataFrame,
    features: Collection[str],
    label_col: str,
) -> None:
    """Fit a logistic regression on boolean `label_col` and save it as the current model `name`.

    Numeric and string features are hashed, so the model has a fixed size and accepts null and
    unseen values. One featureless example per class acts as a Laplace prior, so the model is
    defined even if the training data is empty or contains a single class.
    """
    prior_df = literal_frame(warehouse.spark, [(0.0,), (1.0,)], "label double")
    labelled_df = train_df.selectExpr(*features, f"double({label_col}) AS label")
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 13
        ),
        LogisticRegression(regParam=1e-3, tol=1e-5),
    ]
    path = f"models/{name}-{uuid.uuid4().hex}"
    Pipeline(stages=stages).fit(union_by_name([labelled_df, prior_df])).save(
        warehouse.folder.path(path)
    )
    with warehouse.transaction() as tx:
        tx.marks[f"model.{name}"] = path


def with_probability(
    warehouse: Warehouse, name: str, df: DataFrame, output_col: str
) -> DataFrame:
    """Score `df` with saved model `name`, adding the positive-class probability as `output_col`."""
    model = PipelineModel.load(
        warehouse.folder.path(warehouse.snapshot().marks[f"model.{name}"])
    )
    probability = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
