"""Jobs that train a model on the logs and save it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shardlog.analytics.levels import (
    holdout_accuracy,
    build_level_examples,
    predict_levels,
    train_level_model,
)
from shardlog.session import run_concurrently
from shardlog.sinks.tables import Table
from shardlog.workspace import materialize


def train_and_predict_log_levels(entries: DataFrame, output: str) -> DataFrame:
    """Train on entries labeled with a log level and return predictions for holdout and unlabeled entries.

    ``output`` must be a new directory for each training run. The job writes the ``predictions`` and ``accuracy``
    tables there, plus the ``model``, which can be loaded with ``PipelineModel.load`` for ``predict_levels``.
    """
    spark = entries.sparkSession
    examples = materialize(build_level_examples(entries))
    model = train_level_model(examples.where("subset = 'train'"))
    predictions_table = Table(spark, f"{output}/predictions")

    def evaluate() -> None:
        predictions_table.write(
            predict_levels(model, examples.where("subset != 'train'")).drop("text"),
            "training",
        )
        Table(spark, f"{output}/accuracy").write(
            holdout_accuracy(predictions_table.read()), "training"
        )

    if model is None:
        evaluate()
    else:
        run_concurrently(spark, evaluate, lambda: model.save(f"{output}/model"))
    return predictions_table.read()
