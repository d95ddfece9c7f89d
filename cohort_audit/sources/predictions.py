"""Read and write predictions, stored as one Parquet directory per model name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohort_audit import files
from cohort_audit.frames import union_all


def store_predictions(
    predictions: DataFrame, predictions_dir: str, model_name: str
) -> None:
    """Overwrite one model's predictions without affecting other models."""
    predictions.write.parquet(
        files.join_path(predictions_dir, model_name), mode="overwrite"
    )


def load_predictions(
    spark: SparkSession, predictions_dir: str, model_names: Iterable[str]
) -> DataFrame:
    """Load and union the given models' predictions, adding a ``model`` column with each model's name."""
    return union_all(
        spark.read.parquet(files.join_path(predictions_dir, name)).withColumn(
            "model", lit(name)
        )
        for name in model_names
    )
