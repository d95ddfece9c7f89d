"""Score rows with a fitted or loaded model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, xxhash64

from cohort_audit.functions.rates import DEFAULT_THRESHOLD, binarize_score
from cohort_audit.models.classifiers import OUTPUT_COLUMN, output_parameter
from cohort_audit.models.encoding import apply_steps, categorical_inputs
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.runtime import materialize, get_shuffle_partitions

PREDICTION_COLUMNS = (
    "subject_id",
    "hadm_id",
    "gender",
    "label",
    *NUMERIC_FEATURES,
    "score",
    "prediction",
)
COPIES_COLUMN = "copies"

# SQL cannot index an MLlib vector, but its string form is a JSON array of the exact values. A model that never saw
# label 1 has no second value.
_POSITIVE_CLASS_VALUE_SQL = (
    f"get(from_json(CAST({OUTPUT_COLUMN} AS STRING), 'array<double>'), 1)"
)
# The probability of label 1, for each output type. Rounding can put a mean slightly outside [0, 1], so it is clipped.
_SCORE_SQL_BY_OUTPUT = {
    "probabilityCol": f"nanvl(coalesce({_POSITIVE_CLASS_VALUE_SQL}, 0D), 0.5D)",
    "rawPredictionCol": f"1 / (1 + exp(-{_POSITIVE_CLASS_VALUE_SQL}))",
    "predictionCol": f"least(greatest({OUTPUT_COLUMN}, 0D), 1D)",
}


def build_scoring_stage(classifier: Model | None) -> SQLTransformer:
    """Build the final pipeline stage, which adds ``score`` (0.5 without a classifier) and the 0/1 ``prediction``.

    It is a standard stage, so a saved model produces both columns with plain MLlib, without this library.
    """
    score_sql = (
        "0.5D"
        if classifier is None
        else _SCORE_SQL_BY_OUTPUT[output_parameter(classifier)]
    )
    prediction_sql = f"CAST(score > {DEFAULT_THRESHOLD}D AS DOUBLE) AS prediction"
    return SQLTransformer(
        statement=f"SELECT *, {prediction_sql} FROM (SELECT *, {score_sql} AS score FROM __THIS__)"
    )


def score_rows(model: PipelineModel, rows: DataFrame, name: str = "score") -> DataFrame:
    """Add ``age_bucket`` and the model's probability of label 1. Rows without a length of stay are dropped.

    Any existing ``score`` and ``prediction`` columns are removed.
    """
    unscored = rows.drop("score", "prediction", name)
    passthrough_cols = (
        column
        for column in unscored.columns
        if column not in ("features", "age_bucket")
    )
    bucket = col("age_bucket").alias("age_bucket", metadata={})
    return apply_steps(model, unscored).select(
        *passthrough_cols, bucket, col("score").alias(name)
    )


def repartition_for_scoring(distinct_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spread rows with distinct ``keys`` over all shuffle partitions, sorted so that adjacent rows share tree paths.

    The data is small but expensive to score, so Spark would otherwise use too few tasks. Partitioning is by a hash
    of the keys, because Spark optimizes away a repartition on the same keys as the preceding aggregation.
    """
    return distinct_df.repartition(
        get_shuffle_partitions(distinct_df.sparkSession), xxhash64(*keys)
    ).sortWithinPartitions(*keys)


def deduplicate_with_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns`` and materialize the result for scoring, with row counts in ``COPIES_COLUMN``."""
    keys = list(dict.fromkeys(columns))
    return materialize(
        repartition_for_scoring(
            rows.groupBy(*keys).agg(count("*").alias(COPIES_COLUMN)), keys
        )
    )


def score_distinct_inputs(
    models: Mapping[str, PipelineModel], rows: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, the numeric features, and a :func:`score_rows` column named after each model.

    MLlib stages cost far more per row than a join, so each distinct input is scored only once.
    """
    categorical = dict.fromkeys(
        name for model in models.values() for name in categorical_inputs(model)
    )
    if "age_bucket" not in rows.columns:
        rows = next(iter(models.values())).stages[0].transform(rows)
    keyed = materialize(
        rows.select(*keep, struct(*categorical, *NUMERIC_FEATURES).alias("inputs"))
    )
    features = (
        col("inputs")[name].alias(name, metadata={}) for name in NUMERIC_FEATURES
    )
    return _with_input_scores(models, keyed).select(*keep, *features, *models)


def predict(
    model: PipelineModel, rows: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and a ``prediction`` that is 1 where the score exceeds ``threshold``."""
    return score_rows(model, rows).withColumn("prediction", binarize_score(threshold))


def predict_each_input_once(
    model: PipelineModel, rows: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Like :func:`predict`, but score each distinct input once. Expects materialized rows with ``age_bucket``."""
    passthrough_cols = [
        name
        for name in rows.columns
        if name not in ("features", "age_bucket", "score", "prediction")
    ]
    keyed = rows.select(
        *passthrough_cols,
        struct(*categorical_inputs(model), *NUMERIC_FEATURES).alias("inputs"),
    )
    bucket = col("inputs")["age_bucket"].alias("age_bucket", metadata={})
    scored = _with_input_scores({"score": model}, keyed)
    return scored.select(
        *passthrough_cols,
        bucket,
        "score",
        binarize_score(threshold).alias("prediction"),
    )


def _with_input_scores(
    models: Mapping[str, PipelineModel], keyed: DataFrame
) -> DataFrame:
    """Add each model's score for the ``inputs`` struct. Rows that cannot be scored are dropped."""
    scored = repartition_for_scoring(
        keyed.select("inputs").distinct(), ["inputs"]
    ).select("inputs", "inputs.*")
    for name, model in models.items():
        scored = score_rows(model, scored, name)
    return skew_aware_join(
        keyed, materialize(scored.select("inputs", *models)), ["inputs"]
    )
