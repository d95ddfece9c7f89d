"""The feature steps that turn cohort rows into MLlib vectors, and that are saved with every model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cohort_audit.functions.ages import AGE_BUCKETS, AGE_EDGES
from cohort_audit.operators.categories import validate_no_protected_feature
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.operators.groups import GENDER

# Column metadata that makes trees split the buckets as categories, as they do after MLlib's Bucketizer.
AGE_BUCKET_METADATA = {"ml_attr": {"type": "nominal", "num_vals": AGE_BUCKETS}}


def fit_feature_pipeline(
    rows: DataFrame, categorical: Sequence[str] = (), protected: str = GENDER.column
) -> PipelineModel:
    """Learn the steps from cohort rows to ``features``: one-hot blocks, then ``age_bucket`` and ``los_hours``.

    Every value has its own slot, however many there are, and nothing is scaled. A null or unseen category gives an
    empty block, and a row without a length of stay drops. Without categorical columns no job runs.
    """
    validate_no_protected_feature(categorical, protected)
    stages, blocks = _category_stages(rows, categorical) if categorical else ([], [])
    pipeline = Pipeline(
        stages=[
            Bucketizer(
                splits=list(map(float, AGE_EDGES)),
                inputCol="age",
                outputCol="age_bucket",
            ),
            *stages,
            VectorAssembler(
                inputCols=[*blocks, *NUMERIC_FEATURES],
                outputCol="features",
                handleInvalid="skip",
            ),
        ]
    )
    # Age buckets learn nothing, so fitting needs the column but not its values.
    return pipeline.fit(
        rows.select(*categorical, "los_hours", lit(None).cast("int").alias("age"))
    )


def apply_steps(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``model.transform`` for cohort rows, and also for rows that have their ``age_bucket`` already."""
    if "age_bucket" not in rows.columns:
        return model.transform(rows)
    bucketed = rows.drop("features").withMetadata("age_bucket", AGE_BUCKET_METADATA)
    return PipelineModel(model.stages[1:]).transform(bucketed)


def categorical_inputs(model: PipelineModel) -> list[str]:
    """The source columns that a model encodes as one-hot blocks."""
    indexers = (
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    )
    return [
        key.removesuffix("_key")
        for indexer in indexers
        for key in indexer.getInputCols()
    ]


def _category_stages(rows: DataFrame, columns: Sequence[str]) -> tuple[list, list[str]]:
    """The stages that encode those of ``columns`` that have any value, and the vector columns that they add."""
    names = [
        name
        for name, filled in zip(columns, rows.agg(*map(count, columns)).first())
        if filled
    ]
    if not names:
        return [], []
    keys, indices, blocks = (
        [f"{name}_{step}" for name in names] for step in ("key", "idx", "enc")
    )
    # MLlib names slots after values and refuses an empty name, so every value gets a prefix.
    prefixed = ", ".join(
        f"concat('=', `{name}`) AS `{key}`" for name, key in zip(names, keys)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {prefixed} FROM __THIS__"),
        StringIndexer(inputCols=keys, outputCols=indices, handleInvalid="keep"),
        OneHotEncoder(inputCols=indices, outputCols=blocks),
    ]
    return stages, blocks
