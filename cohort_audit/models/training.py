"""Train MLlib classifiers on all labelled rows, using their exact feature values."""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Mapping, Sequence
from contextvars import copy_context

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from cohort_audit.functions.ages import AGE_BUCKETS
from cohort_audit.functions.rates import has_label
from cohort_audit.models.classifiers import (
    LOGISTIC,
    TREE_MODELS,
    Classifier,
    build_classifier,
)
from cohort_audit.models.encoding import apply_steps, fit_feature_pipeline
from cohort_audit.models.pooling import (
    Pools,
    fit_pooled,
    split_counts_into_chunks,
    repartition_deterministically,
    pool,
)
from cohort_audit.models.scoring import build_scoring_stage
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.operators.groups import GENDER
from cohort_audit.runtime import checkpoint, materialize

log = logging.getLogger(__name__)

# Up to this many rows, training trees on individual rows is cheaper than pooling them first.
MAX_ROWS_UNPOOLED = 200_000


class UntrainedModelError(RuntimeError):
    """A model that had no labelled rows to learn from was about to be saved."""


class ConstantScoreModel(PipelineModel):
    """Stands in for a model where there are no labelled rows: it gives everybody a score of 0.5."""

    def write(self):
        """Raise an error, so that this fallback is never saved and mistaken for a trained model."""
        raise UntrainedModelError(
            "There were no labelled rows to train on, so there is no model to save"
        )


class TrainingSet:
    """Training rows with label 0 or 1, reusable across any number of fits, including concurrent ones.

    ``df`` holds the numeric features and the ``categorical`` columns. ``weighted_by`` names additional columns
    that sample weights may depend on; they are never used as features. Duplicate rows are losslessly aggregated
    into ``cells`` with a count ``n``. ``copies`` names an optional column holding the number of rows that each
    row represents.
    """

    def __init__(
        self,
        df: DataFrame,
        categorical: Sequence[str] = (),
        *,
        protected: str = GENDER.column,
        weighted_by: Sequence[str] = (),
        copies: str | None = None,
    ):
        self.inputs = [*categorical, *NUMERIC_FEATURES]
        self._columns = [*self.inputs, *weighted_by, "label"]
        count_expr = count("*") if copies is None else F.sum(copies)
        self.cells = materialize(
            df.filter(has_label()).groupBy(*self._columns).agg(count_expr.alias("n"))
        )
        self.row_count = self.cells.agg(F.sum("n")).first()[0] or 0
        self.steps = fit_feature_pipeline(self._single_rows(), categorical, protected)
        self._stored_rows: DataFrame | None = None
        self._unweighted_pools: dict[tuple[int, int], Pools | None] = {}
        self._context = copy_context()
        self._lock = threading.Lock()

    def fit(
        self,
        classifier: Classifier,
        overrides: Mapping[str, float] | None = None,
        weight: Column | None = None,
    ) -> PipelineModel:
        """Fit a pipeline that adds ``score`` and ``prediction`` to cohort rows. ``weight`` scales each row's loss.

        Logistic regression trains on the count-weighted cells, which have the same likelihood as the original rows.
        The built-in tree ensembles pre-aggregate large tables as described in ``models.pooling``. All other fits use
        individual rows.
        """
        estimator = build_classifier(classifier, overrides)
        if not self.row_count:
            log.warning(
                "There are no labelled rows to train on, so everybody gets even odds"
            )
            return ConstantScoreModel([*self.steps.stages, build_scoring_stage(None)])
        model = None
        if classifier == LOGISTIC:
            model = self._fit_to(self.cells, estimator, col("n") * _row_weight(weight))
        elif classifier in TREE_MODELS and self.row_count > MAX_ROWS_UNPOOLED:
            if pools := self._pools(
                weight, estimator.getMaxBins(), estimator.getSeed()
            ):
                model = fit_pooled(estimator, self.steps, pools)
        if model is None:
            model = self._fit_to(self._rows(), estimator, weight)
        return PipelineModel([*self.steps.stages, model, build_scoring_stage(model)])

    def _fit_to(
        self, df: DataFrame, estimator: Estimator, weight: Column | None
    ) -> Model:
        weight_cols = [] if weight is None else [weight.alias("weight")]
        examples = apply_steps(self.steps, df).select("features", "label", *weight_cols)
        return (estimator.setWeightCol("weight") if weight_cols else estimator).fit(
            examples
        )

    def _pools(self, weight: Column | None, bins: int, seed: int) -> Pools | None:
        """Return the pools for a fit. Only unweighted pools are cached, since weights shift the interval boundaries."""
        weighted = self.cells.select(
            *self.inputs,
            "label",
            "n",
            _row_weight(weight).cast("double").alias("weight"),
        )
        if weight is not None:
            return pool(weighted, bins, seed)
        with self._lock:
            if (bins, seed) not in self._unweighted_pools:
                # Materialize the pools in the same scratch scope as the cells, so they outlive any scope around
                # this fit.
                self._unweighted_pools[bins, seed] = self._context.run(
                    pool, weighted, bins, seed
                )
            return self._unweighted_pools[bins, seed]

    def _rows(self) -> DataFrame:
        with self._lock:
            if self._stored_rows is None:
                self._stored_rows = checkpoint(self._single_rows())
            return self._stored_rows

    def _single_rows(self) -> DataFrame:
        """Expand the cells into rows, partitioned deterministically so a seed gives the same model on any cluster."""
        # MLlib trees need at least as many rows as there are age buckets, so smaller datasets are replicated in full.
        replicated = self.cells.withColumn(
            "n", col("n") * math.ceil(AGE_BUCKETS / max(self.row_count, 1))
        )
        partitioned = repartition_deterministically(
            split_counts_into_chunks(replicated),
            [*self._columns, "skipped"],
            self.row_count,
        )
        return partitioned.withColumn(
            "copy", explode(sequence(lit(1), col("n")))
        ).select(*self._columns)


def _row_weight(weight: Column | None) -> Column:
    return lit(1.0) if weight is None else weight
