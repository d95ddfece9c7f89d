"""Sample weights that correct for class or group imbalance during training.

Compute counts on the training set only: weights derived from test rows leak their labels into the model.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cohort_audit.functions.rates import count_where, has_label
from cohort_audit.operators.fairness import (
    filter_positives_with_prediction,
    recall_counts,
)
from cohort_audit.operators.groups import GENDER, SIDES, Contrast

MAX_GROUPS = 100
UNDERSERVED_BOOST = 2.0


def find_underserved_side(predictions: DataFrame, contrast: Contrast = GENDER) -> str:
    """Return the side with the lower recall, or ``b`` on a tie. A side with no deaths has a recall of 0."""
    counts = (
        filter_positives_with_prediction(predictions, contrast)
        .agg(*recall_counts(contrast))
        .first()
    )
    recall_a, recall_b = (
        Fraction(counts[f"caught_{side}"], counts[f"deaths_{side}"] or 1)
        for side in SIDES
    )
    return "a" if recall_a < recall_b else "b"


@dataclass(frozen=True)
class LabelCounts:
    """Row counts by ``group`` value and label, used to build sample weight column expressions.

    Null is treated as its own group. Unseen combinations of group and label default to a weight of 1.
    """

    group: str
    cells: dict[tuple[str | None, int], int]

    @classmethod
    def of(
        cls, df: DataFrame, group_col: str = GENDER.column, copies: str | None = None
    ) -> LabelCounts:
        """Compute the counts from ``df`` in one pass. ``copies`` names an optional frequency weight column."""
        counts_df = (
            df.filter(has_label())
            .groupBy(group_col, "label")
            .agg(count_where(lit(True), copies))
        )
        cells = {
            (value, label): n for value, label, n in counts_df.take(2 * MAX_GROUPS + 1)
        }
        if len(cells) > 2 * MAX_GROUPS:
            raise ValueError(
                f"{group_col} has over {MAX_GROUPS} values; pool the rare ones before weighting"
            )
        return cls(group_col, cells)

    def balanced(self) -> Column:
        """Return balanced class weights, ``N / (2 * n_label)``, so that both classes have equal total weight."""
        _, label_counts = self._margins()
        return self._column(
            {
                (value, label): label_counts.total() / (2 * label_counts[label])
                for value, label in self.cells
            }
        )

    def class_weight(
        self, is_underserved: Column, boost: float = UNDERSERVED_BOOST
    ) -> Column:
        """Return the :meth:`balanced` weights, multiplied by ``boost`` where ``is_underserved`` is true."""
        return self.balanced() * when(is_underserved, boost).otherwise(1.0)

    def reweighing(self) -> Column:
        """Return weights that make label and group independent (Kamiran and Calders, 2012).

        Each weight is ``n_group * n_label / (N * n_cell)``.
        """
        group_counts, label_counts = self._margins()
        return self._column(
            {
                cell: group_counts[cell[0]]
                * label_counts[cell[1]]
                / (label_counts.total() * n)
                for cell, n in self.cells.items()
            }
        )

    def _margins(self) -> tuple[Counter, Counter]:
        group_counts, label_counts = Counter(), Counter()
        for (value, label), n in self.cells.items():
            group_counts[value] += n
            label_counts[label] += n
        return group_counts, label_counts

    def _column(self, weights: dict[tuple[str | None, int], float]) -> Column:
        weight_exprs = (
            when(col(self.group).eqNullSafe(value) & (col("label") == label), weight)
            for (value, label), weight in weights.items()
        )
        return coalesce(*weight_exprs, lit(1.0))
