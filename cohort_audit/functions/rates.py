"""Confusion matrix counts and derived rates for a binary classifier.

The expressions read the columns ``label`` (1 died, 0 survived), ``score`` (probability of death) and
``prediction`` (predicted class), or the counts ``tp``, ``fp``, ``fn`` and ``tn``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnan, lit, try_divide, when

DEFAULT_THRESHOLD = 0.5

# Maps each confusion matrix cell to its (prediction, label) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}

# Maps each audited rate to the name of its between-group gap metric.
GAP_BY_RATE = {
    "positive_rate": "demographic_parity_gap",
    "tpr": "equal_opportunity_gap",
    "fpr": "fpr_gap",
    "precision": "precision_gap",
}
RATES = tuple(GAP_BY_RATE)
GAPS = tuple(GAP_BY_RATE.values())


def has_label() -> Column:
    """Check whether the label is 0 or 1."""
    return col("label").isin(0, 1)


def has_prediction() -> Column:
    """Check whether the prediction is 0 or 1."""
    return col("prediction").isin(0, 1)


def has_valid_score() -> Column:
    """Check whether the score is in [0, 1]. NaN fails because Spark orders it above every number."""
    return col("score").between(0.0, 1.0)


def binarize_score(
    threshold: Column | float = DEFAULT_THRESHOLD, score: str = "score"
) -> Column:
    """Return 1.0 if the score strictly exceeds ``threshold``, else 0.0. Null and NaN scores yield null."""
    return when(~isnan(score), (col(score) > threshold).cast("double"))


def positive_indicator(value: Column, positive_label: Column | int) -> Column:
    """Return 1 for the positive class and 0 for any other value, preserving nulls."""
    return (value == positive_label).cast("int")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the ratio is undefined. Check the underlying counts to tell this from a true zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def count_where(condition: Column, weight_col: str | None = None) -> Column:
    """Return an aggregate counting rows that match ``condition``, with optional frequency weights in ``weight_col``."""
    if weight_col is None:
        return count_if(condition)
    return F.sum(when(condition, col(weight_col)).otherwise(0))


def confusion_conditions() -> dict[str, Column]:
    """Return a predicate for each confusion matrix cell. Null and non-binary values match no cell."""
    return {
        cell: (col("prediction") == prediction) & (col("label") == label)
        for cell, (prediction, label) in CONFUSION_CELLS.items()
    }


def confusion_counts(weight_col: str | None = None) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [
        count_where(condition, weight_col).alias(cell)
        for cell, condition in confusion_conditions().items()
    ]


def rate_fractions(suffix: str = "") -> dict[str, tuple[Column, Column]]:
    """Return each audited rate's numerator and denominator from the count columns ``tp<suffix>`` and so on."""
    tp, fp, fn, tn = (col(cell + suffix) for cell in CONFUSION_CELLS)
    return {
        "positive_rate": (tp + fp, tp + fp + fn + tn),
        "tpr": (tp, tp + fn),
        "fpr": (fp, fp + tn),
        "precision": (tp, tp + fp),
    }


def rates_from_counts(*names: str) -> dict[str, Column]:
    """Compute the named rates from each row's confusion matrix counts."""
    fractions = rate_fractions()
    return {name: safe_ratio(*fractions[name]) for name in names}
