"""Basic statistical formulas as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    java_method,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

# Critical z value for a two-sided test at the 5% significance level.
Z_95 = 1.959964
# Log loss clips probabilities to this minimum so that a confident misprediction has finite loss.
PROBABILITY_EPSILON = 1e-15
SCORE_BINS = 10


def two_proportion_z(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Compute the pooled z statistic for proportion A minus B, or null if a sample is empty or the variance is zero."""
    pooled_rate = try_divide(successes_a + successes_b, n_a + n_b)
    is_defined = (n_a > 0) & (n_b > 0) & (pooled_rate > 0) & (pooled_rate < 1)
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), n_a) + try_divide(lit(1), n_b))
    )
    return when(
        is_defined,
        try_divide(
            try_divide(successes_a, n_a) - try_divide(successes_b, n_b), std_error
        ),
    )


def is_significant(z: Column | str) -> Column:
    """Check whether a z statistic is significant at the 5% level (two-sided), preserving nulls."""
    return F.abs(z) > Z_95


def two_sided_p_value(z: Column | str) -> Column:
    """Compute the two-sided standard normal p-value for ``z``, which must not be null.

    Spark SQL has no error function, so this calls Apache Commons Math, which ships with Spark.
    """
    erfc = java_method(
        lit("org.apache.commons.math3.special.Erf"),
        lit("erfc"),
        F.abs(z) / math.sqrt(2),
    )
    return erfc.cast("double")


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def logistic_probability(coefficients: Column, feature_cols: Sequence[str]) -> Column:
    """Compute a logistic model's probability of label 1. ``coefficients`` is an array with the intercept first."""
    return sigmoid(
        sum(
            (coefficients[i] * col(name) for i, name in enumerate(feature_cols, 1)),
            coefficients[0],
        )
    )


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log odds."""
    return log(probability / (1 - probability))


def log_loss(score: Column, num_positives: Column, num_negatives: Column) -> Column:
    """Compute the total log loss (natural log) for the given counts of positives and negatives at ``score``."""
    epsilon = lit(PROBABILITY_EPSILON)
    return -(
        num_positives * log(greatest(score, epsilon))
        + num_negatives * log(greatest(1 - score, epsilon))
    )


def score_bin(score_col: str = "score") -> Column:
    """Assign a probability to one of ten equal-width bins (0 to 9). A score of 1 falls in the last bin."""
    return least(floor(col(score_col) * SCORE_BINS), lit(SCORE_BINS - 1)).cast("int")
