"""Age eligibility and age buckets for the study."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Edges of the five age buckets, in years. A bucket includes its lower edge; the last includes both.
AGE_EDGES = (18, 30, 45, 60, 75, 95)
AGE_BUCKETS = len(AGE_EDGES) - 1


def is_study_age(age_col: str = "age") -> Column:
    """Check whether the age is between 18 and 95, inclusive."""
    return col(age_col).between(AGE_EDGES[0], AGE_EDGES[-1])


def age_bucket(age_col: str = "age") -> Column:
    """Return the age bucket index (0 to 4), or null for ages outside the study range."""
    edge_indicators = [(col(age_col) >= edge).cast("int") for edge in AGE_EDGES[1:-1]]
    return when(is_study_age(age_col), sum(edge_indicators[1:], edge_indicators[0]))
