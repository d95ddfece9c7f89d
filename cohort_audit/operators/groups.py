"""The two groups that an audit compares."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cohort_audit.functions.rates import count_where

SIDES = ("a", "b")


@dataclass(frozen=True)
class Contrast:
    """A protected column and two of its values. Signed differences are ``first`` minus ``second``.

    Operators name intermediate per-group columns ``*_a`` and ``*_b``. Output columns use the lowercased
    group values as suffixes instead, such as ``deaths_m`` and ``deaths_f``.
    """

    column: str
    first: str
    second: str

    def __post_init__(self) -> None:
        if self.first == self.second:
            raise ValueError(f"A contrast needs two different values of {self.column}")

    @property
    def values(self) -> dict[str, str]:
        """Mapping from each side to its value in the protected column."""
        return dict(zip(SIDES, (self.first, self.second)))

    def member(self, side: str) -> Column:
        """Return a predicate for rows in the given side, ``a`` or ``b``. Values must match exactly."""
        return col(self.column) == self.values[side]

    def covers(self) -> Column:
        """Return a predicate for rows in either side."""
        return col(self.column).isin(self.first, self.second)

    def counts(self, copies: str | None = None, **conditions: Column) -> list[Column]:
        """Return aggregates ``<name>_a`` and ``<name>_b`` counting each side's rows that meet each condition."""
        return [
            count_where(self.member(side) & condition, copies).alias(f"{name}_{side}")
            for name, condition in conditions.items()
            for side in SIDES
        ]

    def named(self, df: DataFrame, *prefixes: str) -> DataFrame:
        """Rename ``<prefix>_a`` and ``<prefix>_b`` to end in the group values, unless the names would collide."""
        suffixes = {
            side: re.sub(r"\W+", "_", str(value).lower())
            for side, value in self.values.items()
        }
        if len(set(suffixes.values())) == 1:
            return df
        renames = {
            f"{prefix}_{side}": f"{prefix}_{suffix}"
            for prefix in prefixes
            for side, suffix in suffixes.items()
        }
        return df.toDF(*(renames.get(name, name) for name in df.columns))


GENDER = Contrast("gender", "M", "F")


def get_side_columns(prefix: str) -> tuple[Column, Column]:
    """Return the columns ``<prefix>_a`` and ``<prefix>_b``."""
    return col(f"{prefix}_a"), col(f"{prefix}_b")
