"""Randomized decision rules that equalize recall and false-positive rate between two groups.

By mixing cutoffs, a group can reach any point under the convex hull of its ROC curve (Hardt, Price and Srebro, 2016).
The hull edges correspond to the steps of the group's isotonic fit, so rows are reduced to those steps in parallel,
and only the hulls of an audit need to be processed together in one task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohort_audit.operators.calibration import fit_isotonic_regression
from cohort_audit.operators.fairness import BY_MODEL
from cohort_audit.operators.groups import GENDER, Contrast
from cohort_audit.runtime import pickle_module_by_value

RULE_SCHEMA = """deaths bigint, survivors bigint, low_cutoff double, high_cutoff double, low_weight double,
    high_weight double, tpr double, fpr double, accuracy double"""

pickle_module_by_value(__name__)


class RocVertex(NamedTuple):
    """The ROC operating point obtained by predicting positive for scores at or above ``cutoff``."""

    fpr: Fraction
    tpr: Fraction
    cutoff: float


def equalize_odds(
    scored_df: DataFrame, contrast: Contrast = GENDER, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Find the most accurate rules with equal ``tpr`` and ``fpr``, per audit and group. Ties go to the lowest ``fpr``.

    A rule applies ``low_cutoff`` with probability ``low_weight``, applies ``high_cutoff`` with probability
    ``high_weight``, and otherwise predicts negative. Cutoffs are inclusive. Audits in which a group is missing
    either label are omitted.
    """
    steps = fit_isotonic_regression(
        scored_df.filter(contrast.covers()), [*by, contrast.column]
    )
    schema = StructType(
        [*steps.select(*by, contrast.column).schema, *StructType.fromDDL(RULE_SCHEMA)]
    )
    group = contrast.column
    group_values = list(contrast.values.values())
    rule_cols = schema.names[len(by) + 1 :]

    def solve_audit(table: pa.Table) -> pa.Table:
        sorted_steps = table.sort_by([("low_score", "descending")])
        steps_by_group = [
            [step for step in sorted_steps.to_pylist() if step[group] == value]
            for value in group_values
        ]
        edges_by_group = [
            [
                (step["low_score"], step["deaths"], step["n"] - step["deaths"])
                for step in group_steps
            ]
            for group_steps in steps_by_group
        ]
        rules = find_optimal_rules(edges_by_group)
        key_fields = sorted_steps.select([*by, group]).schema
        rule_fields = [
            pa.field(
                name, pa.int64() if name in ("deaths", "survivors") else pa.float64()
            )
            for name in rule_cols
        ]
        rows = [
            group_steps[0] | dict(zip(rule_cols, rule))
            for group_steps, rule in zip(steps_by_group, rules)
        ]
        return pa.Table.from_pylist(rows, pa.schema([*key_fields, *rule_fields]))

    return steps.groupBy(*by).applyInArrow(solve_audit, schema)


def find_optimal_rules(
    edges_by_group: Sequence[Sequence[tuple[float, int, int]]],
) -> list[tuple]:
    """Return the optimal rule for each of two groups, as tuples matching ``RULE_SCHEMA``.

    Each group's hull edges are given as (cutoff, deaths, survivors), in descending cutoff order.
    """
    label_counts = [
        (sum(edge[1] for edge in edges), sum(edge[2] for edge in edges))
        for edges in edges_by_group
    ]
    if not all(map(all, label_counts)):
        return []
    hulls = [
        _build_hull_vertices(edges, *counts)
        for edges, counts in zip(edges_by_group, label_counts)
    ]

    # The optimum lies on the lower envelope of the two hulls, at a vertex or an intersection.
    vertex_fprs = sorted({vertex.fpr for hull in hulls for vertex in hull})
    tpr_gaps = {
        fpr: _max_tpr_at_fpr(hulls[0], fpr) - _max_tpr_at_fpr(hulls[1], fpr)
        for fpr in vertex_fprs
    }
    intersection_fprs = [
        a + (b - a) * tpr_gaps[a] / (tpr_gaps[a] - tpr_gaps[b])
        for a, b in pairwise(vertex_fprs)
        if tpr_gaps[a] * tpr_gaps[b] < 0
    ]
    candidates = [
        (fpr, min(_max_tpr_at_fpr(hull, fpr) for hull in hulls))
        for fpr in vertex_fprs + intersection_fprs
    ]
    deaths, survivors = map(sum, zip(*label_counts))
    expected_correct, _, fpr, tpr = max(
        (deaths * tpr + survivors * (1 - fpr), -fpr, fpr, tpr)
        for fpr, tpr in candidates
    )
    rates = tpr, fpr, expected_correct / (deaths + survivors)
    return [
        (*counts, *map(float, (*_solve_cutoff_mixture(hull, fpr, tpr), *rates)))
        for counts, hull in zip(label_counts, hulls)
    ]


def _build_hull_vertices(
    edges: Sequence[tuple[float, int, int]], total_deaths: int, total_survivors: int
) -> list[RocVertex]:
    vertices = [RocVertex(Fraction(0), Fraction(0), edges[0][0])]
    for cutoff, deaths, survivors in edges:
        fpr, tpr, _ = vertices[-1]
        vertices.append(
            RocVertex(
                fpr + Fraction(survivors, total_survivors),
                tpr + Fraction(deaths, total_deaths),
                cutoff,
            )
        )
    return vertices


def _max_tpr_at_fpr(hull: Sequence[RocVertex], fpr: Fraction) -> Fraction:
    """Return the highest recall a group can achieve at the given false-positive rate."""
    right_idx = bisect_right(hull, fpr, key=lambda vertex: vertex.fpr)
    if right_idx == len(hull):
        return hull[-1].tpr
    left, right = hull[right_idx - 1], hull[right_idx]
    return left.tpr + (right.tpr - left.tpr) * (fpr - left.fpr) / (right.fpr - left.fpr)


def _solve_cutoff_mixture(
    hull: Sequence[RocVertex], fpr: Fraction, tpr: Fraction
) -> tuple[float, float, Fraction, Fraction]:
    """Return the low and high cutoffs and the mixture weights that achieve ``(fpr, tpr)``.

    The cutoffs are the endpoints of the hull edge intersected by the ray from the origin through that point.
    """
    for high, low in pairwise(hull[1:]):
        determinant = low.fpr * high.tpr - low.tpr * high.fpr
        weights = (fpr * high.tpr - tpr * high.fpr) / determinant, (
            low.fpr * tpr - low.tpr * fpr
        ) / determinant
        if min(weights) >= 0:
            return low.cutoff, high.cutoff, *weights
    # The hull is the diagonal, so the only option is to predict positive with the same probability for every row.
    return hull[-1].cutoff, hull[-1].cutoff, fpr, Fraction(0)
