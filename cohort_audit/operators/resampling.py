"""Bootstrap and permutation tests computed in a single pass over the predictions.

Both statistics depend on the rows only through a few counts. Resampling the rows is therefore equivalent to
drawing those counts from a multinomial or hypergeometric distribution, which the executors do with NumPy.
Seeds are derived from the grouping keys, so results do not depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    shiftrightunsigned,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from cohort_audit.functions.rates import CONFUSION_CELLS
from cohort_audit.operators.fairness import (
    BY_MODEL,
    filter_positives_with_prediction,
    recall_counts,
)
from cohort_audit.operators.groups import GENDER, SIDES, Contrast, get_side_columns
from cohort_audit.operators.significance import (
    unpivot_rates,
    compute_paired_confusion_counts,
)
from cohort_audit.operators.splits import SEED


def _derive_seed(seed: int, keys: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 1)


def _multinomial_draws(counts: Column, seed: Column, num_draws: int) -> Column:
    """Resample the cell ``counts`` with replacement, returning ``num_draws`` arrays with the same total."""

    @pandas_udf("array<array<bigint>>")
    def draw(counts: pd.Series, seeds: pd.Series) -> pd.Series:
        def generate_resamples() -> Iterator[list]:
            for cells, row_seed in zip(counts, seeds):
                yield np.random.default_rng(row_seed).multinomial(
                    cells.sum(), cells / cells.sum(), num_draws
                ).tolist()

        return pd.Series(generate_resamples(), dtype=object)

    return draw(counts, seed)


def _hypergeometric_draws(
    total: Column, successes: Column, sample_size: Column, seed: Column, num_draws: int
) -> Column:
    """Draw ``num_draws`` success counts, each for ``sample_size`` of ``total`` items sampled without replacement."""

    def sample(
        total: int, successes: int, sample_size: int, row_seed: int
    ) -> np.ndarray:
        # NumPy's sampler is limited to 10^9 items. By Hoeffding's bound, values more than ``max_deviation`` from
        # the mean have probability below 10^-21.
        mean = sample_size * (successes / total)
        max_deviation = 5 * min(sample_size, successes) ** 0.5 + 1
        lower_bound = max(0, sample_size + successes - total, int(mean - max_deviation))
        support = np.arange(
            lower_bound, min(sample_size, successes, int(mean + max_deviation)) + 1
        )
        k = support[:-1].astype(float)
        log_ratios = np.log(
            (successes - k)
            * (sample_size - k)
            / ((k + 1) * (total - successes - sample_size + k + 1))
        )
        log_weights = np.concatenate([[0.0], log_ratios.cumsum()])
        weights = np.exp(log_weights - log_weights.max())
        return np.random.default_rng(row_seed).choice(
            support, num_draws, p=weights / weights.sum()
        )

    @pandas_udf("array<bigint>")
    def draw(
        total: pd.Series, successes: pd.Series, sample_size: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(sample, total, successes, sample_size, seeds), dtype=object
        )

    return draw(total, successes, sample_size, seed)


def bootstrap_rate_gaps(
    predictions: DataFrame,
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
    num_resamples: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute each rate's signed difference, with its bootstrap standard error and 95% percentile interval.

    A resample in which a rate is undefined is skipped for that rate.
    """
    cell_cols = [f"{cell}_{side}" for cell in CONFUSION_CELLS for side in SIDES]
    observed = array(*cell_cols)
    # Sample 0 holds the observed counts.
    samples = concat(
        array(observed),
        _multinomial_draws(observed, _derive_seed(seed, by), num_resamples),
    )
    differences_df = (
        compute_paired_confusion_counts(predictions, contrast, by)
        .select(*by, posexplode(samples).alias("sample", "counts"))
        .select(
            *by,
            "sample",
            *(col("counts")[index].alias(name) for index, name in enumerate(cell_cols)),
        )
        .select(*by, "sample", unpivot_rates())
        .withColumn(
            "difference", try_divide("hits_a", "n_a") - try_divide("hits_b", "n_b")
        )
    )
    resampled_difference = when(col("sample") > 0, col("difference"))
    intervals_df = differences_df.groupBy(*by, "metric").agg(
        F.max(when(col("sample") == 0, col("difference"))).alias("difference"),
        stddev_samp(resampled_difference).alias("std_error"),
        percentile(resampled_difference, 0.025).alias("low"),
        percentile(resampled_difference, 0.975).alias("high"),
    )
    return intervals_df.where(col("difference").isNotNull())


def stratified_recall_permutation_test(
    predictions: DataFrame,
    stratum: Column,
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
    num_permutations: int = 2_000,
    seed: int = SEED,
) -> DataFrame:
    """Run a one-sided test for lower recall in the second group, permuting group membership within strata.

    ``p_value`` is the share of permutations in which that group has at most its observed true positive count.
    The observed assignment counts as one permutation, so the p-value is never 0.
    """
    strata_df = (
        filter_positives_with_prediction(predictions, contrast)
        .groupBy(*by, stratum.alias("stratum"))
        .agg(*recall_counts(contrast))
    )
    (deaths_a, deaths_b), (tp_a, tp_b) = get_side_columns("deaths"), get_side_columns(
        "caught"
    )
    deaths, tp = deaths_a + deaths_b, tp_a + tp_b
    draws = _hypergeometric_draws(
        deaths, tp, deaths_b, _derive_seed(seed, [*by, "stratum"]), num_permutations
    )
    total_cols = ("deaths_b", "caught_b", "expected_b")
    permutations_df = (
        strata_df.withColumn("expected_b", deaths_b * (tp / deaths))
        .select(*by, *total_cols, posexplode(draws).alias("shuffle", "drawn"))
        .groupBy(*by, "shuffle")
        .agg(*(F.sum(name).alias(name) for name in (*total_cols, "drawn")))
    )
    results_df = permutations_df.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in total_cols),
        ((count_if(col("drawn") <= tp_b) + 1) / (num_permutations + 1)).alias(
            "p_value"
        ),
    )
    return contrast.named(results_df, "deaths", "caught", "expected")
