"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohort_audit.operators import running
from cohort_audit.plans import sql

# Small ensembles for tests that check job behavior rather than model quality.
SMALL_ENSEMBLE_PARAMS = {
    "random_forest": {"num_trees": 5, "max_depth": 3},
    "gbt": {"max_iter": 3, "max_depth": 3},
}

UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ID_FIELDS = {"hadm_id": pa.int64(), "subject_id": pa.int64()}
_STAY_FIELDS = dict.fromkeys(
    ["admittime", "dischtime", "hospital_expire_flag"], pa.string()
)
_ATTRIBUTE_COLUMNS = [
    "admission_type",
    "admit_provider_id",
    "insurance",
    "language",
    "marital_status",
    "race",
    "remark",
]
SCHEMAS = {
    "patients": {
        "subject_id": pa.int64(),
        "gender": pa.string(),
        "anchor_age": pa.string(),
    },
    "admissions": _ID_FIELDS
    | _STAY_FIELDS
    | dict.fromkeys(_ATTRIBUTE_COLUMNS, pa.string()),
    "admission_changes": {
        "change_id": pa.int64(),
        "op": pa.string(),
        **_ID_FIELDS,
        **_STAY_FIELDS,
        "changed_at": UTC_TIMESTAMP_TYPE,
        "received_at": UTC_TIMESTAMP_TYPE,
    },
    "predictions": {
        "prediction_id": pa.int64(),
        "model": pa.string(),
        **_ID_FIELDS,
        "gender": pa.string(),
        "age": pa.int32(),
        "label": pa.int32(),
        "score": pa.float64(),
        "prediction": pa.float64(),
        "scored_at": UTC_TIMESTAMP_TYPE,
    },
    "csv_extracts": {
        "extract_id": pa.int64(),
        **dict.fromkeys(["table_name", "file_name", "body"], pa.string()),
    },
    "audit_settings": {
        "setting_id": pa.int64(),
        "protected_attribute": pa.string(),
        "positive_label": pa.int32(),
        "threshold": pa.float64(),
    },
    "model_requests": {
        "request_id": pa.int64(),
        "model": pa.string(),
        "hyperparameters": pa.list_(
            pa.struct({"name": pa.string(), "value": pa.float64()})
        ),
    },
}


def get_sample_dir(scale: str) -> str:
    """Return the sample directory for ``scale`` (``sf0.001``, ``sf0.01`` or ``sf0.1``) under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def write_tables(output_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all source tables to ``output_dir`` as Parquet. Unspecified tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the source tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return pa.table(connection.sql(statement).arrow())


def view(name: str, data_dir: str) -> pd.DataFrame:
    """Evaluate a shared view from ``plans/sql/views`` in DuckDB, independently of Spark."""
    return run_sql(
        sql.render_job_sql(name, sql.SQL_DIR / "views"), data_dir
    ).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a small Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect a small result as deterministically sorted tuples, normalizing timestamps to naive UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()

    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return sorted(
        (tuple(map(normalize_timestamp, row.values())) for row in table.to_pylist()),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_tuples(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else to_sorted_tuples(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"{left} instead of {right}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths (salted joins, partitioned running totals) and a non-UTC session time zone."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with session_settings(spark, settings), patch.object(running, "MAX_ROWS_UNCUT", 0):
        yield


def auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC AUC by comparing the scores of all positive-negative pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def build_design_matrix(pdf: pd.DataFrame, features: Iterable[str]) -> np.ndarray:
    """Build a design matrix with an intercept column followed by the feature columns."""
    return np.column_stack([np.ones(len(pdf)), pdf[list(features)].to_numpy(float)])


def probabilities(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return a logistic model's predicted probability of label 1 for each row.

    Each distinct row is scored once, because matrix multiplication may round identical rows differently and break ties.
    """
    unique_rows, inverse_indices = np.unique(x, axis=0, return_inverse=True)
    return _sigmoid(unique_rows @ coefficients)[inverse_indices]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def fit_reference_logistic_regression(
    x: np.ndarray, labels: Iterable[int], weights=1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic model to unaggregated rows with Newton's method. Return coefficients and standard errors."""
    coefficients = np.zeros(x.shape[1])
    labels = np.asarray(labels, float)
    weights = np.asarray(weights, float)
    for _ in range(50):
        p = _sigmoid(x @ coefficients)
        fisher_information = (x.T * (weights * p * (1 - p))) @ x
        coefficients += np.linalg.solve(
            fisher_information, x.T @ (weights * (labels - p))
        )
    return coefficients, np.sqrt(np.diag(np.linalg.inv(fisher_information)))
