"""Build the typed cohort and its model features from raw patients and admissions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, grouping, when

from cohort_audit.frames import with_columns_evaluated_once
from cohort_audit.functions.ages import age_bucket, is_study_age
from cohort_audit.functions.parsing import parse_int, parse_timestamp
from cohort_audit.functions.times import stay_hours
from cohort_audit.operators.groups import GENDER
from cohort_audit.operators.joins import skew_aware_join, make_many_to_many_join
from cohort_audit.schema import require_columns

COHORT_COLUMNS = (
    "subject_id",
    "hadm_id",
    "gender",
    "age",
    "admittime",
    "dischtime",
    "label",
    "los_hours",
)
NUMERIC_FEATURES = ("age_bucket", "los_hours")
STAY_ATTRIBUTES = ("admission_type", "insurance", "language", "marital_status", "race")


def parse_patients(patients: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``subject_id``, raw ``gender`` and integer ``age`` for every patient record."""
    parsed_df = patients.select(
        "subject_id", "gender", parse_int("anchor_age").alias("age"), *keep
    )
    return with_columns_evaluated_once(parsed_df, age=col("age"))


def is_eligible() -> Column:
    """Return whether a parsed patient record meets the inclusion criteria: gender exactly M or F, and age 18 to 95."""
    return GENDER.covers() & is_study_age()


def get_eligible_patients(patients: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the parsed patient records that meet the cohort inclusion criteria."""
    return parse_patients(patients, keep).filter(is_eligible())


def typed_stays(admissions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each stay's timestamps and ``label`` and add ``los_hours``. IDs are unchanged; malformed values become null."""
    parsed_cols = {
        "admittime": parse_timestamp("admittime"),
        "dischtime": parse_timestamp("dischtime"),
        "label": parse_int("hospital_expire_flag"),
    }
    parsed_df = admissions.withColumns(parsed_cols)
    los_hours = stay_hours("admittime", "dischtime").alias("los_hours")
    return parsed_df.select(
        "subject_id", "hadm_id", "admittime", "dischtime", "label", los_hours, *keep
    )


def build_cohort(
    patients: DataFrame, admissions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join admissions to eligible patient records on ``subject_id``, returning one row per matching pair.

    Duplicates on either side fan out, and invalid lengths of stay and labels are retained; ``operators.quality``
    detects these. ``keep`` lists additional columns to pass through from either table.
    """
    return make_cohort_builder(patients, admissions, keep)(admissions)


def make_cohort_builder(
    patients: DataFrame,
    admissions: DataFrame,
    keep: Sequence[str] = (),
    persist: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies :func:`build_cohort` to any batch with the columns of ``admissions``.

    For multiple batches, pass ``persist`` to materialize the eligible patients so they are parsed and sampled only once.
    """
    require_columns(patients=patients.columns, admissions=admissions.columns)
    extra_cols = [name for name in dict.fromkeys(keep) if name not in COHORT_COLUMNS]
    admission_cols = [name for name in extra_cols if name in admissions.columns]
    # Align the join key types: one table may come from CSV, with string IDs, and the other from Parquet.
    id_type = admissions.schema["subject_id"].dataType
    aligned_patients = patients.withColumn(
        "subject_id", col("subject_id").try_cast(id_type)
    )
    eligible_patients = get_eligible_patients(
        aligned_patients, [name for name in extra_cols if name not in admission_cols]
    )
    if persist is not None:
        eligible_patients = aligned_patients = persist(eligible_patients)
    join_patients = make_many_to_many_join(
        eligible_patients, ["subject_id"], keys_from=aligned_patients
    )
    return lambda batch: join_patients(typed_stays(batch, admission_cols)).select(
        *COHORT_COLUMNS, *extra_cols
    )


def with_model_inputs(cohort: DataFrame) -> DataFrame:
    """Filter the cohort to rows with a non-null length of stay and add ``age_bucket``.

    Length of stay is only known at discharge, when the outcome is also known, so a model that uses it
    is retrospective. See ``operators.timeline`` for features available at admission.
    """
    parsed_df = with_columns_evaluated_once(
        cohort, label=col("label"), los_hours=col("los_hours")
    )
    return parsed_df.filter(col("los_hours").isNotNull()).withColumn(
        "age_bucket", age_bucket().cast("double")
    )


def featurize(cohort: DataFrame) -> DataFrame:
    """Apply :func:`with_model_inputs` and assemble both numeric features into an unscaled ``features`` array."""
    return with_model_inputs(cohort).withColumn("features", array(*NUMERIC_FEATURES))


def count_stays_by_group(cohort: DataFrame, group: str = "gender") -> DataFrame:
    """Count ``stays`` per group, with a grand total row labeled ``ALL``."""
    counts = cohort.rollup(group).agg(
        grouping(group).alias("is_total"), count("*").alias("stays")
    )
    return counts.select(
        when(col("is_total") == 1, "ALL").otherwise(col(group)).alias(group), "stays"
    )


def preview_features(featurized: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return a deterministic preview of the first ``num_rows`` rows, ordered by ID."""
    preview_df = featurized.orderBy("subject_id", "hadm_id", "gender", "age").limit(
        num_rows
    )
    return preview_df.select("subject_id", "gender", "label", "features")


def with_stay_attributes(
    df: DataFrame, admissions: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    """Join admission columns on ``hadm_id``. Duplicate admissions are assumed identical and dropped to avoid fan-out."""
    return skew_aware_join(
        df,
        admissions.select("hadm_id", *columns).dropDuplicates(["hadm_id"]),
        ["hadm_id"],
        how,
    )
