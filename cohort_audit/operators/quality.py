"""Data quality checks that detect problems in the source tables before they bias a study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    spark_partition_id,
    trim,
    when,
)

from cohort_audit.frames import (
    with_columns_evaluated_once,
    explode_structs,
    named_struct,
    quote_column_names,
)
from cohort_audit.functions.ages import is_study_age
from cohort_audit.functions.parsing import parse_int, parse_timestamp
from cohort_audit.functions.rates import count_where, has_label
from cohort_audit.functions.times import stay_hours
from cohort_audit.operators.categories import count_values
from cohort_audit.operators.changes import get_latest_predictions
from cohort_audit.operators.cohort import is_eligible, parse_patients, typed_stays
from cohort_audit.operators.groups import GENDER, SIDES
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.runtime import materialize
from cohort_audit.schema import REQUIRED_COLUMNS, require_columns

ID_COLUMNS = ("subject_id", "hadm_id")
INTEGER_COLUMNS = ("anchor_age", "hospital_expire_flag")
TIME_COLUMNS = ("admittime", "dischtime")
SKETCH_MERGE_TASKS = 256


def _is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Count the null, blank, distinct and unparseable values in each required column of ``table_name``.

    Values are aggregated first, so each distinct string is parsed only once.
    """
    require_columns(**{table_name: df.columns})
    name, value = col("column_name"), col("value")
    is_unparseable = value.isNotNull() & (
        when(name.isin(*INTEGER_COLUMNS), parse_int("value").isNull())
        .when(name.isin(*TIME_COLUMNS), parse_timestamp("value").isNull())
        .otherwise(False)
    )
    return (
        count_values(df, REQUIRED_COLUMNS[table_name])
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum("n").alias("n"),
            count_where(value.isNull(), "n").alias("nulls"),
            count_where(~name.isin(*ID_COLUMNS) & (trim(value) == ""), "n").alias(
                "blanks"
            ),
            count(value).alias("distinct_values"),
            count_where(is_unparseable, "n").alias("unreadable"),
        )
    )


def with_quality_violations(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``copies`` (rows with the same ``hadm_id``) and ``reasons`` (failed checks) to every raw admissions row."""
    require_columns(patients=patients.columns, admissions=admissions.columns)
    duplicates_df = materialize(
        admissions.groupBy("hadm_id")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    registered_df = (
        patients.select("subject_id").distinct().withColumn("registered", lit(True))
    )
    joined_df = skew_aware_join(admissions, duplicates_df, ["hadm_id"], "left")
    parsed_df = with_columns_evaluated_once(
        skew_aware_join(
            joined_df, registered_df, ["subject_id"], "left", keys_from=admissions
        ),
        admitted=parse_timestamp("admittime"),
        discharged=parse_timestamp("dischtime"),
        outcome=parse_int("hospital_expire_flag"),
    )
    violations = {
        "no_subject": col("subject_id").isNull(),
        "unknown_subject": col("subject_id").isNotNull() & col("registered").isNull(),
        "bad_admittime": col("admitted").isNull(),
        "bad_dischtime": col("discharged").isNull(),
        "negative_stay": stay_hours("admitted", "discharged") < 0,
        "bad_label": _is_false_or_null(col("outcome").isin(0, 1)),
        "repeated": col("copies") > 1,
    }
    reasons = (
        when(condition, lit([reason])).otherwise(array())
        for reason, condition in violations.items()
    )
    return parsed_df.select(
        *quote_column_names(admissions.columns),
        coalesce("copies", lit(1)).alias("copies"),
        concat(*reasons).alias("reasons"),
    )


def find_registration_conflicts(
    patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Report patients with duplicate records, how those records differ, and the extra cohort rows they cause."""
    variants_df = (
        parse_patients(patients)
        .groupBy("subject_id", "gender", "age")
        .agg(count("*").alias("n"))
    )
    patient_counts_df = variants_df.groupBy("subject_id").agg(
        F.sum("n").alias("patient_rows"),
        count_distinct("gender").alias("genders"),
        count_distinct("age").alias("ages"),
        count_where(is_eligible(), "n").alias("eligible_rows"),
    )
    stay_counts_df = admissions.groupBy("subject_id").agg(
        count("*").alias("admission_rows")
    )
    return (
        patient_counts_df.filter(col("patient_rows") > 1)
        .join(stay_counts_df, "subject_id", "left")
        .fillna(0, ["admission_rows"])
        .withColumn(
            "surplus_rows",
            col("admission_rows") * greatest(col("eligible_rows") - 1, lit(0)),
        )
    )


def compute_attrition(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count the admission-patient row pairs excluded by each rule, and those retained, per gender group.

    Both tables are pre-aggregated to a few counts per patient, so the join never produces the individual pairs.
    """
    patient_reason = when(_is_false_or_null(GENDER.covers()), "bad_gender").when(
        _is_false_or_null(is_study_age()), "bad_age"
    )
    stay_reason = when(col("los_hours").isNull(), "no_length").when(
        _is_false_or_null(has_label()), "bad_label"
    )
    patient_counts_df = (
        parse_patients(patients)
        .groupBy(
            "subject_id",
            when(GENDER.covers(), col("gender")).alias("gender"),
            patient_reason.alias("person"),
        )
        .agg(count("*").alias("registrations"))
    )
    stay_counts_df = (
        typed_stays(admissions)
        .groupBy("subject_id", stay_reason.alias("stay"))
        .agg(count("*").alias("stays"))
    )
    outcome = coalesce(
        when(col("registrations").isNull(), "no_patient"),
        "person",
        "stay",
        lit("usable"),
    )
    return (
        stay_counts_df.join(patient_counts_df, "subject_id", "left")
        .groupBy(
            coalesce("gender", lit("other")).alias("gender_group"),
            outcome.alias("outcome"),
        )
        .agg(
            F.sum(col("stays") * coalesce("registrations", lit(1))).alias("n"),
            count_distinct("subject_id").alias("patients"),
        )
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy("gender_group"))
        )
    )


def find_frequent_keys(df: DataFrame, key: str, min_share: float = 0.0025) -> DataFrame:
    """Return non-null keys with an estimated share of at least ``min_share``, and their estimated count ``n``.

    Uses a single-pass frequent-items sketch whose count error is below ``min_share / 10`` times the row
    count. Only sketches are shuffled, and they are merged in two stages so that no task receives them all.
    """
    top_k = int(2 / min_share)
    sketch = call_function("approx_top_k_accumulate", col(key), lit(16 * top_k))
    partial_sketches_df = (
        df.filter(col(key).isNotNull())
        .select(
            key, pmod(spark_partition_id(), lit(SKETCH_MERGE_TASKS)).alias("merge_task")
        )
        .groupBy("merge_task")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
    )
    # Group by a constant so that empty input yields no rows; a sketch combined from no rows cannot be read.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), lit(16 * top_k)).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        merged_df.select("total", inline(top_items))
        .filter(col("count") >= min_share * col("total"))
        .select(col("item").alias(key), col("count").alias("n"))
    )


def reconcile_predictions(predictions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compare the latest predictions with the cohort and count stays by model and match status.

    Unscored stays are counted by subtraction to avoid a cross join of models and stays.
    """
    stays_df = materialize(
        cohort.groupBy("hadm_id").agg(
            F.max("label").alias("cohort_label"),
            *(bool_or(GENDER.member(side)).alias(f"has_{side}") for side in SIDES),
        )
    )
    latest_df = get_latest_predictions(predictions, ["gender", "label"])
    same_gender = (GENDER.member("a") & col("has_a")) | (
        GENDER.member("b") & col("has_b")
    )
    status = (
        when(col("has_a").isNull(), "not_in_cohort")
        .when(_is_false_or_null(same_gender), "gender_differs")
        .when(~col("label").eqNullSafe(col("cohort_label")), "label_differs")
        .otherwise("matched")
    )
    statuses = ("not_in_cohort", "gender_differs", "label_differs", "matched")
    model_counts_df = (
        latest_df.join(stays_df, "hadm_id", "left")
        .withColumn("status", status)
        .groupBy("model")
        .agg(
            *(count_if(col("status") == name).alias(name) for name in statuses),
            (stays_df.count() - count("has_a")).alias("unscored"),
        )
    )
    unpivoted_counts = explode_structs(
        named_struct(status=name, stays=col(name)) for name in (*statuses, "unscored")
    )
    return model_counts_df.select("model", unpivoted_counts).filter(col("stays") > 0)
