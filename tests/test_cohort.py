import pytest
from pyspark.sql.functions import col, lit

from cohort_audit.operators.cohort import build_cohort, featurize
from cohort_audit.operators.quality import with_quality_violations
from cohort_audit.operators.splits import (
    split_at_random,
    split_by_key,
    get_train_test_sets,
)
from cohort_audit.plans.deliveries import extract_admissions_load
from cohort_audit.plans.features import random_row_split
from cohort_audit.plans.inputs import load_cohort
from cohort_audit.plans.quality import admission_quarantine
from cohort_audit.schema import MissingColumnsError
from cohort_audit.sources.tables import export_csv, load_table
from tests.support import assert_rows_equal, view

# Synthetic records, one for each edge case in the cohort rules.
PATIENTS_CSV = """subject_id,gender,anchor_age
1,M,18
2,F,95
3,F,30
4,M,17
5,F,96
6,m,50
7,,50
8,M,abc
9,F,65.7
10,M,45
"""
ADMISSIONS_CSV = """subject_id,hadm_id,admittime,dischtime,hospital_expire_flag
1,101,2150-01-01 00:00:00,2150-01-02 12:00:00,0
1,102,2150-03-01 08:00:00.900,2150-03-01 09:30:00.100,1
2,103,2150-01-01 00:00:00,2150-01-01 00:00:00,1
3,104,2150-01-01 10:00:00,2150-01-01 08:00:00,0
3,105,2150-02-01 00:00:00,junk,0
4,106,2150-01-01 00:00:00,2150-01-02 00:00:00,0
5,107,2150-01-01 00:00:00,2150-01-02 00:00:00,0
6,108,2150-01-01 00:00:00,2150-01-02 00:00:00,0
7,109,2150-01-01 00:00:00,2150-01-02 00:00:00,0
8,110,2150-01-01 00:00:00,2150-01-02 00:00:00,0
9,111,2150-01-01 00:00:00,2150-01-02 00:00:00,
99,112,2150-01-01 00:00:00,2150-01-02 00:00:00,0
,113,2150-01-01 00:00:00,2150-01-02 00:00:00,0
"""


@pytest.fixture
def csv_dir(tmp_path):
    (tmp_path / "patients.csv").write_text(PATIENTS_CSV)
    (tmp_path / "admissions.csv").write_text(ADMISSIONS_CSV)
    return str(tmp_path)


def test_loads_cohort_from_csv(spark, csv_dir):
    assert_rows_equal(
        load_cohort(spark, csv_dir).select(
            "hadm_id", "gender", "age", "label", "los_hours"
        ),
        [
            ("101", "M", 18, 0, 36.0),
            ("102", "M", 18, 1, 1.5),
            ("103", "F", 95, 1, 0.0),
            ("104", "F", 30, 0, -2.0),
            ("105", "F", 30, 0, None),
            ("111", "F", 65, None, 24.0),
        ],
    )


def test_featurize_drops_only_rows_with_null_length_of_stay(spark, csv_dir):
    assert_rows_equal(
        featurize(load_cohort(spark, csv_dir)).select("hadm_id", "features"),
        [
            ("101", [0.0, 36.0]),
            ("102", [0.0, 1.5]),
            ("103", [4.0, 0.0]),
            ("104", [1.0, -2.0]),
            ("111", [3.0, 24.0]),
        ],
    )


def test_error_lists_missing_columns_from_both_tables(spark, csv_dir):
    patients = load_table(spark, csv_dir, "patients").toDF(
        "subject_id", "Gender", "age"
    )
    admissions = load_table(spark, csv_dir, "admissions.csv").drop("dischtime")
    with pytest.raises(
        MissingColumnsError,
        match="patients lacks gender, anchor_age; admissions lacks dischtime",
    ):
        build_cohort(patients, admissions)


def test_accepts_extra_columns_with_arbitrary_names(spark, csv_dir, as_on_a_cluster):
    extra_columns = {name: lit("x") for name in ("Age", "label", "ward.room_id", "a`b")}
    patients, admissions = (
        load_table(spark, csv_dir, name).withColumns(extra_columns)
        for name in ("patients", "admissions")
    )
    assert_rows_equal(build_cohort(patients, admissions), load_cohort(spark, csv_dir))
    assert with_quality_violations(admissions, patients).columns == [
        *admissions.columns,
        "copies",
        "reasons",
    ]


def test_string_join_keys_match_numeric_join_keys(spark, as_on_a_cluster):
    def make_tables(patient_keys, admission_keys):
        patients = spark.sql(
            f"SELECT explode({patient_keys}) subject_id, 'F' gender, 50 anchor_age"
        )
        admission_columns = "1 hadm_id, '2150-01-01' admittime, '2150-01-02' dischtime, 0 hospital_expire_flag"
        return patients, spark.sql(
            f"SELECT explode({admission_keys}) subject_id, {admission_columns}"
        )

    string_keys = "array('17', 'n/a')"
    numeric_keys = "array(17L, 18L)"
    assert_rows_equal(
        build_cohort(*make_tables(string_keys, numeric_keys)).select("subject_id"),
        [(17,)],
    )
    assert_rows_equal(
        build_cohort(*make_tables(numeric_keys, string_keys)).select("subject_id"),
        [("17",)],
    )


def test_every_admission_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    admission_quarantine(spark, awkward_dir, str(tmp_path))
    clean_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/checked_admissions/verdict={v}")
        for v in ("clean", "quarantine")
    )
    assert_rows_equal(
        clean_df.union(quarantined_df).drop("copies", "reasons"),
        load_table(spark, awkward_dir, "admissions"),
    )
    assert clean_df.join(quarantined_df, "hadm_id").isEmpty()


def test_rejects_entire_file_when_columns_are_missing(spark, awkward_dir, tmp_path):
    extract_admissions_load(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_files").select(
        "body", "missing"
    )
    assert_rows_equal(
        rejected_df,
        [
            (
                "hadm_id,subject_id\n1,17\n",
                ["admittime", "dischtime", "hospital_expire_flag"],
            )
        ],
    )


def test_missing_table_error_includes_table_name(spark, csv_dir):
    with pytest.raises(FileNotFoundError, match="patients.parquet"):
        load_table(spark, csv_dir, "patients.parquet")


def test_csv_exports_give_the_same_cohort_as_parquet(spark, awkward_dir, tmp_path):
    for table_name in ("patients", "admissions"):
        export_csv(
            load_table(spark, awkward_dir, table_name), f"{tmp_path}/{table_name}.csv"
        )
    id_casts = {name: col(name).cast("bigint") for name in ("subject_id", "hadm_id")}
    csv_cohort = load_cohort(spark, str(tmp_path), ["remark"]).withColumns(id_casts)
    assert_rows_equal(csv_cohort, load_cohort(spark, awkward_dir, ["remark"]))


def test_split_at_random_matches_spark_random_split(spark):
    df = spark.range(2_000, numPartitions=3).select((-col("id")).alias("id"))
    for actual, expected in zip(
        get_train_test_sets(split_at_random(df, 0.25, 9)),
        df.randomSplit([0.75, 0.25], 9),
    ):
        assert_rows_equal(actual.drop("side"), expected)


def test_split_by_key_is_independent_of_partitioning(spark):
    df = spark.range(1_000).toDF("subject_id")
    assert_rows_equal(split_by_key(df.repartition(7)), split_by_key(df))
