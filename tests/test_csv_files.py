"""Tests for reading large CSV files and directories with mixed CSV layouts, using synthetic data."""

import pytest

from cohort_audit.plans.inputs import load_cohort
from cohort_audit.schema import MissingColumnsError
from cohort_audit.sources.csv_files import read_csv_by_layout
from cohort_audit.sources.tables import load_table, load_tables
from tests.support import assert_rows_equal, session_settings

PATIENTS_CSV = "subject_id,gender,anchor_age\n1,F,50\n"
ADMISSIONS_HEADER = "subject_id,hadm_id,admittime,dischtime,hospital_expire_flag"
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "20k",
    "spark.sql.files.openCostInBytes": "1k",
}


def write_files(output_dir, contents):
    for name, text in contents.items():
        (output_dir / name).parent.mkdir(exist_ok=True)
        (output_dir / name).write_text(text, newline="")
    return str(output_dir)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    reordered_header = (
        "dischtime,admittime,hadm_id,subject_id,remark,hospital_expire_flag"
    )
    contents = {
        "patients.csv": PATIENTS_CSV,
        "admissions.csv/plain.csv": f"{ADMISSIONS_HEADER}\n1,1,2150-01-01,2150-01-03,0\n",
        "admissions.csv/ward [2] 100%.csv": f'{reordered_header}\r\n2150-01-03,2150-01-01,2,1,"a, ""b""",1\r\n',
        "admissions.csv/breaks.csv": f'{reordered_header}\n2150-01-03,2150-01-01,3,1,"two\nlines",0\n',
        "admissions.csv/empty.csv": "",
    }
    cohort = load_cohort(spark, write_files(tmp_path, contents), ["remark"])
    expected = [
        ("1", 48.0, 0, None),
        ("2", 48.0, 1, 'a, "b"'),
        ("3", 48.0, 0, "two\nlines"),
    ]
    assert_rows_equal(
        cohort.select("hadm_id", "los_hours", "label", "remark"), expected
    )


def test_error_lists_columns_missing_from_any_file(spark, tmp_path):
    contents = {
        "patients.csv/whole.csv": PATIENTS_CSV,
        "patients.csv/short.csv": "subject_id,Gender,anchor_age\n",
        "admissions.csv/whole.csv": f"{ADMISSIONS_HEADER}\n1,1,2150-01-01,2150-01-03,0\n",
        "admissions.csv/short.csv": "subject_id,hadm_id,admittime\n1,2,2150-01-01\n",
    }
    with pytest.raises(
        MissingColumnsError,
        match="patients lacks gender; admissions lacks dischtime, hospital_expire",
    ):
        load_cohort(spark, write_files(tmp_path, contents))


@pytest.mark.parametrize("remark, splits", [("one, line", True), ("two\nlines", False)])
def test_large_file_is_parsed_once_and_split_unless_multiline(
    spark, tmp_path, remark, splits
):
    lines = (
        f'1,{hadm_id},2150-01-01,2150-01-03,0,"{remark}"\n' for hadm_id in range(3_000)
    )
    data_dir = write_files(
        tmp_path, {"admissions.csv": f"{ADMISSIONS_HEADER},remark\n{''.join(lines)}"}
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        (layout_df,) = read_csv_by_layout(spark, f"{data_dir}/admissions.csv")
        assert (layout_df.rdd.getNumPartitions() > 4) == splits
        full_df, (pruned_df,) = load_table(spark, data_dir, "admissions"), load_tables(
            spark, data_dir, ["admissions"], keep=()
        )
    assert_rows_equal(full_df.groupBy("remark").count(), [(remark, 3_000)])
    assert all(
        file.endswith(".parquet") for file in full_df.inputFiles()
    ) and pruned_df.columns == ADMISSIONS_HEADER.split(",")
