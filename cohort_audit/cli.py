"""Run the study, or any single job, from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohort_audit import files
from cohort_audit.config import StudyConfig
from cohort_audit.plans import study
from cohort_audit.plans.catalog import JOBS
from cohort_audit.sources.tables import store_table

STAGE_RUNNERS = {
    "all": study.run_stages,
    "cohort": study.cohort_stage,
    "features": study.feature_stage,
    "training": study.training_stage,
    "audit": study.audit_stage,
    "cross-validation": study.cross_validation_stage,
    "mitigation": study.mitigation_stage,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohort-audit", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it is for")

    run_parser = subparsers.add_parser(
        "run", help="run one job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out",
        help="folder for the tables that the job writes; the whole result goes to OUT/JOB",
    )

    study_parser = subparsers.add_parser(
        "study", help="go from raw tables to the JSON report"
    )
    study_parser.add_argument(
        "--config", required=True, help="JSON or YAML file of the study's settings"
    )
    study_parser.add_argument(
        "--stage",
        choices=STAGE_RUNNERS,
        help="run one stored stage, or all of them, resuming an earlier run",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``cohort-audit`` CLI. The session config comes from ``spark-submit`` or Spark's defaults."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohort_audit").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("cohort-audit").getOrCreate()
    if args.command == "study":
        result_df = STAGE_RUNNERS.get(args.stage, study.run_study)(
            spark, StudyConfig.from_file(args.config)
        )
    else:
        job = JOBS[args.job]
        writes_tables = "output_dir" in inspect.signature(job).parameters
        result_df = job(
            spark, args.data, **({"output_dir": args.out} if writes_tables else {})
        )
        if args.out:
            result_df = store_table(result_df, files.join_path(args.out, args.job))
    result_df.show(truncate=False)
