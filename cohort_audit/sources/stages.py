"""Intermediate stage outputs, with success markers and manifests for resuming an interrupted job."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from cohort_audit import files
from cohort_audit.sources.tables import store_table

log = logging.getLogger(__name__)

Result = TypeVar("Result")

SUCCESS_MARKER = "_SUCCESS"
MANIFEST_FILE = "_RECIPE.json"


class UnfinishedStageError(RuntimeError):
    """Raised when a required stage output is missing or incomplete."""


def get_output_version(spark: SparkSession, output_dir: str) -> str:
    """Return a version fingerprint for a completed output. It changes whenever the output is rewritten."""
    marker_path = files.join_path(output_dir, SUCCESS_MARKER)
    if not files.exists(spark, marker_path):
        raise UnfinishedStageError(
            f"{output_dir} is missing or incomplete; run the stage that writes it first"
        )
    return files.path_fingerprint(spark, marker_path)


def read_completed_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a stage's Parquet output, raising :class:`UnfinishedStageError` if it is missing or incomplete."""
    get_output_version(spark, output_dir)
    return spark.read.parquet(output_dir)


@dataclass(frozen=True)
class StageOutput:
    """A stage's output directory (``folder``) and the manifest of its inputs and settings (``recipe``).

    Including the upstream output's version in the manifest makes a change invalidate all downstream
    stages. The manifest is written last, so a partially written output has none.
    """

    spark: SparkSession
    folder: str
    recipe: dict
    resume: bool

    def is_current(self) -> bool:
        """Return whether ``resume`` is enabled and a completed output with a matching manifest exists."""
        is_complete = self.resume and files.exists(
            self.spark, files.join_path(self.folder, SUCCESS_MARKER)
        )
        up_to_date = (
            is_complete
            and files.read_text(self.spark, files.join_path(self.folder, MANIFEST_FILE))
            == self._recipe_text
        )
        if up_to_date:
            log.info("%s is up to date", self.folder)
        return up_to_date

    def produce(self, overwrite: Callable[[str], Result]) -> Result:
        """Call ``overwrite`` with the output path, then write the success marker and manifest."""
        result = overwrite(self.folder)
        files.write_text(self.spark, files.join_path(self.folder, SUCCESS_MARKER), "")
        files.write_text(
            self.spark, files.join_path(self.folder, MANIFEST_FILE), self._recipe_text
        )
        return result

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the output with ``df`` as Parquet and return a DataFrame backed by the written files."""
        return self.produce(lambda output_dir: store_table(df, output_dir))

    @property
    def _recipe_text(self) -> str:
        return json.dumps(self.recipe, sort_keys=True)
