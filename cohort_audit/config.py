"""Study configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.ml import Estimator

from cohort_audit import files
from cohort_audit.functions.rates import DEFAULT_THRESHOLD
from cohort_audit.models.classifiers import MODEL_NAMES, Classifier, UnknownModelError
from cohort_audit.operators.categories import validate_no_protected_feature
from cohort_audit.operators.groups import GENDER, Contrast
from cohort_audit.operators.splits import FOLDS, SEED, TEST_SHARE


@dataclass(frozen=True)
class StudyConfig:
    """Input and output paths, model settings and comparison groups for a study.

    ``input_dir``            directory containing ``patients`` and ``admissions`` as Parquet or CSV with a header
    ``output_dir``           directory for the report and, in a staged run, each stage's output
    ``test_share``, ``seed`` probability of assigning a row to the test set, and the random seed for the split
    ``split_by_person``      whether to split by person instead of by row
    ``protected_attribute``  source column that defines the groups; ``groups`` lists the two to compare
    ``models``               classifiers to train; ``overrides`` maps a model name to its hyperparameters
    ``categorical``          source columns to one-hot encode as additional features
    ``threshold``            decision threshold; death is predicted when its probability exceeds this value
    ``positive_label``       label treated as the positive class in counts and rates
    ``added_models``         custom MLlib estimators to train alongside ``models``, each under a new name
    ``folds``                number of person-level folds for cross-validation and for comparing mitigations
    """

    input_dir: str
    output_dir: str
    test_share: float = TEST_SHARE
    seed: int = SEED
    protected_attribute: str = GENDER.column
    groups: Sequence[str] = (GENDER.first, GENDER.second)
    models: Sequence[str] = MODEL_NAMES
    overrides: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    categorical: Sequence[str] = ()
    threshold: float = DEFAULT_THRESHOLD
    positive_label: int = 1
    added_models: Mapping[str, Estimator] = field(default_factory=dict)
    folds: int = FOLDS
    split_by_person: bool = False

    def __post_init__(self) -> None:
        for name in (*self.models, *self.overrides):
            if name not in (*MODEL_NAMES, *self.added_models):
                raise UnknownModelError(name)
        for name in self.added_models:
            if name in MODEL_NAMES or not name.isidentifier():
                raise ValueError(
                    f"An added model needs a new name of letters, digits and underscores, not {name!r}"
                )
        if self.folds < 2:
            raise ValueError(f"There must be at least two folds, not {self.folds}")
        for column in (GENDER.column, self.protected_attribute):
            validate_no_protected_feature(self.categorical, column)

    @classmethod
    def from_file(cls, path: str) -> StudyConfig:
        """Load the config from a local JSON or YAML file whose keys match the field names. YAML requires PyYAML."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            return cls(**json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                f"Reading {path} needs PyYAML; install it or use a .json file"
            ) from error
        return cls(**yaml.safe_load(text))

    @property
    def contrast(self) -> Contrast:
        """The two groups that the audit compares."""
        return Contrast(self.protected_attribute, *self.groups)

    @property
    def classifiers(self) -> dict[str, Classifier]:
        """All classifiers to train, keyed by name."""
        return {name: name for name in self.models} | dict(self.added_models)

    def output(self, *parts: str) -> str:
        """Build a path under ``output_dir``."""
        return files.join_path(self.output_dir, *parts)
