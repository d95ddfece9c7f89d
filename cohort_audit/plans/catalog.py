"""Registry of batch jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohort_audit.plans import (
    audits,
    deliveries,
    description,
    features,
    mitigation,
    quality,
    scores,
    significance,
    study,
    training,
    upkeep,
)

JOB_MODULES = (
    study,
    deliveries,
    quality,
    upkeep,
    description,
    features,
    training,
    audits,
    scores,
    significance,
    mitigation,
)


def _is_job(member: object) -> bool:
    """Return whether ``member`` is a public function whose required parameters are exactly ``spark`` and ``data_dir``."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(member) and member.__module__ == module.__name__
}
