"""Schema validation for the source tables."""

from __future__ import annotations

from collections.abc import Iterable

# Required columns per source table. Missing columns are reported in this order.
REQUIRED_COLUMNS = {
    "patients": ("subject_id", "gender", "anchor_age"),
    "admissions": (
        "subject_id",
        "hadm_id",
        "admittime",
        "dischtime",
        "hospital_expire_flag",
    ),
}


class MissingColumnsError(ValueError):
    """Raised when source tables lack required columns. ``missing`` maps each such table to its missing columns."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        super().__init__(
            "; ".join(
                f"{table} lacks {', '.join(columns)}"
                for table, columns in missing.items()
            )
        )


def require_columns(**columns_by_table: Iterable[str]) -> None:
    """Raise a single error listing all missing required columns. Names are case-sensitive; extra columns are allowed."""
    missing_by_table = {}
    for table, columns in columns_by_table.items():
        actual_columns = set(columns)
        if missing_columns := [
            name for name in REQUIRED_COLUMNS[table] if name not in actual_columns
        ]:
            missing_by_table[table] = missing_columns
    if missing_by_table:
        raise MissingColumnsError(missing_by_table)
