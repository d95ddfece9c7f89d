"""Reference implementations of the jobs in plain DuckDB SQL over the same tables.

The queries favour clarity over speed and share no code with the Spark jobs, which are tested against
them. ``<job>.sql`` defines a job's expected result; ``views/`` contains views shared by multiple queries.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

# A single statement cannot define macros, so calls are expanded by text substitution, with $ as the argument placeholder.
MACROS = {
    "read_int": r"TRY_CAST(regexp_extract($, '^[[:space:]]*([+-]?[0-9]+)(\.[0-9]*)?[[:space:]]*\z', 1) AS INTEGER)",
    "read_timestamp": r"""CASE WHEN regexp_full_match($, '[[:space:]]*\d{4}-\d\d-\d\d'
            || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?[[:space:]]*')
            AND NOT contains($, '0000-')
        THEN TRY_CAST(regexp_extract($, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?') AS TIMESTAMP)
            - coalesce(TRY_CAST(regexp_replace($, '(?s).*:[0-9.]+\+?(-?\d\d:\d\d)[[:space:]]*\z', '\1:00') AS INTERVAL)
                * regexp_matches($, '[+-]\d\d:\d\d')::INTEGER, INTERVAL 0 HOUR) END""",
    "fold_of": "floor(5 * ('0x' || md5('42:' || $)[:8])::BIGINT / 4294967296)::INTEGER",
    "bucket_of": """CASE WHEN $ < 18 THEN NULL WHEN $ < 30 THEN 0 WHEN $ < 45 THEN 1 WHEN $ < 60 THEN 2
        WHEN $ < 75 THEN 3 WHEN $ <= 95 THEN 4 END""",
}


def list_sql_jobs(sql_dir: Path = SQL_DIR) -> list[str]:
    """Return the sorted names of the jobs that have a SQL file in ``sql_dir``."""
    return sorted(path.stem for path in sql_dir.glob("*.sql"))


def render_job_sql(job: str, sql_dir: Path = SQL_DIR) -> str:
    """Render a job's query with its views inlined as CTEs and its macros expanded."""
    views = {
        path.stem: path.read_text()
        for path in sorted((SQL_DIR / "views").glob("*.sql"))
    }
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in views and dependency not in ctes:
                add_cte(dependency, views[dependency])
        ctes[name] = sql

    add_cte("result", (sql_dir / f"{job}.sql").read_text())
    query = (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + "\nSELECT * FROM result"
    )
    return re.sub(
        rf"\b({'|'.join(MACROS)})\(([\w.]+)\)",
        lambda match: MACROS[match[1]].replace("$", match[2]),
        query,
    )
