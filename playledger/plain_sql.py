"""Reference implementations of the queries in plain DuckDB SQL, as a readable specification to test against.

Each package keeps its statements in ``sql/<name>.sql``. They are written in the most direct form,
with no skew handling. A ``-- uses: a, b`` line declares the statements that a file depends on.
The raw feeds must be registered as views.
"""

import re
from pathlib import Path

SQL_ROOT = Path(__file__).parent


def statement(name: str, *extra_roots: Path) -> str:
    """Return the SQL for ``name`` as a single query, with its dependencies as common table expressions."""
    ctes = (
        f"{step_name} AS MATERIALIZED (\n{sql})"
        for step_name, sql in _load_steps(name, *extra_roots).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def build_script(name: str, *extra_roots: Path) -> str:
    """Return the SQL for ``name`` as a script that creates a table per step, preventing filter pushdown across steps."""
    statements = (
        f"CREATE OR REPLACE TABLE {step_name} AS (\n{sql});\n"
        for step_name, sql in _load_steps(name, *extra_roots).items()
    )
    return "".join(statements) + f"SELECT * FROM {name}"


def _load_steps(name: str, *extra_roots: Path) -> dict[str, str]:
    sql_files = {
        path.stem: path
        for root in (SQL_ROOT, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
    sql_by_step: dict[str, str] = {}

    def load_step(step_name: str) -> None:
        sql = sql_files[step_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                load_step(dependency)
        sql_by_step.setdefault(step_name, sql)

    load_step(name)
    return sql_by_step
