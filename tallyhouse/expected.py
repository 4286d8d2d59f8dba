"""Reference SQL for validating query results against a second engine.

Each statement is a DuckDB ``.sql`` file in the ``sql`` directory next to its query's code. A line such as
``-- uses: fact_sales, dim_date`` declares dependencies on other statements, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_expected_sql(name: str, *extra_dirs: Path) -> str:
    """Return the named statement with its dependencies inlined as CTEs, so it requires only the source tables."""
    sql_files = {
        path.stem: path
        for base_dir in (_SQL_DIR, *extra_dirs)
        for path in base_dir.glob("*/sql/*.sql")
    }
    statements: dict[str, str] = {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = sql_files[statement_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(statement_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
