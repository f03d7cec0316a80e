"""DuckDB reference queries for the jobs' output, stored in each package's ``sql`` directory.

They are written for clarity, not scale, and the tests compare the Spark jobs against them. A
``-- uses: a, b`` line declares statements ``a`` and ``b`` as dependencies, which are included as CTEs.
"""

import re
from pathlib import Path


def statement(name: str) -> str:
    """Return the named statement as a self-contained query over the input tables."""
    ctes: dict[str, str] = {}
    _collect_statement_parts(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_statement_parts(name: str, ctes: dict[str, str]) -> None:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text()
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_statement_parts(dependency, ctes)
    ctes[name] = sql
