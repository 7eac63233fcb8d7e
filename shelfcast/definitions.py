"""Reference DuckDB SQL definitions of job outputs, used as documentation and for expected results in tests.

Each definition is stored in the ``sql`` directory next to its job and reads the extracts as tables of the same
name. A ``-- uses: a, b`` line declares its dependencies on other definitions.
"""

import re
from functools import cache
from importlib import resources

from shelfcast.catalog import JOB_PACKAGES

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def definition_texts() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    sql_files = (
        path
        for package in JOB_PACKAGES
        for path in (resources.files(package) / "sql").iterdir()
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }


def build_sql_query(name: str) -> str:
    """Build a self-contained query for the named definition, including its dependencies as CTEs."""
    sql_by_name = definition_texts()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in _USES_PATTERN.findall(sql_by_name[cte_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql_by_name[cte_name])

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
