"""Reference implementations of the jobs in plain DuckDB SQL, not intended to scale.

``NAME.sql`` corresponds to the job of that name, and the tests compare their results. The queries
expect the fleet's tables as views and may reference the CTEs in ``shared/`` by name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load a job's SQL statement, including the shared CTEs it references."""
    return prepend_shared_ctes(
        files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, in dependency order."""
    shared_queries = {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in files(__name__).joinpath("shared").iterdir()
    }
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_queries and name not in ctes:
                collect_dependencies(shared_queries[name])
                ctes[name] = f"{name} AS (\n{shared_queries[name]})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
