"""Reference SQL for the queries, in the DuckDB dialect.

Each ``.sql`` file next to a query defines the expected result for validating the Spark job, and
favors clarity over scalability. A file may select from the input tables and from any other SQL
file by name.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` as one statement, with the SQL files it depends on prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
            if name in SQL_FILES and name not in ctes:
                body = SQL_FILES[name].read_text()
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(sql)
    if not ctes:
        return sql
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named query, with its dependencies inlined."""
    return inline_dependencies(SQL_FILES[name].read_text())
