"""Independent reference implementations of the plans, written in DuckDB SQL over the input tables.

``NAME.sql`` implements the plan of that name, and ``parts/`` contains shared subqueries. In any of
these files, ``@name`` references the result of another file, and ``@name(rows)`` references its result
with ``rows`` substituted for the ``$rows`` placeholder.
"""

import re
from importlib.resources import files

_REFERENCE_PATTERN = re.compile(r"@(\w+)\b(?:\((\w+)\)|(?!\())")


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(plan_name: str) -> str:
    """Build the complete SQL statement for a plan."""
    return expand_references(f"SELECT * FROM @{plan_name}")


def expand_references(query: str) -> str:
    """Expand direct and transitive SQL file references in ``query`` into common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def resolve_references(sql: str) -> str:
        while _REFERENCE_PATTERN.search(sql):
            sql = _REFERENCE_PATTERN.sub(register_cte, sql)
        return sql

    def register_cte(match: re.Match) -> str:
        name, input_table = match.groups()
        cte_name = f"{name}_of_{input_table}" if input_table else name
        if cte_name not in ctes:
            ctes[cte_name] = resolve_references(
                _read_sql_file(name).replace("$rows", input_table or "")
            )
        return cte_name

    main_query = resolve_references(query)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\n{main_query}" if ctes else main_query


def _read_sql_file(name: str) -> str:
    plan_file = files(__name__) / f"{name}.sql"
    return (
        plan_file if plan_file.is_file() else files(__name__) / "parts" / f"{name}.sql"
    ).read_text(encoding="utf-8")
