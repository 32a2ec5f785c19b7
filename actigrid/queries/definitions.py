"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition specifies a query's expected result, favouring clarity over scalability, and the
tests validate the Spark jobs against it. A definition lists its dependencies in a ``-- uses:``
line, where ``a as b`` substitutes ``a`` for ``b`` in all subsequent CTEs. Dependencies in an
``-- apart:`` line get an isolated scope, so the same definition can run on different inputs.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_APART_PATTERN = re.compile(r"^-- apart: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql_definition(name: str) -> str:
    """Build a single SQL statement that computes the named result from the study's tables."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _add_cte(ctes: dict[str, str], reference: str) -> None:
    name, _, alias = reference.partition(" as ")
    if (alias or name) in ctes:
        return
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for line in _APART_PATTERN.findall(sql):
        for dep_name, _, dep_alias in (
            dep.partition(" as ") for dep in line.split(", ")
        ):
            ctes[dep_alias or dep_name] = sql_definition(dep_name)
    for line in _USES_PATTERN.findall(sql):
        for dep in line.split(", "):
            _add_cte(ctes, dep)
    ctes[alias or name] = sql
