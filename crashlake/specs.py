"""Reference DuckDB queries that specify the expected output of the jobs.

Each ``.sql`` file is stored next to the job it describes and favours clarity over performance.
The directive ``-- uses: a, b of c`` includes ``a.sql`` as the CTE ``a``, and ``b.sql`` as the CTE
``b_of_c`` with ``c`` substituted for its ``{source}`` placeholder.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return the transitive dependencies of ``statement`` as SQL keyed by CTE name, in topological order."""
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for relation in line.split(", "):
            name, _, source = relation.partition(" of ")
            body = _load_statements()[name].replace("{source}", source)
            dependencies |= {
                **_resolve_dependencies(body),
                relation.replace(" ", "_"): body,
            }
    return dependencies


def expand_sql(statement: str) -> str:
    """Make ``statement`` self-contained by prepending its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def has_spec(name: str) -> bool:
    return name in _load_statements()


def spec_sql(name: str) -> str:
    """Return the self-contained SQL for ``name.sql``. It expects the input tables to be registered as views."""
    return expand_sql(_load_statements()[name])
