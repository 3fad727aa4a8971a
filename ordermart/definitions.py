"""Reference SQL definitions of the queries, in DuckDB's dialect.

``NAME.sql`` next to a query's code is a simple, unoptimised reference implementation that the tests
compare the Spark job against. A file declares dependencies on other definitions with a
``-- uses: first, second`` line and queries them as tables. An alias such as
``first as market_orders`` shadows that source table in all subsequent SQL.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the definition of ``name`` as a single statement over the source tables."""
    path = next(_PACKAGE_DIR.glob(f"*/{name}.sql"), None)
    if path is None:
        raise KeyError(f"{name} has no SQL definition")
    return prepend_dependency_ctes(path.read_text(encoding="utf-8"))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the dependencies declared in ``statement`` as common table expressions."""
    uses_match = _USES_PATTERN.search(statement)
    if not uses_match:
        return statement
    ctes = []
    for dependency in uses_match[1].split(", "):
        name, _, alias = dependency.partition(" as ")
        ctes.append(f"{alias or name} AS (\n{load_sql_definition(name)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
