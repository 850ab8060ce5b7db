"""DuckDB reference queries that tests run on the input tables to get each job's expected output.

A job's query is in ``sql/<job>.sql`` next to its module. It may reference the shared queries in
``sql/terms``, such as ``trades`` or ``notices``, which are prepended as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_PARTIAL_MARKER = "-- Leaves out"


def load_expected_sql(*, partial: bool = False) -> dict[str, str]:
    """Return standalone reference queries, keyed by job name.

    Set ``partial`` to also include queries that omit columns such as hash keys.
    """
    ctes = {
        path.stem: path.read_text()
        for path in sorted(_PACKAGE_DIR.glob("*/sql/terms/*.sql"))
    }
    queries = {
        path.stem: path.read_text() for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
    return {
        job: _prepend_ctes(query, ctes)
        for job, query in queries.items()
        if partial or not query.startswith(_PARTIAL_MARKER)
    }


def _prepend_ctes(query: str, ctes: dict[str, str]) -> str:
    required = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in ctes and name not in required:
                resolve_dependencies(ctes[name])
                required[name] = f"{name} AS (\n{ctes[name]})"

    resolve_dependencies(query)
    return (
        f"WITH {', '.join(required.values())}\nSELECT * FROM (\n{query})"
        if required
        else query
    )
