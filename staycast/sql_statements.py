"""Reference SQL implementations of the jobs, in the DuckDB dialect.

The statements are stored in the ``sql`` folder next to the jobs and serve as an independent correctness check. Each
defines the expected result and is not designed to scale. Within a statement, ``@name`` expands to the statement of
that name as a subquery.
"""

import re
from importlib.resources import files

_PACKAGES = ("staycast.jobs", "staycast.plans", "staycast.streaming")
_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in _PACKAGES
    for file in (files(package) / "sql").iterdir()
}

STATEMENT_NAMES = frozenset(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named statement and expand its references, ready to run against views of the input tables."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_statement(match[1])})", sql)
