"""DuckDB reference SQL that defines each query's result independently of the Spark code.

Each statement is stored in the ``sql`` folder of its query's package and references the dataset's
tables by name. A ``{{other}}`` placeholder expands to the statement named ``other``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return all statement names, including helpers used only by other statements."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_statement(name: str) -> str:
    """Return a statement's SQL with its placeholders recursively expanded into subqueries."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is called {name!r}")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{build_statement(match[1])})",
        path.read_text(),
    )
