"""Independent DuckDB SQL reference queries over the input tables, used by tests to verify job results.

Each statement is named after its job and can include another as a subquery with ``{{name}}``. Statements
whose names start with an underscore are used only as subqueries.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load a job's SQL, recursively expanding subquery placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    names = [file.name for file in files(__name__).iterdir()]
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and name[0] != "_"
    )
