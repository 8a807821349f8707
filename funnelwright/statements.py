"""Reference SQL statements for validating job results in DuckDB.

Each `sql/<name>.sql` next to a job defines its expected result as simply as possible, ignoring
scalability. A statement may read the raw exports and reference any other statement by name.
"""

import re
from functools import cache
from pathlib import Path

from funnelwright.functions.text import WHITESPACE


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def statement_names() -> list[str]:
    """Return the names of all statements."""
    return list(_load_statements())


def statement(name: str) -> str:
    """Return a statement with its dependencies as CTEs, so that it reads only the raw exports."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[cte_name]
        ):
            if dependency in _load_statements() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{_load_statements()[cte_name]})"

    add_cte(name)
    sql = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
    return sql.replace("$white_space", f"'{WHITESPACE}'")
