"""Independent DuckDB SQL reference implementations of the jobs, used to verify the Spark results.

Each `.sql` file is stored next to the job it is named after. An optional `-- uses: a, b` first line
declares dependencies on other files, which the query can then read as CTEs.
"""

import re
from functools import cache
from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parents[1]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in PACKAGE_DIR.rglob("*.sql")
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.+)", _load_sql_files()[name])
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def build_query(name: str) -> str:
    """Build a self-contained query that reads from views named after the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
