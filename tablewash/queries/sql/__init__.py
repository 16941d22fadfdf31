"""Reference implementations of the queries in DuckDB SQL, used by tests to compare results.

Each file is a single SELECT over the dataset's tables and may start with two kinds of directive:

    -- uses: a, b           exposes files a and b as CTEs
    -- reads: a as ratings  overrides the table with file a, here and in all dependencies
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_READS_PATTERN = re.compile(r"^-- reads: (\w+) as (\w+)$", re.MULTILINE)


def _wrap_with_ctes(ctes: dict[str, str], query: str) -> str:
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if ctes else query


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load statements from this folder and `extra_folders` by name, with dependencies inlined."""
    folders = (Path(__file__).parent, *extra_folders)
    bodies = {
        f.stem: f.read_text("utf-8") for folder in folders for f in folder.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> dict[str, str]:
        ctes = {}
        for dep in (
            dep
            for line in _USES_PATTERN.findall(bodies[name])
            for dep in line.split(", ")
        ):
            if _READS_PATTERN.search(bodies[dep]):
                ctes[dep] = build_statement(dep)
            else:
                ctes |= {**resolve_dependencies(dep), dep: bodies[dep]}
        return ctes

    def build_statement(name: str) -> str:
        overrides = {
            table: build_statement(source)
            for source, table in _READS_PATTERN.findall(bodies[name])
        }
        return _wrap_with_ctes(overrides | resolve_dependencies(name), bodies[name])

    return {name: build_statement(name) for name in bodies}
