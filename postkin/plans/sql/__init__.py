"""DuckDB reference queries that the tests use to verify job output.

`<job>.sql` runs against the tables in a data folder and may reference the definitions in `shared/` by name.
The queries favour obvious correctness over performance.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(job: str) -> str:
    """Load a job's reference query, including the shared definitions it needs to run."""
    return with_definitions((_SQL_DIR / f"{job}.sql").read_text(encoding="utf-8"))


def with_definitions(query: str) -> str:
    """Prepend the shared definitions that a query depends on as CTEs, in dependency order."""
    shared = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (_SQL_DIR / "shared").iterdir()
    }

    def resolve_deps(sql: str) -> list[str]:
        direct_deps = [
            name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in shared
        ]
        return [
            name for dep in direct_deps for name in [*resolve_deps(shared[dep]), dep]
        ]

    ctes = ",\n".join(
        f"{name} AS (\n{shared[name]})" for name in dict.fromkeys(resolve_deps(query))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query
