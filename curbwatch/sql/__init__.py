"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each job's query is stored next to its code as `<function name>.sql`. It is written for clarity rather than scale,
and the tests compare the job's output against it. A first line of `-- uses: a, b` lists the shared CTEs in this
directory that the query depends on. Timestamps are timezone-naive UTC.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_path(job: Callable) -> Path:
    """Return the path of a job's SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_job_sql(job: Callable) -> str:
    """Load a job's SQL query, including the shared CTEs it depends on."""
    return prepend_shared_ctes(sql_path(job).read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in ctes:
                    body = (
                        Path(__file__)
                        .with_name(f"{name}.sql")
                        .read_text(encoding="utf-8")
                    )
                    resolve_dependencies(body)
                    ctes[name] = body

    resolve_dependencies(query)
    if not ctes:
        return query
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"
