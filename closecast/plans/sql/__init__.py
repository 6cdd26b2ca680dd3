"""Reference DuckDB SQL for the jobs' results, written against views named after the input tables.

These queries use one window per symbol and other single-node shortcuts, which makes them an independent check of
the distributed plans. A file whose first line is ``-- uses: a, b_of_c`` may select from the CTE ``a``, defined by
``shared/a.sql``, and from the CTE ``b_of_c``, defined by ``shared/b.sql`` with ``c`` substituted for ``{source}``.
"""

from importlib.resources import files

from closecast.schemas import INPUT_SCHEMAS

_USES_PREFIX = "-- uses: "


def has_statement(job_name: str) -> bool:
    return (files(__name__) / f"{job_name}.sql").is_file()


def load_statement(job_name: str) -> str:
    """Load a job's SQL statement, including the shared CTEs it depends on."""
    return with_shared_ctes((files(__name__) / f"{job_name}.sql").read_text())


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on."""
    definitions = [
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_ctes(_parse_dependencies(query)).items()
    ]
    return (
        "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{query}\n)"
        if definitions
        else query
    )


def _parse_dependencies(sql: str) -> list[str]:
    return (
        sql.splitlines()[0].removeprefix(_USES_PREFIX).split(", ")
        if sql.startswith(_USES_PREFIX)
        else []
    )


def _resolve_ctes(names: list[str]) -> dict[str, str]:
    """Return the SQL of the named CTEs and their dependencies, keyed by name in dependency order."""
    ctes = {}
    for name in names:
        if name and name not in INPUT_SCHEMAS:
            template_name, _, source = name.partition("_of_")
            sql = (
                (files(__name__) / "shared" / f"{template_name}.sql")
                .read_text()
                .replace("{source}", source)
            )
            ctes |= _resolve_ctes([source, *_parse_dependencies(sql)]) | {name: sql}
    return ctes
