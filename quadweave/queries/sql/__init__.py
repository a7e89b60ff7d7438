"""Independent reference implementations of the queries in DuckDB SQL, over views of their tables.

Each SQL file is named after its query. A `-- with: a, b` header on the first line prepends the
common table expressions (CTEs) in `shared/a.sql` and `shared/b.sql`; the file then continues with
more CTEs or its final SELECT. The tests compare each query against its SQL file, if it has one.
"""

from importlib import resources

_HEADER_PREFIX = "-- with:"


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def has_equivalent_sql(query_name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return resources.files(__name__).joinpath(f"{query_name}.sql").is_file()


def equivalent_sql(query_name: str) -> str:
    """Return the query's reference SQL as a single statement, including any shared CTEs."""
    sql = _read_sql(query_name)
    if not sql.startswith(_HEADER_PREFIX):
        return sql
    header, body = sql.split("\n", 1)
    includes = header.removeprefix(_HEADER_PREFIX).split(",")
    shared_ctes = ",\n".join(
        _read_sql(f"shared/{name.strip()}").rstrip() for name in includes
    )
    separator = "\n" if body.startswith("SELECT") else ",\n"
    return f"WITH RECURSIVE\n{shared_ctes}{separator}{body}"
