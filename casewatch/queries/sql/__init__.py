"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

The statements favour clarity over performance, and the tests check the Spark queries against them.
Each file is named after its query and may use the common table expressions in `_terms.sql`.
"""

from importlib import resources

# Once a streaming query has processed all its input, its result matches the batch equivalent.
QUERY_ALIASES = {
    "stream_regional_extract": "regional_extract",
    "stream_delay_curve": "national_delay_curve",
}


def load_statements() -> dict[str, str]:
    """Return the complete SQL statement for each query that has one, keyed by query name."""
    file_names = (
        file.name
        for file in resources.files(__name__).iterdir()
        if not file.name.startswith("_")
    )
    stem_by_query = {
        name: name
        for name in (file_name.removesuffix(".sql") for file_name in file_names)
    } | QUERY_ALIASES
    return {
        name: with_shared_ctes(_read_sql_file(stem))
        for name, stem in sorted(stem_by_query.items())
    }


def with_shared_ctes(statement: str) -> str:
    """Wrap the statement so that it can reference the shared common table expressions."""
    return f"{_read_sql_file('_terms')}SELECT * FROM (\n{statement}\n)"


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
