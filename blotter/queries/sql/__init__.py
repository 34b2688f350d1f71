"""DuckDB reference queries for validating the results of the Spark queries.

Each `<query>.sql` may reference the tables in `shared/`, which become common table expressions,
and may call the `valid_time` and `valid_number` macros on a column. The queries favor obvious
correctness over performance and share no logic with the Spark code.
"""

import re
from importlib.resources import files

_MACROS = {
    "valid_time": r"""CASE WHEN regexp_full_match(@,
        '\d{4}-\d\d?-\d\d?([T ]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?)?')
        AND @ NOT LIKE '0000%' THEN try_cast(@ AS TIMESTAMP) END""",
    "valid_number": r"""CASE WHEN regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END""",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.\[\]]+)\)")


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query, keyed by query name."""
    shared_ctes = _read(files(__name__) / "shared")
    return {
        name: _assemble_statement(sql, shared_ctes)
        for name, sql in _read(files(__name__)).items()
    }


def _read(directory) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(directory.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def _assemble_statement(query: str, shared_ctes: dict[str, str]) -> str:
    def resolve_dependencies(sql: str) -> list[str]:
        refs = [token for token in re.findall(r"\w+", sql) if token in shared_ctes]
        return [
            name
            for ref in refs
            for name in (*resolve_dependencies(shared_ctes[ref]), ref)
        ]

    cte_sql = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in dict.fromkeys(resolve_dependencies(query))
    )
    statement = f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if cte_sql else query
    return _MACRO_CALL.sub(
        lambda match: f"({_MACROS[match[1]].replace('@', match[2])})", statement
    )
