"""Independent DuckDB reference queries that define job results over the input tables.

``sql/<job>.sql`` holds one query. It may reference the common table expressions (CTEs) in
``sql/shared`` by name and use the macros below. :func:`load_sql_definitions` expands both into one
self-contained statement per job. The tests compare every job against its reference query.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_TEXT_SQL = "json_extract_string({0}, '$.{1}')"
_JSON_TYPE_SQL = "json_type({0}, '$.{1}')"
_INTEGER_SQL = f"CASE WHEN {_JSON_TYPE_SQL} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({_TEXT_SQL} AS BIGINT) END"
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_UTC_TIMESTAMP_SQL = f"timezone('UTC', TRY_CAST({_TEXT_SQL} AS TIMESTAMPTZ))"
_TEXT_TIMESTAMP_SQL = (
    f"CASE WHEN regexp_full_match({_TEXT_SQL}, '[0-9]{{{{4}}}}(-[0-9][0-9]){{{{2}}}}"
    f"T{_HOUR_MINUTE_PATTERN}:[0-5][0-9]([.][0-9]+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})') AND year({_UTC_TIMESTAMP_SQL}) BETWEEN 1 AND 9999 THEN {_UTC_TIMESTAMP_SQL} END"
)

# Each macro takes a column. Most also take one quoted argument: a JSON path or a word.
_SQL_MACROS = {
    "text_at": _TEXT_SQL,
    "integer_at": _INTEGER_SQL,
    "flag_at": f"CASE WHEN {_JSON_TYPE_SQL} = 'BOOLEAN' THEN {_TEXT_SQL} = 'true' END",
    "text_time_at": _TEXT_TIMESTAMP_SQL,
    "time_at": (
        f"CASE WHEN {_INTEGER_SQL} BETWEEN -62135596800 AND 253402300799"
        f" THEN make_timestamp({_INTEGER_SQL} * 1000000) ELSE {_TEXT_TIMESTAMP_SQL} END"
    ),
    "list_at": f"CASE WHEN {_JSON_TYPE_SQL} = 'ARRAY' THEN json_extract({{0}}, '$.{{1}}[*]') END",
    "has_object": f"coalesce({_JSON_TYPE_SQL} = 'OBJECT', false)",
    "ascii_lower": "translate({0}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
    "count_word": (
        r"len(list_filter(regexp_extract_all(coalesce(ascii_lower({0}), ''), '[\pL\p{{Nd}}]+'), lambda word: word = '{1}'))"
    ),
    "sunday_of": "CAST({0} AS DATE) - CAST(dayofweek({0}) AS INT)",
}
_MACRO_CALL_PATTERN = re.compile(
    rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)(?:, '([^']*)')?\)"
)
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def load_sql_definitions() -> dict[str, str]:
    """Return the DuckDB query for each job that can be expressed in SQL, keyed by job name."""
    return {name: written_out(query) for name, query in _read_queries("sql").items()}


@cache
def written_out(query: str) -> str:
    """Prepend the shared CTEs that a query depends on and expand its macros."""
    shared_ctes = _read_queries("sql/shared")

    def resolve_dependencies(sql: str) -> list[str]:
        referenced = [
            name
            for name in _TABLE_REFERENCE_PATTERN.findall(sql)
            if name in shared_ctes
        ]
        return [
            dep
            for name in referenced
            for dep in (*resolve_dependencies(shared_ctes[name]), name)
        ]

    cte_clauses = [
        f"{name} AS MATERIALIZED (\n{shared_ctes[name]})"
        for name in dict.fromkeys(resolve_dependencies(query))
    ]
    if cte_clauses:
        query = "WITH " + ",\n".join(cte_clauses) + f"\nSELECT * FROM (\n{query})"
    return _expand_macros(query)


@cache
def _read_queries(folder: str) -> dict[str, str]:
    entries = {entry.name: entry for entry in (files(__package__) / folder).iterdir()}
    names = sorted(name for name in entries if name.endswith(".sql"))
    return {
        name.removesuffix(".sql"): entries[name].read_text("utf-8") for name in names
    }


def _expand_macros(query: str) -> str:
    return _MACRO_CALL_PATTERN.sub(
        lambda match: f"({_expand_macros(_SQL_MACROS[match[1]].format(match[2], match[3]))})",
        query,
    )
