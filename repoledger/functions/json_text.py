"""Validate JSON strings and extract raw JSON fragments from them.

Functions ending in ``_sql`` take and return SQL strings. These expressions are large, and Spark
builds one from SQL in a single call, whereas the Column API needs several per subexpression.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoledger.functions.text import sql_literal

CORRUPT_RECORD_COLUMN = "_damaged"
"""The field that ``from_json`` populates when a document does not fully match its schema."""

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Randomized per process so that input cannot spoof the end of its wrapper.
_SENTINEL = f"seal_{uuid.uuid4().hex[:16]}"

# Matches everything up to and including the next unpaired surrogate escape.
_LONE_SURROGATE = (
    r"(?i)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+)\\u...."
)
# Matches a string, a bracket or comma, or the text between them.
_JSON_TOKEN = r"""(?s)"(?:[^"\\]++|\\.)*+"|[{}\[\],]|[^"{}\[\],]++"""


def with_parsed_column(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated once per row, however often it is used.

    After a plain ``withColumn``, predicate pushdown inlines the expression into every filter.
    Those filters cannot be pushed through a generator, so a one-element explode prevents that.
    """
    return df.withColumn(name, F.explode(F.array(parse_expr)))


def json_extract(document: Column | str, path: Column | str) -> Column:
    """Extract the value at a JSON path: scalars unescaped, others as JSON. The path may vary by row."""
    return F.call_function("get_json_object", document, F.lit(path))


def json_extract_raw(column: str, path: str) -> Column:
    """Extract the value at a dotted path as raw JSON, preserving the quotes around strings."""
    return F.expr(json_extract_raw_sql(column, path))


def json_length(column: str, path: str | None = None) -> Column:
    """Return the length of the JSON array in a column or at a dotted path; null for non-arrays."""
    return F.json_array_length(
        column if path is None else json_extract_raw(column, path)
    )


def parse_object_members(column: str) -> Column:
    """Parse top-level members into a string map; null unless the column is exactly one JSON object."""
    return F.expr(_parse_single_value_sql(column, "MAP<STRING, STRING>"))


def filter_object_members(column: str, keys: Iterable[str]) -> Column:
    """Filter a well-formed JSON object to the non-null members listed in ``keys``.

    Members are sliced from the source text, so numbers and escapes are preserved verbatim.
    For duplicate keys, the last occurrence is used.
    """
    merge_sql = """named_struct(
        'depth', walk.depth + int(tokens[at - 1] IN ('{', '[')) - int(tokens[at - 1] IN ('}', ']')),
        'cuts', if(walk.depth = 0 AND tokens[at - 1] = '{' OR walk.depth = 1 AND tokens[at - 1] IN (',', '}'),
                   array_append(walk.cuts, at), walk.cuts))"""
    initial_state = "named_struct('depth', 0, 'cuts', CAST(array() AS ARRAY<INT>))"
    boundaries = f"aggregate(sequence(1, size(tokens)), {initial_state}, (walk, at) -> {merge_sql}).cuts"
    member_slices = """transform(slice(cuts, 2, size(cuts)),
        (cut, n) -> trim(array_join(slice(tokens, cuts[n] + 1, cut - cuts[n] - 1), '')))"""
    tokens = f"regexp_extract_all(concat(' ', {column}), {sql_literal(_JSON_TOKEN)}, 0)"
    members = evaluate_once_sql(
        "tokens", tokens, evaluate_once_sql("cuts", boundaries, member_slices)
    )
    keyed_members = f"transform({members}, text -> (get(json_object_keys('{{' || text || '}}'), 0) AS key, text AS text))"
    selected_members = ", ".join(
        f"try_element_at(filter(named, one -> one.key = {sql_literal(key)}), -1).text"
        for key in keys
    )
    non_null_members = rf"array_join(filter(array({selected_members}), text -> text NOT RLIKE r':\s*null\s*\z'), ',')"
    return F.expr(
        evaluate_once_sql("named", keyed_members, f"'{{' || {non_null_members} || '}}'")
    )


def parse_array_elements(column: str) -> Column:
    """Parse array elements as strings; null unless the column is exactly one JSON array.

    String elements that could be mistaken for objects are re-quoted, so only actual objects
    are returned as JSON object text.
    """
    return F.expr(_array_elements_sql(column))


def from_json_sql(
    text: str, data_type: str, options: Mapping[str, str] = STRICT_JSON_OPTIONS
) -> str:
    """Build a ``from_json`` call that parses ``text`` as ``data_type``."""
    options_sql = ", ".join(
        f"{sql_literal(name)}, {sql_literal(value)}" for name, value in options.items()
    )
    return f"from_json({text}, {sql_literal(data_type)}, map({options_sql}))"


def json_extract_raw_sql(document: str, path: str) -> str:
    """Build the SQL for :func:`json_extract_raw`.

    With a wildcard path, ``get_json_object`` keeps strings quoted but fails on unpaired surrogates,
    as found in text truncated mid-emoji. These are first replaced with a question mark, matching
    how Spark reads them elsewhere.
    """
    may_have_surrogates = (
        rf"contains({document}, r'\ud') OR contains({document}, r'\uD')"
    )
    replaced = f"regexp_replace({document}, {sql_literal(_LONE_SURROGATE)}, '$1?')"
    sanitized = f"if({may_have_surrogates}, {replaced}, {document})"
    return (
        f"get_json_object(concat('[', {sanitized}, ']'), {sql_literal(f'$[*].{path}')})"
    )


def parse_wrapped_sql(text: str, data_type: str) -> str:
    """Parse untrusted text inside a wrapper. Use :func:`unwrap_sql` to extract the value.

    ``from_json`` stops after the first value and ignores trailing text. The wrapper detects
    trailing text by requiring a sentinel immediately after the first value. ``data_type`` must be
    a struct, or an array or map of strings.
    """
    sentinel_json = (
        f'["{_SENTINEL}"]'
        if data_type.startswith("ARRAY")
        else f'{{"_seal":"{_SENTINEL}"}}'
    )
    if data_type.startswith("STRUCT"):
        data_type = data_type.replace("<", "<_seal: STRING, ", 1)
    wrapped = f"""concat('{{"{_SENTINEL}":[', {text}, ',{sentinel_json}]}}')"""
    return from_json_sql(
        wrapped, f"{_SENTINEL} ARRAY<{data_type}>, {CORRUPT_RECORD_COLUMN} STRING"
    )


def unwrap_sql(wrapper: str) -> str:
    """Extract the value from a parsed wrapper. Undefined unless :func:`is_valid_wrapper_sql` is true."""
    return f"get({wrapper}.{_SENTINEL}, 0)"


def is_valid_wrapper_sql(wrapper: str, data_type: str) -> str:
    """Check whether a parsed wrapper contains exactly one value before its sentinel."""
    second_element = f"get({wrapper}.{_SENTINEL}, 1)"
    sentinel = (
        f"get({second_element}, 0)"
        if data_type.startswith("ARRAY")
        else f"{second_element}['_seal']"
    )
    return f"{sentinel} <=> '{_SENTINEL}'"


def starts_with_object_sql(text: str) -> str:
    """Check whether ``text`` starts with a well-formed object.

    The schema has no data fields, so a field type mismatch cannot fail the check.
    """
    return f"{from_json_sql(text, f'{CORRUPT_RECORD_COLUMN} STRING')}.{CORRUPT_RECORD_COLUMN} IS NULL"


def parse_array_lenient_sql(
    document: str,
    path: str,
    element_type: str,
    options: Mapping[str, str] = STRICT_JSON_OPTIONS,
) -> str:
    """Parse an array of objects element by element, so an invalid element does not null the array."""
    elements = evaluate_once_sql(
        "array_text",
        json_extract_raw_sql(document, path),
        _array_elements_sql("array_text"),
    )
    parsed = from_json_sql("object_text", element_type, options)
    return f"transform({elements}, object_text -> CASE WHEN startswith(object_text, '{{') THEN {parsed} END)"


def _array_elements_sql(text: str) -> str:
    may_have_quoted_object = (
        rf"""contains({text}, '"{{') OR contains({text}, r'"\u007')"""
    )
    variants = f"CASE WHEN {may_have_quoted_object} THEN from_json({text}, 'ARRAY<VARIANT>') END"
    needs_quotes = (
        "ascii(element) <= 32 OR schema_of_variant(get(variants, index)) = 'STRING'"
    )
    quoted = "get_json_object(to_json(array(element)), '$[*]')"
    elements = _parse_single_value_sql(text, "ARRAY<STRING>")
    return evaluate_once_sql(
        "variants",
        variants,
        f"transform({elements}, (element, index) -> if({needs_quotes}, {quoted}, element))",
    )


def _parse_single_value_sql(text: str, data_type: str) -> str:
    """Parse ``text``; null unless it is one complete value of ``data_type`` with no trailing content."""
    is_valid = f"wrapper.{CORRUPT_RECORD_COLUMN} IS NULL AND {is_valid_wrapper_sql('wrapper', data_type)}"
    unwrapped = f"CASE WHEN {is_valid} THEN {unwrap_sql('wrapper')} END"
    return evaluate_once_sql("wrapper", parse_wrapped_sql(text, data_type), unwrapped)


def evaluate_once_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
