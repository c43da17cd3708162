"""Extract values from loosely typed JSON strings. Missing fields and malformed JSON yield null.

Spark's JSON functions accept single quotes, ignore anything after the first value, and reformat
decimals. Documents are therefore strictly validated, and their numbers escaped, before parsing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    get_json_object,
    json_array_length,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from martwright.functions import ColumnOrName, as_column

# A cast alone would also accept 'NaN', 'Infinity', '7d' and whitespace-padded strings.
_DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_ONLY_JSON_TOKENS = (
    rf"\A(?:{_STRING}|[\[\]{{}}:, \t\r\n0-9eE.+-]++|true|false|null)*+\z"
)
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)([0-9eE.+-]++)'
# A Unicode noncharacter, reserved for internal use, so it should not appear in input data.
_NUMBER_MARKER = "\ufdd0"


def _build_simple_json_pattern(max_depth: int) -> str:
    """Build a regex for compact JSON without decimals, nested at most `max_depth` levels."""
    scalar = rf"{_STRING}|-?[1-9][0-9]*+|0|true|false|null"
    if max_depth == 0:
        return f"(?:{scalar})"
    inner = _build_simple_json_pattern(max_depth - 1)
    object_pattern = rf'\{{(?:{_STRING}:{inner}(?:,(?=")|(?=\}})))*+\}}'
    array_pattern = rf"\[(?:{inner}(?:,(?!\])|(?=\])))*+\]"
    return f"(?:{scalar}|{object_pattern}|{array_pattern})"


def _is_simple_json(text: ColumnOrName) -> Column:
    """Check for the fast path: nearly all documents need no parser validation or escaping."""
    return as_column(text).rlike(rf"\A{_build_simple_json_pattern(3)}\z")


def _is_valid_json(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one JSON value. Duplicate object keys are allowed.

    Wrapping it in an array forces the parser to read past the first value. Input that closes the
    array early is detected because the length stays the same regardless of the suffix.
    """
    text = as_column(text)

    def get_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    is_single_value = get_array_length("]").eqNullSafe(1) & get_array_length(
        ",0]"
    ).eqNullSafe(2)
    return text.rlike(_ONLY_JSON_TOKENS) & is_single_value


def is_json_object(text: ColumnOrName) -> Column:
    return as_column(text).rlike(r"\A\s*\{") & (
        _is_simple_json(text) | _is_valid_json(text)
    )


def _escape_numbers(document: ColumnOrName) -> Column:
    """Escape numbers as marked strings. Simple JSON is unchanged; invalid JSON yields null."""
    escaped = regexp_replace(
        document, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    return when(_is_simple_json(document), as_column(document)).when(
        _is_valid_json(document), escaped
    )


def _unescape_numbers(value: Column) -> Column:
    return regexp_replace(
        value, f'"?{_NUMBER_MARKER}([0-9eE.+-]+){_NUMBER_MARKER}"?', "$1"
    )


def _extract_field(escaped: Column, path: str) -> Column:
    return _unescape_numbers(get_json_object(escaped, f"$.{path}"))


def json_field(document: ColumnOrName, path: str) -> Column:
    """Extract `path` (e.g. 'identity[0].type') as a string, using the first of duplicate keys."""
    return _extract_field(_escape_numbers(document), path)


def json_fields(document: ColumnOrName, **paths: str) -> list[Column]:
    """Extract fields aliased by keyword. In a single `select`, the document is validated once."""
    escaped = _escape_numbers(document)
    return [_extract_field(escaped, path).alias(name) for name, path in paths.items()]


def sparse_json_field(document: ColumnOrName, path: str) -> Column:
    """Like `json_field`, but skip parsing documents that can't contain the key, even escaped."""
    document = as_column(document)
    may_contain_key = document.contains(path.rpartition(".")[2]) | document.contains(
        "\\u"
    )
    return when(may_contain_key, json_field(document, path))


def first_element(json_list: ColumnOrName) -> Column:
    """Return a JSON array's first element. A path lookup would turn null into the string 'null'."""
    return _unescape_numbers(
        get(from_json(_escape_numbers(json_list), "array<string>"), 0)
    )


def decimal_number(text: ColumnOrName) -> Column:
    """Parse `text` as a double, or return null if it is not a decimal number."""
    text = as_column(text)
    return regexp_extract(text, _DECIMAL_NUMBER, 0).try_cast("double")
