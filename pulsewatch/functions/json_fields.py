"""Reading untrusted JSON payloads with Spark's VARIANT type.

A payload is parsed once with ``try_parse_json`` and its fields of interest are
taken out together.  Each is then read as its JSON text (``to_json`` of the
VARIANT field, NULL when the field is absent), so its JSON type stays visible
(a string ``"0"`` is not the number ``0``) and every rule below is a cheap
string test on that text.
All helpers return SQL expression text for ``F.expr``.
"""

from __future__ import annotations

# Extended ISO-8601 date and time: date, ``T``, time with seconds, optional
# fraction, optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset (none means UTC).
ISO_8601_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# How such a text ends if it names its offset.
OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

# Text that reads as a number after trimming: decimal or exponent notation,
# or an infinity; NaN is not a number here.
NUMERIC_TEXT_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*$"

# The same, also accepting NaN text (for grading payloads before validation).
NUMERIC_OR_NAN_TEXT_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*$"

# JSON object text: first non-blank character is an opening brace.
OBJECT_TEXT_PATTERN = r"^[ \t\r\n]*\{"


def sql_literal(text: str) -> str:
    """Quote text as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fields(variant: str, names: list[str]) -> str:
    """The named fields of a payload as a struct of VARIANTs; absent ones are NULL."""
    return f"try_variant_get({variant}, '$', 'struct<{', '.join(f'{n}: variant' for n in names)}>')"


def json_text(field: str) -> str:
    """The JSON text of a VARIANT; NULL when absent, ``null`` for JSON null."""
    return f"to_json({field})"


def plain_text(field: str) -> str:
    """A VARIANT as text (JSON strings unescaped, other scalars printed)."""
    return f"try_variant_get({field}, '$', 'string')"


def is_json_number(j: str) -> str:
    """Of all JSON texts only numbers start with a minus or a digit."""
    return f"({j} >= '-' AND {j} < ':')"


def is_falsy(j: str) -> str:
    """Python-style emptiness from JSON text: absent, null, "", 0, false, [] or {}."""
    return (f"({j} IS NULL OR find_in_set({j}, 'null,\"\",false,[],{{}}') > 0 "
            f"OR ({is_json_number(j)} AND try_cast({j} AS DOUBLE) = 0))")


def is_absent_or_null(j: str) -> str:
    return f"({j} IS NULL OR {j} = 'null')"


def is_json_string(j: str) -> str:
    return f"({j} LIKE '\"%')"


def nonempty_string(j: str, s: str) -> str:
    """The field text when it is a non-empty JSON string, else NULL (no trimming)."""
    return f"CASE WHEN {is_json_string(j)} AND {j} != '\"\"' THEN {s} END"


def iso_timestamp(j: str, s: str) -> str:
    """A JSON string field parsed as an extended ISO-8601 instant, NULL when not possible.

    A time without an offset is UTC, whatever the session's time zone.
    """
    zone = f"CASE WHEN {s} RLIKE {sql_literal(OFFSET_PATTERN)} THEN '' ELSE 'Z' END"
    return (f"CASE WHEN {is_json_string(j)} AND {s} RLIKE {sql_literal(ISO_8601_PATTERN)} "
            f"THEN try_cast(concat({s}, {zone}) AS TIMESTAMP) END")


def numeric_value(j: str, s: str, allow_nan: bool = False) -> str:
    """A JSON number, or text reading as a number, as DOUBLE; NULL otherwise.

    Booleans, arrays, objects and null give NULL; NaN text gives NULL unless
    ``allow_nan``.
    """
    pattern = NUMERIC_OR_NAN_TEXT_PATTERN if allow_nan else NUMERIC_TEXT_PATTERN
    return (f"CASE WHEN {is_json_string(j)} THEN "
            f"CASE WHEN {s} RLIKE {sql_literal(pattern)} THEN try_cast(trim({s}) AS DOUBLE) END "
            f"WHEN {is_json_number(j)} THEN try_cast({j} AS DOUBLE) END")
