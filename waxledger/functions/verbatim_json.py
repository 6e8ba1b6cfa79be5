"""Preserve JSON values that Spark's parsers would reject or alter.

The parsers reject nesting of about a thousand levels, numbers of about a thousand digits, and
duplicate keys in a variant. They also round long numbers and lose unpaired surrogates. The rare
text that contains such a value is rewritten in Python, with the value wrapped in a string that
``unwrap_values`` later restores.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_DOWN, Context

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_replace, replace, to_json, when

# A Unicode noncharacter (reserved for internal use) and the escape sequences built on it.
_ESCAPE_CHAR = "\ufdd0"
WRAPPER_PREFIX = f"{_ESCAPE_CHAR}v"
_ESCAPES = {
    _ESCAPE_CHAR: f"{_ESCAPE_CHAR}m",
    '"': f"{_ESCAPE_CHAR}q",
    "\\": f"{_ESCAPE_CHAR}b",
}

_MAX_DEPTH = 200
_MAX_NUMBER_LENGTH = 32
_ROUNDING_CONTEXT = Context(prec=30, rounding=ROUND_DOWN, traps=[])

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_TOKEN_PATTERN = re.compile(
    rf'(?P<s>"(?:[^"\\]++|\\.)*+")|(?P<n>{_NUMBER_PATTERN})|(?P<v>true|false|null)'
    r"|[][{}:,]|(?P<x>[^ \t\n\r])"
)
_CONTAINER_PATTERN = re.compile(r"\[([snv](,[snv])*+)?\]|\{(s:[snv](,s:[snv])*+)?\}")
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")

# Matches a number that is long, has a large exponent, or has many digits before its exponent.
_LOSSY_NUMBER_PATTERN = (
    rf"[:,\[]\s*+-?+[0-9](?:[0-9.]{{{_MAX_NUMBER_LENGTH}}}|[0-9.]{{6,}}+[eE]"
    r"|[0-9.]*+[eE](?:[-+]?[0-9]{3}|\+?(?:2[3-9]|[3-9][0-9])))"
)
# Matches a JSON Unicode escape for _ESCAPE_CHAR or for an unpaired surrogate.
_LOSSY_ESCAPE_PATTERN = (
    r"\\u(?i:fdd0|d[89ab]..(?!\\ud[c-f])|d[c-f](?<![^\\]\\ud[89ab]..\\ud.))"
)


def may_be_lossy(values: Column, text: Column) -> Column:
    """Return whether Spark may have altered ``values`` when parsing them from the JSON ``text``.

    The raw text is scanned only if the parsed values show signs of a lossy conversion.
    """
    has_suspect_value = to_json(values).rlike(
        rf"[?{_ESCAPE_CHAR}]|[0-9]\.[0-9]|Infinity"
    )
    has_lossy_token = (
        text.rlike(_LOSSY_NUMBER_PATTERN)
        | text.rlike(_LOSSY_ESCAPE_PATTERN)
        | text.contains(_ESCAPE_CHAR)
    )
    return has_suspect_value & has_lossy_token


def sanitize_json(text: Column, exact_field: tuple[int, str] | None = None) -> Column:
    """Rewrite JSON so that Spark can parse it. Return null unless it is exactly one JSON value.

    Duplicate keys keep their last value. ``exact_field`` is the ``(depth, name)`` of a field whose
    numbers and strings must all round-trip unchanged.
    """

    @arrow_udf("string")
    def rewrite(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_sanitize_json_text(value.as_py() or "", exact_field) for value in texts),
            pa.string(),
        )

    return rewrite(text)


def wrap_numbers(text: Column, field: str) -> Column:
    """Wrap the numeric value of every JSON field named ``field`` to preserve its literal text."""
    return regexp_replace(
        text,
        rf'(?<!\\)("{field}"\s*:\s*)({_NUMBER_PATTERN})',
        f'$1"{WRAPPER_PREFIX}$2"',
    )


def unwrap_values(text: Column) -> Column:
    """Restore every wrapped value in JSON serialized by Spark."""
    unwrapped = regexp_replace(text, f'"{WRAPPER_PREFIX}([^"]*)"', "$1")
    for character, escape in reversed(_ESCAPES.items()):
        unwrapped = replace(unwrapped, lit(escape), lit(character))
    return when(text.contains(_ESCAPE_CHAR), unwrapped).otherwise(text)


def _sanitize_json_text(text: str, exact_field: tuple[int, str] | None) -> str | None:
    """Validate and rebuild one container at a time, avoiding recursion to support any depth."""
    exact_depth, exact_name = exact_field or (0, "")
    exact_key = [json.dumps(exact_name), ":"]
    type_stack: list[list[str]] = [[]]
    token_stack: list[list[str]] = [[]]
    for match in _TOKEN_PATTERN.finditer(text):
        token = match[0]
        token_type = match.lastgroup or token
        is_exact = (
            len(token_stack) > exact_depth
            and token_stack[exact_depth][-2:] == exact_key
        )
        if token_type in "[{":
            type_stack.append([])
            token_stack.append([])
        elif token_type in "]}":
            if not _CONTAINER_PATTERN.fullmatch(
                "".join([*type_stack.pop(), token_type])
            ):
                return None
            token_type = "v"
            token = _serialize_container(token_stack.pop())
            if len(token_stack) == _MAX_DEPTH:
                token = _wrap_value(token)
        elif token_type in "sn":
            try:
                token = _serialize_scalar(
                    token, is_exact, is_inside_wrapper=len(token_stack) > _MAX_DEPTH
                )
            except ValueError:
                return None
        type_stack[-1].append(token_type)
        token_stack[-1].append(token)
    return token_stack[0][0] if type_stack in ([["s"]], [["n"]], [["v"]]) else None


def _serialize_container(tokens: list[str]) -> str:
    if tokens[0] == "[":
        return "".join([*tokens, "]"])
    return (
        "{"
        + ",".join(map(":".join, dict(zip(tokens[1::4], tokens[3::4])).items()))
        + "}"
    )


def _serialize_scalar(token: str, is_exact: bool, is_inside_wrapper: bool) -> str:
    is_string = token.startswith('"')
    if is_string:
        normalized = json.dumps(json.loads(token), ensure_ascii=False)
        token = _SURROGATE_PATTERN.sub(
            lambda match: f"\\u{ord(match[0]):x}", normalized
        )
    if is_inside_wrapper:
        return token
    if is_exact:
        return _wrap_value(token)
    skip_rounding = is_string or len(token) <= _MAX_NUMBER_LENGTH
    return token if skip_rounding else str(_ROUNDING_CONTEXT.create_decimal(token))


def _wrap_value(text: str) -> str:
    return f'"{WRAPPER_PREFIX}{text.translate(str.maketrans(_ESCAPES))}"'
