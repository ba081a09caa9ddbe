"""Strict validation of JSON text without a schema."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    when,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SPACE = r"[ \t\n\r]*+"
_STRINGS_AND_BRACKETS = re.compile(
    r'"[^"\\]*(?:\\.[^"\\]*)*"?|[][{}]|[^][{}"]+', re.DOTALL
)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object, of any depth and size.

    Spark's parser rejects very deep nesting and very long numbers or keys, so the few objects
    it rejects fall back to a Python UDF. No other text leaves the JVM.
    """
    starts_with_brace = text.rlike(rf"\A{_SPACE}\{{")
    is_parsable = _is_parsable_by_spark(text)
    fallback_result = arrow_udf(_is_well_formed_batch, "boolean")(
        when(starts_with_brace & ~is_parsable, text)
    )
    return coalesce(starts_with_brace & (is_parsable | fallback_result), lit(False))


def _is_parsable_by_spark(text: Column) -> Column:
    """Check whether Spark parses the entire text as a single JSON value.

    Spark's JSON functions stop after the first value and ignore trailing content. The text is
    therefore parsed as the first element of an array, followed by its own digest as a sentinel.
    The text cannot contain that digest, so finding it at index 1 rules out trailing content.
    """
    digest = md5(text)
    elements = from_json(
        concat(lit("["), text, lit(',"'), digest, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return get(elements, 1).eqNullSafe(digest)


def _is_well_formed_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text is not None and is_well_formed(text) for text in texts.to_pylist()],
        pa.bool_(),
    )


def is_well_formed(text: str) -> bool:
    """Check whether the text is strict JSON. Each container is validated as it closes, then replaced with 0."""
    # Parsing numbers with `len` accepts any length. NaN and Infinity are not JSON, and `int` rejects them.
    validate = json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=int
    ).decode
    stack = [[]]
    try:
        for token in _STRINGS_AND_BRACKETS.findall(text):
            if token in ("{", "["):
                stack.append([])
            stack[-1].append(token)
            if token in ("}", "]"):
                validate("".join(stack.pop()))
                stack[-1].append(" 0 ")
        (root_tokens,) = stack
        validate("".join(root_tokens))
    except ValueError:
        return False
    return True


def is_empty_json_object(text: Column) -> Column:
    return text.rlike(rf"\A{_SPACE}\{{{_SPACE}\}}{_SPACE}\z")
