"""Strict JSON helpers built on ``from_json``.

Spark's JSON reader differs in three ways that matter here: it accepts single-quoted strings
and NaN unless told otherwise, it ignores text after the first complete value, and it rewrites
numbers (``1.50`` reads as ``1.5``). ``parse_strict`` and ``is_object`` close the first two
gaps, ``numbers_as_written`` and ``member`` the third, also inside objects and arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Reader options for RFC 8259 JSON: no single quotes, no NaN/Infinity, no comments.
STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# White space that may stand around a JSON value.
WHITE_SPACE = " \t\r\n"
# One object with a single closing brace: an object that was read can only end there.
FLAT_SHAPE = r"^[ \t\r\n]*+\{[^}]*+\}[ \t\r\n]*+$"

# A number outside strings, with all that stands between it and the number before.
NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Numbers that the reader may write in another way: all but whole numbers and short decimals without a
# last zero. Inside strings it may find some too.
REWRITTEN = (r"[:,\[][ \t\r\n]*+(?!(?:0|-?[1-9][0-9]*+|-?[1-9][0-9]{0,5}\.(?:0|[0-9]{0,4}[1-9]))(?![0-9.eE+-]))-?[0-9]")
# What the reader's own numbers look like.
READ_NUMBER = r'^"?-?(?:[0-9.]+(?:E-?[0-9]+)?|Infinity)"?$'
# An object or array that may hold numbers.
READ_CONTAINER = r"^[\[{][\s\S]*[0-9][\s\S]*[\]}]$"
# Stands before numbers that were put in quotes: a private-use character, so no text's own.
MARK = "\ue0f1"


def with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_strict(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` with ``schema`` plus a corrupt-record field (see ``is_object``)."""
    return F.from_json(text, with_corrupt(schema), STRICT_OPTIONS)


def is_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON object; ``parsed`` comes from ``parse_strict``.

    Text after the object breaks an array or an object around it: what closes the one early
    can't close the other.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    bare = F.trim(text, F.lit(WHITE_SPACE))
    ends = text.rlike(FLAT_SHAPE) | (bare.startswith("{") & bare.endswith("}") & F.coalesce(in_array, F.lit(False)) & in_object)
    return text.isNotNull() & parsed.isNotNull() & parsed.getField(CORRUPT).isNull() & ends


def _at(parsed: Column, path: tuple[str, ...]) -> Column:
    for name in path:
        parsed = parsed.getField(name)
    return parsed


def numbers_as_written(text: Column, schema: T.StructType, parsed: Column, *paths: tuple[str, ...]) -> Column:
    """``text`` parsed once more with its numbers in quotes and marked, where a member at one of ``paths``
    is or holds a number that the reader may have rewritten; NULL elsewhere."""
    number = F.lit(False)
    for path in paths:
        number = number | F.coalesce(_at(parsed, path).rlike(f"{READ_NUMBER}|{READ_CONTAINER}"), F.lit(False))
    quoted = F.regexp_replace(text, NUMBER, f'$1"{MARK}$2"')
    return F.when(parsed.isNotNull() & text.rlike(REWRITTEN) & number & ~text.contains(MARK), F.from_json(quoted, schema, STRICT_OPTIONS))


def member(parsed: Column, written: Column, *path: str) -> Column:
    """The text of a member: numbers as written, objects and arrays as compact JSON."""
    plain = _at(parsed, path)
    unmarked = F.regexp_replace(_at(written, path), f'"{MARK}([^"]*)"|^{MARK}', "$1")
    return F.when(written.isNotNull() & plain.rlike(f"{READ_NUMBER}|{READ_CONTAINER}"), F.coalesce(unmarked, plain)).otherwise(plain)


def string_schema(names: list[str]) -> T.StructType:
    """A struct of text fields: JSON strings give their decoded text, numbers and booleans
    their JSON text, objects and arrays their compact JSON text."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def is_container(text: Column, json_path: str, value: Column) -> Column:
    """True when the member at ``json_path`` of ``text`` is a JSON object or array.

    ``value`` is the member as read into a text field. Only values that start like a
    container are checked a second time, through the VARIANT parser.
    """
    looks = value.startswith("{") | value.startswith("[")
    member = F.try_variant_get(F.try_parse_json(text), json_path, "variant")
    kind = F.schema_of_variant(member)
    return F.when(looks, F.coalesce(kind.rlike("^(OBJECT|ARRAY)"), F.lit(False))).otherwise(F.lit(False))
