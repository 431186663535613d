"""Schema type names and text-to-type conversion.

Schema files name column types as text. ``resolve_type`` maps a name to a Spark type;
``convert`` turns a text column into that type with fixed, documented rules, and
``conversion_failed`` tells when a non-empty value could not be converted. Everything is a
JVM expression: a regular expression decides whether the text has the allowed shape, then a
``try_cast`` does the conversion (overflow, impossible dates and the like give NULL).

Rules, after removing surrounding white space (empty text gives NULL):

* integer, int64: optional sign and ASCII digits, within 64 bits.
* numeric = decimal(38,9), decimal(p,s): optional sign, digits, optional point and digits,
  optional exponent; rounded half away from zero to s places; too many integer digits fail.
* float, float64: as decimal, plus NaN and Infinity (any case, optional sign on Infinity).
* boolean, bool: true/false, t/f, yes/no, y/n, 1/0 in any case.
* date: yyyy-mm-dd, yyyy-mm or yyyy (first day of the month or year).
* timestamp: yyyy-mm-dd, then T or a space, hh:mm[:ss[.fraction]], then Z, +hh:mm or
  -hh:mm, or nothing for UTC. datetime is the same read as a local (zone-less) timestamp.
* bytes: base64 text.
* string: kept exactly as it is, with no trimming.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted type names (case-insensitive) and the Spark type each resolves to.
SIMPLE_TYPES = {
    "string": T.StringType(),
    "integer": T.LongType(),
    "int64": T.LongType(),
    "float": T.DoubleType(),
    "float64": T.DoubleType(),
    "numeric": T.DecimalType(38, 9),
    "boolean": T.BooleanType(),
    "bool": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "datetime": T.TimestampNTZType(),
    "bytes": T.BinaryType(),
}

_DECIMAL_NAME = re.compile(r"^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$")


def resolve_type(type_name: str | None) -> T.DataType | None:
    """The Spark type for a schema type name, or None when the name is not accepted."""
    if not isinstance(type_name, str):
        return None
    name = type_name.lower()
    if name in SIMPLE_TYPES:
        return SIMPLE_TYPES[name]
    m = _DECIMAL_NAME.match(name)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        if 1 <= p <= 38 and 0 <= s <= p:
            return T.DecimalType(p, s)
    return None


def type_sql(dt: T.DataType | None) -> str | None:
    """Spark SQL name of a resolved type: STRING, BIGINT, DECIMAL(18,2), TIMESTAMP_NTZ..."""
    if dt is None:
        return None
    if isinstance(dt, T.DecimalType):
        return f"DECIMAL({dt.precision},{dt.scale})"
    return dt.simpleString().upper()


def spark_type_expr(type_name: Column) -> Column:
    """Column version of ``type_sql(resolve_type(name))`` for use over schema tables."""
    name = F.lower(type_name)
    out = F.lit(None).cast("string")
    branches = None
    for key, dt in SIMPLE_TYPES.items():
        cond = name == key
        branches = F.when(cond, F.lit(type_sql(dt))) if branches is None else branches.when(cond, F.lit(type_sql(dt)))
    p = F.regexp_extract(name, _DECIMAL_NAME.pattern, 1)
    s = F.regexp_extract(name, _DECIMAL_NAME.pattern, 2)
    pi, si = p.try_cast("int"), s.try_cast("int")
    valid_dec = name.rlike(_DECIMAL_NAME.pattern) & (pi >= 1) & (pi <= 38) & (si >= 0) & (si <= pi)
    branches = branches.when(valid_dec, F.format_string("DECIMAL(%d,%d)", pi, si))
    return branches.otherwise(out)


# Java's \s: space, tab, LF, vertical tab, form feed, CR.
_WS_CHARS = " \t\n\x0b\f\r"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_FLOAT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$|^(?i:nan|[+-]?infinity)$"
_DATE = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
# hh:mm directly followed by a zone or the end: seconds are missing.
_NO_SECONDS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(?=Z$|[+-][0-9]{2}:[0-9]{2}$|$)"
_TRUE = ["true", "t", "yes", "y", "1"]
_FALSE = ["false", "f", "no", "n", "0"]


def trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(_WS_CHARS))


def _has_zone(t: Column) -> Column:
    return t.endswith("Z") | (F.substring(t, -6, 1).isin("+", "-") & (F.substring(t, -3, 1) == ":"))


def _timestamp_text(t: Column, with_zone: bool) -> Column:
    full = F.regexp_replace(t, _NO_SECONDS, "$1:00")
    if with_zone:
        return F.when(_has_zone(t), full).otherwise(F.concat(full, F.lit("Z")))
    return F.regexp_replace(full, r"(Z|[+-][0-9]{2}:[0-9]{2})$", "")


def _convert_trimmed(t: Column, dt: T.DataType) -> Column:
    """Conversion of already-trimmed text (empty text gives NULL through the shape test)."""
    if isinstance(dt, T.LongType):
        return F.when(t.rlike(_INTEGER), t.try_cast(T.LongType()))
    if isinstance(dt, T.DecimalType):
        return F.when(t.rlike(_DECIMAL), t.try_cast(dt))
    if isinstance(dt, T.DoubleType):
        return F.when(t.rlike(_FLOAT), t.try_cast(T.DoubleType()))
    if isinstance(dt, T.BooleanType):
        low = F.lower(t)
        return F.when(low.isin(_TRUE), F.lit(True)).when(low.isin(_FALSE), F.lit(False))
    if isinstance(dt, T.DateType):
        return F.when(t.rlike(_DATE), t.try_cast(T.DateType()))
    if isinstance(dt, T.TimestampType):
        return F.when(t.rlike(_TIMESTAMP), _timestamp_text(t, True).try_cast(T.TimestampType()))
    if isinstance(dt, T.TimestampNTZType):
        return F.when(t.rlike(_TIMESTAMP), _timestamp_text(t, False).try_cast(T.TimestampNTZType()))
    if isinstance(dt, T.BinaryType):
        return F.try_to_binary(t, F.lit("base64"))
    raise ValueError(f"no conversion to {dt}")


def convert(text: Column, dt: T.DataType) -> Column:
    """Convert a text column to ``dt``; NULL for NULL, empty or unconvertible text."""
    if isinstance(dt, T.StringType):
        return text
    return _convert_trimmed(trimmed(text), dt)


def is_empty(text: Column) -> Column:
    """Text that is empty once surrounding white space is removed (converts to NULL)."""
    return text.isNotNull() & (trimmed(text) == "")


def conversion_failed(text: Column, dt: T.DataType) -> Column:
    """True when a non-empty ``text`` does not convert to ``dt`` (never for strings)."""
    if isinstance(dt, T.StringType):
        return F.lit(False)
    t = trimmed(text)
    return F.coalesce((t != "") & _convert_trimmed(t, dt).isNull(), F.lit(False))
