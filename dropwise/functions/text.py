"""Text helpers: Java-regex field splitting and glob patterns over object paths."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that turn a notice path into a pattern over stored object paths.
GLOB_CHARS = r"[*?\[]"


def split_fields(line: Column, delimiter: str) -> Column:
    """Split ``line`` at every non-overlapping match of the Java regex ``delimiter``,
    then drop all trailing empty fields; an empty line has one empty field.

    Quotes, escapes and padding get no special treatment: ``1,a,`` gives ``[1, a]``,
    ``,,`` gives ``[]`` and ``1,"a,b",x`` gives ``[1, "a, b", x]``.
    """
    return drop_trailing_empty(line, F.split(line, delimiter, -1))


def drop_trailing_empty(line: Column, parts: Column) -> Column:
    """``parts`` without its trailing empty strings; ``[""]`` for an empty line.

    Callers that split once and refer to the parts several times should project the
    split into its own column first, so it is evaluated once per line."""
    last = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    keep = F.coalesce(last, F.lit(0))
    return (F.when(line == "", F.array(F.lit("")))
            .when(F.try_element_at(parts, F.lit(-1)) != "", parts)
            .otherwise(F.slice(parts, 1, keep)))


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with new columns that a later filter on them does not compute again.

    Spark moves a filter below the projection before it and repeats the projection's
    expressions there, which multiplies costly ones. It does not move a filter below a
    generator, so the columns come from one that gives a single row."""
    made = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(made)))


def has_glob(path: Column) -> Column:
    return path.rlike(GLOB_CHARS)


_REGEX_META = set("\\.^$|?*+()[]{}")


def glob_to_regex(pattern: str) -> str:
    """Translate a glob into an anchored Java regex over object paths.

    ``*`` is any run and ``?`` any one character, neither crossing ``/``; ``[...]`` is a
    character class (``[!...]`` or ``[^...]`` negated) that never matches ``/``. An
    unclosed ``[`` is a literal bracket.
    """
    out = ["^"]
    i, n = 0, len(pattern)
    while i < n:
        c = pattern[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = i + 1
            if j < n and pattern[j] in "!^":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 1
            if j >= n:
                out.append("\\[")
            else:
                body = pattern[i + 1:j]
                negate = body[:1] in ("!", "^")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[").replace("&", "\\&")
                out.append("[" + ("^" if negate else "") + body + "&&[^/]]")
                i = j
        elif c in _REGEX_META:
            out.append("\\" + c)
        else:
            out.append(c)
        i += 1
    out.append("$")
    return "".join(out)


def glob_literal_dir(pattern: str) -> str:
    """The literal folder prefix of a glob: text up to the last ``/`` before its first
    wildcard character (empty when the wildcard sits in the first segment)."""
    first = min([k for k in (pattern.find("*"), pattern.find("?"), pattern.find("[")) if k >= 0],
                default=len(pattern))
    cut = pattern.rfind("/", 0, first)
    return pattern[:cut + 1] if cut >= 0 else ""


@F.pandas_udf(T.StructType([T.StructField("regex", T.StringType()),
                            T.StructField("literal_dir", T.StringType())]))
def glob_parts(patterns: pd.Series) -> pd.DataFrame:
    """Arrow-batched translation of glob paths: anchored regex and literal folder prefix."""
    return pd.DataFrame({
        "regex": [glob_to_regex(p) for p in patterns],
        "literal_dir": [glob_literal_dir(p) for p in patterns],
    })


def path_depth(path: Column) -> Column:
    """Number of ``/`` in a path; globs never match across ``/`` so depths must agree."""
    return F.length(path) - F.length(F.regexp_replace(path, "/", ""))


def folder_prefixes(path: Column) -> Column:
    """Every folder prefix of a path, from ``""`` to its parent folder (``a/``, ``a/b/``...)."""
    parts = F.split(path, "/", -1)
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda k: F.when(k == 0, F.lit("")).otherwise(
            F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))),
    )
