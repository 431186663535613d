"""From lines to rows: split, bind to the input schema, parse JSON, conform to the
output schema. Each source's delimiter and schemas become literal expressions, so a
regular expression is compiled once per task, not per row.

Lines of several sources are handled in one projection (a CASE on ``source_key``), so
one scan of the routed lines serves every source. The uniform result carries ``values``,
the bound input columns as text in input-schema order, and ``reason``, NULL for an
accepted line or ``short_row``, ``bad_json`` or ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.functions.conversions import conversion_failed, convert
from dropwise.functions.jsontext import is_object, member, numbers_as_written, parse_strict, string_schema
from dropwise.functions.text import computed_once, drop_trailing_empty
from dropwise.sources.config import Source

SHORT_ROW, BAD_JSON, BAD_VALUE = "short_row", "bad_json", "bad_value"


def split_delimited(lines: DataFrame, delimiter: str, line: str = "line") -> DataFrame:
    """Add ``fields`` (split on the Java regex, trailing empty fields dropped) and
    ``n_fields``."""
    return (lines.withColumn("_parts", F.split(F.col(line), delimiter, -1))
            .withColumn("fields", drop_trailing_empty(F.col(line), F.col("_parts")))
            .withColumn("n_fields", F.size("fields")).drop("_parts"))


def bind_fields(fields: Column, names: list[str]) -> list[Column]:
    """Field i of ``fields`` as column i of the schema; extra fields are ignored."""
    return [fields.getItem(i).alias(n) for i, n in enumerate(names)]


def json_columns(lines: DataFrame, names: list[str], line: str = "line") -> DataFrame:
    """Parse JSON-lines objects into text columns named by the schema, plus ``bad_json``.

    A line is good when its whole text is one strict JSON object. Each column takes the
    top-level member of exactly that name: a string gives its decoded text, a number its
    JSON text, true/false that word, an object or array its compact JSON text; absent or
    null gives NULL; if a name repeats, the last wins. Bad lines have all columns NULL.
    """
    parsed = parse_strict(F.col(line), string_schema(names))
    df = computed_once(lines, _j=parsed)
    written = numbers_as_written(F.col(line), string_schema(names), F.col("_j"), *[(n,) for n in names])
    df = computed_once(df, _w=written, bad_json=~is_object(F.col(line), F.col("_j")))
    cols = [F.when(~F.col("bad_json"), member(F.col("_j"), F.col("_w"), n)).alias(n) for n in names]
    return df.select(*[c for c in lines.columns], *cols, "bad_json")


def _chain(pairs: list[tuple[Column, Column]]) -> Column:
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None)


def bind_lines(lines: DataFrame, sources: list[Source], line: str = "line", keep_empty: bool = False) -> DataFrame:
    """Bind routed lines (with ``source_key``) to their source's input schema.

    Adds ``fields`` (the split fields for delimited sources, NULL for json), ``n_fields``,
    ``values`` (bound input columns as text) and ``reason`` (``short_row`` for fewer
    fields than input columns, ``bad_json`` for a json line that is not one object).
    ``keep_empty`` keeps empty fields at the end of a line instead of dropping them.
    """
    key = F.col("source_key")
    src = F.col(line)
    df = lines
    fields_pairs, values_pairs, reason_pairs = [], [], []
    for i, s in enumerate(sources):
        cond = key == F.lit(s.key)
        names = s.input_names
        if s.is_json:
            jcol = f"_json{i}"
            df = computed_once(df, **{jcol: F.when(cond, parse_strict(src, string_schema(names)))})
            wcol = f"{jcol}_written"
            df = computed_once(df, **{wcol: numbers_as_written(src, string_schema(names), F.col(jcol), *[(n,) for n in names]),
                                      f"{jcol}_good": F.when(cond, is_object(src, F.col(jcol)))})
            good = F.col(f"{jcol}_good")
            values_pairs.append((cond, F.when(good, F.array(*[member(F.col(jcol), F.col(wcol), n) for n in names]))))
            reason_pairs.append((cond, F.when(~good, F.lit(BAD_JSON))))
        else:
            fields_pairs.append((cond, F.split(src, s.delimiter, -1)))
    df = df.withColumn("_parts", _chain(fields_pairs).cast(T.ArrayType(T.StringType())))
    df = df.withColumn("fields", F.col("_parts") if keep_empty else F.when(F.col("_parts").isNotNull(), drop_trailing_empty(src, F.col("_parts"))))
    df = df.drop("_parts")
    df = df.withColumn("n_fields", F.when(F.col("fields").isNotNull(), F.size("fields")))
    for s in sources:
        if not s.is_json:
            k = len(s.input_names)
            cond = key == F.lit(s.key)
            values_pairs.append((cond, F.when(F.col("n_fields") >= k, F.slice("fields", 1, k))))
            reason_pairs.append((cond, F.when(F.col("n_fields") < k, F.lit(SHORT_ROW))))
    df = df.withColumn("values", _chain(values_pairs).cast(T.ArrayType(T.StringType())))
    df = df.withColumn("reason", _chain(reason_pairs).cast("string"))
    return df.drop(*[c for c in df.columns if c.startswith("_json")])


def typed_columns(source: Source, values: Column) -> list[tuple[str, T.DataType, Column | None]]:
    """(name, type, bound text) per output column; text is None for output-only columns."""
    idx = {n: i for i, n in enumerate(source.input_names)}
    out = []
    for c in source.output_schema.columns:
        text = F.get(values, F.lit(idx[c.name])) if c.name in idx else None
        out.append((c.name, c.spark_type, text))
    return out


def value_failed(source: Source, values: Column) -> Column:
    """True when any bound value of a typed output column fails conversion."""
    checks = [conversion_failed(text, dt) for _, dt, text in typed_columns(source, values)
              if text is not None and not isinstance(dt, T.StringType)]
    expr = F.lit(False)
    for c in checks:
        expr = expr | F.coalesce(c, F.lit(False))
    return expr


def conform_lines(bound: DataFrame, sources: list[Source]) -> DataFrame:
    """Mark bound lines whose values fail conversion to the output types (``bad_value``);
    short rows and bad JSON keep their earlier reason."""
    key = F.col("source_key")
    df = bound
    # One column per source keeps each generated method small enough for the JIT.
    names = []
    for i, s in enumerate(sources):
        df = df.withColumn(f"_bad{i}", F.when(key == F.lit(s.key), value_failed(s, F.col("values"))))
        names.append(f"_bad{i}")
    bad = F.coalesce(*[F.col(n) for n in names], F.lit(False)) if names else F.lit(False)
    reason = F.coalesce(F.col("_reason"), F.when(bad, F.lit(BAD_VALUE)))
    return computed_once(df.withColumnRenamed("reason", "_reason"), reason=reason).drop("_reason", *names)


def output_row(source: Source, values: Column | None = None) -> list[Column]:
    """The output schema's columns, in its order: converted values, NULL for columns the
    input lacks."""
    values = F.col("values") if values is None else values
    cols = []
    for name, dt, text in typed_columns(source, values):
        cols.append((convert(text, dt) if text is not None else F.lit(None)).cast(dt).alias(name))
    return cols
