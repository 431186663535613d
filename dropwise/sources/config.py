"""Job configuration: sources, their schema documents, and validation.

A job configuration lists sources. Each names a literal path matcher, a file format
(``delimited`` or ``json``), a field delimiter (a Java regular expression), an input schema
that names fields by position, an optional output schema (defaults to the input schema)
and an output table. A schema document is a flat JSON object of column name to type name,
in column order.

The configuration is small and fixed in size, and every plan needs it, so it is collected
to the driver once (behind a row limit), parsed, and validated before any data is read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dropwise.functions.conversions import resolve_type

FORMATS = ("delimited", "json")
MAX_CONFIG_ROWS = 10_000

PROBLEM_CODES = ("missing_schema", "bad_schema", "unknown_type", "bad_format",
                 "bad_delimiter", "input_only_column")


class ConfigError(ValueError):
    """Raised when a job is started with an invalid source or schema."""


@dataclass(frozen=True)
class SchemaColumn:
    name: str
    type_name: str
    spark_type: T.DataType | None


@dataclass(frozen=True)
class TableSchema:
    path: str
    columns: tuple[SchemaColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> SchemaColumn | None:
        for c in self.columns:
            if c.name == name:
                return c
        return None

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type or T.StringType()) for c in self.columns])


def parse_schema_body(body: str | None) -> list[tuple[str, str]] | None:
    """Columns of a schema document in written order, or None when it is not a flat JSON
    object of text values with at least one column."""
    if body is None:
        return None
    try:
        pairs = json.loads(body, object_pairs_hook=tuple)  # arrays stay lists
    except ValueError:
        return None
    if not isinstance(pairs, tuple) or not pairs:
        return None
    ordered: dict[str, str] = {}
    for key, value in pairs:
        if not isinstance(value, str):
            return None
        ordered[key] = value
    return list(ordered.items())


@dataclass(frozen=True)
class Source:
    key: str
    name: str
    matcher: str
    delimiter: str | None
    file_format: str
    input_schema_path: str
    output_schema_path: str | None
    table: str
    input_schema: TableSchema | None = None
    output_schema: TableSchema | None = None
    problems: tuple[str, ...] = field(default=())

    @property
    def valid(self) -> bool:
        return not self.problems

    @property
    def is_json(self) -> bool:
        return self.file_format == "json"

    @property
    def input_names(self) -> list[str]:
        return self.input_schema.names


@dataclass(frozen=True)
class JobConfig:
    sources: tuple[Source, ...]
    schemas: dict

    def source(self, key: str) -> Source:
        for s in self.sources:
            if s.key == key:
                return s
        raise KeyError(key)

    def require_valid(self) -> "JobConfig":
        bad = {s.key: list(s.problems) for s in self.sources if s.problems}
        if bad:
            raise ConfigError(f"invalid sources, refusing to start: {bad}")
        return self

    def only(self, *keys: str) -> "JobConfig":
        return JobConfig(tuple(s for s in self.sources if s.key in keys), self.schemas)

    def routes_frame(self, spark: SparkSession) -> DataFrame:
        """A small DataFrame of (source_key, pattern_matcher, output_table)."""
        rows = [(s.key, s.matcher, s.table) for s in self.sources]
        return spark.createDataFrame(rows, "source_key string, pattern_matcher string, output_table string")


def _delimiter_problem(spark: SparkSession | None, delimiter: str | None) -> bool:
    """True when a delimiter is NULL, not a valid Java regex, or matches the empty string."""
    if delimiter is None:
        return True
    if spark is None:
        import re
        try:
            return re.fullmatch(delimiter, "") is not None
        except re.error:
            return True
    pattern_cls = spark.sparkContext._jvm.java.util.regex.Pattern
    try:
        pattern = pattern_cls.compile(delimiter)
    except Exception:
        return True
    return bool(pattern.matcher("").matches())


def build_config(rows: list[dict], schema_docs: dict[str, str], spark: SparkSession | None = None) -> JobConfig:
    """Parse and validate configuration rows against schema documents.

    ``rows`` hold source_key, name, pattern_matcher, delimiter, file_format,
    input_schema_path, output_schema_path and output_table.
    """
    schemas: dict[str, TableSchema | None] = {}
    for path, body in schema_docs.items():
        cols = parse_schema_body(body)
        schemas[path] = None if cols is None else TableSchema(
            path, tuple(SchemaColumn(n, t, resolve_type(t)) for n, t in cols))
    sources = []
    for r in rows:
        problems = set()
        in_path = r["input_schema_path"]
        out_path = in_path if r.get("output_schema_path") is None else r["output_schema_path"]
        docs = []
        for p in (in_path, out_path):
            if p not in schema_docs:
                problems.add("missing_schema")
            elif schemas[p] is None:
                problems.add("bad_schema")
            else:
                docs.append(schemas[p])
        for doc in docs:
            if any(c.spark_type is None for c in doc.columns):
                problems.add("unknown_type")
        fmt = r["file_format"]
        if fmt not in FORMATS:
            problems.add("bad_format")
        if fmt == "delimited" and _delimiter_problem(spark, r.get("delimiter")):
            problems.add("bad_delimiter")
        in_schema = schemas.get(in_path) if in_path in schema_docs else None
        out_schema = schemas.get(out_path) if out_path in schema_docs else None
        if in_schema is not None and out_schema is not None:
            out_names = set(out_schema.names)
            if any(n not in out_names for n in in_schema.names):
                problems.add("input_only_column")
        sources.append(Source(
            key=r["source_key"], name=r["name"], matcher=r["pattern_matcher"],
            delimiter=r.get("delimiter"), file_format=fmt, input_schema_path=in_path,
            output_schema_path=r.get("output_schema_path"), table=r["output_table"],
            input_schema=in_schema, output_schema=out_schema,
            problems=tuple(sorted(problems))))
    return JobConfig(tuple(sources), schemas)


def _collect_bounded(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ConfigError(f"{what} holds more than {MAX_CONFIG_ROWS} rows; it is configuration, not data")
    return rows


def load_config(spark: SparkSession, source_configs: DataFrame, schema_docs: DataFrame,
                require_valid: bool = True) -> JobConfig:
    """Load the job configuration from its two tables (bounded in size)."""
    cfg_rows = [r.asDict() for r in _collect_bounded(source_configs, "source_configs")]
    docs = {r["schema_path"]: r["body"] for r in _collect_bounded(schema_docs.select("schema_path", "body"), "schema_docs")}
    cfg = build_config(cfg_rows, docs, spark)
    return cfg.require_valid() if require_valid else cfg


def config_from_mapping(mapping: dict, schema_docs: dict[str, str], spark: SparkSession | None = None) -> JobConfig:
    """Build a configuration from a JSON job file: a map of source key to an object with
    name, patternMatcher, delimiter, inputSchemaPath, outputSchemaPath, outputTableName and
    an optional format."""
    rows = []
    for key, spec in mapping.items():
        rows.append({
            "source_key": key, "name": spec.get("name", key),
            "pattern_matcher": spec.get("patternMatcher", ""),
            "delimiter": spec.get("delimiter"), "file_format": spec.get("format", "delimited"),
            "input_schema_path": spec["inputSchemaPath"],
            "output_schema_path": spec.get("outputSchemaPath"),
            "output_table": spec.get("outputTableName") or spec.get("outputBqTableName", ""),
        })
    return build_config(rows, schema_docs, spark)
