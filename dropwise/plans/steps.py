"""One job per pipeline step, run over the whole landing zone, so each step can be
checked and profiled on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.functions.conversions import conversion_failed, convert, spark_type_expr
from dropwise.functions.jsontext import is_object, parse_strict
from dropwise.operators.lines import join_lines, object_lines_as_read
from dropwise.operators.paths import OK, extract_object_path
from dropwise.operators.resolve import FILE, match_objects
from dropwise.operators.routing import filter_paths, route
from dropwise.operators.rows import bind_fields, json_columns, split_delimited
from dropwise.plans.landing import Landing
from dropwise.sources.config import Source


def object_paths(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Each notice's object path and status (ok or bad_notification), one row per delivery."""
    n = Landing.from_dir(spark, tables_dir).notices
    return extract_object_path(n, prefix).select("message_id", "path", "status")


def _ok_paths(landing: Landing) -> DataFrame:
    return (extract_object_path(landing.notices).filter(F.col("status") == OK)
            .select("message_id", "publish_time", "attributes", "path"))


def source_paths(spark: SparkSession, tables_dir: str, source_key: str = "COMPANY_FEED") -> DataFrame:
    """Delivered paths that contain one source's matcher."""
    landing = Landing.from_dir(spark, tables_dir)
    matcher = landing.config().source(source_key).matcher
    return filter_paths(_ok_paths(landing), matcher).select("message_id", "path")


def routed_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery paired with every source whose matcher its path contains."""
    landing = Landing.from_dir(spark, tables_dir)
    routes = landing.source_configs.select("source_key", "pattern_matcher")
    return route(_ok_paths(landing), routes).select("message_id", "path", "source_key")


def matched_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered path expanded into the stored objects it names (or missing)."""
    landing = Landing.from_dir(spark, tables_dir)
    m = match_objects(_ok_paths(landing), landing.store.catalog())
    return m.select("message_id", "path", "object_path", "status")


def delivered_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every object named by each delivery, once per delivery."""
    landing = Landing.from_dir(spark, tables_dir)
    cat = landing.store.catalog()
    files = match_objects(_ok_paths(landing), cat).filter(F.col("status") == FILE)
    # Rank each needed object's lines once, then fan out to its deliveries.
    ranked = object_lines_as_read(files, landing.store.lines, cat)
    per_delivery = files.select("message_id", "object_path")
    out = join_lines(ranked, per_delivery, cat)
    return out.select("message_id", "object_path", "position", "line")


def lines_by_source(landing: Landing, sources: list[Source]) -> DataFrame:
    """Every line of object_lines, each once, paired with each given source whose
    matcher its object path contains (a broadcast of the bounded source list)."""
    routes = landing.spark.createDataFrame([(s.key, s.matcher) for s in sources],
                                           "source_key string, pattern_matcher string")
    return route(landing.store.lines, routes, path="object_path")


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every routed line split on its delimited source's pattern."""
    landing = Landing.from_dir(spark, tables_dir)
    delimited = [s for s in landing.config().sources if not s.is_json]
    routed = lines_by_source(landing, delimited)
    parts = []
    for s in delimited:
        one = routed.filter(F.col("source_key") == s.key)
        parts.append(split_delimited(one, s.delimiter))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_key", "object_path", "line_no", "fields", F.col("n_fields").cast("int"))


def bound_rows(spark: SparkSession, tables_dir: str, source_key: str = "PERSON_FEED") -> DataFrame:
    """One source's lines bound by position to its input schema (short lines left out)."""
    landing = Landing.from_dir(spark, tables_dir)
    s = landing.config().source(source_key)
    lines = lines_by_source(landing, [s])
    split = split_delimited(lines, s.delimiter)
    k = len(s.input_names)
    return split.filter(F.col("n_fields") >= k).select("object_path", "line_no", *bind_fields(F.col("fields"), s.input_names))


def json_rows(spark: SparkSession, tables_dir: str, source_key: str = "DEVICE_FEED") -> DataFrame:
    """A json source's lines parsed into its input columns as text, with ``bad_json``."""
    landing = Landing.from_dir(spark, tables_dir)
    s = landing.config().source(source_key)
    lines = lines_by_source(landing, [s])
    return json_columns(lines, s.input_names).select("object_path", "line_no", *s.input_names, "bad_json")


def conformed_rows(spark: SparkSession, tables_dir: str, source_key: str = "LEDGER_FEED") -> DataFrame:
    """A delimited source's bound rows converted to its output schema, with ``bad_value``
    when any value fails (that column is then NULL)."""
    landing = Landing.from_dir(spark, tables_dir)
    s = landing.config().source(source_key)
    lines = lines_by_source(landing, [s])
    split = split_delimited(lines, s.delimiter)
    k = len(s.input_names)
    bound = split.filter(F.col("n_fields") >= k).select(
        "object_path", "line_no", *bind_fields(F.col("fields"), s.input_names))
    out_cols, fails = [], F.lit(False)
    for c in s.output_schema.columns:
        if c.name in s.input_names:
            out_cols.append(convert(F.col(c.name), c.spark_type).cast(c.spark_type).alias(c.name))
            fails = fails | conversion_failed(F.col(c.name), c.spark_type)
        else:
            out_cols.append(F.lit(None).cast(c.spark_type).alias(c.name))
    return bound.select("object_path", "line_no", *out_cols, fails.alias("bad_value"))


def schema_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every schema document as its ordered column list with resolved Spark types.

    Columns keep the order written in the document. A body that is not a flat JSON
    object of text values gives no rows.
    """
    docs = spark.read.parquet(f"{tables_dir}/schema_docs.parquet")
    m = F.from_json(F.col("body"), T.MapType(T.StringType(), T.VariantType()),
                    {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = parse_strict(F.col("body"), T.StructType([]))
    flat = docs.withColumn("_m", m).filter(
        is_object(F.col("body"), parsed) & (F.size("_m") > 0)
        & F.forall(F.map_values("_m"), lambda v: F.schema_of_variant(v) == "STRING"))
    ex = flat.select("schema_path", F.posexplode(F.map_entries("_m")).alias("_pos", "_e"))
    return ex.select(
        "schema_path", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_e.key").alias("column_name"), F.col("_e.value").cast("string").alias("type_name"),
    ).withColumn("spark_type", spark_type_expr(F.col("type_name")))


def config_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's configuration problems (sorted codes) and whether it is valid."""
    landing = Landing.from_dir(spark, tables_dir)
    cfg = landing.config(require_valid=False)
    rows = [(s.key, not s.problems, sorted(set(s.problems))) for s in cfg.sources]
    return spark.createDataFrame(rows, "source_key string, valid boolean, problems array<string>")
