"""Proposing a source for objects no matcher takes, and forecasting notice volume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.functions.jsontext import is_object, parse_strict
from dropwise.functions.text import drop_trailing_empty, split_fields
from dropwise.operators.paths import OK, extract_object_path
from dropwise.operators.routing import route
from dropwise.operators.rows import value_failed
from dropwise.plans.landing import Landing
from dropwise.session import settled
from dropwise.sources.config import JobConfig, Source

MIN_SCORE = 0.5


def _members(line: F.Column) -> F.Column:
    m = F.from_json(line, T.MapType(T.StringType(), T.StringType()),
                    {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.map_keys(m)


def learn_profiles(routed_lines: DataFrame, sources: list[Source]) -> dict:
    """What each source's routed lines look like: for delimited sources the most common
    field count under the source's own delimiter; for JSON sources the member names found
    in at least half of its JSON-object lines. The lines are read once for all sources."""
    if not sources:
        return {}
    key, line = F.col("source_key"), F.col("line")
    is_json, parts = key.isin([s.key for s in sources if s.is_json]), F.lit(None).cast("array<string>")
    for s in sources:
        if not s.is_json:
            parts = F.when(key == s.key, F.split(line, s.delimiter, -1)).otherwise(parts)
    lines = routed_lines.filter(key.isin([s.key for s in sources])).select("source_key", "line", parts.alias("_parts"))
    # A line shows its field count, or its members after a NULL that stands for the object itself.
    good = is_object(line, parse_strict(line, T.StructType([])))
    members = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.array_distinct(_members(line)), F.array().cast("array<string>")))
    shown = F.when(~is_json, F.array(F.size(drop_trailing_empty(line, F.col("_parts"))).cast("string"))).when(good, members)
    shapes = settled(lines.select("source_key", F.explode(shown).alias("shape")).groupBy("source_key", "shape").count(), "line-shapes")
    sizes = shapes.filter(~is_json).groupBy("source_key").agg(F.max(F.struct("count", F.col("shape").cast("int").alias("n"))).alias("top"))
    sizes = {r.source_key: r.top.n for r in sizes.collect()}
    totals = shapes.filter(is_json & F.col("shape").isNull()).select("source_key", F.col("count").alias("total"))
    common = shapes.join(F.broadcast(totals), "source_key").filter(F.col("shape").isNotNull() & (F.col("count") * 2 >= F.col("total"))).collect()
    return {s.key: ("json", sorted(r.shape for r in common if r.source_key == s.key)) if s.is_json
            else ("delimited", sizes.get(s.key, len(s.input_names))) for s in sources}


def score_objects(lines: DataFrame, sources: list[Source], profiles: dict) -> DataFrame:
    """Per object and source: the share of the object's lines that look like the source
    (delimited: the learned field count under its delimiter and values that convert to its
    output types; JSON: one object with at least half its members known to the source)."""
    pairs = []
    for s in sources:
        kind, learned = profiles[s.key]
        if kind == "json":
            good = is_object(F.col("line"), parse_strict(F.col("line"), T.StructType([])))
            mem = _members(F.col("line"))
            known = F.size(F.array_intersect(mem, F.array(*[F.lit(m) for m in learned]) if learned else F.array().cast("array<string>")))
            fit = good & (known * 2 >= F.size(mem)) & (F.size(mem) > 0)
        else:
            fields = split_fields(F.col("line"), s.delimiter)
            k = len(s.input_names)
            vals = F.slice(fields, 1, k)
            fit = (F.size(fields) == F.lit(learned)) & (F.size(fields) >= k) & ~value_failed(s, vals)
        pairs.append(F.struct(F.lit(s.key).alias("source_key"), fit.alias("fit")))
    per_line = lines.select("object_path", F.explode(F.array(*pairs)).alias("p"))
    scored = (per_line.groupBy("object_path", F.col("p.source_key").alias("source_key"))
              .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("p.fit"), 1)).alias("fits")))
    return scored.withColumn("score", F.col("fits") / F.col("lines"))


def propose(scored: DataFrame) -> DataFrame:
    """The best and second-best source per object; no proposal below ``MIN_SCORE``."""
    w = Window.partitionBy("object_path").orderBy(F.col("score").desc(), F.col("source_key"))
    ranked = scored.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    best = ranked.filter(F.col("_r") == 1).select("object_path", "lines", F.col("source_key").alias("_best"),
                                                  F.col("score").alias("score"))
    second = ranked.filter(F.col("_r") == 2).select("object_path", F.col("source_key").alias("runner_up"),
                                                    F.col("score").alias("runner_up_score"))
    out = best.join(second, "object_path", "left")
    return out.select("object_path", "lines",
                      F.when(F.col("score") >= MIN_SCORE, F.col("_best")).alias("proposed_source"),
                      "score", "runner_up", "runner_up_score")


def guess_unrouted(lines: DataFrame, config: JobConfig) -> DataFrame:
    """Propose a source for each file that no matcher takes. lines: object_path, line_no and line of all files."""
    sources = list(config.sources)
    routes = config.routes_frame(lines.sparkSession).select("source_key", "pattern_matcher")
    profiles = learn_profiles(route(lines, routes, path="object_path"), sources)
    b = F.broadcast(routes)
    unrouted = lines.join(b, F.col("object_path").contains(b["pattern_matcher"]), "left_anti")
    unrouted = unrouted.filter(~F.col("object_path").endswith("/"))
    return propose(score_objects(unrouted, sources, profiles))


def guess_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a source for each stored object that no matcher takes, from what the
    routed lines of each source look like."""
    landing = Landing.from_dir(spark, tables_dir)
    return guess_unrouted(landing.store.lines, landing.config())


def forecast_hourly(spark: SparkSession, tables_dir: str, history_days: int = 7) -> DataFrame:
    """Forecast, per bucket, the deliveries in each hour of the day after the last notice:
    the mean of the same hour over the last ``history_days`` days (hours without notices
    count as 0), with the 90th percentile of those days as an upper band for sizing."""
    landing = Landing.from_dir(spark, tables_dir)
    n = extract_object_path(landing.notices).filter(F.col("status") == OK)
    hourly = n.groupBy("bucket", F.date_trunc("hour", "publish_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    next_day = n.agg(F.date_add(F.max("publish_time").cast("date"), 1)).first()[0]
    if next_day is None:
        return spark.createDataFrame([], "bucket string, hour_start timestamp, forecast_deliveries double, "
                                         "upper_deliveries double, history_days int")
    # dates turn into midnights in the session's time zone, whatever the driver's own is
    day = F.lit(next_day).cast("timestamp")
    start = F.lit(next_day - timedelta(days=history_days)).cast("timestamp")
    grid = (n.select("bucket").distinct()
            .select("bucket", F.explode(F.sequence(start, day - F.expr("INTERVAL 1 HOUR"),
                                                   F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    series = grid.join(hourly, ["bucket", "hour"], "left").select(
        "bucket", "hour", F.coalesce("n", F.lit(0)).alias("n"))
    by_hour = series.groupBy("bucket", F.hour("hour").alias("h")).agg(
        F.avg("n").alias("forecast_deliveries"),
        F.percentile("n", 0.9).alias("upper_deliveries"))
    return by_hour.select(
        "bucket", (day + F.make_interval(hours=F.col("h"))).alias("hour_start"),
        "forecast_deliveries", F.col("upper_deliveries").cast("double"),
        F.lit(history_days).alias("history_days"))
