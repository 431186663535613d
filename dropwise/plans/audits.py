"""Audits of the notice topic against the configuration and the object store.

Distinct counts are computed in two steps (group by key and id, then by key), so a key
delivered very often never sends its ids to a single task; aggregation is partial
(map-side) before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.functions.text import has_glob
from dropwise.operators.paths import BAD_NOTIFICATION, OK, envelope_fields, extract_object_path
from dropwise.operators.resolve import FILE, MISSING, match_objects, resolution_table
from dropwise.operators.routing import route
from dropwise.plans.landing import Landing

LATE_SECONDS = 3600


def _ok(landing: Landing) -> DataFrame:
    return (extract_object_path(landing.notices).filter(F.col("status") == OK)
            .select("message_id", "publish_time", "attributes", "bucket", "path"))


def _routes(landing: Landing) -> DataFrame:
    return landing.source_configs.select("source_key", "pattern_matcher")


def _deliveries_and_messages(df: DataFrame, key: list[str]) -> DataFrame:
    per_msg = df.groupBy(*key, "message_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_msg.groupBy(*key).agg(F.sum("_n").cast("bigint").alias("deliveries"),
                                     F.count(F.lit(1)).alias("messages"))


def unrouted_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced paths that no source's matcher takes, with delivery and message counts."""
    landing = Landing.from_dir(spark, tables_dir)
    routes = F.broadcast(_routes(landing))
    ok = _ok(landing)
    unrouted = ok.join(routes, F.col("path").contains(routes["pattern_matcher"]), "left_anti")
    return _deliveries_and_messages(unrouted, ["path"])


def multi_routed_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct announced paths that two or more sources take, with those sources."""
    landing = Landing.from_dir(spark, tables_dir)
    paths = _ok(landing).select("path").distinct()
    routed = route(paths, _routes(landing))
    return (routed.groupBy("path").agg(F.sort_array(F.collect_set("source_key")).alias("sources"))
            .filter(F.size("sources") >= 2))


def missing_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal notice paths naming no stored object, with deliveries and event types."""
    landing = Landing.from_dir(spark, tables_dir)
    literal = _ok(landing).filter(~has_glob(F.col("path")))
    per_path = literal.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sort_array(F.collect_set(F.col("attributes.eventType"))).alias("event_types"))
    objects = landing.store.objects.select(F.col("object_path").alias("path"))
    return per_path.join(objects, "path", "left_anti")


def unannounced_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects that no valid notice names, literally or through a pattern."""
    landing = Landing.from_dir(spark, tables_dir)
    cat = landing.store.catalog()
    named = resolution_table(_ok(landing), cat).filter(F.col("object_path").isNotNull()).select("object_path").distinct()
    return (cat.join(named, "object_path", "left_anti")
            .select("object_path", "stored_time", F.col("line_rows").cast("bigint").alias("lines")))


def repeated_object_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects announced by two or more distinct messages."""
    landing = Landing.from_dir(spark, tables_dir)
    m = match_objects(_ok(landing), landing.store.catalog()).filter(F.col("object_path").isNotNull())
    per_msg = m.groupBy("object_path", "message_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("publish_time").alias("_first"), F.max("publish_time").alias("_last"))
    return (per_msg.groupBy("object_path").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_n").cast("bigint").alias("deliveries"),
        F.min("_first").alias("first_publish"), F.max("_last").alias("last_publish"))
        .filter(F.col("messages") >= 2))


def _distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message id (copies of a message are equal)."""
    return df.dropDuplicates(["message_id"])


def self_link_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices whose selfLink names another object than their bucket and name."""
    landing = Landing.from_dir(spark, tables_dir)
    env = envelope_fields(_distinct_messages(landing.notices)).filter(F.col("status") == OK)
    link = F.col("self_link")
    after = F.substring_index(link, "/b/", -1)
    usable = link.contains("/b/") & after.contains("/o/")
    raw_bucket = F.substring_index(after, "/o/", 1)
    raw_name = F.expr("substring(substring_index(self_link, '/b/', -1), "
                      "length(substring_index(substring_index(self_link, '/b/', -1), '/o/', 1)) + 4)")

    def decode(c):
        return F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))

    out = env.filter(usable).select("message_id", "bucket", "name",
                                    decode(raw_bucket).alias("link_bucket"), decode(raw_name).alias("link_name"))
    same = F.col("link_bucket").eqNullSafe(F.col("bucket")) & F.col("link_name").eqNullSafe(F.col("name"))
    return out.filter(~same)


def notice_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, messages and bad bodies per attributes.eventType (NULL included)."""
    landing = Landing.from_dir(spark, tables_dir)
    ex = extract_object_path(landing.notices).select(
        F.col("attributes.eventType").alias("event_type"), "message_id",
        (F.col("status") == BAD_NOTIFICATION).alias("_bad"))
    per_msg = ex.groupBy("event_type", "message_id").agg(F.count(F.lit(1)).alias("_n"), F.max("_bad").alias("_bad"))
    return per_msg.groupBy("event_type").agg(
        F.sum("_n").cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_bad"), 1)).alias("bad_bodies"))


def _lags(landing: Landing) -> DataFrame:
    env = envelope_fields(_distinct_messages(landing.notices))
    return (env.filter((F.col("status") == OK) & F.col("time_created").isNotNull())
            .withColumn("lag_seconds",
                        (F.unix_micros("publish_time") - F.unix_micros("time_created")) / F.lit(1_000_000.0)))


def late_notices(spark: SparkSession, tables_dir: str, threshold: int = LATE_SECONDS) -> DataFrame:
    """Messages published more than ``threshold`` seconds after their declared creation."""
    lags = _lags(Landing.from_dir(spark, tables_dir))
    return lags.filter(F.col("lag_seconds") > threshold).select(
        "message_id", "path", "time_created", "publish_time", "lag_seconds")


def delivery_lag_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket: messages, min/avg/max creation-to-publication lag, and late messages."""
    lags = _lags(Landing.from_dir(spark, tables_dir))
    return lags.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("messages"), F.min("lag_seconds").alias("min_lag"),
        F.avg("lag_seconds").alias("avg_lag"), F.max("lag_seconds").alias("max_lag"),
        F.count(F.when(F.col("lag_seconds") > LATE_SECONDS, 1)).alias("late"))


def delivery_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per bucket: exact message count and p50/p95/p99 lag from a bounded-memory
    quantile summary (each estimate is an observed lag, rank error within 1/accuracy)."""
    lags = _lags(Landing.from_dir(spark, tables_dir))
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], accuracy)
    return lags.groupBy("bucket").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "bucket", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def bucket_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket: messages, deliveries, objects named, their stored lines, and distinct
    literal paths naming nothing."""
    landing = Landing.from_dir(spark, tables_dir)
    ok = _ok(landing)
    cat = landing.store.catalog()
    counts = _deliveries_and_messages(ok, ["bucket"])
    m = match_objects(ok.select("bucket", "path"), cat)
    objs = (m.filter(F.col("object_path").isNotNull()).select("bucket", "object_path").distinct()
            .join(cat.select("object_path", "line_rows"), "object_path")
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("objects"), F.sum("line_rows").cast("bigint").alias("lines")))
    missing = (m.filter(F.col("status") == MISSING).select("bucket", "path").distinct()
               .groupBy("bucket").agg(F.count(F.lit(1)).alias("missing")))
    out = counts.join(objs, "bucket", "left").join(missing, "bucket", "left")
    return out.select("bucket", "messages", "deliveries",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("objects", "lines", "missing")])


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the topic delivered more than once, with their delivery counts."""
    n = Landing.from_dir(spark, tables_dir).notices
    return (n.groupBy("message_id").agg(F.count(F.lit(1)).alias("deliveries"), F.min("publish_time").alias("publish_time"))
            .filter(F.col("deliveries") >= 2))


def notice_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message with typed envelope fields for audit."""
    env = envelope_fields(_distinct_messages(Landing.from_dir(spark, tables_dir).notices))
    return env.select("message_id", "publish_time", "bucket", "name", "content_type", "declared_size",
                      "time_created", "updated", "event_type")


def wildcard_notice_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct wildcard notice path: deliveries and the stored objects it names."""
    landing = Landing.from_dir(spark, tables_dir)
    pats = _ok(landing).filter(has_glob(F.col("path")))
    deliveries = pats.groupBy("path").agg(F.count(F.lit(1)).alias("deliveries"))
    res = (resolution_table(pats, landing.store.catalog())
           .groupBy(F.col("_p").alias("path")).agg(F.count("object_path").alias("matched_objects")))
    return deliveries.join(res, "path", "left").select(
        "path", "deliveries", F.coalesce("matched_objects", F.lit(0)).cast("bigint").alias("matched_objects"))


def files_per_source_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC publication day: routed deliveries, distinct objects read and
    deliveries whose literal path names nothing."""
    landing = Landing.from_dir(spark, tables_dir)
    routed = route(_ok(landing), _routes(landing)).withColumn("day", F.to_date("publish_time"))
    deliveries = routed.groupBy("day", "source_key").agg(F.count(F.lit(1)).alias("deliveries"))
    m = match_objects(routed.select("day", "source_key", "message_id", "path"), landing.store.catalog())
    objects = (m.filter(F.col("status") == FILE).select("day", "source_key", "object_path").distinct()
               .groupBy("day", "source_key").agg(F.count(F.lit(1)).alias("objects")))
    missing = m.filter(F.col("status") == MISSING).groupBy("day", "source_key").agg(F.count(F.lit(1)).alias("missing"))
    out = deliveries.join(objects, ["day", "source_key"], "left").join(missing, ["day", "source_key"], "left")
    return out.select("day", "source_key", "deliveries",
                      F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
                      F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))


def arrival_volume_anomalies(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Hourly counts of distinct ok messages (empty hours as 0), flagged when they depart
    from the median hour by more than k times the median absolute deviation (at least 1)."""
    landing = Landing.from_dir(spark, tables_dir)
    msgs = _distinct_messages(_ok(landing)).select(F.date_trunc("hour", "publish_time").alias("hour_start"))
    per_hour = msgs.groupBy("hour_start").agg(F.count(F.lit(1)).alias("messages"))
    span = per_hour.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    series = hours.join(per_hour, "hour_start", "left").select(
        "hour_start", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))
    # Two scalars (bounded: one number each) rather than a join against the whole series.
    median = float(series.agg(F.median("messages")).first()[0] or 0.0)
    mad = float(series.agg(F.median(F.abs(F.col("messages") - F.lit(median)))).first()[0] or 0.0)
    return series.select("hour_start", "messages", F.lit(median).alias("median"), F.lit(mad).alias("mad"),
                         (F.abs(F.col("messages") - F.lit(median)) > F.lit(k * max(mad, 1.0))).alias("anomalous"))


# Reference SQL (DuckDB, tables as views under their names) stating this audit exactly.
REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS deliveries, min(publish_time) AS publish_time
FROM file_notices GROUP BY message_id HAVING count(*) >= 2
"""
