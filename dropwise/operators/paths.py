"""From notice bodies to object paths, and typed envelope fields for audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.functions.jsontext import is_container, is_object, member, numbers_as_written, parse_strict
from dropwise.functions.text import computed_once

OK = "ok"
BAD_NOTIFICATION = "bad_notification"

_ENVELOPE = T.StructType([T.StructField("event", T.StructType([
    T.StructField("bucket", T.StringType()), T.StructField("name", T.StringType())]))])

_KINDS = T.StructType([T.StructField("event", T.StructType([
    T.StructField(n, T.VariantType()) for n in
    ("contentType", "size", "timeCreated", "updated", "selfLink")]))])

_INSTANT_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"


def _bucket_name(body: Column, parsed: Column, written: Column) -> tuple[Column, Column, Column]:
    bucket = member(parsed, written, "event", "bucket")
    name = member(parsed, written, "event", "name")
    ok = (is_object(body, parsed) & bucket.isNotNull() & name.isNotNull()
          & ~is_container(body, "$.event.bucket", bucket)
          & ~is_container(body, "$.event.name", name))
    return ok, bucket, name


def extract_object_path(notices: DataFrame, prefix: str = "", body: str = "body") -> DataFrame:
    """Add ``bucket``, ``name``, ``path`` and ``status`` to every notice.

    The body must be one strict JSON object whose member ``event`` is an object with
    non-null members ``bucket`` and ``name``. A JSON string gives its decoded text, a
    number or boolean its JSON text. Then ``path = prefix + bucket + "/" + name`` and
    status is ``ok``; anything else gives a NULL path and ``bad_notification``.
    Redeliveries keep their rows.
    """
    df = computed_once(notices, _parsed=parse_strict(F.col(body), _ENVELOPE))
    df = computed_once(df, _written=numbers_as_written(
        F.col(body), _ENVELOPE, F.col("_parsed"), ("event", "bucket"), ("event", "name")))
    ok, bucket, name = _bucket_name(F.col(body), F.col("_parsed"), F.col("_written"))
    return (computed_once(df, _ok=ok)
            .withColumn("bucket", F.when(F.col("_ok"), bucket))
            .withColumn("name", F.when(F.col("_ok"), name))
            .withColumn("path", F.when(F.col("_ok"), F.concat(F.lit(prefix), bucket, F.lit("/"), name)))
            .withColumn("status", F.when(F.col("_ok"), F.lit(OK)).otherwise(F.lit(BAD_NOTIFICATION)))
            .drop("_ok", "_parsed", "_written"))


def ok_paths(notices: DataFrame, prefix: str = "") -> DataFrame:
    """Only the notices that name an object, with their path."""
    return extract_object_path(notices, prefix).filter(F.col("status") == OK)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _text_if_string(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", v.cast("string"))


def envelope_fields(notices: DataFrame, prefix: str = "") -> DataFrame:
    """Typed envelope fields of each notice: bucket, name, path, content_type,
    declared_size, time_created, updated, self_link and event_type (from attributes).

    Every envelope field is NULL for a bad notice. ``content_type`` and ``self_link`` are
    set only for JSON strings; ``declared_size`` for a JSON integer or a string of ASCII
    digits within 64 bits; the times for strings of the form yyyy-mm-ddThh:mm:ss[.f]Z.
    """
    base = extract_object_path(notices, prefix)
    kinds = F.from_json(F.col("body"), _KINDS, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    ev = kinds.getField("event")
    size_v = ev.getField("size")
    size_kind = _kind(size_v)
    size_text = size_v.cast("string")
    declared = (F.when(size_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), size_text.try_cast("bigint"))
                .when((size_kind == "STRING") & size_text.rlike("^[0-9]+$"), size_text.try_cast("bigint")))

    def instant(v: Column) -> Column:
        t = _text_if_string(v)
        return F.when(t.rlike(_INSTANT_Z), t.try_cast("timestamp"))

    ok = F.col("status") == OK
    return base.select(
        "*",
        F.when(ok, _text_if_string(ev.getField("contentType"))).alias("content_type"),
        F.when(ok, declared).alias("declared_size"),
        F.when(ok, instant(ev.getField("timeCreated"))).alias("time_created"),
        F.when(ok, instant(ev.getField("updated"))).alias("updated"),
        F.when(ok, _text_if_string(ev.getField("selfLink"))).alias("self_link"),
        F.col("attributes").getField("eventType").alias("event_type"),
    )
