"""The landing zone's tables and the batch load plan over them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.operators.joins import spread
from dropwise.operators.paths import BAD_NOTIFICATION, OK, extract_object_path
from dropwise.operators.resolve import FILE, MISSING
from dropwise.operators.routing import route
from dropwise.operators.rows import bind_lines, conform_lines, output_row
from dropwise.session import apply_runtime_conf, settled
from dropwise.sources.config import JobConfig, Source, load_config
from dropwise.sources.notices import read_notice_table
from dropwise.sources.objects import TableObjectStore

MISSING_FILE = "missing_file"
LINE_REASONS = ("short_row", "bad_json", "bad_value")

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("source_key", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("raw", T.StringType()),
])


def _no_line() -> list[F.Column]:
    """The columns that say where a line stands, for rejects that are no lines."""
    return [F.lit(None).cast(t).alias(n) for n, t in (("delivery", "bigint"), ("object_path", "string"), ("line_no", "bigint"))]


@dataclass
class Landing:
    """The tables of a landing zone: the notice topic export, the object store and the
    job configuration."""

    spark: SparkSession
    notices: DataFrame
    store: TableObjectStore
    source_configs: DataFrame
    schema_docs: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "Landing":
        apply_runtime_conf(spark)
        return cls(
            spark,
            spread(read_notice_table(spark, f"{tables_dir}/file_notices.parquet")),
            TableObjectStore.from_tables(spark, tables_dir),
            spark.read.parquet(f"{tables_dir}/source_configs.parquet"),
            spark.read.parquet(f"{tables_dir}/schema_docs.parquet"),
        )

    def config(self, require_valid: bool = True) -> JobConfig:
        return load_config(self.spark, self.source_configs, self.schema_docs, require_valid)


@dataclass
class LoadFrames:
    """The stages of loading one batch of notices, for writing and for reports."""

    config: JobConfig
    extracted: DataFrame   # every notice with path and status
    routed: DataFrame      # ok notice x source taking its path
    matched: DataFrame     # routed x object it names (or missing)
    bound: DataFrame       # line x delivery x source, with values and reason

    def accepted(self) -> DataFrame:
        return self.bound.filter(F.col("reason").isNull())

    def line_rejects(self) -> DataFrame:
        return self.bound.filter(F.col("reason").isNotNull())

    def quarantine(self) -> DataFrame:
        """Every notice, path and line that cannot load, with a reason; for lines also where they stand."""
        bad = (self.extracted.filter(F.col("status") == BAD_NOTIFICATION)
               .select("message_id", "publish_time", F.lit(None).cast("string").alias("source_key"),
                       F.lit(BAD_NOTIFICATION).alias("reason"), F.lit(None).cast("string").alias("path"),
                       F.col("body").alias("raw"), *_no_line()))
        missing = (self.matched.filter(F.col("status") == MISSING)
                   .select("message_id", "publish_time", "source_key", F.lit(MISSING_FILE).alias("reason"),
                           "path", F.lit(None).cast("string").alias("raw"), *_no_line()))
        lines = self.line_rejects().select("message_id", "publish_time", "source_key", "reason",
                                           F.col("object_path").alias("path"), F.col("line").alias("raw"),
                                           "delivery", "object_path", "line_no")
        return bad.unionByName(missing).unionByName(lines)

    def replay_rows(self) -> DataFrame:
        return self.accepted().select("source_key", "object_path", F.col("values").alias("fields"))

    def typed_rows(self, source: Source) -> DataFrame:
        """Accepted rows of one source in its output schema."""
        return self.accepted().filter(F.col("source_key") == source.key).select(*output_row(source))

    def object_report(self) -> DataFrame:
        """Per delivery, source and object read: lines accepted and rejected."""
        return (self.bound.groupBy("message_id", "publish_time", "source_key", "output_table", "object_path")
                .agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"),
                     F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_rejected")))

    def release(self) -> None:
        """Free what ``plan_load`` persisted."""
        self.bound.unpersist()
        self.matched.unpersist()


def plan_load(notices: DataFrame, store, config: JobConfig, prefix: str = "",
              persist: bool = True) -> LoadFrames:
    """Route, resolve, read, bind and conform a batch of notices for every source.

    ``persist`` keeps the bound lines for several outputs; the caller then has to call
    ``release``.
    ``store`` is a ``TableObjectStore`` or a ``FileObjectStore``. It writes the delivered files before it
    reads them, so a delivery keeps its number in all outputs. Notices are parsed once, by all cores, and
    kept in the shared work folder, since routing, resolving and the reports all start from them."""
    extracted = extract_object_path(spread(notices), prefix)
    body = F.when(F.col("status") == BAD_NOTIFICATION, F.col("body")).alias("body")
    extracted = settled(extracted.select("message_id", "publish_time", body, "path", "status"), "notices")
    return plan_deliveries(extracted, route_deliveries(extracted, config), store, config, persist)


def route_deliveries(extracted: DataFrame, config: JobConfig) -> DataFrame:
    """Notices with a path, once for each source that takes it."""
    ok = extracted.filter(F.col("status") == OK).select("message_id", "publish_time", "path")
    return route(ok, config.routes_frame(extracted.sparkSession), bounded=True)


def plan_deliveries(extracted: DataFrame, routed: DataFrame, store, config: JobConfig, persist: bool = True) -> LoadFrames:
    """``plan_load`` for notices that already have their paths and sources."""
    return plan_files(extracted, routed, store.resolve(routed), store, config, persist)


def no_notices(spark: SparkSession) -> DataFrame:
    """No extracted notices, for loads whose deliveries are already routed."""
    return spark.createDataFrame([], "message_id long, publish_time timestamp, body string, path string, status string")


def conform_sources(lines: DataFrame, config: JobConfig) -> DataFrame:
    """Bind and conform the lines of every source, each by a plan of its own.

    One plan for the formats and types of many sources is more code than Java compiles, which makes it
    several times slower. The lines are written once, source by source, so that no source reads all."""
    lines = settled(lines.sortWithinPartitions("source_key"), "delivered-lines")
    parts = [conform_lines(bind_lines(lines.filter(F.col("source_key") == s.key), [s]), [s])
             for s in sorted(config.sources, key=lambda s: s.key)]
    return reduce(DataFrame.unionByName, parts)


def plan_files(extracted: DataFrame, routed: DataFrame, matched: DataFrame, store, config: JobConfig, persist: bool = True) -> LoadFrames:
    """``plan_load`` for deliveries whose files are known."""
    if persist:
        # Reused by the line read, the quarantine (missing files) and reconciliation.
        matched = matched.persist(StorageLevel.MEMORY_AND_DISK)
    files = matched.filter(F.col("status") == FILE).select(
        "message_id", "publish_time", "source_key", "output_table", "object_path", *store.carry,
        F.monotonically_increasing_id().alias("delivery"))
    lines = store.read(files)
    if persist and len(config.sources) > 1:
        bound = conform_sources(lines, config)
    else:
        bound = conform_lines(bind_lines(lines, list(config.sources)), list(config.sources))
    if persist:
        # Each output's tasks must not grow in number with the sources.
        bound = bound.coalesce(4 * bound.sparkSession.sparkContext.defaultParallelism)
        # Outputs take the bound values; only rejects need their line.
        bound = bound.drop("fields", "n_fields").withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        bound = bound.persist(StorageLevel.MEMORY_AND_DISK)
    return LoadFrames(config, extracted, routed, matched, bound)


def landing_load(spark: SparkSession, tables_dir: str, keys: tuple[str, ...] | None = None) -> LoadFrames:
    """Plan a batch load of the whole notice table (optionally for some sources only).

    Each report reads the bound lines once, so nothing is persisted."""
    landing = Landing.from_dir(spark, tables_dir)
    config = landing.config()
    if keys:
        config = config.only(*keys)
    return plan_load(landing.notices, landing.store, config, persist=False)
