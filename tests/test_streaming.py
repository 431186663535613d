"""The notice stream: ingest equals batch replay, restarts lose and repeat nothing, and
redeliveries are dropped."""

import collections
import tempfile

import pytest
from pyspark.sql import functions as F
from dropwise.plans.landing import Landing, plan_load
from dropwise.plans.loads import object_counts as batch_object_counts
from dropwise.sources.notices import NOTICE_SCHEMA, read_notice_stream
from dropwise.streaming import rollups
from dropwise.streaming.ingest import IngestStream, IngestTargets, object_counts, run_to_end


@pytest.fixture(scope="module")
def landing_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def inbox(spark, landing_dir):
    """The notice table written as five files in row order (a stand-in for a topic)."""
    folder = tempfile.mkdtemp(prefix="dropwise-inbox-") + "/inbox"
    n = spark.read.schema(NOTICE_SCHEMA).parquet(f"{landing_dir}/file_notices.parquet")
    n = n.withColumn("_seq", F.monotonically_increasing_id())
    n.repartitionByRange(5, "_seq").sortWithinPartitions("_seq").drop("_seq").write.parquet(folder)
    return folder


def _scratch(name):
    return tempfile.mkdtemp(prefix=f"dropwise-{name}-")


def _batch_counts(spark, landing_dir):
    landing = Landing.from_dir(spark, landing_dir)
    frames = plan_load(landing.notices, landing.store, landing.config())
    return sorted(tuple(r) for r in batch_object_counts(frames).collect())


def test_stream_ingest_equals_batch(spark, landing_dir, inbox):
    landing = Landing.from_dir(spark, landing_dir)
    targets = IngestTargets(_scratch("wh"))
    ck = _scratch("ck")
    job = IngestStream(spark, landing.store, landing.config(), targets, ck)
    run_to_end(job.start(read_notice_stream(spark, inbox, 2)))
    assert job.batches_run >= 3
    got = sorted(tuple(r) for r in object_counts(spark, targets).collect())
    assert got == _batch_counts(spark, landing_dir)
    # Restarting a drained query adds nothing.
    again = IngestStream(spark, landing.store, landing.config(), targets, ck)
    run_to_end(again.start(read_notice_stream(spark, inbox, 2)))
    assert sorted(tuple(r) for r in object_counts(spark, targets).collect()) == got


def test_dedupe_keeps_each_message_once(spark, landing_dir, inbox):
    out, ck = _scratch("dd") + "/out", _scratch("ck")
    run_to_end(rollups.copy_stream(rollups.dedupe_messages(read_notice_stream(spark, inbox, 2)), out, ck))
    got = spark.read.schema(NOTICE_SCHEMA).parquet(out)
    table = spark.read.parquet(f"{landing_dir}/file_notices.parquet")
    assert got.count() == table.select("message_id").distinct().count()
    assert got.select("message_id").distinct().count() == got.count()


def test_hourly_rollup_equals_batch(spark, landing_dir, inbox):
    loc = _scratch("hourly") + "/t"
    for label, stream in (("deliveries", read_notice_stream(spark, inbox, 2)),
                          ("messages", rollups.dedupe_messages(read_notice_stream(spark, inbox, 2)))):
        job = rollups.RollupStream(spark, loc, rollups.HOURLY_SCHEMA, rollups.hourly_partial(label), _scratch("ck"), label)
        run_to_end(job.start(stream))
    got = collections.Counter(tuple(r) for r in rollups.read_hourly(spark, loc).collect())
    from dropwise.operators.paths import extract_object_path
    n = extract_object_path(spark.read.parquet(f"{landing_dir}/file_notices.parquet"))
    exp = (n.groupBy(F.date_trunc("hour", "publish_time").alias("w"), "bucket")
           .agg(F.count(F.lit(1)), F.count_distinct("message_id")).collect())
    assert got == collections.Counter(tuple(r) for r in exp)
