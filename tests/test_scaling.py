"""Work of a load that must not grow with the number of its steps, and memory that must not grow with its input."""

import contextlib
import io
import tempfile

from pyspark.sql import functions as F
from dropwise.plans.landing import Landing, plan_load
from dropwise.session import apply_runtime_conf


def _plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("simple")
    return text.getvalue()


def test_notices_are_parsed_once_for_all_steps(spark, data_dir):
    landing = Landing.from_dir(spark, f"{data_dir}/sf0.001")
    frames = plan_load(landing.notices, landing.store, landing.config(), persist=False)
    assert "from_json" not in _plan(frames.extracted)
    assert "file_notices.parquet" not in _plan(frames.routed)
    assert frames.extracted.count() == landing.notices.count()


def test_kept_lines_hold_what_outputs_need_source_by_source(spark, data_dir):
    landing = Landing.from_dir(spark, f"{data_dir}/sf0.001")
    frames = plan_load(landing.notices, landing.store, landing.config())
    try:
        assert not {"fields", "n_fields"} & set(frames.bound.columns)
        assert frames.accepted().filter(F.col("line").isNotNull()).isEmpty()
        assert frames.line_rejects().filter(F.col("line").isNull()).isEmpty()
        parts = frames.bound.select("source_key").rdd.glom().map(lambda rows: [r.source_key for r in rows]).collect()
        assert any(len(set(keys)) > 1 for keys in parts)
        assert all(keys == sorted(keys) for keys in parts)
    finally:
        frames.release()


def test_each_source_binds_only_its_own_lines(spark, data_dir):
    landing = Landing.from_dir(spark, f"{data_dir}/sf0.001")
    config = landing.config()
    frames = plan_load(landing.notices, landing.store, config)
    try:
        plan = _plan(frames.bound)
        assert all(plan.count(f"EqualTo(source_key,{s.key})") == 1 for s in config.sources)
        assert "object_lines.parquet" not in plan
    finally:
        frames.release()


def test_a_task_reads_a_bounded_part_of_a_large_file(spark):
    apply_runtime_conf(spark)
    path = tempfile.mkdtemp(prefix="run-") + "/lines"
    noise = F.concat(*[F.sha2(F.concat(F.col("id"), F.lit(f"-{i}")), 512) for i in range(8)])
    spark.range(0, 150_000, 1, 1).select(noise.alias("line")).write.parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
