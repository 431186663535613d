"""Source guessing (held-out accuracy) and the hourly forecast (brute force)."""

import collections
import time
from datetime import timedelta

import pandas as pd
from pyspark.sql import functions as F

from dropwise.operators.routing import route
from dropwise.plans.discovery import forecast_hourly, guess_sources, learn_profiles, propose, score_objects
from dropwise.plans.landing import Landing


def test_guess_recovers_held_out_routed_objects(spark, sf001):
    landing = Landing.from_dir(spark, sf001)
    sources = list(landing.config().sources)
    routes = spark.createDataFrame([(s.key, s.matcher) for s in sources], "source_key string, pattern_matcher string")
    routed = route(landing.store.lines, routes, path="object_path")
    single = (routed.groupBy("object_path").agg(F.count_distinct("source_key").alias("n"), F.first("source_key").alias("truth"))
              .filter(F.col("n") == 1))
    held = single.filter(F.pmod(F.xxhash64("object_path"), F.lit(3)) == 0).select("object_path", "truth")
    train = routed.join(held, "object_path", "left_anti")
    profiles = learn_profiles(train, sources)
    test_lines = landing.store.lines.join(held.select("object_path"), "object_path")
    guessed = propose(score_objects(test_lines, sources, profiles)).join(held, "object_path").collect()
    assert len(guessed) >= 30
    right = sum(1 for r in guessed if r.proposed_source == r.truth)
    assert right / len(guessed) >= 0.8


def test_guess_covers_unrouted_objects(spark, sf001):
    out = guess_sources(spark, sf001).collect()
    assert out and all(0.0 <= r.score <= 1.0 for r in out)
    assert all(r.proposed_source is None or r.score >= 0.5 for r in out)


def test_forecast_matches_brute_force(spark, sf001):
    got = forecast_hourly(spark, sf001).collect()
    n = pd.read_parquet(f"{sf001}/file_notices.parquet")
    import model
    n["path"] = n["body"].map(model.notice_path)
    n = n[n["path"].notna()].copy()
    n["bucket"] = n["path"].str.split("/").str[0]
    last = n["publish_time"].max().tz_convert(None)
    day = last.normalize() + timedelta(days=1)
    start = day - timedelta(days=7)
    n["hour"] = n["publish_time"].dt.tz_convert(None).dt.floor("h")
    counts = collections.Counter(zip(n["bucket"], n["hour"]))
    exp = {}
    for b in n["bucket"].unique():
        for h in range(24):
            vals = [counts.get((b, start + timedelta(days=d, hours=h)), 0) for d in range(7)]
            exp[(b, day + timedelta(hours=h))] = sum(vals) / 7
    assert {(r.bucket, r.hour_start): round(r.forecast_deliveries, 9) for r in got} == \
        {k: round(v, 9) for k, v in exp.items()}


def test_forecast_starts_at_midnight_in_any_driver_time_zone(spark, sf001, monkeypatch):
    try:
        with monkeypatch.context() as patch:
            patch.setenv("TZ", "America/New_York")
            time.tzset()
            first = forecast_hourly(spark, sf001).agg(F.min("hour_start").cast("string")).first()[0]
    finally:
        time.tzset()
    assert first.endswith(" 00:00:00")


def test_profiles_of_all_sources_take_one_reading(spark, sf001):
    sources = list(Landing.from_dir(spark, sf001).config().sources)
    read = spark.sparkContext.accumulator(0)

    def pass_on(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # Made up for the test: two field counts for each source, and JSON lines with a rare member and a broken one.
    rows = []
    for s in sources:
        rows += [(s.key, line) for line in (['{"a":1,"b":2}', '{"a":null,"b":3}', '{"a":1,"c":4}', '{"d":'] if s.is_json else ["x", "x", ""])]
    lines = spark.createDataFrame(rows, "source_key string, line string").mapInPandas(pass_on, "source_key string, line string")
    profiles = learn_profiles(lines, sources)
    assert read.value == len(rows)
    assert profiles == {s.key: ("json", ["a", "b"]) if s.is_json else ("delimited", 1) for s in sources}
