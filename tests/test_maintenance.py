"""Changes to loaded tables: each leaves every row once, whatever stops it, and does nothing the second time."""

import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from dropwise.plans import history, maintenance
from dropwise.plans.landing import Landing
from dropwise.streaming.ingest import IngestTargets, create_targets, load_batch, source_latency, table_counts


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    return Landing.from_dir(spark, f"{data_dir}/sf0.001")


def loaded(spark, landing, store=None):
    """All notices, loaded in two batches."""
    config, targets = landing.config(), IngestTargets(tempfile.mkdtemp(prefix="dropwise-wh-"))
    create_targets(spark, config, targets)
    for part in (0, 1):
        load_batch(landing.notices.filter(F.pmod("message_id", F.lit(2)) == part), store or landing.store, config, targets, f"part-{part}")
    return targets


def test_remove_repeated_loads(spark, landing):
    targets, config = loaded(spark, landing), landing.config()
    before = {r[:2]: r.rows_loaded for r in table_counts(spark, targets, config).collect() if r.rows_loaded}
    report = {r[:2]: (r.rows_kept, r.rows_removed) for r in maintenance.remove_repeated_loads(spark, targets, config).collect()}
    assert {k: sum(v) for k, v in report.items()} == before
    assert any(removed for _, removed in report.values())
    after = {r[:2]: r.rows_loaded for r in table_counts(spark, targets, config).collect() if r.rows_loaded}
    assert after == {k: kept for k, (kept, _) in report.items()}
    assert {r.rows_removed for r in maintenance.remove_repeated_loads(spark, targets, config).collect()} == {0}
    latency = source_latency(spark, targets, config).collect()  # commit times outlive the rewrite
    assert sum(r.rows_loaded for r in latency) == sum(after.values())
    assert all(r.first_commit <= r.last_commit and r.min_latency <= r.avg_latency <= r.max_latency for r in latency)


def test_history_in_any_order_of_arrival(spark, tmp_path):
    draw, start = random.Random(4), datetime(2026, 3, 1)
    rows = [(str(draw.randint(1, 4)), draw.choice(["a", "b", None]), "30", "EG", start + timedelta(hours=draw.randint(0, 90)), m, "o", draw.randint(1, 9)) for m in range(150)]
    last = {}
    for row in rows:
        last[row[0], row[4]] = max(last.get((row[0], row[4]), row), row, key=lambda r: r[5:])
    states, expected = defaultdict(list), set()
    for (i, at), row in sorted(last.items()):
        if not states[i] or states[i][-1][1] != row[1:4]:
            states[i].append((at, row[1:4]))
    for i, versions in states.items():
        expected |= {(i, *record, at, after[0]) for (at, record), after in zip(versions, [*versions[1:], (None,)])}
    draw.shuffle(rows)
    location, kinds = f"{tmp_path}/history", "id string, name string, age string, country string, publish_time timestamp, message_id long, object_path string, line_no long"
    for part in (rows[:60], rows[60:], rows[20:90]):  # the last one comes again
        history.extend_history(spark.createDataFrame(part, kinds), location)
    assert rows_of(history.read_history(spark, location)) == Counter(expected)
