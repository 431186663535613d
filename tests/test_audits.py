"""Notice audits and schema/config jobs against plain-Python computations."""

import collections
import json
import re
import urllib.parse
from datetime import datetime, timezone

import pandas as pd
import pytest

from dropwise.plans import audits
from dropwise.sources.config import build_config
import model


def _event(body):
    ok, v = model.strict_json(body)
    return v.get("event") if ok and isinstance(v, dict) and isinstance(v.get("event"), dict) else None


def _instant(v):
    if isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z", v):
        frac = (v[19:-1] or ".0")[1:7].ljust(6, "0")
        return datetime.fromisoformat(v[:19] + "." + frac)
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    path = f"{data_dir}/{request.param}"
    landing = model.Landing(path)
    notices = landing.notices.copy()
    notices["path"] = notices["body"].map(model.notice_path)
    notices["publish"] = notices["publish_time"].dt.tz_convert(None)
    notices["event_type"] = notices["attributes"].map(lambda a: a.get("eventType") if isinstance(a, dict) else None)
    return path, landing, notices


def test_envelopes(spark, case):
    path, _, n = case
    exp = {}
    for r in n.drop_duplicates("message_id").itertuples():
        ev = _event(r.body) if r.path else None
        size = None
        if ev is not None:
            s = ev.get("size")
            if isinstance(s, tuple) and re.fullmatch(r"-?\d+", s[1]) and -2**63 <= int(s[1]) < 2**63:
                size = int(s[1])
            elif isinstance(s, str) and re.fullmatch(r"[0-9]+", s) and int(s) < 2**63:
                size = int(s)
        ct = ev.get("contentType") if ev is not None and isinstance(ev.get("contentType"), str) else None
        exp[r.message_id] = (r.path.split("/")[0] if r.path else None, ct, size,
                             _instant(ev.get("timeCreated")) if ev else None, _instant(ev.get("updated")) if ev else None,
                             r.event_type)
    got = {r.message_id: (r.bucket, r.content_type, r.declared_size, r.time_created, r.updated, r.event_type)
           for r in audits.notice_envelopes(spark, path).collect()}
    assert got == exp


def test_self_link_mismatch(spark, case):
    path, _, n = case
    exp = {}
    for r in n.drop_duplicates("message_id").itertuples():
        if not r.path:
            continue
        ev = _event(r.body)
        link = ev.get("selfLink")
        if not isinstance(link, str) or "/b/" not in link:
            continue
        after = link.rsplit("/b/", 1)[1]
        if "/o/" not in after:
            continue
        lb, ln = after.split("/o/", 1)
        lb, ln = urllib.parse.unquote(lb), urllib.parse.unquote(ln)
        b, nm = model.json_text(ev["bucket"]), model.json_text(ev["name"])
        if (lb, ln) != (b, nm):
            exp[r.message_id] = (b, nm, lb, ln)
    got = {r.message_id: (r.bucket, r.name, r.link_bucket, r.link_name) for r in audits.self_link_mismatch(spark, path).collect()}
    assert got == exp


def test_lags(spark, case):
    path, _, n = case
    lags = {}
    for r in n.drop_duplicates("message_id").itertuples():
        if not r.path:
            continue
        t = _instant(_event(r.body).get("timeCreated"))
        if t is not None:
            lags[r.message_id] = (r.path.split("/")[0], (r.publish - t).total_seconds(), r.path)
    late = {m: round(l, 6) for m, (_, l, _) in lags.items() if l > 3600}
    assert {r.message_id: round(r.lag_seconds, 6) for r in audits.late_notices(spark, path).collect()} == late
    per = collections.defaultdict(list)
    for b, l, _ in lags.values():
        per[b].append(l)
    got = {r.bucket: (r.messages, round(r.min_lag, 6), round(r.max_lag, 6), r.late) for r in audits.delivery_lag_by_bucket(spark, path).collect()}
    assert got == {b: (len(v), round(min(v), 6), round(max(v), 6), sum(x > 3600 for x in v)) for b, v in per.items()}
    for r in audits.delivery_lag_quantiles(spark, path).collect():
        v = sorted(per[r.bucket])
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert est in v
            assert sum(x < est for x in v) <= (q + 0.01) * len(v)
            assert sum(x <= est for x in v) >= (q - 0.01) * len(v)


def test_event_types_and_redeliveries(spark, case):
    path, _, n = case
    exp = {}
    for et, g in n.groupby(n["event_type"].fillna("<none>")):
        key = None if et == "<none>" else et
        bad = g[g["path"].isna()]["message_id"].nunique()
        exp[key] = (len(g), g["message_id"].nunique(), bad)
    got = {r.event_type: (r.deliveries, r.messages, r.bad_bodies) for r in audits.notice_event_types(spark, path).collect()}
    assert got == exp


def test_object_audits(spark, case):
    path, landing, n = case
    ok = n[n["path"].notna()]
    matches = [(r.message_id, r.publish, r.path, o, s) for r in ok.itertuples() for o, s in landing.resolve(r.path)]
    rep = collections.defaultdict(lambda: [set(), 0, [], []])
    for m, t, p, o, s in matches:
        if o is None:
            continue
        rep[o][0].add(m)
        rep[o][1] += 1
        rep[o][2].append(t)
    exp = {o: (len(ms), d, min(ts), max(ts)) for o, (ms, d, ts, _) in rep.items() if len(ms) >= 2}
    got = {r.object_path: (r.messages, r.deliveries, r.first_publish, r.last_publish)
           for r in audits.repeated_object_notices(spark, path).collect()}
    assert got == exp

    missing = collections.defaultdict(lambda: [0, set()])
    for r in ok.itertuples():
        if not model.is_pattern(r.path) and r.path not in landing.meta:
            missing[r.path][0] += 1
            if r.event_type is not None:
                missing[r.path][1].add(r.event_type)
    got = {r.path: (r.deliveries, list(r.event_types)) for r in audits.missing_objects(spark, path).collect()}
    assert got == {p: (d, sorted(e)) for p, (d, e) in missing.items()}

    matchers = [(s["key"], s["matcher"]) for s in landing.sources]
    multi = {}
    for p in set(ok["path"]):
        keys = sorted({k for k, m in matchers if m in p})
        if len(keys) >= 2:
            multi[p] = keys
    assert {r.path: list(r.sources) for r in audits.multi_routed_paths(spark, path).collect()} == multi

    counts = collections.Counter(landing.lines["object_path"])
    vol = collections.defaultdict(lambda: [set(), 0, set(), set()])
    for r in ok.itertuples():
        b = r.path.split("/")[0]
        vol[b][0].add(r.message_id)
        vol[b][1] += 1
        for o, s in landing.resolve(r.path):
            if o is None:
                vol[b][3].add(r.path)
            else:
                vol[b][2].add(o)
    got = {r.bucket: (r.messages, r.deliveries, r.objects, r.lines, r.missing) for r in audits.bucket_volume(spark, path).collect()}
    assert got == {b: (len(m), d, len(o), sum(counts[x] for x in o), len(mi)) for b, (m, d, o, mi) in vol.items()}

    per_day = collections.defaultdict(lambda: [0, set(), 0])
    for r in ok.itertuples():
        for k, m in matchers:
            if m in r.path:
                e = per_day[(r.publish.date(), k)]
                e[0] += 1
                for o, s in landing.resolve(r.path):
                    if s == "file":
                        e[1].add(o)
                    if s == "missing":
                        e[2] += 1
    got = {(r.day, r.source_key): (r.deliveries, r.objects, r.missing) for r in audits.files_per_source_per_day(spark, path).collect()}
    assert got == {k: (d, len(o), mi) for k, (d, o, mi) in per_day.items()}


def test_config_validation_on_made_up_configs(spark):
    docs = {"ok.json": '{"a": "string", "b": "Integer"}', "out.json": '{"b": "integer", "a": "string", "c": "date"}',
            "bad.json": '{"a": {"nested": 1}}', "odd.json": '{"a": "interval"}', "narrow.json": '{"a": "string"}'}
    rows = [
        dict(source_key="GOOD", name="g", pattern_matcher="g", delimiter=",", file_format="delimited",
             input_schema_path="ok.json", output_schema_path="out.json", output_table="t"),
        dict(source_key="PIPE", name="p", pattern_matcher="p", delimiter="|", file_format="delimited",
             input_schema_path="ok.json", output_schema_path=None, output_table="t"),
        dict(source_key="BADRE", name="r", pattern_matcher="r", delimiter="(", file_format="delimited",
             input_schema_path="missing.json", output_schema_path=None, output_table="t"),
        dict(source_key="MIX", name="m", pattern_matcher="m", delimiter=None, file_format="xml",
             input_schema_path="bad.json", output_schema_path="odd.json", output_table="t"),
        dict(source_key="DROP", name="d", pattern_matcher="d", delimiter=None, file_format="json",
             input_schema_path="ok.json", output_schema_path="narrow.json", output_table="t"),
    ]
    cfg = build_config(rows, docs, spark)
    got = {s.key: list(s.problems) for s in cfg.sources}
    assert got == {"GOOD": [], "PIPE": ["bad_delimiter"], "BADRE": ["bad_delimiter", "missing_schema"],
                   "MIX": ["bad_format", "bad_schema", "unknown_type"], "DROP": ["input_only_column"]}
