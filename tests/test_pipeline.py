"""Whole-pipeline jobs against the brute-force model on the small landing tables."""

import collections
from decimal import Decimal

import pytest

from dropwise.plans import audits, loads, steps
import model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    path = f"{data_dir}/{request.param}"
    landing = model.Landing(path)
    rows, rejects = landing.load()
    return path, landing, rows, rejects


def test_reconcile_matches_model(spark, case):
    path, _, rows, rejects = case
    exp = collections.Counter()
    for _, key, _, _, _, _, reason in rows:
        exp[(key, "lines_read")] += 1
        exp[(key, reason or "accepted")] += 1
    for _, key, reason, _, _ in rejects:
        if key:
            exp[(key, reason)] += 1
    got = collections.Counter()
    for r in loads.reconcile(spark, path).collect():
        for c in ("lines_read", "accepted", "short_row", "bad_json", "bad_value", "missing_file"):
            if r[c]:
                got[(r.source_key, c)] = r[c]
        assert r.lines_read == r.accepted + r.short_row + r.bad_json + r.bad_value
    assert got == exp


def test_replay_rows_match_model(spark, case):
    path, _, rows, _ = case
    exp = collections.Counter((k, obj, tuple(v)) for _, k, obj, _, _, v, reason in rows if reason is None)
    got = collections.Counter((r.source_key, r.object_path, tuple(r.fields)) for r in loads.replay(spark, path).collect())
    assert got == exp


def test_quarantine_matches_model(spark, case):
    path, _, rows, rejects = case
    exp = collections.Counter((m, k, reason, p, raw) for m, k, reason, p, raw in rejects)
    exp.update((m, k, reason, obj, line) for m, k, obj, _, line, _, reason in rows if reason)
    got = collections.Counter(tuple(r) for r in loads.quarantine(spark, path).collect())
    assert got == exp


def test_match_files_and_lines_match_model(spark, case):
    path, landing, _, _ = case
    exp_m, exp_l = collections.Counter(), collections.Counter()
    for n in landing.notices.itertuples():
        p = model.notice_path(n.body)
        if p is None:
            continue
        for obj, status in landing.resolve(p):
            exp_m[(n.message_id, p, obj, status)] += 1
            if status == "file":
                for i, (_, line) in enumerate(landing.object_lines_as_read(obj), start=1):
                    exp_l[(n.message_id, obj, i, line)] += 1
    got_m = collections.Counter(tuple(r) for r in steps.matched_files(spark, path).collect())
    got_l = collections.Counter(tuple(r) for r in steps.delivered_file_lines(spark, path).collect())
    assert got_m == exp_m
    assert got_l == exp_l


def test_split_bind_and_json_rows_match_model(spark, case):
    path, landing, _, _ = case
    sources = {s["key"]: s for s in landing.sources}
    exp = collections.Counter()
    for r in landing.lines.itertuples():
        for s in landing.sources:
            if s["fmt"] == "delimited" and s["matcher"] in r.object_path:
                f = model.split_java(r.line, s["delimiter"])
                exp[(s["key"], r.object_path, r.line_no, tuple(f), len(f))] += 1
    got = collections.Counter((r.source_key, r.object_path, r.line_no, tuple(r.fields), r.n_fields)
                              for r in steps.split_lines(spark, path).collect())
    assert got == exp

    names = [n for n, _ in sources["DEVICE_FEED"]["input"]]
    exp_j = collections.Counter()
    for r in landing.lines.itertuples():
        if ".jsonl" in r.object_path:
            ok, v = model.strict_json(r.line)
            good = ok and isinstance(v, dict)
            vals = tuple(model.json_text(v.get(n)) if good else None for n in names)
            exp_j[(r.object_path, r.line_no) + vals + (not good,)] += 1
    got_j = collections.Counter(tuple(r) for r in steps.json_rows(spark, path).collect())
    assert got_j == exp_j


def test_conformed_ledger_rows_match_model(spark, case):
    path, landing, _, _ = case
    s = next(x for x in landing.sources if x["key"] == "LEDGER_FEED")
    names = [n for n, _ in s["input"]]
    out = dict(s["output"])
    exp = {}
    for r in landing.lines.itertuples():
        if "ledger" not in r.object_path:
            continue
        f = model.split_java(r.line, "~")
        if len(f) < len(names):
            continue
        conv = [model.convert(t, out[n]) for n, t in zip(names, f)]
        exp[(r.object_path, r.line_no)] = (tuple(v for v, _ in conv), any(b for _, b in conv))
    got = {}
    for r in steps.conformed_rows(spark, path).collect():
        got[(r.object_path, r.line_no)] = ((r.entry_id, r.account, r.amount, r.currency, r.booked_on), r.bad_value)
    assert got == exp


def test_salted_shuffle_path_gives_same_counts(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    before = sorted(tuple(r) for r in loads.reconcile(spark, path).collect())
    spark.conf.set("dropwise.broadcastBytes", "0")
    spark.conf.set("dropwise.saltBuckets", "4")
    try:
        after = sorted(tuple(r) for r in loads.reconcile(spark, path).collect())
        lines = sorted(tuple(r) for r in steps.delivered_file_lines(spark, path).collect())
    finally:
        spark.conf.unset("dropwise.broadcastBytes")
        spark.conf.unset("dropwise.saltBuckets")
    assert after == before
    assert lines == sorted(tuple(r) for r in steps.delivered_file_lines(spark, path).collect())


def test_persons_and_ledger_aggregates(spark, case):
    path, landing, rows, _ = case
    per_country = collections.defaultdict(lambda: [0, set()])
    ledger = collections.defaultdict(lambda: [0, Decimal(0), None, False])
    for _, key, _, _, _, v, reason in rows:
        if reason:
            continue
        if key == "PERSON_FEED":
            per_country[v[3]][0] += 1
            per_country[v[3]][1].add(v[0])
        if key == "LEDGER_FEED":
            amt = model.convert(v[2], "decimal(18,2)")[0]
            booked = model.convert(v[4], "date")[0]
            e = ledger[(v[1], v[3])]
            e[0] += 1
            if amt is not None:
                e[1] += amt
                e[3] = True
            if booked is not None and (e[2] is None or booked > e[2]):
                e[2] = booked
    got = {r.country: (r.rows_loaded, r.distinct_ids) for r in loads.persons_per_country(spark, path).collect()}
    assert got == {c: (n, len(ids)) for c, (n, ids) in per_country.items()}
    got_l = {(r.account, r.currency): (r.entries, r.balance, r.last_booked) for r in loads.ledger_balances(spark, path).collect()}
    assert got_l == {k: (n, b if has else None, d) for k, (n, b, d, has) in ledger.items()}


def test_notice_audits_match_model(spark, case):
    path, landing, _, _ = case
    ok = [(n.message_id, model.notice_path(n.body)) for n in landing.notices.itertuples()]
    ok = [(m, p) for m, p in ok if p is not None]
    matchers = [s["matcher"] for s in landing.sources]
    unrouted = collections.defaultdict(lambda: [0, set()])
    for m, p in ok:
        if not any(x in p for x in matchers):
            unrouted[p][0] += 1
            unrouted[p][1].add(m)
    got = {r.path: (r.deliveries, r.messages) for r in audits.unrouted_paths(spark, path).collect()}
    assert got == {p: (n, len(ms)) for p, (n, ms) in unrouted.items()}
    named = set()
    for _, p in ok:
        named.update(o for o, _ in landing.resolve(p) if o)
    exp_un = {o for o in landing.meta if o not in named}
    assert {r.object_path for r in audits.unannounced_objects(spark, path).collect()} == exp_un
    wild = collections.Counter(p for _, p in ok if model.is_pattern(p))
    got_w = {r.path: (r.deliveries, r.matched_objects) for r in audits.wildcard_notice_matches(spark, path).collect()}
    assert got_w == {p: (n, len(landing.resolve(p))) for p, n in wild.items()}


def test_approx_distinct_within_bound(spark, case):
    path, _, rows, _ = case
    ids = collections.defaultdict(set)
    for _, key, _, _, _, v, reason in rows:
        if reason is None and v[0] is not None:
            ids[key].add(v[0])
    for r in loads.approx_distinct_ids(spark, path).collect():
        exact = len(ids[r.source_key])
        assert abs(r.approx_ids - exact) <= 0.05 * exact
