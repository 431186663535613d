"""Physical plans of the core load: what reaches the line scan and how it is joined."""

import re

from dropwise.plans.landing import landing_load


def _plan(df, mode="formatted"):
    jvm = df.sparkSession.sparkContext._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode))


def _ancestors(lines, i):
    """Operator lines above node ``i`` in an indented plan tree, nearest first."""
    def depth(line):
        return len(line) - len(line.lstrip(" :+-"))
    out, d = [], depth(lines[i])
    for j in range(i - 1, -1, -1):
        if depth(lines[j]) < d:
            out.append(lines[j].strip())
            d = depth(lines[j])
    return out


def _path_to_join(simple):
    """For each full line-table scan: the operators between it and the first join above."""
    lines = simple.split("\n")
    paths = []
    for i, line in enumerate(lines):
        if "object_lines.parquet" in line and re.search(r"\[object_path#\d+,line_no#\d+L,line#\d+\]", line):
            above = []
            for a in _ancestors(lines, i):
                above.append(a)
                if "Join" in a:
                    break
            paths.append(above)
    return paths


def _line_scan_blocks(text):
    return [b for b in text.split("\n\n") if "Scan parquet" in b and "object_lines.parquet" in b and "line:string" in b]


def test_line_scan_is_pruned_and_joined_by_broadcast(spark, sf001):
    frames = landing_load(spark, sf001)
    try:
        text = _plan(frames.bound)
        scans = _line_scan_blocks(text)
        assert scans, "the load reads the line table"
        assert any("PushedFilters: [In(object_path" in s or "PushedFilters: [IsNotNull(object_path), In(object_path" in s
                   for s in scans)
        simple = _plan(frames.bound, "simple")
        paths = _path_to_join(simple)
        assert paths
        for above in paths:
            assert above[-1].lstrip("+-: *()0123456789").startswith("BroadcastHashJoin"), above
            assert not any("hashpartitioning" in a for a in above), above
            assert not any("EvalPython" in a for a in above), above
    finally:
        frames.release()


def test_shuffle_path_salts_hot_objects(spark, sf001):
    spark.conf.set("dropwise.broadcastBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        frames = landing_load(spark, sf001)
        simple = _plan(frames.bound, "simple")
        assert "_salt" in simple
        assert re.search(r"hashpartitioning\(object_path#\d+, _salt", simple)
        frames.release()
    finally:
        spark.conf.unset("dropwise.broadcastBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
