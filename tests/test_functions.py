"""Column functions on small rows built here, odd ones included."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dropwise.functions.conversions import conversion_failed, convert, resolve_type, type_sql
from dropwise.functions.text import glob_literal_dir, glob_to_regex, split_fields
from dropwise.operators.paths import extract_object_path
from dropwise.operators.routing import route

import model


SPLIT_CASES = [
    ("1,a,x", ",", ["1", "a", "x"]),
    ("1,a,x,y", ",", ["1", "a", "x", "y"]),
    ("1,,x", ",", ["1", "", "x"]),
    ("1,a,,y", ",", ["1", "a", "", "y"]),
    ('1,"a,b",x', ",", ["1", '"a', 'b"', "x"]),
    ("id,name,city", ",", ["id", "name", "city"]),
    ("1,a,", ",", ["1", "a"]),
    ("1,a", ",", ["1", "a"]),
    ("", ",", [""]),
    (",,", ",", []),
    (" a , b ", r"\s*,\s*", [" a", "b "]),
    ("a|b||", r"\|", ["a", "b"]),
    ("a\tb\t", r"\t", ["a", "b"]),
    ("x~~y~", "~", ["x", "", "y"]),
]


@pytest.mark.parametrize("line,delim,expected", SPLIT_CASES)
def test_split_fields_matches_java_split(spark, line, delim, expected):
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(split_fields(F.col("line"), delim).alias("f")).first().f
    assert got == expected
    assert model.split_java(line, delim) == expected


# Made-up notice bodies for the test, including malformed ones.
MESSAGES = [
    ('{"event":{"bucket":"b","name":"d/f.csv"}}', "b/d/f.csv"),
    ('{"event":{"bucket":7,"name":true}}', "7/true"),
    ('{"event":{"bucket":null,"name":"x"}}', None),
    ('{"bucket":"b","name":"x"}', None),
    ("junk", None),
    ("", None),
    ("null", None),
    ("[]", None),
    ("{'event':{'bucket':'b','name':'x'}}", None),
    ('{"event":{"bucket":"b","name":"x"}', None),
    ('{"event":{"bucket":"b","name":"x"}} trailing', None),
    ('{"event":"str"}', None),
    ('{"event":{"bucket":{"a":1},"name":"x"}}', None),
    ('{"event":{"bucket":"b","name":["x"]}}', None),
    ('  {"event": {"name": "caf\\u00e9 \\/x", "bucket": "b"}}\n', "b/café /x"),
    ('{"event":{"bucket":"b","name":"x","name":"y"}}', "b/y"),
    ('{"event":{"bucket":NaN,"name":"x"}}', None),
]


def test_extract_object_path(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(MESSAGES)], "message_id long, body string")
    got = {r.message_id: (r.path, r.status) for r in extract_object_path(df).collect()}
    for i, (body, expected) in enumerate(MESSAGES):
        assert got[i][0] == expected, body
        assert got[i][1] == ("ok" if expected else "bad_notification")
        assert model.notice_path(body) == expected, body


def test_extract_object_path_prefix_and_null_body(spark):
    df = spark.createDataFrame([(1, '{"event":{"bucket":"b","name":"n"}}'), (2, None)], "message_id long, body string")
    got = {r.message_id: r.path for r in extract_object_path(df, "gs://").collect()}
    assert got == {1: "gs://b/n", 2: None}


def test_route_is_substring_case_sensitive_and_fans_out(spark):
    paths = spark.createDataFrame([(1, "b/person/1"), (2, "b/company/person.csv"), (3, "company-b/person/1"),
                                   (4, "b/Person/1"), (4, "b/Person/1")], "message_id long, path string")
    routes = spark.createDataFrame([("person", "person"), ("company", "company"), ("all", "")],
                                   "source_key string, pattern_matcher string")
    got = sorted((r.message_id, r.source_key) for r in route(paths, routes).collect())
    assert got == sorted([(1, "person"), (2, "person"), (2, "company"), (3, "person"), (3, "company"),
                          (1, "all"), (2, "all"), (3, "all"), (4, "all"), (4, "all")])


def test_glob_translation():
    assert glob_to_regex("b/x*.csv") == r"^b/x[^/]*\.csv$"
    assert glob_literal_dir("b/d/x*.csv") == "b/d/"
    assert glob_literal_dir("b*/d/x.csv") == ""
    import re
    rx = re.compile(glob_to_regex("b/[!a]?/f[0-9].txt").replace("&&[^/]", ""))
    assert rx.match("b/bc/f1.txt") and not rx.match("b/ac/f1.txt")


def test_type_names():
    assert type_sql(resolve_type("Integer")) == "BIGINT"
    assert type_sql(resolve_type("decimal(18,2)")) == "DECIMAL(18,2)"
    assert type_sql(resolve_type("numeric")) == "DECIMAL(38,9)"
    assert type_sql(resolve_type("datetime")) == "TIMESTAMP_NTZ"
    assert resolve_type("decimal(39,2)") is None
    assert resolve_type("interval") is None


CONVERSIONS = [
    ("integer", " 7 ", 7, False), ("integer", "", None, False), ("integer", "1.5", None, True),
    ("integer", "9223372036854775808", None, True), ("integer", "１２", None, True), ("integer", "+5", 5, False),
    ("decimal(18,2)", "1.005", Decimal("1.01"), False), ("decimal(18,2)", "-1.005", Decimal("-1.01"), False),
    ("decimal(18,2)", "1,234.50", None, True), ("decimal(4,2)", "123.4", None, True),
    ("decimal(18,2)", "2.5E-1", Decimal("0.25"), False),
    ("float", "NaN", float("nan"), False), ("float", "-Infinity", float("-inf"), False),
    ("float", "1.5d", None, True), ("float", "N/A", None, True), ("float", "-", None, True),
    ("boolean", "Yes", True, False), ("boolean", "0", False, False), ("boolean", "maybe", None, True),
    ("date", "2026-03", date(2026, 3, 1), False), ("date", "2026", date(2026, 1, 1), False),
    ("date", "2026-02-30", None, True), ("date", "2026-03-01T00:00", None, True),
    ("timestamp", "2026-03-01T10:00Z", datetime(2026, 3, 1, 10, 0), False),
    ("timestamp", "2026-03-01 10:00:05+01:00", datetime(2026, 3, 1, 9, 0, 5), False),
    ("timestamp", "2026-03-01", None, True),
    ("string", " x ", " x ", False),
]


def test_conversions(spark):
    rows = [(i, t) for i, (_, t, _, _) in enumerate(CONVERSIONS)]
    df = spark.createDataFrame(rows, "i int, t string")
    for i, (type_name, text, value, failed) in enumerate(CONVERSIONS):
        dt = resolve_type(type_name)
        r = df.filter(F.col("i") == i).select(convert(F.col("t"), dt).alias("v"),
                                              conversion_failed(F.col("t"), dt).alias("f")).first()
        if isinstance(value, float) and value != value:
            assert r.v != r.v
        else:
            assert r.v == value, (type_name, text, r.v)
        assert r.f == failed, (type_name, text)
        mv, mf = model.convert(text, type_name)
        assert mf == failed, ("model", type_name, text)
