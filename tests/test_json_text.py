"""JSON texts made up for the test: what counts as one object, and how numbers read."""

from pyspark.sql import functions as F

from dropwise.functions.jsontext import numbers_as_written, parse_strict, string_schema
from dropwise.operators.paths import extract_object_path
from dropwise.operators.rows import json_columns
from dropwise.sources.config import parse_schema_body


def _read(spark, texts):
    rows = json_columns(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, line string"), ["a", "b"])
    return [(r.a, r.b, r.bad_json) for r in rows.orderBy("n").collect()]


def test_only_one_whole_object_is_good(spark):
    bad = ['{"a":1}{"a":2}', '{"a":1} }', '{"a":1} junk }', '{"a":1},{"a":2}', '{"a":1}],[{}', '{"a":1}],{}', '{"a":1},"w":{}', "[1]", "", None]
    assert _read(spark, bad) == [(None, None, True)] * len(bad)
    assert _read(spark, [' {"a":"}{"}\t', '{"a":"],["}']) == [("}{", None, False), ("],[", None, False)]


def test_numbers_read_as_written(spark):
    numbers = ["1.50", "1e2", "-0", "12345678901234567890.123456789", "7", "-1.0E+05", "1e999"]
    found = _read(spark, ['{"x":[1.0,"2.50"],"b":"say \\"3.50\\": 4.50", "a" : %s }' % n for n in numbers])
    assert found == [(n, 'say "3.50": 4.50', False) for n in numbers]
    assert _read(spark, ['{"a":"1.50","b":{"c":"x"}}', '{"a":1.50,"a":2.50}']) == [("1.50", '{"c":"x"}', False), ("2.50", None, False)]


def test_numbers_in_notices(spark):
    bodies = ['{"event":{"bucket":1.50,"name":"x/2.50"}}', '{"event":{"bucket":"b","name":1e2}}', '{"event":{"bucket":"b","name":"n"}}}']
    notices = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")
    assert [r.path for r in extract_object_path(notices).orderBy("n").collect()] == ["1.50/x/2.50", "b/1e2", None]


def test_schema_bodies_are_flat_objects():
    assert parse_schema_body('{"id":"string","n":"int"}') == [("id", "string"), ("n", "int")]
    assert [parse_schema_body(b) for b in ('[["id","string"]]', "[1]", '["abc"]', '{"a":{"b":"string"}}', "{}", "1")] == [None] * 6


def test_numbers_inside_members_read_as_written(spark):
    texts = ['{"a":{"b": 1.50,"c":[2e3,-0,"1.50","x"]},"b":"{\\"b\\": 1.50}"}', '{"a":[1.0, {"k":"2.0"}],"b":-0.0}']
    assert _read(spark, texts) == [('{"b":1.50,"c":[2e3,-0,"1.50","x"]}', '{"b": 1.50}', False), ('[1.0,{"k":"2.0"}]', "-0.0", False)]


def test_lines_are_parsed_again_only_for_numbers_that_change(spark):
    schema = string_schema(["a"])
    texts = {'{"a":21.5,"b":"2026-03-01"}': False, '{"a":-3, "b":0}': False, '{"a":1.50}': True, '{"a":-0}': True,
             '{"a":[1, 2e3]}': True, '{"a":12345678.5}': True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    again = numbers_as_written(F.col("t"), schema, parse_strict(F.col("t"), schema), ("a",))
    assert {r.t: r.again for r in rows.select("t", again.isNotNull().alias("again")).collect()} == texts
