"""Property tests: splitting and conversion against the plain-Python model."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropwise.functions.conversions import conversion_failed, resolve_type
from dropwise.functions.text import split_fields
import model

DELIMITERS = [",", r"\|", ";", r"\t", "~", r"\s*,\s*"]
lines = st.lists(st.text(alphabet=",|;\t~ ab\"1", max_size=12), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(batch=lines)
def test_split_matches_model(spark, batch):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(batch)], "i int, line string")
    cols = [split_fields(F.col("line"), d).alias(f"d{k}") for k, d in enumerate(DELIMITERS)]
    for row in df.select("i", *cols).collect():
        for k, d in enumerate(DELIMITERS):
            assert row[f"d{k}"] == model.split_java(batch[row.i], d), (batch[row.i], d)


values = st.lists(st.one_of(st.from_regex(r"\s?[+-]?[0-9]{1,4}(\.[0-9]{1,3})?\s?", fullmatch=True),
                            st.text(alphabet="0123456789.-+eE TtYyNn:Z", max_size=10)), min_size=1, max_size=40)


@settings(max_examples=10, deadline=None)
@given(batch=values)
def test_conversion_failures_match_model(spark, batch):
    types = ["integer", "decimal(10,2)", "float", "boolean", "date", "timestamp"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(batch)], "i int, v string")
    cols = [conversion_failed(F.col("v"), resolve_type(t)).alias(f"t{k}") for k, t in enumerate(types)]
    for row in df.select("i", *cols).collect():
        for k, t in enumerate(types):
            assert row[f"t{k}"] == model.convert(batch[row.i], t)[1], (batch[row.i], t)
