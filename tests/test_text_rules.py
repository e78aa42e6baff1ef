"""Column rules for text checked against Python's string methods on generated strings."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from invkit.functions.text import WHITESPACE, pascal_to_snake, strip_ws

import brute

# Generated text mixes the stripped whitespace set with characters that are not
# stripped (zero-width space, BOM), letters whose case mapping changes length,
# quotes and separators.
ALPHABET = WHITESPACE + "\u200b\ufeffaAbBzZßİıéÉ_-., \"'{}[]0123456789ǅﬁ"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_strip_and_case_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", strip_ws("v").alias("s"), F.upper(strip_ws("v")).alias("u"),
                    F.lower(strip_ws("v")).alias("l")).collect()
    for r in got:
        assert r.s == brute.strip(r.v)
        assert r.u == brute.strip(r.v).upper()
        assert r.l == brute.strip(r.v).lower()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcxyz0123456789_ \n", max_size=16), min_size=1,
                max_size=40))
def test_snake_case_matches_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    for r in df.select("n", pascal_to_snake("n").alias("c")).collect():
        assert r.c == brute.pascal_to_snake(r.n)
