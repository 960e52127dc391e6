"""The split full outer join equals Spark's full outer join on random keyed rows."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from exilio.operators.relational import full_outer_join

keys = st.one_of(st.none(), st.sampled_from(["A", "B", "C"]))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(2020, 2021)), keys, st.integers(0, 9)),
                max_size=12)


@settings(max_examples=15, deadline=None)
@given(left=rows, right=rows)
def test_full_outer_join_matches_spark(spark, left, right):
    lf = spark.createDataFrame(left, "year int, code string, l int")
    rf = spark.createDataFrame(right, "year int, code string, r int")
    split = full_outer_join(lf, rf, ["year", "code"]).select("year", "code", "l", "r")
    plain = lf.join(rf, ["year", "code"], "full").select("year", "code", "l", "r")
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))


@settings(max_examples=12, deadline=None)
@given(a=rows, b=rows, c=rows)
def test_align_all_matches_the_join_fold(spark, a, b, c):
    from pyspark.sql import functions as F

    from exilio.operators.relational import align_all

    def part(data, measure):
        df = spark.createDataFrame(data, "year int, code string, v int")
        return df.groupBy("year", "code").agg(F.max("v").alias(measure))

    parts = {"a": part(a, "x"), "b": part(b, "y"), "c": part(c, "z")}
    keys = ["year", "code"]
    fast = align_all(parts, keys, ["x", "y", "z"]).select(*keys, "x", "y", "z")
    fold = parts["a"].join(parts["b"], keys, "full").join(parts["c"], keys, "full").select(*keys, "x", "y", "z")
    assert Counter(map(tuple, fast.collect())) == Counter(map(tuple, fold.collect()))
