"""The core operators against brute-force Python on random small tables with
NULLs, ties and repeated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nimbuspark.operators.change import change_from_previous
from nimbuspark.operators.ranking import keep_first

keys = st.sampled_from(["a", "b", None])
values = st.one_of(st.none(), st.integers(0, 3))
texts = st.one_of(st.none(), st.sampled_from(["x", "y", "Y", "x "]))
rows = st.lists(st.tuples(keys, values, texts, values), min_size=0, max_size=25)

SCHEMA = "k string, issued int, t string, v int"
RUN = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _nulls_last(x):
    return (x is None, x if x is not None else 0)


@RUN
@given(rows)
def test_keep_first_is_the_minimum_under_the_tie_break_rule(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in keep_first(df, ["k"], [F.col("issued").desc_nulls_last()],
                                                ["issued"], keep_rank=False).collect()), key=str)
    want = {}
    for row in data:
        k, issued, t, v = row
        # Latest issue first (NULL last), then the other columns ascending, NULLs last.
        order = ((issued is None, -(issued or 0)), _nulls_last(t), _nulls_last(v))
        if k not in want or order < want[k][0]:
            want[k] = (order, row)
    assert got == sorted((r for _, r in want.values()), key=str)


@RUN
@given(st.lists(st.tuples(keys, st.integers(0, 50), values), min_size=0, max_size=25,
                unique_by=lambda r: (r[0], r[1])))
def test_change_is_the_difference_from_the_previous_row(spark, data):
    df = spark.createDataFrame(data, "k string, d int, v int")
    got = {(r["k"], r["d"]): r["change"] for r in
           change_from_previous(df, "v", ["k"], [F.col("d")], "change").collect()}
    want = {}
    for k in {r[0] for r in data}:
        series = sorted((r for r in data if r[0] == k), key=lambda r: r[1])
        prev = None
        for i, (_, d, v) in enumerate(series):
            want[(k, d)] = None if i == 0 or v is None or prev is None else v - prev
            prev = v
    assert got == want
