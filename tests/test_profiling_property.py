import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from milpa.operators import modelling, profiling

# Made-up columns of two-decimal values with repeats and nulls.
values = st.lists(st.one_of(st.none(), st.integers(min_value=-500, max_value=500).map(lambda x: x / 4.0)),
                  min_size=2, max_size=60).filter(lambda v: sum(x is not None for x in v) >= 2)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values)
def test_describe_and_histogram_equal_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    arr = np.array([x for x in xs if x is not None])
    r = profiling.describe(df, ["x"]).first()
    assert r.n == len(arr) and math.isclose(r.mean, arr.mean(), abs_tol=1e-9)
    assert math.isclose(r.std, arr.std(ddof=1), rel_tol=1e-9, abs_tol=1e-9)
    q = np.quantile(arr, [0.25, 0.5, 0.75])
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip((r.q1, r.median, r.q3), q))
    counts = [row["count"] for row in profiling.histogram(df, ["x"], 18).collect()]
    lo, hi = arr.min(), arr.max()
    if hi > lo:
        w = (hi - lo) / 18
        expected = np.bincount(np.minimum(np.floor((arr - lo) / w).astype(int) + 1, 18), minlength=19)[1:]
    else:
        expected = np.array([0] * 17 + [len(arr)])
    assert counts == expected.tolist()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=1, max_value=300), seed=st.integers(min_value=0, max_value=10**6),
       size=st.sampled_from([0.1, 0.3, 0.5]))
def test_split_is_exact(spark, n, seed, size):
    df = spark.range(n).withColumnRenamed("id", "k")
    out = modelling.split(df, "k", size, seed)
    assert out.count() == n
    assert out.filter("is_test").count() == modelling.test_count(n, size)


def test_quantiles_of_long_columns_equal_numpy(spark):
    # Long enough for ranks to be bracketed; the second column has few different values.
    rng = np.random.default_rng(3)
    columns = {"fine": rng.normal(size=30_001), "ties": rng.integers(0, 4, 30_001) * 1.5, "even": rng.random(30_001)}
    columns["even"][0] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    for r in profiling.describe(df, list(columns)).collect():
        expected = np.nanquantile(columns[r.variable], [0.25, 0.5, 0.75])
        assert np.allclose((r.q1, r.median, r.q3), expected, rtol=1e-12)


def test_columns_without_values_keep_their_rows(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    for frame, n in ((df, 2), (df.limit(0), 0)):
        found = profiling.describe(frame, ["b", "a"]).collect()
        assert [(r.variable, r.n) for r in found] == [("b", 0), ("a", n)]
        assert found[0].median is None and found[0].std is None
        bins = profiling.histogram(frame, ["b"], 18).collect()
        assert [(r.bin, r["count"], r.bin_low) for r in bins] == [(i, 0, None) for i in range(1, 19)]
        assert [r.variable for r in profiling.baseline(frame, ["b", "a"]).collect()] == ["b", "a"]
