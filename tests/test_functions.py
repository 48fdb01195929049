import datetime as dt


from milpa.functions import canonical_region, format_ts, linspace, parse_ts, round_metric, weighted_sum
from milpa.operators.modelling import select_features


def test_timestamps_with_and_without_fraction(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00",), ("2024-01-01T00:00:00.250000",),
                                ("2024-01-01 00:00:00.25",), ("sin-fecha",), ("2024-01-01",), (None,)], "t string")
    out = df.select(parse_ts("t").alias("ts")).select("ts", format_ts("ts").alias("s")).collect()
    assert [r.s for r in out] == ["2024-01-01 00:00:00"] * 3 + [None] * 3
    assert out[1].ts == dt.datetime(2024, 1, 1, 0, 0, 0, 250000)


def test_region_spellings(spark):
    df = spark.createDataFrame([(" Este",), ("OESTE",), ("centro  ",), ("norte",), ("Sur",), ("Lima",), (None,)], "r string")
    assert [r[0] for r in df.select(canonical_region("r")).collect()] == \
        ["Este", "Oeste", "Centro", "Norte", "Sur", None, None]


def test_linspace_pins_both_ends(spark):
    values = [r.value for r in linspace(spark, 6.0, 11.0, 17).orderBy("step").collect()]
    assert len(values) == 17 and values[0] == 6.0 and values[-1] == 11.0 and values[1] == 6.3125


def test_round_half_even_and_weighted_sum(spark):
    df = spark.createDataFrame([(0.125, 1.0, 2.0)], "x double, a double, b double")
    r = df.select(round_metric("x", 2).alias("r"), weighted_sum({"a": 2.0, "b": 3.0}, 1.0).alias("w")).first()
    assert r.r == 0.12 and r.w == 9.0


def test_select_features_drops_label(spark):
    df = spark.createDataFrame([(1.0, 2.0, "x", 3.0)], "a double, b double, name string, tch double")
    names, out = select_features(df, "tch")
    assert names == ["a", "b"] and out.columns == ["a", "b", "tch"]
