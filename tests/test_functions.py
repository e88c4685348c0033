"""Column expressions: rounding, parsing, splitting, encoding and scoring rules."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinlog.functions import columns as C


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("ms,sec", [(2500, 2), (3500, 4), (500, 0), (1499, 1), (None, 0), (200400, 200)])
def test_duration_rounds_half_to_even(spark, ms, sec):
    assert _one(spark, C.duration_seconds, ms, "bigint") == sec


@pytest.mark.parametrize("value,rounded", [(0.125, 0.13), (-0.125, -0.13), (0.285, 0.29), (0.2849, 0.28)])
def test_round_half_away(spark, value, rounded):
    assert _one(spark, C.round_half_away, value, "double") == rounded
    assert _one(spark, C.round_float_half_away, value, "float") == rounded


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_ratio_half_away_is_exact(spark, pairs):
    rows = [(min(n, 2 * d), 2 * d) for n, d in pairs]
    df = spark.createDataFrame(rows, "num long, den long")
    got = [r["r"] for r in df.select(C.ratio_half_away(F.col("num"), F.col("den")).alias("r")).collect()]
    for (num, den), value in zip(rows, got):
        exact = Fraction(num, den) * 100
        expected = int(exact + Fraction(1, 2)) / 100
        assert value == expected


def test_split_genre_string(spark):
    tokens = _one(spark, C.split_genre_string, "a, b,c ,,  d,", "string")
    assert tokens == ["a", "b", "c ", "", "d", ""]
    assert _one(spark, C.split_genre_string, "solo", "string") == ["solo"]


def test_parse_played_at(spark):
    df = spark.createDataFrame(
        [("2024-01-07T10:00:00+02:00",), ("2024-01-07T10:00:00.500Z",), ("2024-02-30T10:00:00Z",), ("",)],
        "t string",
    )
    got = [r["p"] for r in df.select(C.parse_played_at(F.col("t")).alias("p")).collect()]
    assert got[0].hour == 8
    assert got[1].microsecond == 500000
    assert got[2] is None and got[3] is None


def test_label_and_signed_scores(spark):
    df = spark.createDataFrame(
        [("danceable", "male", 0.75), ("Danceable", "female", 0.5), (None, "male", None), ("x", None, 0.9)],
        "d string, g string, p float",
    )
    rows = df.select(
        C.label_score(F.col("d"), "danceable", "not_danceable").alias("s"),
        C.signed_probability(F.col("g"), F.col("p")).alias("m"),
    ).collect()
    assert [r.s for r in rows] == [1.0, 0.5, 0.5, 0.5]
    assert [r.m for r in rows] == [0.75, -0.5, None, 0.0]


def test_url_encoding(spark):
    assert _one(spark, C.url_encode_path, "AB 12/x~y*z+é", "string") == "AB%2012/x~y%2Az%2B%C3%A9"


def test_shift_hour_wraps(spark):
    df = spark.createDataFrame([(22,), (23,), (0,)], "h int")
    assert [r[0] for r in df.select(C.shift_hour(F.col("h"), 2)).collect()] == [0, 1, 2]
    assert [r[0] for r in df.select(C.shift_hour(F.col("h"), -3)).collect()] == [19, 20, 21]
