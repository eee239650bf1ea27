"""Thresholds and quirks of the scalar functions."""

from pyspark.sql import functions as F

from firstpitch.functions.columns import confidence_label, fireball_rating, fireball_tier, inning_value, round2


def test_tiers_and_ratings(spark):
    df = spark.createDataFrame([(44.99,), (45.0,), (50.0,), (55.0,), (65.0,), (70.0,), (None,)], "p double")
    got = [(r.t, r.f) for r in df.select(fireball_tier("p").alias("t"), fireball_rating(fireball_tier("p")).alias("f")).collect()]
    assert [t for t, _ in got] == [0, 1, 2, 3, 4, 5, 0]
    assert got[0][1] == "no value" and got[5][1] == "🔥" * 5


def test_confidence_labels(spark):
    rows = [(t, h) for t in range(6) for h in (True, False)]
    df = spark.createDataFrame(rows, "t int, h boolean")
    got = {(r.t, r.h): r.c for r in df.select("t", "h", confidence_label("t", "h").alias("c")).collect()}
    for t in range(6):
        assert got[(t, True)] == ("Weak" if t <= 1 else "Medium" if t == 2 else "Strong")
        assert got[(t, False)] == ("Weak" if t <= 1 else "Caution")


def test_round2_halves_to_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(21 / 32 * 100,), (0.125,), (None,)], "x double")
    assert [r.r for r in df.select(round2("x").alias("r")).collect()] == [65.62, 0.12, None]


def test_inning_text(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("Pending",), (None,), ("",), (" 2 ",), ("x",)], "s string")
    assert [r.v for r in df.select(inning_value(F.col("s")).alias("v")).collect()] == [1, 1, None, None, None, 2, None]
