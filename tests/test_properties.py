"""Properties: independence from partitioning, augmentation group laws, patch centre law,
and the token and integer rules against plain Python."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairn.functions.values import strict_long
from cairn.operators import climate, volumes, words
from cairn.plans import volumes as volume_plans
from cairn.sources.weather import temperature_readings
from tests.oracle import rows


def test_station_means_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/weather_lines.parquet")

    def means(df):
        temps = climate.split_elements(climate.drop_invalid(temperature_readings(df)), "station", "obs_date")
        return climate.station_means(temps)

    assert rows(means(lines.repartition(1))) == rows(means(lines.repartition(7, "line_no")))


def test_quarter_turns_and_mirrors_compose_to_identity():
    for shape in [(3, 5, 3), (5, 3, 1), (21, 21, 7)]:
        X, Y, Z = shape
        perms = volumes.permutations(shape)
        patch = np.arange(X * Y * Z)
        mirrored_twice = patch[perms[1]][perms[1]]
        assert (mirrored_twice == patch).all()
        # a quarter turn changes the shape to Y x X, so turn four times alternating shapes
        turned = patch
        for k in range(4):
            current = (X, Y, Z) if k % 2 == 0 else (Y, X, Z)
            turned = turned[volumes.permutations(current)[2]]
        assert (turned == patch).all()
        for t in range(8):
            assert sorted(perms[t]) == list(range(X * Y * Z))


def test_middle_element_is_centre_brightness(spark, sf001):
    shape = (3, 5, 3)
    X, Y, Z = shape
    mid = ((X // 2) * Y + Y // 2) * Z + Z // 2
    patches = volume_plans.extract_patches(spark, sf001, shape).select(
        "stack_id", "x", "y", "z", F.col("neighbours")[mid].cast("int").alias("b")
    )
    centres = volume_plans.patch_centres(spark, sf001, shape)
    joined = patches.join(centres, ["stack_id", "x", "y", "z"])
    assert joined.count() == centres.count() == patches.count()
    assert joined.where(F.col("b") != F.col("brightness")).count() == 0


TEXT = st.text(alphabet=st.sampled_from(list("ab .,\t\x0c\r\n Ωé東")), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = sorted(r.word for r in words.tokens(df).collect())
    want = sorted(t for line in lines for t in re.split(r"[ \t\n\r\f]+", line) if t)
    assert got == want


INTEGERS = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.integers(min_value=0, max_value=999).map(lambda v: f"+{v}"),
    st.sampled_from(["", " 12", "12 ", "1.0", "12x", "−205", "-", "+", "0x1F", "٣"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(INTEGERS, min_size=1, max_size=8))
def test_integers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(strict_long(F.col("t")).alias("v")).collect()]

    def parse(t):
        if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
            return None
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None

    assert got == [parse(t) for t in texts]


def _java_text(x: float) -> str:
    """Java's double text built from Python's shortest round-trip digits."""
    from decimal import Decimal

    if x == 0:
        return "0.0"
    sign = "-" if x < 0 else ""
    shortest = Decimal(repr(abs(x)))
    if 1e-3 <= abs(x) < 1e7:
        text = format(shortest, "f")
        return sign + (text if "." in text else text + ".0")
    t = shortest.as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{len(t.digits) + t.exponent - 1}"


def test_double_text_is_shortest_on_means_and_ranks(spark, sf001):
    from cairn.functions.values import double_text
    from cairn.plans import climate as climate_plans

    means = climate_plans.station_yearly_means(spark, sf001)
    values = [v for r in means.collect() for v in (r.mean_tmin, r.mean_tmax) if v is not None]
    values += [r.rank for r in spark.read.parquet(f"{sf001}/rank_state.parquet").collect()]
    values += [212.5, -41.375, 8.5e-4, 2.5e-4, 0.0041726, 1e7, 0.001]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", double_text(F.col("x")).alias("s")).collect():
        assert r.s == _java_text(r.x), (r.x, r.s)
