"""Daily values, anomalies, breaks and quantiles of stations."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import climate
from cairn.plans import climate as plans
from tests.oracle import assert_same


def lines(spark, folder, rows):
    schema = "file_name string, line_no bigint, line string, loaded_at timestamp"
    table = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(rows)], "file_name string, line_no bigint, line string")
    table.withColumn("loaded_at", F.timestamp_seconds(F.lit(0))).to(spark.createDataFrame([], schema).schema).write.parquet(f"{folder}/weather_lines.parquet")
    return folder


@pytest.mark.parametrize("job,sql", [
    (plans.daily_temperatures, plans.DAILY_TEMPERATURES_SQL), (plans.temperature_anomalies, plans.TEMPERATURE_ANOMALIES_SQL),
], ids=["daily_temperatures", "temperature_anomalies"])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, digits=6)


def test_later_lines_correct_earlier_ones(spark, scratch):
    found = plans.daily_temperatures(spark, lines(spark, scratch, [
        "S,20000101,TMAX,5", "S,20000101,TMAX,7,,", "S,20000101,TMAX,9,,G", "S,20000101,TMAX,-9999", "S,20000101,TMAX,x",
        "S,20000101,TMIN,-3,,,,late", "S,20000102,TMIN,1,,G", "S,20001332,TMIN,1",
    ])).collect()
    assert [(r.station, str(r.obs_date), r.tmin, r.tmax) for r in found] == [("S", "2000-01-01", -3, 7)]


def test_means_of_very_large_values(spark, scratch):
    top = 2**63 - 1
    folder = lines(spark, scratch, [f"S,20000101,TMAX,{top}", f"S,20000102,TMAX,{top}", "S,20000101,TMIN,1", "S,20000101,TMIN,2"])
    assert [tuple(r) for r in plans.station_means(spark, folder).collect()] == [("S", 1.5, float(top))]
    assert plans.station_element_mean(spark, folder).first().mean == float(top)
    assert plans.station_yearly_means(spark, folder).first().mean_tmax == float(top)
    assert plans.station_year_series(spark, folder).first().series[0].mean_tmax == float(top)


def cheapest(values):
    """The least cost of any split, and the fewest breaks that reach it."""
    n = len(values)
    v = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    costs = {}
    for k in range(n):
        for cut in combinations(range(1, n), k):
            parts = np.split(np.array(values, float), cut)
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * v * math.log(n) * k
            costs[k] = min(cost, costs.get(k, math.inf))
    best = min(costs.values())
    return best, min(k for k, c in costs.items() if c <= best + 1e-9 * max(1, best))


def test_breaks_equal_exhaustive_search():
    rng = random.Random(3)
    for _ in range(150):
        n, level = rng.randint(1, 10), rng.choice([0, 30])
        values = [rng.choice([0, 0, 1, 2.5, 7]) + (level if i > n // 2 else 0) for i in range(n)]
        begins = climate.level_starts(np.array(values, float))
        best, breaks = cheapest(values)
        parts = np.split(np.array(values, float), begins[1:])
        v = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
        cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * v * math.log(n) * (len(begins) - 1)
        assert begins[0] == 0 and len(begins) - 1 == breaks and abs(cost - best) < 1e-8


def test_planted_break_is_found(spark, scratch):
    rows = [f"S,{year}0601,TMAX,{(100 if year < 1990 else 160) + year % 3}" for year in range(1970, 2010) if year != 1980]
    found = sorted(plans.station_breaks(spark, lines(spark, scratch, rows)).collect(), key=lambda r: r.first_year)
    assert [(r.element, r.first_year, r.last_year, r.years) for r in found] == [("TMAX", 1970, 1989, 19), ("TMAX", 1990, 2009, 20)]


def test_quantiles_keep_their_bound(spark, sf001):
    values = {}
    valid = climate.by_element(plans.temperature_columns(spark, sf001), ["station"]).where("value <> -9999")
    for r in valid.collect():
        values.setdefault((r.station, r.element), []).append(r.value)
    found = plans.station_quantiles(spark, sf001).collect()
    assert {(r.station, r.element): r.readings for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        own = values[r.station, r.element]
        for share, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert value in own
            assert sum(v <= value for v in own) >= (share - 0.01) * len(own) - 1e-9
            assert sum(v < value for v in own) <= (share + 0.01) * len(own) + 1e-9
