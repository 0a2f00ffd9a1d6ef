"""Station climate jobs: reference SQL at sf0.01 and hand-computed cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import climate as plans
from tests.oracle import assert_same

ORACLE_CASES = [
    (plans.station_means, plans.STATION_MEANS_SQL),
    (plans.station_totals, plans.STATION_TOTALS_SQL),
    (plans.station_element_mean, plans.STATION_ELEMENT_MEAN_SQL),
    (plans.temperature_columns, plans.TEMPERATURE_COLUMNS_SQL),
    (plans.station_yearly_means, plans.STATION_YEARLY_MEANS_SQL),
    (plans.reading_quarantine, plans.READING_QUARANTINE_SQL),
    (plans.parse_readings, plans.PARSE_READINGS_SQL),
    (plans.station_coverage, plans.STATION_COVERAGE_SQL),
    (plans.station_totals_upsert, plans.STATION_TOTALS_UPSERT_SQL),
    (plans.station_means_from_totals, plans.STATION_MEANS_FROM_TOTALS_SQL),
    (plans.station_yearly_means_from_totals, plans.STATION_YEARLY_MEANS_FROM_TOTALS_SQL),
    (plans.station_year_series, plans.STATION_YEAR_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


# Made-up CSV lines for the test, including a bad value on a non-temperature line.
SAMPLE_LINES = [
    "ST1,18810101,TMAX,30,,,X,",
    "ST1,18800101,TMAX,10",
    "ST1,18800102,TMAX,20",
    "ST1,18800101,TMIN,-5",
    "ST2,18800101,TMIN,7",
    "ST3,18800101,PRCP,99",
    "ST5,18800101,PRCP,oops",
    "ST6,18800101,TMAX",
    "ID,DATE,ELEMENT,VALUE",
    "",
]


def _folder(spark, scratch, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").withColumn(
        "loaded_at", F.current_timestamp()
    )
    df.write.parquet(os.path.join(scratch, "weather_lines.parquet"))
    return scratch


def test_hand_case(spark, scratch):
    folder = _folder(spark, scratch, SAMPLE_LINES)
    means = {r.station: (r.mean_tmin, r.mean_tmax) for r in plans.station_means(spark, folder).collect()}
    assert means == {"ST1": (-5.0, 20.0), "ST2": (7.0, None)}
    lines = {r.line for r in plans.station_means_lines(spark, folder).collect()}
    assert lines == {"ST1, -5.0, 20.0", "ST2, 7.0, NA"}
    series = {r.line for r in plans.station_series_lines(spark, folder).collect()}
    assert series == {"ST1, [(1880, -5.0, 15.0), (1881, NA, 30.0)]", "ST2, [(1880, 7.0, NA)]"}
    # the three-field TMAX line is the only invalid reading; PRCP lines never fail
    with pytest.raises(Exception, match="invalid temperature reading"):
        plans.station_means_strict(spark, folder).collect()


def test_strict_passes_without_bad_values(spark, scratch):
    folder = _folder(spark, scratch, SAMPLE_LINES[:7])
    got = {r.station: (r.mean_tmin, r.mean_tmax) for r in plans.station_means_strict(spark, folder).collect()}
    assert got == {"ST1": (-5.0, 20.0), "ST2": (7.0, None)}


def test_strict_fails_on_delivered_lines(spark, sf001):
    with pytest.raises(Exception, match="invalid temperature reading"):
        plans.station_means_strict(spark, sf001).collect()


def test_series_explodes_back_to_yearly(spark, sf001):
    series = plans.station_year_series(spark, sf001)
    exploded = series.select("station", F.inline("series"))
    yearly = plans.station_yearly_means(spark, sf001)
    assert exploded.exceptAll(yearly).count() == 0
    assert yearly.exceptAll(exploded).count() == 0
    ordered = series.select(F.expr("series.year = array_sort(series.year)").alias("ok"))
    assert ordered.where("not ok").count() == 0


def test_totals_merge_across_batches(spark, scratch):
    from cairn.operators import climate

    folder = _folder(spark, scratch, SAMPLE_LINES[:5])
    temps = plans.temperature_columns(spark, folder)
    a, b = temps.randomSplit([0.5, 0.5], seed=3)
    merged = climate.merge_totals(climate.totals(a, "station"), climate.totals(b, "station"))
    whole = climate.totals(temps, "station")
    assert sorted(merged.collect()) == sorted(whole.select(merged.columns).collect())


def test_raw_jobs_write_text(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "1880.csv"), "w") as fh:
        fh.write("\n".join(SAMPLE_LINES[:6]) + "\n")
    out = os.path.join(scratch, "means")
    plans.run_station_means(spark, [src], out, on_error="skip")
    written = {r.value for r in spark.read.text(out).collect()}
    assert written == {"ST1, -5.0, 20.0", "ST2, 7.0, NA"}
    out2 = os.path.join(scratch, "series")
    plans.run_station_series(spark, [src], out2)
    written = {r.value for r in spark.read.text(out2).collect()}
    assert "ST1, [(1880, -5.0, 15.0), (1881, NA, 30.0)]" in written


def test_upsert_writes_new_table(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "1880.csv"), "w") as fh:
        fh.write("\n".join(SAMPLE_LINES[:6]) + "\n")
    prior = os.path.join(scratch, "prior")
    spark.createDataFrame(
        [("ST1", 1880, 100, 2, 0, 0), ("ST9", 1880, 1, 1, 2, 1)],
        "station string, year int, tmin_sum bigint, tmin_count bigint, tmax_sum bigint, tmax_count bigint",
    ).write.parquet(prior)
    merged = plans.run_totals_upsert(spark, prior, [src], os.path.join(scratch, "v2"))
    got = {(r.station, r.year): tuple(r)[2:] for r in merged.collect()}
    assert got[("ST1", 1880)] == (95, 3, 30, 2)
    assert got[("ST9", 1880)] == (1, 1, 2, 1)
    assert got[("ST1", 1881)] == (0, 0, 30, 1)
    assert spark.read.parquet(prior).count() == 2


def test_station_trends(spark, scratch):
    from cairn.plans import climate as plans

    lines = [f"S,{1990 + i}0101,TMIN,{10 * i}" for i in range(5)] + ["S,19950101,TMIN,-9999", "S,19900101,TMAX,7", "T,19900101,TMAX,x"]
    spark.createDataFrame([("f.csv", i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string").write.parquet(
        f"{scratch}/weather_lines.parquet"
    )
    (row,) = plans.station_trends(spark, scratch).collect()
    assert (row.station, round(row.tmin_trend, 9), row.tmin_years, row.tmax_trend, row.tmax_years) == ("S", 10.0, 5, None, 1)
