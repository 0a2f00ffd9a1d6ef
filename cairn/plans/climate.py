"""Station climate jobs over delivered weather CSV lines (table ``weather_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.values import strict_long
from cairn.operators import climate
from cairn.session import delivered_table, read_table
from cairn.sources.lines import delivered_lines, read_lines, write_lines
from cairn.sources.weather import parse_readings as parse_lines
from cairn.sources.weather import temperature_readings

# The value that marks a missing reading.
MISSING = -9999


def _origin():
    """Where a line came from: ``file:line_no:text``."""
    return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"), F.col("line"))


def _lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "weather_lines").select(*(columns or ("line",)))


def _temperatures(spark: SparkSession, folder: str, on_error: str = "skip") -> DataFrame:
    readings = temperature_readings(_lines(spark, folder, "file_name", "line_no", "line"))
    valid = climate.drop_invalid(readings, on_error, origin=_origin())
    return climate.split_elements(valid, "station", "obs_date")


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with at least four fields as a typed reading."""
    lines = _lines(spark, folder, "file_name", "line_no", "line", "loaded_at")
    return parse_lines(lines).select(
        "file_name", "line_no", "station", "obs_date", "element", "value", "loaded_at"
    )


def temperature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Valid TMIN/TMAX readings with the value in a ``tmin`` or ``tmax`` column."""
    return _temperatures(spark, folder)


def station_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean minimum and maximum temperature per station; bad values are skipped."""
    return climate.station_means(_temperatures(spark, folder))


def station_means_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Station means that fail, naming a line, when any TMIN/TMAX value is not an integer."""
    return climate.station_means(_temperatures(spark, folder, on_error="fail"))


def station_element_mean(spark: SparkSession, folder: str, element: str = "TMAX") -> DataFrame:
    """Mean of one element per station, as the single-machine analyzers compute it."""
    fields = F.split(F.col("line"), ",", -1)
    readings = _lines(spark, folder).where(F.get(fields, 2) == element).select(
        F.get(fields, 0).alias("station"), strict_long(F.get(fields, 3)).alias("value")
    )
    return climate.element_mean(readings.where(F.col("value").isNotNull()))


def station_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Mergeable sums and counts of TMIN and TMAX per station."""
    return climate.totals(_temperatures(spark, folder), "station")


def _yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return climate.totals(climate.with_year(_temperatures(spark, folder)), "station", "year")


def station_yearly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means per station and calendar year; readings with an invalid date are skipped."""
    return climate.yearly_means(climate.with_year(_temperatures(spark, folder))).select(
        "station", F.col("year").cast("int").alias("year"), "mean_tmin", "mean_tmax"
    )


def _present_yearly(spark: SparkSession, folder: str) -> DataFrame:
    present = _temperatures(spark, folder).where(F.coalesce("tmin", "tmax") != MISSING)
    return climate.yearly_means(climate.with_year(present))


def station_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The runs of years in which a station's temperatures keep their level, such as between moves of the station."""
    return climate.breaks(_present_yearly(spark, folder))


def station_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Low, middle and high temperatures per station, merged from saved summaries of each delivered file.

    The summaries stay under the job's state folder, so a later delivery needs no second look at these lines.
    """
    readings = climate.drop_invalid(temperature_readings(_lines(spark, folder, "file_name", "line"))).where(F.col("value") != MISSING)
    saved = delivered_table(climate.summaries(readings, "station", "element", "file_name"), "station_quantiles")
    return climate.quantiles(saved, "station", "element")


def daily_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """One checked row per station and day; later deliveries correct earlier ones, and flagged readings don't count."""
    readings = temperature_readings(_lines(spark, folder, "file_name", "line_no", "line", "loaded_at"))
    flag = F.coalesce(F.get(F.split("line", ",", -1), F.lit(5)), F.lit(""))
    good = climate.drop_invalid(readings).where((F.col("value") != MISSING) & F.col("obs_date").isNotNull() & (flag == ""))
    return climate.daily(good)


def temperature_anomalies(spark: SparkSession, folder: str, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """How much warmer or colder than normal each year was, averaged over all stations."""
    return climate.anomalies(daily_temperatures(spark, folder), first_year, last_year)


def station_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares slope per year of each station's yearly mean temperatures; -9999 marks a missing reading."""
    yearly = _present_yearly(spark, folder)
    return yearly.groupBy("station").agg(
        F.regr_slope("mean_tmin", "year").alias("tmin_trend"),
        F.count("mean_tmin").alias("tmin_years"),
        F.regr_slope("mean_tmax", "year").alias("tmax_trend"),
        F.count("mean_tmax").alias("tmax_years"),
    )


def station_year_series(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station with its yearly means ordered by year."""
    return climate.yearly_series(station_yearly_means(spark, folder))


def station_means_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Station means as the text lines the distributed job writes."""
    return delivered_lines(climate.means_lines(station_means(spark, folder)), "station_means")


def station_series_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly series as the text lines the secondary-sort job writes."""
    return delivered_lines(climate.series_lines(station_year_series(spark, folder)), "station_year_series")


def reading_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """TMIN/TMAX lines with a bad value or a bad date, with the reason."""
    readings = temperature_readings(_lines(spark, folder, "file_name", "line_no", "line", "loaded_at"))
    bad = climate.quarantine(readings).select("file_name", "line_no", "line", "loaded_at", "reason")
    return delivered_table(bad, "reading_quarantine")


def station_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Saved per-(station, year) totals with the totals of the delivered lines added."""
    prior = read_table(spark, folder, "station_totals_prior")
    return delivered_table(climate.merge_yearly_totals(prior, _yearly_totals(spark, folder)), "station_totals")


def station_means_from_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Overall station means over saved totals plus the delivered lines."""
    merged = station_totals_upsert(spark, folder)
    summed = merged.groupBy("station").agg(*[F.sum(c).alias(c) for c in climate.TOTAL_COLUMNS])
    kept = summed.where((F.col("tmin_count") > 0) | (F.col("tmax_count") > 0))
    return climate.means_from_totals(kept, "station")


def station_yearly_means_from_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Means per station and year over saved totals plus the delivered lines.

    The yearly view a user reads after an upsert: years that only the saved totals cover keep
    their means, years in both combine their sums and counts.
    """
    merged = station_totals_upsert(spark, folder)
    kept = merged.where((F.col("tmin_count") > 0) | (F.col("tmax_count") > 0))
    return climate.means_from_totals(kept, "station", "year")


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last year, years covered and reading counts per station."""
    return climate.coverage(_yearly_totals(spark, folder))


# -- jobs over raw files ---------------------------------------------------------------------


def _raw_temperatures(spark: SparkSession, inputs: list[str], on_error: str) -> DataFrame:
    lines = read_lines(spark, *inputs)
    readings = temperature_readings(lines)
    valid = climate.drop_invalid(readings, on_error, origin=F.concat_ws(":", "file_name", "line"))
    return climate.split_elements(valid, "station", "obs_date")


def run_station_means(
    spark: SparkSession, inputs: list[str], output: str, on_error: str = "fail"
) -> None:
    """Read CSV files, write ``station, mean_tmin, mean_tmax`` lines (``NA`` when missing).

    With ``on_error='fail'`` a bad value stops the job before anything is committed.
    """
    means = climate.station_means(_raw_temperatures(spark, inputs, on_error))
    write_lines(climate.means_lines(means), output)


def run_station_series(
    spark: SparkSession, inputs: list[str], output: str, on_error: str = "fail"
) -> None:
    """Read CSV files, write ``station, [(year, min, max), ...]`` lines."""
    temps = _raw_temperatures(spark, inputs, on_error)
    if on_error == "fail":
        temps = temps.withColumn(
            "obs_date",
            F.when(F.col("obs_date").isNotNull(), F.col("obs_date")).otherwise(
                F.raise_error(F.lit("temperature reading with an invalid date")).cast("date")
            ),
        )
    yearly = climate.yearly_means(climate.with_year(temps))
    write_lines(climate.series_lines(climate.yearly_series(yearly)), output)


def run_totals_upsert(
    spark: SparkSession, prior_path: str, inputs: list[str], output: str
) -> DataFrame:
    """Merge the totals of newly delivered CSV files into saved totals, written to ``output``.

    The prior table is only read; it stays readable and unchanged until the new table has been
    committed (Spark writes ``_SUCCESS`` last), and readers then switch to ``output``.
    """
    if output.rstrip("/") == prior_path.rstrip("/"):
        raise ValueError("write the merged totals to a new path, not over the prior table")
    prior = spark.read.parquet(prior_path)
    new = climate.totals(climate.with_year(_raw_temperatures(spark, inputs, "skip")), "station", "year")
    merged = climate.merge_yearly_totals(prior, new)
    merged.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


# -- reference SQL (DuckDB, tables registered as views under their names) ---------------------

_TEMPERATURE_READINGS_SQL = """
WITH f AS (
  SELECT file_name, line_no, line, loaded_at, string_split(line, ',') AS a FROM weather_lines
), r AS (
  SELECT file_name, line_no, line, loaded_at, a[1] AS station, a[3] AS element,
         CASE WHEN regexp_full_match(a[4], '[+-]?[0-9]+') THEN TRY_CAST(a[4] AS BIGINT) END AS value,
         CASE WHEN regexp_full_match(a[2], '[0-9]{8}')
              THEN CAST(TRY_STRPTIME(a[2], '%Y%m%d') AS DATE) END AS obs_date
  FROM f WHERE len(a) >= 3 AND a[3] IN ('TMIN', 'TMAX')
), t AS (
  SELECT station, obs_date,
         CASE WHEN element = 'TMIN' THEN value END AS tmin,
         CASE WHEN element = 'TMAX' THEN value END AS tmax
  FROM r WHERE value IS NOT NULL
)
"""

STATION_MEANS_SQL = _TEMPERATURE_READINGS_SQL + """
SELECT station, sum(tmin)::DOUBLE / count(tmin) AS mean_tmin, sum(tmax)::DOUBLE / count(tmax) AS mean_tmax
FROM t GROUP BY station
"""

STATION_TOTALS_SQL = _TEMPERATURE_READINGS_SQL + """
SELECT station, coalesce(sum(tmin), 0)::BIGINT AS tmin_sum, count(tmin) AS tmin_count,
       coalesce(sum(tmax), 0)::BIGINT AS tmax_sum, count(tmax) AS tmax_count
FROM t GROUP BY station
"""

STATION_ELEMENT_MEAN_SQL = _TEMPERATURE_READINGS_SQL + """
SELECT station, sum(tmax)::DOUBLE / count(tmax) AS mean FROM t WHERE tmax IS NOT NULL GROUP BY station
"""

TEMPERATURE_COLUMNS_SQL = _TEMPERATURE_READINGS_SQL + """
SELECT station, obs_date, tmin, tmax FROM t
"""

STATION_YEARLY_MEANS_SQL = _TEMPERATURE_READINGS_SQL + """
SELECT station, CAST(year(obs_date) AS INTEGER) AS year,
       sum(tmin)::DOUBLE / count(tmin) AS mean_tmin, sum(tmax)::DOUBLE / count(tmax) AS mean_tmax
FROM t WHERE obs_date IS NOT NULL GROUP BY station, year(obs_date)
"""

READING_QUARANTINE_SQL = _TEMPERATURE_READINGS_SQL + """
SELECT file_name, line_no, line, loaded_at,
       CASE WHEN value IS NULL THEN 'bad_value' ELSE 'bad_date' END AS reason
FROM r WHERE value IS NULL OR obs_date IS NULL
"""

PARSE_READINGS_SQL = """
WITH f AS (SELECT *, string_split(line, ',') AS a FROM weather_lines)
SELECT file_name, line_no, a[1] AS station,
       CASE WHEN regexp_full_match(a[2], '[0-9]{8}') THEN CAST(TRY_STRPTIME(a[2], '%Y%m%d') AS DATE) END AS obs_date,
       a[3] AS element,
       CASE WHEN regexp_full_match(a[4], '[+-]?[0-9]+') THEN TRY_CAST(a[4] AS BIGINT) END AS value,
       loaded_at
FROM f WHERE len(a) >= 4
"""

_YEARLY_TOTALS_SQL = _TEMPERATURE_READINGS_SQL + """
, y AS (
  SELECT station, CAST(year(obs_date) AS INTEGER) AS year,
         coalesce(sum(tmin), 0)::BIGINT AS tmin_sum, count(tmin) AS tmin_count,
         coalesce(sum(tmax), 0)::BIGINT AS tmax_sum, count(tmax) AS tmax_count
  FROM t WHERE obs_date IS NOT NULL GROUP BY station, year(obs_date)
)
"""

STATION_COVERAGE_SQL = _YEARLY_TOTALS_SQL + """
SELECT station, min(year) AS first_year, max(year) AS last_year, count(*) AS years,
       count(*) FILTER (WHERE tmin_count > 0 AND tmax_count > 0) AS years_both,
       sum(tmin_count)::BIGINT AS tmin_count, sum(tmax_count)::BIGINT AS tmax_count
FROM y GROUP BY station
"""

STATION_TOTALS_UPSERT_SQL = _YEARLY_TOTALS_SQL + """
SELECT coalesce(p.station, y.station) AS station, coalesce(p.year, y.year) AS year,
       (coalesce(p.tmin_sum, 0) + coalesce(y.tmin_sum, 0))::BIGINT AS tmin_sum,
       (coalesce(p.tmin_count, 0) + coalesce(y.tmin_count, 0))::BIGINT AS tmin_count,
       (coalesce(p.tmax_sum, 0) + coalesce(y.tmax_sum, 0))::BIGINT AS tmax_sum,
       (coalesce(p.tmax_count, 0) + coalesce(y.tmax_count, 0))::BIGINT AS tmax_count
FROM station_totals_prior p FULL OUTER JOIN y ON p.station = y.station AND p.year = y.year
"""

STATION_MEANS_FROM_TOTALS_SQL = _YEARLY_TOTALS_SQL + """
, m AS (
  SELECT coalesce(p.station, y.station) AS station,
         coalesce(p.tmin_sum, 0) + coalesce(y.tmin_sum, 0) AS tmin_sum,
         coalesce(p.tmin_count, 0) + coalesce(y.tmin_count, 0) AS tmin_count,
         coalesce(p.tmax_sum, 0) + coalesce(y.tmax_sum, 0) AS tmax_sum,
         coalesce(p.tmax_count, 0) + coalesce(y.tmax_count, 0) AS tmax_count
  FROM station_totals_prior p FULL OUTER JOIN y ON p.station = y.station AND p.year = y.year
)
SELECT station,
       CASE WHEN sum(tmin_count) > 0 THEN sum(tmin_sum)::DOUBLE / sum(tmin_count) END AS mean_tmin,
       CASE WHEN sum(tmax_count) > 0 THEN sum(tmax_sum)::DOUBLE / sum(tmax_count) END AS mean_tmax
FROM m GROUP BY station HAVING sum(tmin_count) > 0 OR sum(tmax_count) > 0
"""

STATION_YEARLY_MEANS_FROM_TOTALS_SQL = _YEARLY_TOTALS_SQL + """
, m AS (
  SELECT coalesce(p.station, y.station) AS station, coalesce(p.year, y.year) AS year,
         coalesce(p.tmin_sum, 0) + coalesce(y.tmin_sum, 0) AS tmin_sum,
         coalesce(p.tmin_count, 0) + coalesce(y.tmin_count, 0) AS tmin_count,
         coalesce(p.tmax_sum, 0) + coalesce(y.tmax_sum, 0) AS tmax_sum,
         coalesce(p.tmax_count, 0) + coalesce(y.tmax_count, 0) AS tmax_count
  FROM station_totals_prior p FULL OUTER JOIN y ON p.station = y.station AND p.year = y.year
)
SELECT station, year,
       CASE WHEN tmin_count > 0 THEN tmin_sum::DOUBLE / tmin_count END AS mean_tmin,
       CASE WHEN tmax_count > 0 THEN tmax_sum::DOUBLE / tmax_count END AS mean_tmax
FROM m WHERE tmin_count > 0 OR tmax_count > 0
"""

STATION_YEAR_SERIES_SQL = _TEMPERATURE_READINGS_SQL + """
, y AS (
  SELECT station, CAST(year(obs_date) AS INTEGER) AS year,
         sum(tmin)::DOUBLE / count(tmin) AS mean_tmin, sum(tmax)::DOUBLE / count(tmax) AS mean_tmax
  FROM t WHERE obs_date IS NOT NULL GROUP BY station, year(obs_date)
)
SELECT station, list(struct_pack(year := year, mean_tmin := mean_tmin, mean_tmax := mean_tmax) ORDER BY year) AS series
FROM y GROUP BY station
"""

DAILY_TEMPERATURES_SQL = """
WITH f AS (SELECT *, string_split(line, ',') AS a FROM weather_lines),
r AS (
  SELECT file_name, line_no, loaded_at, a[1] AS station, a[3] AS element,
         CASE WHEN regexp_full_match(a[4], '[+-]?[0-9]+') THEN TRY_CAST(a[4] AS BIGINT) END AS value,
         CASE WHEN regexp_full_match(a[2], '[0-9]{8}') THEN CAST(TRY_STRPTIME(a[2], '%Y%m%d') AS DATE) END AS obs_date
  FROM f WHERE a[3] IN ('TMIN', 'TMAX') AND coalesce(a[6], '') = ''
), last AS (
  SELECT station, obs_date, element, value FROM r WHERE value <> -9999 AND obs_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station, obs_date, element ORDER BY loaded_at DESC, file_name DESC, line_no DESC, value DESC) = 1
)
SELECT station, obs_date, max(value) FILTER (WHERE element = 'TMIN') AS tmin, max(value) FILTER (WHERE element = 'TMAX') AS tmax
FROM last GROUP BY station, obs_date
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH days AS ({DAILY_TEMPERATURES_SQL}),
v AS (
  SELECT station, 'TMIN' AS element, obs_date, tmin AS value FROM days WHERE tmin IS NOT NULL
  UNION ALL SELECT station, 'TMAX', obs_date, tmax FROM days WHERE tmax IS NOT NULL
), normal AS (
  SELECT station, element, month(obs_date) AS month, avg(value) AS normal FROM v WHERE year(obs_date) BETWEEN 1961 AND 1990 GROUP BY ALL
), yearly AS (
  SELECT station, element, year(obs_date) AS year, avg(value - normal) AS anomaly
  FROM v JOIN normal USING (station, element) WHERE month(obs_date) = month GROUP BY ALL
)
SELECT element, CAST(year AS INTEGER) AS year, avg(anomaly) AS anomaly, count(*) AS stations FROM yearly GROUP BY element, year
"""
