"""Station temperature aggregates.

All aggregates are sums and counts, which Spark combines map-side before the shuffle
(partial then final hash aggregation), so a station holding a large share of all lines costs
one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.values import double_text, ratio

TOTAL_COLUMNS = ("tmin_sum", "tmin_count", "tmax_sum", "tmax_count")


def drop_invalid(readings: DataFrame, on_error: str = "skip", origin: Column | None = None) -> DataFrame:
    """Handle temperature readings whose value is missing or not an integer.

    ``on_error='skip'`` drops them; ``'fail'`` makes the job stop with an error naming the
    first offending line that a task meets. Failing costs no extra pass over the data.
    """
    if on_error == "skip":
        return readings.where(F.col("value").isNotNull())
    if on_error == "fail":
        where = origin if origin is not None else F.col("line")
        failed = F.raise_error(F.concat(F.lit("invalid temperature reading: "), where.cast("string")))
        # a filter, because a column that no later step reads would not be computed
        return readings.where(F.when(F.col("value").isNotNull(), F.lit(True)).otherwise(failed.cast("boolean")))
    raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")


def split_elements(readings: DataFrame, *keep: str) -> DataFrame:
    """Route each value to a ``tmin`` or a ``tmax`` column; the other one is NULL."""
    element = F.col("element")
    return readings.select(
        *keep,
        F.when(element == "TMIN", F.col("value")).alias("tmin"),
        F.when(element == "TMAX", F.col("value")).alias("tmax"),
    )


def totals(temperatures: DataFrame, *keys: str) -> DataFrame:
    """Sums and counts of ``tmin`` and ``tmax`` per key; a count of 0 has a sum of 0."""
    return temperatures.groupBy(*keys).agg(
        F.coalesce(F.sum("tmin"), F.lit(0).cast("bigint")).alias("tmin_sum"),
        F.count("tmin").alias("tmin_count"),
        F.coalesce(F.sum("tmax"), F.lit(0).cast("bigint")).alias("tmax_sum"),
        F.count("tmax").alias("tmax_count"),
    )


def merge_totals(*parts: DataFrame, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Add up totals computed on separate batches of lines."""
    if not parts:
        raise ValueError("merge_totals needs at least one table")
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS])


def means_from_totals(totals_df: DataFrame, *keys: str) -> DataFrame:
    """``mean_tmin`` and ``mean_tmax`` from sums and counts; NULL where a count is 0."""
    return totals_df.select(
        *keys,
        ratio(F.col("tmin_sum"), F.col("tmin_count")).alias("mean_tmin"),
        ratio(F.col("tmax_sum"), F.col("tmax_count")).alias("mean_tmax"),
    )


def exact_mean(column: str) -> Column:
    """The mean of whole numbers, from their exact sum where that fits into 64 bits and from a double sum beyond."""
    total = F.coalesce(F.try_sum(column).cast("double"), F.sum(F.col(column).cast("double")))
    return ratio(total, F.count(column))


def means(temperatures: DataFrame, *keys: str) -> DataFrame:
    """Mean minimum and maximum per key, each over its own count."""
    return temperatures.groupBy(*keys).agg(exact_mean("tmin").alias("mean_tmin"), exact_mean("tmax").alias("mean_tmax"))


def station_means(temperatures: DataFrame) -> DataFrame:
    """Mean minimum and maximum per station, each over its own count."""
    return means(temperatures, "station")


def element_mean(readings: DataFrame) -> DataFrame:
    """Mean value per station of already filtered, valid readings."""
    return readings.groupBy("station").agg(exact_mean("value").alias("mean"))


def with_year(temperatures: DataFrame) -> DataFrame:
    """Keep readings with a valid date and add its calendar year."""
    return temperatures.where(F.col("obs_date").isNotNull()).withColumn(
        "year", F.year("obs_date")
    )


def yearly_means(dated: DataFrame) -> DataFrame:
    """Means per station and calendar year; years without readings have no row."""
    return means(dated, "station", "year")


def yearly_series(yearly: DataFrame) -> DataFrame:
    """One row per station with its yearly means as a list ascending by year.

    The list is built after the yearly aggregation, so its length is bounded by the number of
    years, however many lines a station has.
    """
    entry = F.struct(
        F.col("year").cast("int").alias("year"),
        F.col("mean_tmin").alias("mean_tmin"),
        F.col("mean_tmax").alias("mean_tmax"),
    )
    return yearly.groupBy("station").agg(F.sort_array(F.collect_list(entry)).alias("series"))


def merge_yearly_totals(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Add new per-(station, year) totals into saved ones; keys on one side keep their values."""
    joined = prior.alias("p").join(new.alias("n"), ["station", "year"], "full_outer")
    return joined.select(
        "station",
        F.col("year").cast("int").alias("year"),
        *[
            (F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0)))
            .cast("bigint")
            .alias(c)
            for c in TOTAL_COLUMNS
        ],
    )


def coverage(yearly_totals: DataFrame) -> DataFrame:
    """First and last year, number of years and reading counts per station."""
    both = (F.col("tmin_count") > 0) & (F.col("tmax_count") > 0)
    return yearly_totals.groupBy("station").agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count("*").alias("years"),
        F.count_if(both).alias("years_both"),
        F.sum("tmin_count").alias("tmin_count"),
        F.sum("tmax_count").alias("tmax_count"),
    )


def means_lines(means: DataFrame) -> DataFrame:
    """``station, mean_tmin, mean_tmax`` text with ``NA`` for a missing mean."""
    return means.select(
        F.concat(
            F.col("station"),
            F.lit(", "),
            double_text(F.col("mean_tmin")),
            F.lit(", "),
            double_text(F.col("mean_tmax")),
        ).alias("line")
    )


def series_lines(series: DataFrame) -> DataFrame:
    """``station, [(year, min, max), ...]`` text with ``NA`` for a missing mean."""
    entry = F.transform(
        "series",
        lambda e: F.concat(
            F.lit("("),
            e["year"].cast("string"),
            F.lit(", "),
            double_text(e["mean_tmin"]),
            F.lit(", "),
            double_text(e["mean_tmax"]),
            F.lit(")"),
        ),
    )
    return series.select(
        F.concat(F.col("station"), F.lit(", ["), F.array_join(entry, ", "), F.lit("]")).alias("line")
    )


def quarantine(readings: DataFrame) -> DataFrame:
    """Temperature readings no job can use, with the first reason that applies."""
    reason = (
        F.when(F.col("value").isNull(), F.lit("bad_value"))
        .when(F.col("obs_date").isNull(), F.lit("bad_date"))
    )
    return readings.withColumn("reason", reason).where(F.col("reason").isNotNull())


def daily(readings: DataFrame) -> DataFrame:
    """One row per station and day, ``station, obs_date, tmin, tmax``, from valid readings with their origin.

    Of several readings of an element the last delivered counts: the greatest by ``loaded_at``, then ``file_name``,
    ``line_no`` and value. Both elements are settled in one aggregation that is combined before its shuffle.
    """

    def last(element: str) -> Column:
        delivered = F.struct("loaded_at", "file_name", "line_no", "value")
        return F.max(F.when(F.col("element") == element, delivered))["value"]

    return readings.groupBy("station", "obs_date").agg(last("TMIN").alias("tmin"), last("TMAX").alias("tmax"))


def by_element(temperatures: DataFrame, keys: list[str], tmin: str = "tmin", tmax: str = "tmax", value: str = "value") -> DataFrame:
    """The two temperature columns below each other, as ``element`` and ``value``, without nulls."""
    entries = F.array(F.struct(F.lit("TMIN").alias("element"), F.col(tmin).alias(value)), F.struct(F.lit("TMAX").alias("element"), F.col(tmax).alias(value)))
    return temperatures.select(*keys, F.inline(entries)).where(F.col(value).isNotNull())


def anomalies(days: DataFrame, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """``element, year, anomaly, stations``: how far each year was from normal, averaged over all stations.

    The normal of a station, element and month is its mean over the given years; values without one don't count.
    Values are summed up by month first, so both the normals and the anomalies come from that small table.
    """
    dated = by_element(days, ["station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")])
    keys = ["station", "element", "month"]
    months = dated.groupBy(*keys, "year").agg(F.avg("value").alias("mean"), F.count("*").alias("n")).checkpoint()
    normal = months.where(F.col("year").between(first_year, last_year)).groupBy(*keys).agg(
        (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("normal")
    )
    yearly = months.join(normal, keys).groupBy("station", "element", "year").agg(
        (F.sum((F.col("mean") - F.col("normal")) * F.col("n")) / F.sum("n")).alias("anomaly")
    )
    return yearly.groupBy("element", "year").agg(F.avg("anomaly").alias("anomaly"), F.count("*").alias("stations"))


def _segments():
    """The best split of a series into levels, built in a closure so that executors receive it by value."""

    def starts(values):
        """Where each run of the cheapest split begins: squared deviations plus 2 v ln(n) for each break.

        All splits into 1, 2, ... runs are compared; of equally cheap ones that with the fewest runs wins.
        """
        import numpy as np

        n = len(values)
        values = values - values.mean()
        price = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0.0
        sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
        begin, end = np.arange(n)[:, None], np.arange(1, n + 1)[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            cost = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        cost = np.where(end > begin, np.maximum(cost, 0), np.inf)
        least, cuts = cost[0], [np.zeros(n, int)]  # the least cost up to each end, and where its last run begins
        found, best = 1, least[-1]
        for runs in range(2, n + 1):
            if price * (runs - 1) >= best:
                break
            total = least[:-1, None] + cost[1:]
            cuts.append(total.argmin(axis=0) + 1)
            least = total.min(axis=0)
            full = least[-1] + price * (runs - 1)
            if full < best - 1e-9 * max(1.0, best):
                found, best = runs, full
        at, begins = n, []
        for runs in range(found, 0, -1):
            at = int(cuts[runs - 1][at - 1])
            begins.append(at)
        return begins[::-1]

    return starts


level_starts = _segments()


def breaks(yearly: DataFrame) -> DataFrame:
    """The levels of each station's yearly means: ``station, element, first_year, last_year, years, mean``.

    A series, one mean a year, is split where its level jumps; see ``level_starts``. It is built after the yearly
    aggregation, so its length is bounded by the number of years.
    """
    starts = level_starts
    series = by_element(yearly, ["station", "year"], "mean_tmin", "mean_tmax", "mean").groupBy("station", "element").agg(
        F.array_sort(F.collect_list(F.struct("year", "mean"))).alias("series")
    )

    def split(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            rows = []
            for station, element, years, means in batch.itertuples(index=False):
                begins = starts(np.asarray(means, float))
                for i, j in zip(begins, [*begins[1:], len(means)]):
                    rows.append((station, element, int(years[i]), int(years[j - 1]), j - i, float(np.mean(means[i:j]))))
            yield pd.DataFrame(rows, columns=["station", "element", "first_year", "last_year", "years", "mean"])

    schema = "station string, element string, first_year int, last_year int, years bigint, mean double"
    return series.select("station", "element", F.col("series.year").alias("years"), F.col("series.mean").alias("means")).mapInPandas(split, schema)


def summaries(readings: DataFrame, *keys: str, precision: int = 1000) -> DataFrame:
    """A mergeable summary of the values per key: their number and a quantile sketch of bounded size."""
    return readings.groupBy(*keys).agg(F.count("value").alias("readings"), F.kll_sketch_agg_bigint("value", precision).alias("sketch"))


def quantiles(saved: DataFrame, *keys: str, shares: tuple[float, ...] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Merge saved summaries per key and read off the values below which the given shares of all readings lie.

    With the default precision a result's rank is off by about 0.3 % of the readings, however many parts are merged.
    """
    merged = saved.groupBy(*keys).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(f"p{round(100 * share):02}") for share in shares]
    return merged.select(*keys, "readings", *found)
