"""Station readings: flattening, range and band filters, maxima, band histograms.

Stations arrive with nested ``measurements ARRAY<STRUCT<time INT, temperature DOUBLE>>``
and may be repeated as identical rows; they are taken once per ``station_id``.  A band
around a target ``t`` with radius ``r`` is ``t - r <= temperature <= t + r`` with both
bounds computed in double precision.  Readings with a null field never match a filter
on that field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_stations(stations: DataFrame) -> DataFrame:
    """One row per ``station_id``.

    Repeated rows of a station are identical copies, so a ``distinct`` over the whole
    row deduplicates with hash aggregation (the nested list is part of the key).
    """
    return stations.distinct()


def flatten_stations(stations: DataFrame) -> DataFrame:
    """``station_id, pos, city, time, temperature``: one row per list element."""
    return (distinct_stations(stations)
            .select("station_id", "city", F.posexplode("measurements").alias("pos", "m"))
            .select("station_id", F.col("pos").cast("int").alias("pos"), "city",
                    F.col("m.time").alias("time"), F.col("m.temperature").alias("temperature")))


def in_time_range(readings: DataFrame, start, end) -> DataFrame:
    """Readings with ``start <= time <= end``; bounds may be numbers or columns."""
    return readings.where(F.col("time").between(start, end))


def band_bounds(target: float, radius: float) -> tuple[float, float]:
    return float(target) - float(radius), float(target) + float(radius)


def in_band(readings: DataFrame, target: float, radius: float) -> DataFrame:
    lo, hi = band_bounds(target, radius)
    return readings.where(F.col("temperature").between(F.lit(lo), F.lit(hi)))


def max_temperature(stations: DataFrame, start, end, by: list[str]) -> DataFrame:
    """Largest temperature per ``by`` group over readings in the time range.

    Each station's list gives its maximum in place; repeated rows do not change a maximum,
    so they need no removal.
    """
    in_range = F.filter("measurements", lambda m: m["time"].between(start, end))
    return (stations.select(*by, F.array_max(F.transform(in_range, lambda m: m["temperature"])).alias("_max"))
            .where(F.col("_max").isNotNull())
            .groupBy(*by).agg(F.max("_max").alias("max_temperature")))


def targets_frame(spark: SparkSession, targets, radius: float) -> DataFrame:
    """Distinct targets with their band bounds; equal targets collapse to one."""
    rows = sorted({float(t) for t in targets})
    schema = T.StructType([T.StructField("target", T.DoubleType(), False),
                           T.StructField("lo", T.DoubleType(), False),
                           T.StructField("hi", T.DoubleType(), False)])
    return spark.createDataFrame([(t, *band_bounds(t, radius)) for t in rows], schema)


def band_matches(readings: DataFrame, targets, radius: float) -> DataFrame:
    """One row per (target, reading) whose band holds the reading.

    The target list is a parameter of the query (a handful of values), so it is
    broadcast and matched with a range condition; a reading in two bands gives two rows.
    """
    tgt = targets_frame(readings.sparkSession, targets, radius)
    cond = (F.col("temperature") >= F.col("lo")) & (F.col("temperature") <= F.col("hi"))
    return (readings.where(F.col("temperature").isNotNull())
            .join(F.broadcast(tgt), cond)
            .drop("lo", "hi"))


def band_histogram(readings: DataFrame, targets, radius: float) -> DataFrame:
    """Per target, how many matching readings have each exact temperature."""
    return (band_matches(readings, targets, radius)
            .groupBy("target", "temperature").agg(F.count(F.lit(1)).alias("n")))


def band_totals(readings: DataFrame, targets, radius: float) -> DataFrame:
    """Readings per target band, 0 for an empty band."""
    spark = readings.sparkSession
    counts = (band_matches(readings, targets, radius)
              .groupBy("target").agg(F.count(F.lit(1)).alias("n")))
    tgt = targets_frame(spark, targets, radius).select("target")
    return (tgt.join(counts, "target", "left")
            .select("target", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def mark_outliers(readings: DataFrame, limit: float) -> DataFrame:
    """Add ``usual``, the median temperature of the reading's city and hour, and ``outlier``:
    more than ``limit`` away from it.

    A reading without a city, time or temperature (NaN included) has no usual temperature and
    is no outlier.
    """
    complete = F.col("city").isNotNull() & F.col("time").isNotNull() & ~F.isnan(
        F.coalesce("temperature", F.lit(float("nan"))))
    usual = readings.where(complete).groupBy("city", "time").agg(F.median("temperature").alias("usual"))
    marked = readings.join(usual, ["city", "time"], "left").withColumn("usual", F.when(complete, F.col("usual")))
    far = F.abs(F.col("temperature") - F.col("usual")) > limit
    return marked.select(*readings.columns, "usual", F.coalesce(far, F.lit(False)).alias("outlier"))


def day_curves(readings: DataFrame) -> DataFrame:
    """``station_id, hour, temperature, n_readings`` for every hour of the day.

    An hour's temperature is the mean of its readings.  An hour without any lies on a straight
    line between the nearest ones before and after it, round the clock.  Readings without a
    finite temperature or an hour from 0 to 23 are left out, and so are stations without others.
    """
    usable = readings.where(F.col("time").between(0, 23) & (F.abs("temperature") < float("inf")))
    hours = (usable.groupBy("station_id", F.col("time").alias("hour"))
             .agg(F.avg("temperature").alias("mean"), F.count(F.lit(1)).alias("n")))
    known = F.sort_array(F.collect_list(F.struct("hour", "mean", "n")))  # at most 24
    days = (hours.groupBy("station_id").agg(known.alias("known"))
            .select("station_id", "known", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    before = F.element_at(F.concat(F.slice("known", -1, 1), F.filter("known", lambda x: x["hour"] <= F.col("hour"))), -1)
    after = F.element_at(F.concat(F.filter("known", lambda x: x["hour"] >= F.col("hour")), F.slice("known", 1, 1)), 1)
    since = F.pmod(F.col("hour") - F.col("before.hour"), F.lit(24))
    gap = since + F.pmod(F.col("after.hour") - F.col("hour"), F.lit(24))
    rise = F.when(gap > 0, (F.col("after.mean") - F.col("before.mean")) * since / gap).otherwise(0.0)
    return (days.select("station_id", "hour", before.alias("before"), after.alias("after"))
            .select("station_id", "hour", (F.col("before.mean") + rise).alias("temperature"),
                    F.when(gap == 0, F.col("before.n")).otherwise(0).alias("n_readings")))


def reading_quality(stations: DataFrame) -> DataFrame:
    """Per station: list present, list length, elements missing time or temperature,
    and how many rows the station has in the table."""
    m = F.col("measurements")
    per_row = stations.select(
        "station_id", m.isNotNull().alias("has_list"),
        F.coalesce(F.size(m), F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce(F.size(F.filter(m, lambda x: x["time"].isNull())), F.lit(0))
        .cast("long").alias("n_null_time"),
        F.coalesce(F.size(F.filter(m, lambda x: x["temperature"].isNull())), F.lit(0))
        .cast("long").alias("n_null_temperature"))
    return (per_row.groupBy("station_id")
            .agg(F.any_value("has_list").alias("has_list"),
                 F.any_value("n_readings").alias("n_readings"),
                 F.any_value("n_null_time").alias("n_null_time"),
                 F.any_value("n_null_temperature").alias("n_null_temperature"),
                 F.count(F.lit(1)).alias("n_copies")))


def temperature_quantiles(readings: DataFrame, by: str = "city",
                          quantiles=(0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with rank error about ``1 / accuracy``.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a group that
    holds a third of all readings is summarised map-side and never collected whole.
    """
    vals = readings.where(F.col(by).isNotNull() & F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", list(quantiles), accuracy)
    out = vals.groupBy(by).agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select(by, "n_readings",
                      *[F.get("_q", i).alias(nm) for i, nm in enumerate(names)])


def report_number(value) -> F.Column:
    """A double as the shortest decimal that reads back, with a digit after the point."""
    v = F.col(value) if isinstance(value, str) else value
    s = v.cast("string")
    return F.when(s.contains(".") | s.contains("E") | s.contains("N") | s.contains("I"), s) \
        .otherwise(F.concat(s, F.lit(".0")))
