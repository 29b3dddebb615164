"""Station readings: maxima over a time range and temperature bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import stations as stn
from murmuration.session import materialize, scratch_path
from murmuration.sources.tables import read_table

TIME_START, TIME_END = 8, 18
TARGETS = (14.4, 21.0)
RADIUS = 2.0


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stn.flatten_stations(read_table(spark, tables_dir, "weather_stations"))


def flatten_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading of each distinct station."""
    return _readings(spark, tables_dir)


def readings_in_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stn.in_time_range(_readings(spark, tables_dir), TIME_START, TIME_END)


def readings_in_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stn.in_band(_readings(spark, tables_dir), TARGETS[0], RADIUS)


def station_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's largest temperature between hours 8 and 18."""
    return stn.max_temperature(read_table(spark, tables_dir, "weather_stations"), TIME_START, TIME_END,
                               ["station_id", "city"])


def city_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_table(spark, tables_dir, "weather_stations").where(F.col("city").isNotNull())
    return stn.max_temperature(r, TIME_START, TIME_END, ["city"])


def band_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stn.band_matches(_readings(spark, tables_dir), TARGETS, RADIUS) \
        .select("target", "station_id", "pos", "time", "temperature")


def band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stn.band_histogram(_readings(spark, tables_dir), TARGETS, RADIUS)


def band_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stn.band_totals(_readings(spark, tables_dir), TARGETS, RADIUS)


def station_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed maximum line of each station."""
    m = station_max_temperature(spark, tables_dir)
    return m.select("station_id", _max_line().alias("line"))


def _max_line():
    return F.concat(F.lit("Maximum found is "), stn.report_number("max_temperature"),
                    F.lit(" for Weather Station "), F.coalesce("city", F.lit("null")))


def station_reading_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stn.reading_quality(read_table(spark, tables_dir, "weather_stations"))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th, 50th and 90th percentile temperature per city, rank error about 0.01%."""
    return stn.temperature_quantiles(_readings(spark, tables_dir), "city")


def station_band_job(spark: SparkSession, tables_dir: str,
                     report_path: str | None = None) -> DataFrame:
    """The whole station job: flatten the readings, report every station's maximum in
    the time range, histogram and total the readings near each target, return totals.

    Reports are written as text under ``report_path`` (one folder per report, so no
    report has to fit on the driver) and a preview of each is printed.
    """
    path = report_path or scratch_path(spark, "station-report")
    stations = read_table(spark, tables_dir, "weather_stations")
    readings = materialize(stn.flatten_stations(stations).select("temperature"))
    maxima = stn.max_temperature(stations, TIME_START, TIME_END, ["station_id", "city"])
    max_lines = maxima.select(_max_line().alias("value"))
    max_lines.write.mode("overwrite").text(f"{path}/maxima")
    hist = stn.band_histogram(readings, TARGETS, RADIUS)
    hist_lines = hist.select(F.format_string("target %s: %s x %d", stn.report_number("target"),
                                             stn.report_number("temperature"),
                                             F.col("n")).alias("value"))
    hist_lines.write.mode("overwrite").text(f"{path}/histogram")
    totals = stn.band_totals(readings, TARGETS, RADIUS)
    totals.select(F.format_string("Total readings near %s: %d", stn.report_number("target"),
                                  F.col("n")).alias("value")) \
        .write.mode("overwrite").text(f"{path}/totals")
    for name in ("maxima", "histogram", "totals"):
        spark.read.text(f"{path}/{name}").show(10, truncate=False)
    return totals


def station_day_curve_job(spark: SparkSession, tables_dir: str, limit: float = 15.0) -> DataFrame:
    """A full day of hourly temperatures for each station, without its outlying readings."""
    marked = stn.mark_outliers(_readings(spark, tables_dir), limit)
    return stn.day_curves(marked.where("not outlier"))


def station_outlier_job(spark: SparkSession, tables_dir: str, limit: float = 15.0,
                        kept_path: str | None = None) -> DataFrame:
    """Readings more than ``limit`` degrees from what their city usually measures at that
    hour; all others are written to ``kept_path``."""
    marked = materialize(stn.mark_outliers(_readings(spark, tables_dir), limit))
    (marked.where("not outlier").drop("usual", "outlier")
     .write.mode("overwrite").parquet(kept_path or scratch_path(spark, "kept-readings")))
    return marked.where("outlier").drop("outlier")


_FLAT = ("(SELECT station_id, CAST(pos - 1 AS INTEGER) AS pos, city, m.time AS time, "
         "m.temperature AS temperature FROM "
         "(SELECT station_id, any_value(city) AS city, any_value(measurements) AS ms "
         "FROM weather_stations GROUP BY station_id) s, "
         "unnest(s.ms) WITH ORDINALITY AS u(m, pos))")

_TARGETS = "(VALUES (14.4), (21.0)) t(target)"

FLATTEN_STATIONS_SQL = f"SELECT * FROM {_FLAT}"

READINGS_IN_TIME_RANGE_SQL = f"SELECT * FROM {_FLAT} WHERE time BETWEEN 8 AND 18"

READINGS_IN_BAND_SQL = (f"SELECT * FROM {_FLAT} WHERE temperature >= 14.4::DOUBLE - 2.0 "
                        "AND temperature <= 14.4::DOUBLE + 2.0")

STATION_MAX_TEMPERATURE_SQL = (f"SELECT station_id, city, max(temperature) AS max_temperature "
                               f"FROM {_FLAT} WHERE time BETWEEN 8 AND 18 AND temperature "
                               "IS NOT NULL GROUP BY station_id, city")

CITY_MAX_TEMPERATURE_SQL = (f"SELECT city, max(temperature) AS max_temperature FROM {_FLAT} "
                            "WHERE time BETWEEN 8 AND 18 AND temperature IS NOT NULL "
                            "AND city IS NOT NULL GROUP BY city")

BAND_MATCHES_SQL = (f"SELECT t.target, f.station_id, f.pos, f.time, f.temperature FROM {_FLAT} f "
                    f"JOIN {_TARGETS} ON f.temperature >= t.target::DOUBLE - 2.0 "
                    "AND f.temperature <= t.target::DOUBLE + 2.0")

BAND_HISTOGRAM_SQL = (f"SELECT target, temperature, count(*) AS n FROM ({BAND_MATCHES_SQL}) "
                      "GROUP BY target, temperature")

BAND_TOTALS_SQL = (f"SELECT t.target::DOUBLE AS target, count(m.station_id) AS n FROM {_TARGETS} "
                   f"LEFT JOIN ({BAND_MATCHES_SQL}) m ON m.target = t.target GROUP BY t.target")

STATION_BAND_JOB_SQL = BAND_TOTALS_SQL

STATION_OUTLIER_JOB_SQL = (
    f"SELECT f.*, usual FROM {_FLAT} f JOIN (SELECT city, time, median(temperature) AS usual FROM {_FLAT} "
    "WHERE NOT isnan(temperature) GROUP BY city, time) u ON f.city = u.city AND f.time = u.time "
    "WHERE NOT isnan(temperature) AND abs(temperature - usual) > 15.0")

STATION_READING_QUALITY_SQL = (
    "SELECT station_id, any_value(measurements) IS NOT NULL AS has_list, "
    "CAST(coalesce(len(any_value(measurements)), 0) AS BIGINT) AS n_readings, "
    "CAST(coalesce(len(list_filter(any_value(measurements), lambda x: x.time IS NULL)), 0) AS BIGINT) "
    "AS n_null_time, "
    "CAST(coalesce(len(list_filter(any_value(measurements), lambda x: x.temperature IS NULL)), 0) "
    "AS BIGINT) AS n_null_temperature, count(*) AS n_copies "
    "FROM weather_stations GROUP BY station_id")
