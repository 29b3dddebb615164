"""Station operators on the two-station example readings."""

import pytest
from pyspark.sql import functions as F

from murmuration.operators import stations as stn
from murmuration.plans.stations import station_report_lines

DUBLIN = [(12, 13.6), (13, 14.8), (15, 14.8), (16, 16.2), (8, 14.4), (10, 10.2), (18, 9.2)]
CORK = [(14, 13.6), (5, 17.1), (6, 20.8), (8, 16.7), (17, 10.2), (21, 7.4)]


@pytest.fixture(scope="module")
def stations(spark):
    schema = ("station_id long, city string, "
              "measurements array<struct<time:int, temperature:double>>")
    # two example stations, a repeated row, and made-up stations with missing data
    rows = [(1, "Dublin", DUBLIN), (2, "Cork", CORK), (2, "Cork", CORK), (3, None, None),
            (4, "Empty", []), (5, "Gaps", [(None, 3.0), (9, None)])]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def readings(stations):
    return stn.flatten_stations(stations)


def test_flatten_dedups_and_keeps_nulls(readings):
    assert readings.count() == len(DUBLIN) + len(CORK) + 2


def test_maxima(stations):
    dublin = stn.max_temperature(stations.where("city = 'Dublin'"), 8, 18, ["city"]).first()
    cork = stn.max_temperature(stations.where("city = 'Cork'"), 5, 17, ["city"]).first()
    assert dublin["max_temperature"] == 16.2 and cork["max_temperature"] == 20.8
    assert stn.max_temperature(stations, 0, 4, ["city"]).count() == 0


def _hist(df, target):
    return {r["temperature"]: r["n"] for r in df.where(F.col("target") == target).collect()}


def test_bands(readings):
    hist = stn.band_histogram(readings, [14.4, 21.0], 2)
    assert _hist(hist, 14.4) == {13.6: 2, 14.4: 1, 14.8: 2, 16.2: 1}
    assert _hist(hist, 21.0) == {20.8: 1}
    totals = {r["target"]: r["n"] for r in stn.band_totals(readings, [14.4, 21.0, -50.0], 2).collect()}
    assert totals == {14.4: 6, 21.0: 1, -50.0: 0}
    assert {r["target"]: r["n"] for r in stn.band_totals(readings, [14.4], 3).collect()} == {14.4: 8}
    same = stn.band_totals(readings, [14.4, 14.4], 2).collect()
    assert [(r["target"], r["n"]) for r in same] == [(14.4, 6)]


def test_quality(spark):
    schema = ("station_id long, city string, "
              "measurements array<struct<time:int, temperature:double>>")
    rows = [(1, "A", [(None, 1.0), (2, None), (3, 4.0)]), (1, "A", [(None, 1.0), (2, None), (3, 4.0)]),
            (2, "B", None), (3, "C", [])]
    q = {r["station_id"]: tuple(r)[1:] for r in stn.reading_quality(spark.createDataFrame(rows, schema)).collect()}
    assert q == {1: (True, 3, 1, 1, 2), 2: (False, 0, 0, 0, 1), 3: (True, 0, 0, 0, 1)}


def test_report_number(spark):
    df = spark.createDataFrame([(16.2,), (20.0,), (-3.5,), (-99.9,)], "v double")
    assert [r[0] for r in df.select(stn.report_number("v")).collect()] == \
        ["16.2", "20.0", "-3.5", "-99.9"]


def test_report_line(spark, tmp_path):
    # a made-up station without a city
    rows = [(7, None, [(9, 21.0), (12, 20.5), (20, 30.0)])]
    schema = "station_id long, city string, measurements array<struct<time:int, temperature:double>>"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/weather_stations.parquet")
    line = station_report_lines(spark, str(tmp_path)).first()["line"]
    assert line == "Maximum found is 21.0 for Weather Station null"
