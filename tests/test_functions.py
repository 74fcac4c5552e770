"""Scalar rules on hand-built values: rounding, durations, timestamp forms, windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewtally import jobs
from viewtally.functions.measures import average_duration, duration_seconds, round_two_places, window_start
from viewtally.functions.parsing import int32_or_null
from viewtally.functions.timestamps import parse_local_datetime
from viewtally.schemas import REPORT_COLUMNS
from tests.oracle import rows


@pytest.mark.parametrize("total,n,expected", [(41, 40, 1.02), (-1, 8, -0.12), (1, 8, 0.13), (0, 0, 0.0), (5, 2, 2.5)])
def test_average_rounds_half_up_in_binary(spark, total, n, expected):
    df = spark.createDataFrame([(total, n)], "t long, n long")
    assert df.select(average_duration(F.col("t"), F.col("n")).alias("a")).first()["a"] == expected


def test_round_two_places_differs_from_round(spark):
    df = spark.createDataFrame([(41 / 40,)], "x double")
    r = df.select(round_two_places(F.col("x")).alias("a"), F.round("x", 2).alias("b")).first()
    assert (r["a"], r["b"]) == (1.02, 1.03)


@pytest.mark.parametrize("micros,expected", [(1_200_000, 1), (900_000, 0), (-500_000, -1), (-3_000_000, -3), (0, 0)])
def test_duration_floors_toward_minus_infinity(spark, micros, expected):
    start = dt.datetime(2024, 3, 3, 21, 0, 0)
    df = spark.createDataFrame([(start, start + dt.timedelta(microseconds=micros))], "s timestamp, e timestamp")
    assert df.select(duration_seconds(F.col("s"), F.col("e")).alias("d")).first()["d"] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-03T21:15", dt.datetime(2024, 3, 3, 21, 15)),
        ("2024-03-03T21:15:02", dt.datetime(2024, 3, 3, 21, 15, 2)),
        ("2024-03-03T21:15:02.5", dt.datetime(2024, 3, 3, 21, 15, 2, 500000)),
        ("2024-03-03T21:15:02.123", dt.datetime(2024, 3, 3, 21, 15, 2, 123000)),
        ("2024-03-03T21:15:02.123456", dt.datetime(2024, 3, 3, 21, 15, 2, 123456)),
        ("2024-03-03T21:15:02.123456789", dt.datetime(2024, 3, 3, 21, 15, 2, 123456)),
        ("[2024,3,3,21,15]", dt.datetime(2024, 3, 3, 21, 15)),
        ("[2024,3,3,21,15,2]", dt.datetime(2024, 3, 3, 21, 15, 2)),
        ("[2024,3,3,21,15,2,123456789]", dt.datetime(2024, 3, 3, 21, 15, 2, 123456)),
        ("[2024, 2, 29, 0, 0, 59, 1000]", dt.datetime(2024, 2, 29, 0, 0, 59, 1)),
        ("2024-13-03T21:15:02", None),
        ("2023-02-29T10:00", None),
        ("2024-03-03", None),
        ("[2024,3,3,21]", None),
        ("[2024,3,3,24,0]", None),
        ("2024-03-03 21:15:02", None),
        ("", None),
    ],
)
def test_timestamp_forms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_local_datetime(F.col("t")).alias("ts")).first()["ts"] == expected


@pytest.mark.parametrize("text,expected", [("77001", 77001), (" 42 ", 42), ("+3", 3), ("-1", -1), ("007", 7),
                                           ("21.0", None), ("1e5", None), ("x21", None), ("", None),
                                           ("2147483648", None), ("-2147483648", -2147483648)])
def test_strict_int32(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(int32_or_null(F.col("t")).alias("v")).first()["v"] == expected


def test_windows_include_start_exclude_end(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 1, 0),), (dt.datetime(2024, 1, 1, 0, 0, 59, 999000),)], "r timestamp")
    got = [r["w"] for r in df.select(window_start(F.col("r"), 60).alias("w")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 1, 0, 0)]


def test_report_does_not_depend_on_partitioning(spark, odd):
    base = rows(jobs.views_report_exact(spark, odd).toPandas(), REPORT_COLUMNS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = rows(jobs.views_report_exact(spark, odd).toPandas(), REPORT_COLUMNS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert base == other
