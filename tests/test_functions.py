import datetime as dt

from pyspark.sql import functions as F

from spokewise.functions import data_date_for_run, full_name, normalized_code, surrogate_key, text_length
from spokewise.functions.time import to_local


def test_surrogate_key_of_one_and_two(spark):
    df = spark.createDataFrame([(1, 2)], "a bigint, b int")
    assert df.select(surrogate_key("a", "b")).first()[0] == "98c6f2c2287f4c73cea3d40ae7ec3ff2"


def test_surrogate_key_null_part_differs_from_text(spark):
    df = spark.createDataFrame([(None, 1), ("", 1)], "a string, b int")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] != keys[1]


def test_full_name_counts_null_as_empty(spark):
    df = spark.createDataFrame([("Ann", None, "Lee"), (None, None, None), ("A", "B", "C")], "f string, m string, l string")
    assert [r[0] for r in df.select(full_name("f", "m", "l")).collect()] == ["Ann  Lee", "  ", "A B C"]


def test_codes_ignore_case_and_trailing_blanks_only(spark):
    df = spark.createDataFrame([("l ",), (" l",), (None,), ("X",)], "c string")
    out = [r[0] for r in df.select(normalized_code("c")).collect()]
    assert out == ["L", " L", None, "X"]


def test_text_length_counts_code_points_without_trailing_blanks(spark):
    df = spark.createDataFrame([("ab  ",), ("é",), ("  a",)], "c string")
    assert [r[0] for r in df.select(text_length("c")).collect()] == [2, 1, 3]


def test_data_date_is_local_day_before():
    assert data_date_for_run(dt.datetime(2024, 9, 1, 17, 0)) == dt.date(2024, 9, 1)
    assert data_date_for_run(dt.datetime(2024, 9, 1, 16, 59)) == dt.date(2024, 8, 31)


def test_local_wall_time_is_jakarta():
    assert to_local(dt.datetime(2026, 1, 2, 0, 0)) == dt.datetime(2026, 1, 2, 7, 0)
    assert F is not None
