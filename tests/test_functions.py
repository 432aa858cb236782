import pytest
from pyspark.sql import functions as F

from cashcast.functions import day_of_week, decimal_text, is_weekend, machine_number, nan_to_null


@pytest.mark.parametrize(
    "raw, number",
    [
        ("7", 7),
        (" 7 ", 7),
        ("ATM_7", 7),
        ("ATM_000007", 7),
        ("000012", 12),
        ("atm_000007", None),
        ("ATM_12x", None),
        ("#N/A", None),
        ("ATM_", None),
        ("TBD", None),
        ("0x1F3A", None),
        ("", None),
        (None, None),
        ("7.6", None),
        ("-7", None),
        ("ATM_ATM_7", None),
        ("1234567890123456789", None),
    ],
)
def test_machine_number(spark, raw, number):
    df = spark.createDataFrame([(raw,)], "atm_id string")
    assert df.select(machine_number("atm_id")).first()[0] == number


@pytest.mark.parametrize(
    "text, value",
    [("0.05", 0.05), (" 0.0427 ", 0.0427), ("None", None), ("5%", None), ("5.1%", None), ("NaN", None),
     ("n/a", None), ("", None), (None, None), ("-0.5", -0.5), ("1,200", None), (" - ", None), ("+3", 3.0)],
)
def test_decimal_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(decimal_text("t")).first()[0] == value


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, 1.5, None]


def test_calendar_columns(spark):
    import datetime as dt

    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(7)] + [None]
    df = spark.createDataFrame([(x,) for x in days], "d date")
    out = df.select(day_of_week("d").alias("w"), is_weekend("d").alias("we")).collect()
    assert [r.w for r in out] == [0, 1, 2, 3, 4, 5, 6, None]
    assert [r.we for r in out] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert df.select(F.count("*")).first()[0] == 8
