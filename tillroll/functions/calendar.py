"""Calendar features of a date column, as built-in Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days of the month on which salaries are commonly paid.
PAY_DAYS = (1, 2, 5, 15, 25, 30)

# Fixed public holidays as (month, day): New Year, Reunification Day,
# Labour Day, National Day, Christmas, New Year's Eve.
FIXED_HOLIDAYS = ((1, 1), (4, 30), (5, 1), (9, 2), (12, 25), (12, 31))

# Lunar new year holiday windows, inclusive start and end dates.
LUNAR_NEW_YEAR_WINDOWS = (
    ("2013-02-10", "2013-02-17"),
    ("2014-01-31", "2014-02-07"),
    ("2015-02-19", "2015-02-26"),
    ("2016-02-08", "2016-02-15"),
    ("2017-01-28", "2017-02-04"),
    ("2018-02-16", "2018-02-23"),
    ("2019-02-05", "2019-02-12"),
    ("2020-01-25", "2020-02-01"),
    ("2021-02-12", "2021-02-19"),
    ("2022-02-01", "2022-02-08"),
    ("2023-01-22", "2023-01-29"),
    ("2024-02-10", "2024-02-17"),
)

# Run-up before a lunar new year window: days counted and decay length.
PRE_HOLIDAY_DAYS = 30
PRE_HOLIDAY_DECAY = 10.0


def month_day(d) -> Column:
    """(month, day) as one sortable number mmdd."""
    d = F.col(d) if isinstance(d, str) else d
    return F.month(d) * 100 + F.dayofmonth(d)


def calendar_columns(d: str = "Date") -> list[Column]:
    """The calendar feature columns of date column d."""
    date = F.col(d)
    doy = F.dayofyear(date)
    dow = F.weekday(date)
    two_pi = 2.0 * math.pi
    holidays = [m * 100 + day for m, day in FIXED_HOLIDAYS]
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        doy.alias("dayofyear"),
        dow.alias("dayofweek"),
        F.weekofyear(date).alias("weekofyear"),
        ((F.month(date) + 2) / 3).cast("int").alias("quarter"),
        (dow >= 5).cast("int").alias("is_weekend"),
        F.dayofmonth(date).isin(*PAY_DAYS).cast("int").alias("is_payday"),
        month_day(date).isin(*holidays).cast("int").alias("is_holiday"),
        F.sin(F.lit(two_pi) * doy / 365.25).alias("sin_1"),
        F.cos(F.lit(two_pi) * doy / 365.25).alias("cos_1"),
        F.sin(F.lit(two_pi) * doy / 182.625).alias("sin_2"),
        F.cos(F.lit(two_pi) * doy / 182.625).alias("cos_2"),
        F.sin(F.lit(two_pi) * dow / 7.0).alias("sin_dow"),
        F.cos(F.lit(two_pi) * dow / 7.0).alias("cos_dow"),
    ]
