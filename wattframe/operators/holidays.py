"""Holiday and bridge-day codes per country and date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
# Days forced to holiday code 1 whatever the calendar says: (month, day).
SPECIAL_DAYS = [(12, 24)]


def holiday_calendar(holidays: DataFrame, start: dt.date = CALENDAR_START,
                     end: dt.date = CALENDAR_END) -> DataFrame:
    """Every date of every listed country coded 0 normal, 1 holiday, 2 bridge.

    A national listing makes the flag; a Monday before or a Friday after a
    holiday is a bridge; the special days are holidays.  holiday_prev and
    holiday_next are the neighbouring dates' flags (null outside the range).
    The calendar is bounded by countries times days, so it is small.
    """
    countries = holidays.select("country_code").distinct()
    days = countries.select("country_code", F.explode(F.sequence(
        F.lit(start), F.lit(end))).alias("day"))
    national = (holidays.where(F.col("scope") == "national")
                .select("country_code", F.col("holiday_date").alias("day"))
                .distinct().withColumn("_nat", F.lit(1)))
    flagged = (days.join(national, ["country_code", "day"], "left")
               .withColumn("flag", F.coalesce("_nat", F.lit(0))))
    w = Window.partitionBy("country_code").orderBy("day")
    flagged = flagged.withColumns({
        "holiday_prev": F.lag("flag").over(w).cast("int"),
        "holiday_next": F.lead("flag").over(w).cast("int")})
    wd = F.weekday("day")
    code = (F.when(F.col("flag") == 1, F.lit(1))
            .when((wd == 0) & (F.col("holiday_next") == 1), F.lit(2))
            .when((wd == 4) & (F.col("holiday_prev") == 1), F.lit(2))
            .otherwise(F.lit(0)))
    for month, day in SPECIAL_DAYS:
        code = F.when((F.month("day") == month) & (F.dayofmonth("day") == day),
                      F.lit(1)).otherwise(code)
    return flagged.select("country_code", "day", code.cast("int").alias("holiday"),
                          "holiday_prev", "holiday_next")


def covering_calendar(holidays: DataFrame) -> DataFrame:
    """The calendar over its standard range and every further year with listed holidays."""
    first, last = holidays.agg(F.min(F.year("holiday_date")), F.max(F.year("holiday_date"))).first()
    return holiday_calendar(holidays,
                            min(CALENDAR_START, dt.date(first or CALENDAR_START.year, 1, 1)),
                            max(CALENDAR_END, dt.date(last or CALENDAR_END.year, 12, 31)))
