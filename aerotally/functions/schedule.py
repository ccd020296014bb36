"""The refresh schedule: Monday to Friday at 02:00:00 UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
RUN_HOUR_UTC = 2
# 1970-01-01 was a Thursday; with this shift, day number 0 falls on Monday.
MONDAY_SHIFT = 3


def next_weekday_run(ts: Column, hour: int = RUN_HOUR_UTC) -> Column:
    """The earliest weekday run at ``hour``:00 UTC at or after ``ts``.

    Pure integer arithmetic on microseconds since the epoch, so the session
    time zone plays no part; a file landing after Friday's run waits for Monday.
    """
    micros = F.unix_micros(ts)
    day = ((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("bigint")
    same_day_run = day * F.lit(DAY_MICROS) + F.lit(hour * HOUR_MICROS)
    day = F.when(micros <= same_day_run, day).otherwise(day + 1)
    weekday = F.pmod(day + F.lit(MONDAY_SHIFT), F.lit(7))
    day = day + F.when(weekday == 5, 2).when(weekday == 6, 1).otherwise(0)
    return F.timestamp_micros(day * F.lit(DAY_MICROS) + F.lit(hour * HOUR_MICROS))
