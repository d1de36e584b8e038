"""Reading RFC 3339 timestamps written with the writer's UTC offset.

A valid time is ``yyyy-MM-ddTHH:mm:ss``, optionally ``.`` and 1 to 9 digits,
then ``Z`` or ``+hh:mm`` / ``-hh:mm`` exactly: upper-case T and Z, no spaces,
a real date and time, and an offset under 24 hours.  The instant keeps the
fraction to whole microseconds (truncated) and the offset is returned in
minutes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.([0-9]{1,9}))?(Z|([+-])([0-9]{2}):([0-9]{2}))\z"
)


def parse(text: Column) -> tuple[Column, Column, Column]:
    """(instant, offset minutes, year as written); all NULL unless valid."""
    shaped = F.coalesce(text.rlike(PATTERN), F.lit(False))
    wall = F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    fraction = F.regexp_extract(text, PATTERN, 8)
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0").try_cast("int")
    zone = F.regexp_extract(text, PATTERN, 9)
    off_h = F.regexp_extract(text, PATTERN, 11).try_cast("int")
    off_m = F.regexp_extract(text, PATTERN, 12).try_cast("int")
    sign = F.when(F.regexp_extract(text, PATTERN, 10) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(zone == "Z", F.lit(0)).otherwise(sign * (off_h * 60 + off_m))
    zone_ok = (zone == "Z") | ((off_h <= 23) & (off_m <= 59))
    ok = shaped & wall.isNotNull() & zone_ok
    instant = F.timestamp_add("MICROSECOND", micros, F.timestamp_add("MINUTE", -offset, wall))
    year = F.substring(text, 1, 4).try_cast("int")
    return F.when(ok, instant), F.when(ok, offset.cast("int")), F.when(ok, year)
