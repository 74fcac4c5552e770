"""Reading and writing the two JSON timestamp forms.

Producers send a local date-time either as ISO text
(``2024-03-03T21:15:02`` with 0 to 9 fraction digits, seconds optional) or as
an array ``[year, month, day, hour, minute]`` followed by optional seconds
and nanoseconds.  Both are read as UTC and cut to microseconds; anything
else (bare dates, impossible dates, other shapes) gives null.

Both forms are validated by one regular expression each.  ISO text is then cast,
in the session's time zone, which is UTC; arrays are split into their numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time: date, 'T', hour and minute, optional seconds with an
# optional fraction of 1 to 9 digits.
ISO_LOCAL_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"

# Array form: five to seven non-negative integers.
DATE_TIME_ARRAY = r"^\[\s*\d{1,10}(\s*,\s*\d{1,10}){4,6}\s*\]$"


def parse_local_datetime(text: Column) -> Column:
    """Parse a JSON timestamp field captured as text (ISO string or array)."""
    parts = F.split(F.when(text.rlike(DATE_TIME_ARRAY), F.btrim(text, F.lit("[]"))), ",")
    n = F.size(parts)

    def num(i):
        return F.get(parts, i).try_cast("int")

    second = F.when(n > 5, num(5)).otherwise(F.lit(0))
    nanos = F.when(n > 6, F.get(parts, 6).try_cast("long")).otherwise(F.lit(0))
    ok = num(3).between(0, 23) & num(4).between(0, 59) & second.between(0, 59) & (nanos <= 999_999_999)
    whole = F.try_make_timestamp(num(0), num(1), num(2), num(3), num(4), second.cast("decimal(16,6)"), F.lit("UTC"))
    from_array = F.when(ok, F.timestamp_micros(F.unix_micros(whole) + F.floor(nanos / 1000)))
    from_iso = F.when(text.rlike(ISO_LOCAL_DATE_TIME), text.try_cast("timestamp"))
    # At most one is not null. Unlike coalesce, greatest lets Spark split the text only once.
    return F.greatest(from_iso, from_array)
