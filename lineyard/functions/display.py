"""Report columns for people: byte sizes and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal units: a size is shown in GB when the target size it is shown next to
# is at least this many bytes, else in MB.
GB_FROM = 1_000_000_000
MB = 1_000_000


def size_text(value: Column, target: Column) -> Column:
    """``value`` bytes as 'N MB' (rounded half up) or 'N.NN GB', unit chosen by ``target``."""
    exact = value.cast("decimal(38,0)")
    mb = F.concat(F.round(exact / F.lit(MB), 0).cast("decimal(38,0)").cast("string"), F.lit(" MB"))
    gb = F.concat(F.round(exact / F.lit(GB_FROM), 2).cast("decimal(38,2)").cast("string"), F.lit(" GB"))
    return F.when(target >= GB_FROM, gb).otherwise(mb)


def time_text(ts: Column, zone: str = "UTC", pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A UTC timestamp as wall-clock text in ``zone`` (an IANA zone id)."""
    return F.date_format(F.from_utc_timestamp(ts, zone), pattern)
