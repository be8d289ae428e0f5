"""Wall-clock timestamp functions that are independent of the session time zone.

`date_format`, `date_trunc` and `timestampdiff` convert TIMESTAMP_NTZ values through the session
time zone, which shifts times that fall in a daylight saving gap. These functions avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName, to_column

DEFAULT_ZONE = "America/Santiago"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Format of a run's local timestamp in each layer's file names.
STAMP_FORMATS = {
    "bronze_stamp": "yyyy_MM_dd_HHmmss",
    "silver_stamp": "HH_mm_ss",
    "report_stamp": "yyyy_MM_dd",
}

# Unix epoch seconds at the start of year 1 and at the end of year 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def to_batch_id(run_utc: datetime) -> int:
    """Derive a batch ID from a run's UTC start time. Local time is ambiguous when DST ends."""
    return int(run_utc.strftime("%Y%m%d%H%M%S"))


def to_wall_time(text: ColumnOrName, separators: str = " T") -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` with optional fractional seconds, returning null if invalid."""
    text = to_column(text).cast("string")
    pattern = rf"^(?!0000)\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:\d\d(?:\.\d+)?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def format_wall_time(ts: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp via `to_csv` to avoid zone conversion. `pattern` must have no commas."""
    ts = to_column(ts)
    return F.when(
        ts.isNotNull(), F.to_csv(F.struct(ts), {"timestampNTZFormat": pattern})
    )


def to_local_time(utc_ts: ColumnOrName, time_zone: str = DEFAULT_ZONE) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ts)


def date_partition_keys(date: ColumnOrName) -> dict[str, Column]:
    """Return the zero-padded `year`, `month` and `day` partition values for a date."""
    return {
        "year": F.lpad(F.year(date).cast("string"), 4, "0"),
        "month": F.lpad(F.month(date).cast("string"), 2, "0"),
        "day": F.lpad(F.day(date).cast("string"), 2, "0"),
    }


def date_from_partition_keys() -> Column:
    """Build a date from the `year`, `month` and `day` partition columns."""
    return F.make_date(*(F.col(key).cast("int") for key in ("year", "month", "day")))


def date_partition_path(date: ColumnOrName) -> Column:
    """Return the relative partition path for a date, such as `year=2026/month=01/day=05`."""
    parts = [
        F.concat(F.lit(f"{key}="), value)
        for key, value in date_partition_keys(date).items()
    ]
    return F.concat_ws("/", *parts)


def format_file_timestamps(ts: ColumnOrName) -> dict[str, Column]:
    """Format a local timestamp for each layer's file names."""
    return {
        name: format_wall_time(ts, pattern) for name, pattern in STAMP_FORMATS.items()
    }


def to_epoch_hour(ts: ColumnOrName) -> Column:
    """Return whole wall-clock hours since the Unix epoch, so consecutive hours differ by one."""
    ts = to_column(ts)
    return F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert a `to_epoch_hour` value to the wall-clock timestamp at the start of that hour."""
    return _epoch() + F.expr("INTERVAL 1 HOUR") * to_column(epoch_hour)


def to_epoch_seconds(ts: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    return to_epoch_hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    seconds = to_column(seconds)
    ts = _epoch() + F.expr("INTERVAL 1 SECOND") * seconds
    return F.when(seconds.between(*EPOCH_SECONDS_RANGE), ts)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in whole seconds, rounded down."""
    return F.floor((to_column(end) - to_column(start)).cast("decimal(20, 6)")).cast(
        "bigint"
    )


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
