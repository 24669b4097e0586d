"""Column expressions for timezone-naive timestamps. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log timestamps start with yyyy-MM-dd HH:mm:ss. Year 0000 is invalid.
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
TIME_LENGTH = 19

# Maps each date part to its extraction function and zero-padded width.
DATE_PARTS = {
    "year": (F.year, 4),
    "month": (F.month, 2),
    "day": (F.dayofmonth, 2),
    "hour": (F.hour, 2),
}

MICROS_PER_SECOND = 1_000_000


def parse_time(text: Column) -> Column:
    """Parse a log timestamp, ignoring anything after the whole seconds. Other formats and invalid dates return null."""
    return F.when(
        text.rlike(TIME_PATTERN),
        F.substring(text, 1, TIME_LENGTH).try_cast("timestamp_ntz"),
    )


def format_time(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(time.cast("string"), ".", 1)


def date_parts(
    time: Column, prefix: str, *, as_text: bool = False
) -> dict[str, Column]:
    """Extract year, month, day and hour as integers or zero-padded strings, named ``<prefix>_year`` and so on."""
    return {
        f"{prefix}_{name}": (
            F.lpad(extract(time).cast("string"), width, "0")
            if as_text
            else extract(time)
        )
        for name, (extract, width) in DATE_PARTS.items()
    }


def truncate_to_second(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    fraction = F.extract(F.lit("SECOND"), time) % 1
    return time - F.make_dt_interval(secs=fraction)


def truncate_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def week_start(time: Column) -> Column:
    """Return the Monday of a timestamp's week as a date."""
    return F.trunc(time.cast("date"), "week")


def truncate_to_year(time: Column) -> Column:
    """Truncate a timestamp to midnight on 1 January of its year."""
    return F.trunc(time.cast("date"), "year").cast("timestamp_ntz")


def epoch_micros(time: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01; ``timestamp_diff`` would apply the session time zone."""
    seconds = (time - F.lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")
