"""Date and time rules: building transaction dates, padding, time-of-day normalisation and
the day a message is processed on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000

# Hour (one or two digits, 0-23), colon, two minute digits; nothing else.
_HOUR_MINUTE = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
# Hour (one or two digits, 0-23), minute and second, each two digits.
_HOUR_MINUTE_SECOND = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Day and month of one or two digits, and a four-digit year, separated by slashes.
_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def make_txn_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of year, month and day; null when any is null or the date does not exist.

    The day is checked against the month's length (leap years included) before the date is
    built, so the construction never fails and needs no text formatting.
    """
    month_ok = year.between(1, 9999) & month.between(1, 12)
    month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    valid = F.when(month_ok, day.between(1, 31) & (day <= month_length))
    return F.when(valid, F.make_date(year, month, day))


def pad_below_ten(c: Column) -> Column:
    """A month or day as text with one leading zero from 1 to 9, unpadded otherwise."""
    return F.when(c.between(1, 9), F.concat(F.lit("0"), c.cast("string"))).otherwise(c.cast("string"))


def date_text(d: Column) -> Column:
    """A date as dd/MM/yyyy text, the form the landed files use."""
    return F.date_format(d, "dd/MM/yyyy")


def normalize_time(t: Column) -> Column:
    """'H:mm' or 'HH:mm' as 'HH:mm:00'; null for anything that is not a valid time of day."""
    hour = F.lpad(F.substring_index(t, ":", 1), 2, "0")
    minute = F.substring_index(t, ":", -1)
    return F.when(t.rlike(_HOUR_MINUTE), F.concat(hour, F.lit(":"), minute, F.lit(":00")))


def time_hms(t: Column) -> Column:
    """'H:mm:ss' or 'HH:mm:ss' with a valid hour, minute and second, written HH:mm:ss; else null."""
    return F.when(t.rlike(_HOUR_MINUTE_SECOND), F.lpad(t, 8, "0"))


def to_iso_date(t: Column) -> Column:
    """dd/MM/yyyy text (one- or two-digit day and month) as a date; null when absent or impossible."""
    return F.when(t.rlike(_DAY_MONTH_YEAR), F.try_to_date(t, "d/M/yyyy"))


def day_of_instant(ts: Column, zone: str = "UTC") -> Column:
    """The calendar date of an instant in ``zone``, independent of the session time zone."""
    local = ts if zone.upper() == "UTC" else F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(F.floor(F.unix_micros(local) / _MICROS_PER_DAY).cast("int"))


def day_of_epoch_millis(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / _MILLIS_PER_DAY).cast("int"))


def daily_folder(d: Column) -> Column:
    """The landing folder of a processing day: 'transactions_' + ddMMyyyy."""
    return F.concat(F.lit("transactions_"), F.date_format(d, "ddMMyyyy"))
