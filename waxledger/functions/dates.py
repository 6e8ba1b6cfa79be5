"""Parse dates that the source stores as free text, independently of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    substring,
    timestamp_add,
    when,
)

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))"


def parse_added_date(column: str = "date_added") -> Column:
    """Parse the leading date of a string, ignoring any UTC offset. Return null if there is none."""
    date_prefix = substring(column, 1, 10)
    return when(
        date_prefix.rlike(rf"\A{_DATE_PATTERN}\z"), date_prefix.try_cast("date")
    )


def parse_added_unix_time(column: str = "date_added") -> Column:
    """Parse a string like ``2019-11-04T22:41:07-08:00`` to Unix time. Other formats return null."""
    text = col(column)
    is_well_formed = text.rlike(
        rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}\z"
    )
    return when(is_well_formed, F.unix_seconds(text.try_cast("timestamp_ltz")))


def unix_to_utc_timestamp(unix_seconds: Column) -> Column:
    """Convert Unix time to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("SECOND", unix_seconds, utc_literal(datetime(1970, 1, 1)))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_literal(dt: datetime) -> Column:
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def period_start(release_date: Column) -> Column:
    """Return the first day covered by a full or partial date, where ``00`` marks unknown parts."""
    known_parts = _strip_unknown_parts(release_date)
    return when(
        known_parts.rlike(rf"\A{_YEAR_PATTERN}(-[0-9]{{2}}){{0,2}}\z"),
        known_parts.try_cast("date"),
    )


def period_precision(release_date: Column) -> Column:
    """Classify the precision of a release date as day, month, year, missing or invalid."""
    known_length = length(_strip_unknown_parts(release_date))
    return (
        when(release_date.isNull() | (release_date == ""), "missing")
        .when(period_start(release_date).isNull(), "invalid")
        .when(known_length == len("yyyy"), "year")
        .when(known_length == len("yyyy-MM"), "month")
        .otherwise("day")
    )


def _strip_unknown_parts(release_date: Column) -> Column:
    has_valid_length = length(release_date) <= len("yyyy-MM-dd")
    return when(has_valid_length, regexp_replace(release_date, r"(-00)+\z", ""))
