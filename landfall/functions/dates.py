"""Parsing for the date formats in arrival records: SAS day numbers and eight-digit strings."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName, as_column

# SAS counts days from this date.
SAS_EPOCH = date(1960, 1, 1)

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def is_in_date_range(
    day_number: ColumnOrName, start: date = date.min, end: date = date.max
) -> Column:
    """Check whether a SAS day number falls between ``start`` and ``end``, inclusive.

    0 is the sentinel for a missing date, and NaN sorts above every bound. The predicate uses the
    raw number so that Spark pushes it down to the scan.
    """
    days = as_column(day_number)
    return (
        (days >= (start - SAS_EPOCH).days)
        & (days < (end - SAS_EPOCH).days + 1)
        & (days != 0)
    )


def day_number_to_date(day_number: ColumnOrName) -> Column:
    """Convert a SAS day number to a date, rounding down.

    Return null for null, NaN, 0 and years outside 1-9999.
    """
    whole_days = F.floor(day_number).cast("int")
    return F.when(
        is_in_date_range(day_number), F.date_add(F.lit(SAS_EPOCH), whole_days)
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; null if malformed or invalid, such as 2016-02-31."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_compact_date(text: ColumnOrName, fmt: str) -> Column:
    """Parse a date of exactly eight digits in a format such as ``MMddyyyy``; null if invalid."""
    parts = [
        F.substring(text, fmt.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    pattern = (
        fmt.replace("dd", "MM").replace("MM", r"\d\d").replace("yyyy", r"(?!0000)\d{4}")
    )
    return F.when(
        as_column(text).rlike(rf"\A{pattern}\z"),
        F.concat_ws("-", *parts).try_cast("date"),
    )


def arrival_date() -> Column:
    """Return the traveller's arrival date from a raw record."""
    return day_number_to_date("arrdate").alias("arrival_date")


def departure_date() -> Column:
    """Return the traveller's departure date, or null if none is recorded."""
    return day_number_to_date("depdate").alias("departure_date")


def filing_date() -> Column:
    """Return the date the record was filed."""
    return parse_compact_date("dtadfile", "yyyyMMdd").alias("filed_on")


def admitted_until() -> Column:
    """Return the last date of the permitted stay; null for open-ended admissions (``D/S``)."""
    return parse_compact_date("dtaddto", "MMddyyyy").alias("admitted_until")


def stay_days() -> Column:
    """Return days from arrival to departure; null if either is missing, negative if reversed."""
    return F.datediff(departure_date(), arrival_date()).alias("stay_days")


def year_bounds(year: int) -> tuple[date, date]:
    """Return the first and last day of ``year``."""
    return date(year, 1, 1), date(year, 12, 31)
