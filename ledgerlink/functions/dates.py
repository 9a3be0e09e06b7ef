"""Date parsing for exports and the ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export order dates: month/day/two-digit year (read as 20YY) or
# month/day/four-digit year; one- or two-digit month and day.
SHORT_YEAR_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
LONG_YEAR_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Period export file names: ``DD-Mon-YYYY_to_DD-Mon-YYYY.csv``, optionally with
# a `` (N)`` copy marker before ``.csv``; English month abbreviations.
PERIOD_FILE_PATTERN = (
    r"^([0-9]{2}-(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4})"
    r"_to_([0-9]{2}-(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4})"
    r"(?: \([0-9]+\))?\.csv$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(c) -> Column:
    """Export date text to a date; anything unreadable or impossible is null."""
    c = _col(c)
    return (
        F.when(c.rlike(SHORT_YEAR_DATE), F.try_to_date(c, "M/d/yy"))
        .when(c.rlike(LONG_YEAR_DATE), F.try_to_date(c, "M/d/yyyy"))
    )


def parse_iso_date(c) -> Column:
    """Ledger ``YYYY-MM-DD`` text to a date."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def is_period_file(name) -> Column:
    return F.coalesce(_col(name).rlike(PERIOD_FILE_PATTERN), F.lit(False))


def period_start(name) -> Column:
    """First day of the export period named in a file name, else null."""
    return F.when(is_period_file(name),
                  F.try_to_date(F.regexp_extract(_col(name), PERIOD_FILE_PATTERN, 1),
                                "dd-MMM-yyyy"))


def period_end(name) -> Column:
    """Last day of the export period named in a file name, else null."""
    return F.when(is_period_file(name),
                  F.try_to_date(F.regexp_extract(_col(name), PERIOD_FILE_PATTERN, 2),
                                "dd-MMM-yyyy"))


def shift_days(c, n: int) -> Column:
    """A date ``n`` days later (earlier when negative)."""
    return F.date_add(_col(c), n)


def iso_date(c) -> Column:
    """A date as ``YYYY-MM-DD`` text, as the ledger service expects."""
    return F.date_format(_col(c), "yyyy-MM-dd")
