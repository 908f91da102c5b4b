"""Date expressions: strict parsing of extract text and month keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only date text the extracts may carry: four-digit year, two-digit
#: month and day, dash separated.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"
MONTH_FORMAT = "yyyy-MM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_date(c: Column | str) -> Column:
    """The date named by ``yyyy-MM-dd`` text, or null when the text is not
    exactly that form or names no calendar day (``2013-02-30``)."""
    c = _col(c)
    # The pattern fixes the form; the cast then rejects impossible days.
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("date"))


def is_bad_date_text(c: Column | str) -> Column:
    """True for non-null text that :func:`try_parse_date` rejects."""
    c = _col(c)
    return c.isNotNull() & try_parse_date(c).isNull()


def parse_date_strict(c: Column | str, what: str = "date") -> Column:
    """Parse ``yyyy-MM-dd`` text; a bad value fails the query.

    Nulls stay null.  The failure does not depend on the session's ANSI
    setting: ``raise_error`` stops the task with the offending text.
    """
    c = _col(c)
    failure = F.raise_error(F.concat(F.lit(f"bad {what} text: '"), c, F.lit("'")))
    return F.coalesce(try_parse_date(c), F.when(c.isNotNull(), failure).cast("date"))


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` month key of a date."""
    return F.date_format(_col(c), MONTH_FORMAT)


def month_start(ym: str) -> str:
    """First day of a ``yyyy-MM`` month, as ``yyyy-MM-dd`` text."""
    return f"{ym}-01"


def month_after(ym: str) -> str:
    """First day of the month after a ``yyyy-MM`` month, as ``yyyy-MM-dd``."""
    year, month = int(ym[:4]), int(ym[5:7])
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01"


def in_months(c: Column | str, first: str, last: str) -> Column:
    """Dates in the months ``first`` to ``last`` (``yyyy-MM``), both included.

    Written as date bounds rather than a comparison of formatted text, so
    the predicate reaches the Parquet scan.
    """
    c = _col(c)
    return (c >= F.lit(month_start(first)).cast("date")) & (
        c < F.lit(month_after(last)).cast("date")
    )
