"""Date parsing and tenure arithmetic.

Event days are strict: only ``yyyy-MM-dd`` text forming a real calendar day
counts. Job dates are lenient: ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` (missing
parts default to 1), optionally followed by ``T`` or a space and any text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitae.functions._col import as_col

# Exactly four ASCII digits, hyphen, two digits, hyphen, two digits. The length
# test stops Java's ``$`` from accepting a trailing line break.
ISO_DAY_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Lenient job date: year, optional month and day of one or two digits, then
# optionally ``T`` or a space followed by anything.
JOB_DATE_REGEX = r"(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?\z"


def is_iso_shaped(c) -> Column:
    """True when the text is shaped ``yyyy-MM-dd`` (shape only, not validity)."""
    c = as_col(c)
    return (F.length(c) == 10) & c.rlike(ISO_DAY_REGEX)


def iso_day(c) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` and a real day, else null."""
    c = as_col(c)
    return F.when(is_iso_shaped(c), F.try_to_date(c, "yyyy-MM-dd"))


def job_day(c) -> Column:
    """DATE of a leniently written job date after trimming spaces, else null."""
    t = F.trim(as_col(c))
    year = F.regexp_extract(t, JOB_DATE_REGEX, 1)
    month = F.regexp_extract(t, JOB_DATE_REGEX, 2)
    day = F.regexp_extract(t, JOB_DATE_REGEX, 3)
    month = F.lpad(F.when(month == "", F.lit("1")).otherwise(month), 2, "0")
    day = F.lpad(F.when(day == "", F.lit("1")).otherwise(day), 2, "0")
    text = F.concat_ws("-", year, month, day)
    return F.when(t.rlike(JOB_DATE_REGEX), F.try_to_date(text, "yyyy-MM-dd"))


def period_of(day, grain: str = "month") -> Column:
    """Calendar period text of a DATE: ``yyyy-MM`` for months, ``yyyy`` for years."""
    fmt = {"month": "yyyy-MM", "year": "yyyy"}[grain]
    return F.date_format(as_col(day), fmt)


def next_month_day(day) -> Column:
    """The same day number in the following month, clamped to that month's end."""
    return F.add_months(as_col(day), 1)


def calendar_months(start, end) -> Column:
    """Whole calendar months from ``start`` to ``end`` (negative when end is earlier).

    Adding months clamps to the month's last day, so this equals the month
    part of the usual relative calendar difference.
    """
    a, b = as_col(start), as_col(end)
    m = (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    shifted = F.add_months(a, m)
    return (
        F.when((b >= a) & (shifted > b), m - 1)
        .when((b < a) & (shifted < b), m + 1)
        .otherwise(m)
        .cast("int")
    )


def calendar_tenure_label(start, end, months=None) -> Column:
    """``'Yy Mm Dd'`` calendar label; null when either date is null."""
    a, b = as_col(start), as_col(end)
    m = calendar_months(a, b) if months is None else as_col(months)
    years = (m / 12).cast("int")
    rest_months = m - years * 12
    days = F.datediff(b, F.add_months(a, m))
    label = F.format_string("%dy %dm %dd", years, rest_months, days)
    return F.when(a.isNotNull() & b.isNotNull(), label)


def day_count_label(start, end) -> Column:
    """``'Yy Mm Dd'`` from 365-day years and 30-day months with floor remainders."""
    a, b = as_col(start), as_col(end)
    n = F.datediff(b, a)
    label = F.format_string(
        "%dy %dm %dd",
        F.floor(n / 365).cast("int"),
        F.floor(F.pmod(n, F.lit(365)) / 30).cast("int"),
        F.pmod(n, F.lit(30)).cast("int"),
    )
    return F.when(a.isNotNull() & b.isNotNull(), label)
